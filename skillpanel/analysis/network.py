"""Skill co-occurrence graph analyses. A basket is the set of skills in one posting."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.functions.periods import year_of
from skillpanel.operators.graph import (
    modularity_communities,
    label_components,
    pagerank,
)
from skillpanel.operators.ordering import with_row_numbers
from skillpanel.operators.pairs import frequent_sets, count_item_pairs
from skillpanel.operators.skills import build_baskets, clean_skills
from skillpanel.runtime import materialize, materialize_with_metrics

# Baskets with more skills than this come from many postings sharing one id, not a real posting.
LARGE_BASKET_THRESHOLD = 1_000


class SkillBaskets(NamedTuple):
    """Materialized baskets of skill names and their count. A skill's ``node`` id is its hash."""

    named: DataFrame
    size: int
    has_giants: bool

    @classmethod
    def of(cls, skills: DataFrame) -> "SkillBaskets":
        """Build baskets from raw skill rows."""
        baskets = build_baskets(clean_skills(skills, ["skill"]))
        materialized, metrics = materialize_with_metrics(
            baskets,
            n="count(*)",
            giants=f"count_if(size(items) > {LARGE_BASKET_THRESHOLD})",
        )
        return cls(
            materialized.withColumn("t", year_of(F.col("ym"))),
            metrics["n"],
            metrics["giants"] > 0,
        )

    def nodes(self, *group_cols: str) -> DataFrame:
        """Return each skill's basket count ``n`` and node id, overall or per ``group_cols``."""
        exploded = self.named.selectExpr(*group_cols, "explode(items) AS skill")
        counts = exploded.groupBy(*group_cols, "skill").agg(F.count("*").alias("n"))
        return materialize(counts.withColumn("node", F.xxhash64(*group_cols, "skill")))

    def links(self, min_shared: int, *group_cols: str) -> DataFrame:
        """Return edges ``a < b`` whose shared basket count ``n_both`` is at least ``min_shared``."""
        node_ids = F.transform("items", lambda skill: F.xxhash64(*group_cols, skill))
        encoded = self.named.withColumn("items", F.sort_array(node_ids))
        return count_item_pairs(encoded, min_shared, spare_largest=self.has_giants)


def join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of both endpoint nodes onto each edge, suffixed ``_a`` and ``_b``."""
    for endpoint in ("a", "b"):
        renamed_cols = [
            endpoint if name == "node" else f"{name}_{endpoint}"
            for name in nodes.columns
        ]
        edges = edges.join(nodes.toDF(*renamed_cols), endpoint)
    return edges


def compute_cooccurrence(skills: DataFrame, min_shared: int = 5) -> DataFrame:
    """Compute lift and Jaccard similarity for skill pairs in at least ``min_shared`` baskets."""
    baskets = SkillBaskets.of(skills)
    pairs = join_node_attributes(baskets.links(min_shared), baskets.nodes())
    return pairs.selectExpr(
        "least(skill_a, skill_b) AS skill_a",
        "greatest(skill_a, skill_b) AS skill_b",
        "n_both",
        "if(skill_a < skill_b, n_a, n_b) AS n_a",
        "if(skill_a < skill_b, n_b, n_a) AS n_b",
        f"double(n_both) * {baskets.size} / (double(n_a) * n_b) AS lift",
        "n_both / (n_a + n_b - n_both) AS jaccard",
    )


def compute_centrality(skills: DataFrame) -> DataFrame:
    """Compute each skill's degree and PageRank, using co-occurrence counts as edge weights."""
    baskets = SkillBaskets.of(skills)
    edges = baskets.links(1).withColumnRenamed("n_both", "weight")
    return pagerank(baskets.nodes(), edges).select("skill", "n_links", "score")


def find_skill_components(
    skills: DataFrame, min_shared: int = 5, inverse_min_jaccard: int = 20
) -> DataFrame:
    """Find connected components over strong edges, each labelled with its minimum skill name.

    An edge is strong if its skills share at least ``min_shared`` baskets and have a Jaccard
    similarity of at least ``1 / inverse_min_jaccard``.
    """
    baskets = SkillBaskets.of(skills)
    nodes = baskets.nodes()
    pairs = join_node_attributes(baskets.links(min_shared), nodes)
    strong_edges = pairs.filter(f"{inverse_min_jaccard} * n_both >= n_a + n_b - n_both")
    return label_components(nodes.drop("n"), strong_edges, "skill", precedence="skill")


def find_frequent_itemsets(
    skills: DataFrame, min_baskets: int = 10, inverse_min_support: int = 500
) -> DataFrame:
    """Find all frequent itemsets of two or more skills.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and has a support of at
    least ``1 / inverse_min_support``.
    """
    baskets = SkillBaskets.of(skills)
    min_count = max(min_baskets, -(-baskets.size // inverse_min_support))
    ranked = with_row_numbers(
        baskets.nodes().filter(f"n >= {min_count}"), ["n", "skill"]
    )
    ranks = ranked.selectExpr("skill", "int(row_no) AS rank")
    frequent_items = baskets.named.withColumn("skill", F.explode("items")).join(
        ranks, "skill"
    )
    return (
        frequent_sets(
            build_baskets(frequent_items, "rank").withColumn(
                "items", F.sort_array("items")
            ),
            min_count,
        )
        .withColumn("rank", F.explode("items"))
        .join(ranks, "rank")
        .groupBy("items", "n")
        .agg(F.expr("sort_array(collect_list(skill)) AS skills"))
        .selectExpr(
            "skills", "size(skills) AS n_skills", "n", f"n / {baskets.size} AS support"
        )
    )


def detect_yearly_communities(
    skills: DataFrame, min_shared: int = 2, min_z: float = 2.0
) -> DataFrame:
    """Detect skill communities per year, each labelled with its most demanded ``skill``.

    Two skills share an edge if their co-occurrence count is at least ``min_z`` standard errors
    above the count expected by chance. The edge weight is that excess, normalized by both skills'
    frequencies, so near-universal skills do not merge everything into one community. Each node is
    a (year, skill) pair, and all years are processed together as one graph.
    """
    baskets = SkillBaskets.of(skills)
    nodes = baskets.nodes("t")
    yearly_totals = baskets.named.groupBy(F.col("t").alias("t_a")).agg(
        F.count("*").alias("n_baskets")
    )
    edges = (
        join_node_attributes(baskets.links(min_shared, "t"), nodes)
        .join(yearly_totals, "t_a")
        .withColumn("by_chance", F.expr("n_a / n_baskets * n_b"))
        .filter(f"n_both - by_chance >= {min_z} * sqrt(by_chance)")
        .withColumn("weight", F.expr("(n_both - by_chance) / sqrt(double(n_a) * n_b)"))
        .selectExpr("t_a AS graph", "a", "b", "weight")
    )
    labels = modularity_communities(edges).withColumnRenamed("community", "label")
    community_window = Window.partitionBy("label")
    return labels.join(nodes, "node").select(
        "t",
        "skill",
        F.col("n").alias("n_postings"),
        F.expr("min_by(skill, (-n, skill))").over(community_window).alias("community"),
        F.count("*").over(community_window).alias("community_size"),
    )


def add_community_lineage(members: DataFrame, min_flow: float = 0.3) -> DataFrame:
    """Add each community's main ``predecessor`` and lineage ``event``.

    A previous-year community is a parent if it contributes at least two skills, and at least the
    fraction ``min_flow`` of its skills that are still in the graph. The event is ``new`` with no
    parent, ``merged`` with several, ``split`` if the only parent has other children, and
    ``continued`` otherwise.
    """
    members = materialize(members)
    previous_members = members.selectExpr("t + 1 AS t", "skill", "community AS parent")
    parent_window = Window.partitionBy("t", "parent")
    lineage = (
        members.join(previous_members, ["t", "skill"])
        .groupBy("t", "community", "parent")
        .agg(F.count("*").alias("moved"))
        .withColumn("flow", F.col("moved") / F.sum("moved").over(parent_window))
        .filter(f"moved >= 2 AND flow >= {min_flow}")
        .withColumn("n_children", F.count("*").over(parent_window))
        .groupBy("t", "community")
        .agg(
            F.expr("min_by(parent, struct(-moved, parent)) AS predecessor"),
            F.expr(
                """CASE WHEN count(*) > 1 THEN 'merged' WHEN max(n_children) > 1 THEN 'split'
                        ELSE 'continued' END AS event"""
            ),
        )
    )
    return members.join(lineage, ["t", "community"], "left").selectExpr(
        *members.columns, "predecessor", "coalesce(event, 'new') AS event"
    )
