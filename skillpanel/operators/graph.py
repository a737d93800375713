"""Connected components, PageRank and community detection on undirected graphs.

Node ids are longs. An edge list contains each edge once, in columns ``a`` and ``b``. The algorithms
use joins and aggregations and never collect a node's neighbours into one row. Aggregates are
materialized before being joined back, because adaptive query execution can split the skewed
partition of a high-degree node only if both sides of the join come directly from a shuffle.
"""

import itertools
import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.operators.linear import conjugate_gradient
from skillpanel.operators.ordering import top_n_per_group
from skillpanel.runtime import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# 500,000 edges at Spark's default Arrow batch size.
_BATCHES_PER_CONTRACTION = 50


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    other_cols = [name for name in edges_df.columns if name not in ("a", "b")]
    return edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_cols
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of batches into stars rooted at each local component's smallest node."""
    batches = iter(batches)
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        is_leaf = nodes != nodes[root]
        yield pa.record_batch({"a": nodes[is_leaf], "b": nodes[root][is_leaf]})


def _merge_stars(edges_df: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges with ``a > b`` (Kiveris et al., 2014)."""

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return materialize(df.groupBy("a").agg(F.min("b").alias("lowest")))

    joined_df = edges_df.join(
        get_min_neighbours(edges_df).toDF("b", "lowest"), "b", "left"
    )
    large_star_df = materialize(
        joined_df.selectExpr("a", "coalesce(lowest, b) AS b").distinct()
    )
    return large_star_df.join(get_min_neighbours(large_star_df), "a").selectExpr(
        "if(b = lowest, a, b) AS a", "lowest AS b"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node in it.

    The smallest node itself is omitted from the result. Each task first contracts its local edges.
    Star merging then finishes in a number of iterations logarithmic in the longest path length.
    """
    current_df = edges_df.select("a", "b")
    while True:
        rebalanced_df = current_df.hint("rebalance", "b")
        stars_df = materialize(
            rebalanced_df.mapInArrow(_contract_batches, "a bigint, b bigint").distinct()
        )
        conflicts_df = (
            symmetrize_edges(stars_df)
            .groupBy("a")
            .agg(F.expr("count(*) > 1 AND any(a > b) AS torn"))
        )
        if conflicts_df.filter("torn").count() == 0:
            return stars_df.toDF("node", "component")
        current_df = _merge_stars(stars_df)


def label_components(
    nodes_df: DataFrame, edges_df: DataFrame, name_col: str, precedence: str
) -> DataFrame:
    """Replace ``node`` with its component's ``group_name`` and ``group_size``.

    A component is named after its first member, ordered by the SQL expression ``precedence``.
    """
    members_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    groups_df = members_df.groupBy("component").agg(
        F.expr(f"min_by({name_col}, {precedence}) AS group_name"),
        F.expr("count(*) AS group_size"),
    )
    return members_df.join(materialize(groups_df), "component").drop(
        "component", "node"
    )


def pagerank(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Add each node's edge count ``n_links`` and PageRank ``score``, weighting edges by ``weight``.

    With degrees D and weights W the scores are proportional to D u, where (D - damping W) u = 1.
    The system is symmetric, and conjugate gradient needs far fewer passes than power iteration.
    """
    edges_df = materialize(edges_df.selectExpr("a", "b", "double(weight) AS weight"))
    degrees_df = materialize(
        symmetrize_edges(edges_df)
        .groupBy(F.col("a").alias("node"))
        .agg(F.expr("count(*) AS n_links"), F.expr("sum(weight) AS degree"))
    )
    matrix_df = degrees_df.selectExpr(
        "node AS i", "node AS j", "degree AS value"
    ).unionByName(
        edges_df.selectExpr("a AS i", "b AS j", f"-{damping}D * weight AS value")
    )
    solution_df = conjugate_gradient(
        matrix_df, degrees_df.selectExpr("node AS i", "1D AS value"), 1e-9
    )
    scores_df = (
        nodes_df.join(degrees_df, "node", "left")
        .join(solution_df.toDF("node", "value"), "node", "left")
        .selectExpr(
            *nodes_df.columns,
            "coalesce(n_links, 0) AS n_links",
            "coalesce(degree * value, 1) AS score",
        )
    )
    return scores_df.withColumn(
        "score", F.col("score") / scores_df.agg(F.sum("score")).scalar()
    )


def _find_best_merges(edges_df: DataFrame, resolution: float) -> DataFrame:
    """Propose merging each community ``a`` into the neighbour ``b`` with the best modularity gain.

    A proposal requires a positive gain and a higher strength (weighted degree) for ``b``. Ties in
    strength are broken by the smaller id.
    """
    gain = F.expr(f"weight - {resolution}D * (double(a_strength) * b_strength) / total")
    best_df = top_n_per_group(edges_df.filter(gain > 0), ["a"], [gain.desc(), "b"], 1)
    proposals_df = best_df.filter(
        "b_strength > a_strength OR b_strength = a_strength AND b < a"
    )
    return proposals_df.select("a", "b", "a_strength", "b_strength")


def _select_star_merges(proposals_df: DataFrame, level: int) -> DataFrame:
    """Select the proposed merges that form stars around target communities that do not move.

    A community is eligible to move if its target has no proposal of its own or has a higher hash.
    About a third of the proposals in a chain are accepted per level, regardless of chain length.
    """
    proposers_df = proposals_df.selectExpr("a AS b", "true AS has_wish")
    # As a string literal, the level is not inlined in the generated code, which then compiles once.
    eligible_df = proposals_df.join(proposers_df, "b", "left").filter(
        f"has_wish IS NULL OR xxhash64(b, '{level}') > xxhash64(a, '{level}')"
    )
    return eligible_df.join(eligible_df.selectExpr("a AS b"), "b", "left_anti")


def _merges_to_moves(merges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a star, centre included, to the star's ``target`` and ``strength``."""
    endpoints_sql = (
        "array((a AS node, a_strength AS own), (b AS node, b_strength AS own))"
    )
    members_df = merges_df.selectExpr(
        "b AS target", f"inline({endpoints_sql})"
    ).distinct()
    stars_df = members_df.groupBy("target").agg(F.sum("own").alias("strength"))
    return members_df.join(stars_df, "target").select("node", "target", "strength")


def _apply_moves(df: DataFrame, node_col: str, moves_df: DataFrame) -> DataFrame:
    joined_df = df.join(moves_df.withColumnRenamed("node", node_col), node_col, "left")
    column_map = {node_col: "target", f"{node_col}_strength": "strength"}
    updates = {
        old: F.nvl(new, old) for old, new in column_map.items() if old in df.columns
    }
    return joined_df.withColumns(updates).select(df.columns)


def modularity_communities(edges_df: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each non-isolated ``node`` a ``community`` by greedy modularity maximization.

    Based on Clauset et al. (2004). Edges have a ``weight`` and a ``graph`` id; all graphs are
    processed together. At each level, every community merges into its best neighbour if that
    neighbour has higher strength and does not move itself, and the graph is contracted. This
    repeats until no merge improves modularity. A higher ``resolution`` gives smaller communities.
    """
    # Integer weights make ties independent of summation order.
    edges_df = materialize(edges_df.withColumn("weight", F.ceil(F.col("weight") * 1e6)))
    totals_df = edges_df.groupBy("graph").agg(F.expr("2 * sum(weight) AS total"))
    strengths_df = materialize(
        symmetrize_edges(edges_df).groupBy("a").agg(F.sum("weight").alias("a_strength"))
    )
    adjacency_df = materialize(
        symmetrize_edges(
            edges_df.join(totals_df, "graph").select("a", "b", "total", "weight")
        )
        .join(strengths_df, "a")
        .join(strengths_df.toDF("b", "b_strength"), "b")
    )
    members_df = strengths_df.selectExpr("a AS node", "a AS community")
    for level in itertools.count():
        proposals_df, metrics = materialize_with_metrics(
            _find_best_merges(adjacency_df, resolution), n="count(*)"
        )
        log.info("level %d: %d communities wish to merge", level, metrics["n"])
        if not metrics["n"]:
            return members_df
        moves_df = materialize(
            _merges_to_moves(_select_star_merges(proposals_df, level))
        )
        members_df = _apply_moves(members_df, "community", moves_df)
        cross_edges_df = _apply_moves(
            _apply_moves(adjacency_df, "a", moves_df), "b", moves_df
        ).filter("a <> b")
        grouped_edges = cross_edges_df.groupBy(adjacency_df.drop("weight").columns)
        adjacency_df = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
