"""Dense skill embeddings by iterated random projection (Chen et al., 2019).

Vectors are initialized randomly. Each iteration replaces a skill's vector with the sum of the
vectors of co-occurring skills, so skills used in similar contexts end up with similar directions.
An iteration is linear in the number of skill rows and never generates skill pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.analysis.network import SkillBaskets
from skillpanel.operators.postings import POSTING_KEY
from skillpanel.operators.similarity import find_approximate_neighbours
from skillpanel.runtime import materialize

# Broadcast the vectors of this many of the most frequent skills (64 MiB by default). The remaining
# vectors are joined to their baskets, so the join has no hot keys.
MAX_BROADCAST_SKILLS = 2**17

_UNIT_VECTOR = """aggregate(
    vector, 1e-300, (squares, x) -> squares + x * x,
    squares -> transform(vector, x -> x / sqrt(squares))
)"""


def _sum_batch_context_vectors(
    batches: Iterable[pa.RecordBatch], commonest: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the co-occurring vectors per skill in each batch. Each basket has a total weight of 1."""
    frequent_nodes, frequent_vectors = commonest.value
    for batch in batches:
        nodes, skill_idx = np.unique(
            batch["nodes"].flatten().to_numpy(), return_inverse=True
        )
        vectors = frequent_vectors[
            np.searchsorted(frequent_nodes, nodes).clip(max=len(frequent_nodes) - 1)
        ]
        if "rare" in batch.schema.names:
            rare_nodes, rare_vectors = batch["rare"].flatten().flatten()
            rare_idx = np.searchsorted(nodes, rare_nodes.to_numpy())
            vectors[rare_idx] = (
                pc.list_flatten(rare_vectors).to_numpy().reshape(-1, vectors.shape[1])
            )
        basket_idx = batch["nodes"].value_parent_indices().to_numpy()
        basket_size = np.bincount(basket_idx)[basket_idx]
        sums = []
        for dimension in vectors.T:
            values = dimension[skill_idx]
            # If a posting has only one skill, use that skill as its own context.
            context = np.where(
                basket_size > 1,
                np.bincount(basket_idx, values)[basket_idx] - values,
                values,
            )
            sums.append(np.bincount(skill_idx, context / basket_size))
        yield pa.record_batch({"node": nodes, "vector": list(np.stack(sums, axis=1))})


def _vector_sum(dimensions: int, weight: str = "1") -> Column:
    sums = ", ".join(f"sum({weight} * vector[{i}])" for i in range(dimensions))
    return F.expr(f"array({sums}) AS vector")


def _build_context_vectors(
    skills: DataFrame, n_baskets: int, dimensions: int
) -> tuple[DataFrame, int]:
    """Return the IDF-weighted context vector of each skill, and the number of skills.

    Vectors are mean-centred, since their common component would otherwise quickly dominate.
    """
    unit_vectors = skills.selectExpr(
        "node", "n", f"log1p({n_baskets} / n) AS rarity", f"{_UNIT_VECTOR} AS vector"
    )
    weighted_sum, total_weight, n_skills = unit_vectors.agg(
        _vector_sum(dimensions, "n * rarity"), F.expr("sum(n * rarity)"), F.count("*")
    ).first()
    mean_sql = ", ".join(
        f"{x / total_weight if n_skills > 1 else 0}D" for x in weighted_sum
    )
    centred_sql = f"zip_with(vector, array({mean_sql}), (x, mean) -> (x - mean) * rarity) AS vector"
    return unit_vectors.selectExpr("node", "n", centred_sql), n_skills


def _aggregate_context_vectors(
    baskets: DataFrame, context: DataFrame, n_skills: int, dimensions: int
) -> DataFrame:
    """Sum the context vectors of co-occurring skills for each ``node``."""
    frequent_skills = context.orderBy(F.desc("n"), "node").limit(MAX_BROADCAST_SKILLS)
    table = frequent_skills.toArrow().sort_by("node")
    arrays = table["node"].to_numpy(), np.stack(table["vector"].to_numpy())
    broadcast_vectors = baskets.sparkSession.sparkContext.broadcast(arrays)
    if n_skills > MAX_BROADCAST_SKILLS:
        rare_vectors = (
            baskets.select(*POSTING_KEY, F.explode("nodes").alias("node"))
            .join(F.broadcast(frequent_skills.select("node")), "node", "left_anti")
            .join(context, "node")
            .groupBy(*POSTING_KEY)
            .agg(F.expr("collect_list(struct(node, vector)) AS rare"))
        )
        baskets = baskets.join(rare_vectors, list(POSTING_KEY), "left")
    partial_sums = baskets.drop(*POSTING_KEY).mapInArrow(
        partial(_sum_batch_context_vectors, commonest=broadcast_vectors),
        "node bigint, vector array<double>",
    )
    totals = materialize(partial_sums.groupBy("node").agg(_vector_sum(dimensions)))
    broadcast_vectors.unpersist()
    return totals


def train_skill_embeddings(
    skills: DataFrame, dimensions: int = 64, iterations: int = 3, seed: int = 1
) -> DataFrame:
    """Return each skill's unit ``embedding`` and posting count, using all skills as context."""
    network = SkillBaskets.of(skills)
    nodes = network.nodes()
    nodes_sql = "transform(items, skill -> xxhash64(skill)) AS nodes"
    baskets = network.named.selectExpr(*POSTING_KEY, nodes_sql)
    random_vector_sql = f"transform(sequence(1, {dimensions}), i -> xxhash64(node, i, {seed}) / pow(2, 63))"
    vectors = nodes.withColumn("vector", F.expr(random_vector_sql))
    for _ in range(iterations if network.size else 0):
        context, n_skills = _build_context_vectors(vectors, network.size, dimensions)
        vectors = nodes.join(
            _aggregate_context_vectors(baskets, context, n_skills, dimensions), "node"
        )
    return vectors.selectExpr(
        "skill", "n AS n_postings", f"{_UNIT_VECTOR} AS embedding"
    )


def find_related_skills(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per skill, with the rank in ``place``."""
    vectors = embeddings.selectExpr(
        "skill AS entity",
        "transform(embedding, (x, i) -> struct(bigint(i) AS feature, x AS value)) AS vector",
    )
    neighbours = find_approximate_neighbours(vectors, k)
    return neighbours.selectExpr(
        "entity AS skill", "place", "neighbour AS related_skill", "cosine"
    )
