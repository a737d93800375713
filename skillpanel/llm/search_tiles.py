"""Tiled top-k search over all rows. Each tile pairs one block of queries with one shard of rows.

Both sides can be of any size: neither is broadcast or collected, and each tile fits in memory.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillpanel.errors import InputError
from skillpanel.operators.ordering import top_n_per_group

QUERIES_PER_TILE = 2048
ROWS_PER_TILE = 8192

# Takes a tile's queries and its rows sorted by vec_id; yields matching ids and scores per query.
TileSearch = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


def all_finite_sql(array_expr: str) -> str:
    """Return a SQL predicate that checks an array contains no nulls, NaNs or infinities."""
    return f"forall({array_expr}, x -> nvl(abs(double(x)) < double('Infinity'), false))"


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores by partial selection. Lower indices win ties."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )


def _replicate_to_tiles(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    return df.selectExpr(
        f"int(pmod(xxhash64(vec_id, vector), {n_buckets})) AS {bucket_col}",
        f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        "vec_id AS vec_id",
        "vector AS vector",
    )


def search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: TileSearch,
    k: int,
    score_type: str,
) -> DataFrame:
    """Search every tile and merge the results into the top ``k`` matches per query.

    Both inputs need ``vec_id`` and ``vector`` columns; the output has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. Rows with a null id are dropped and duplicate rows count once. Queries
    that share an id are deduplicated by keeping the vector that sorts first.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    queries = queries.dropna(subset="vec_id")
    corpus = corpus.dropna(subset="vec_id")
    n_blocks = math.ceil(queries.count() / QUERIES_PER_TILE) or 1
    n_shards = math.ceil(corpus.count() / ROWS_PER_TILE) or 1
    unique_queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return arrow_schema.empty_table()
        ids, scores = zip(*search_fn(block, shard.sort_by("vec_id")))
        query_ids = np.repeat(
            block["vec_id"].to_numpy(), [len(match_ids) for match_ids in ids]
        )
        return pa.table(
            [query_ids, np.concatenate(ids), np.concatenate(scores)], arrow_schema
        )

    blocks = _replicate_to_tiles(
        unique_queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _replicate_to_tiles(
        corpus.distinct(), "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    matches = blocks.cogroup(shards).applyInArrow(search_tile, schema)
    top_matches = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")
