"""Exact top-k inner product search over sparse vectors, using term-at-a-time scoring."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skillpanel.errors import require_columns
from skillpanel.llm.arrays import (
    flatten_lists,
    offsets_to_parent_indices,
    to_contiguous_array,
    find_run_offsets,
)
from skillpanel.llm.search_tiles import all_finite_sql, top_k_indices, search_in_tiles

# Posting lists covering at least this fraction of a shard are cheaper to add as dense arrays.
_DENSITY_THRESHOLD = 1 / 8


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each finite ``embedding`` to sparse ``terms`` and ``weights``, as floor(scale * x)."""
    quantize_sql = f"transform(embedding, x -> floor({float(scale)}D * double(x)))"
    return (
        embeddings.filter(all_finite_sql("embedding"))
        .selectExpr("vec_id", f"{quantize_sql} AS levels")
        .selectExpr(
            "vec_id",
            "array_compact(transform(levels, (x, i) -> if(x = 0, NULL, i))) AS terms",
            "array_remove(levels, 0L) AS weights",
        )
    )


def _flatten_sparse_vectors(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = to_contiguous_array(table["vector"]).flatten()
    return flatten_lists(terms)[0], *flatten_lists(weights)


def _choose_accumulator_dtype(queries: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest dtype that holds every partial score of the tile without overflow."""
    (_, query_weights, query_offsets), (_, shard_weights, shard_offsets) = (
        _flatten_sparse_vectors(queries),
        _flatten_sparse_vectors(shard),
    )
    if query_weights.dtype.kind == "f":
        return np.float64

    def max_l1_norm(weights: np.ndarray, offsets: np.ndarray) -> float:
        return np.bincount(
            offsets_to_parent_indices(offsets), np.abs(weights.astype(float))
        ).max(initial=1)

    score_bound = max_l1_norm(query_weights, query_offsets) * max_l1_norm(
        shard_weights, shard_offsets
    )
    return (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**62 else object
    )


def _build_inverted_index(shard: pa.Table, dtype: type) -> dict:
    """Map each term to its posting list: the shard rows that contain it and their weights."""
    terms, weights, offsets = _flatten_sparse_vectors(shard)
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    rows = offsets_to_parent_indices(offsets)[order]
    run_starts = find_run_offsets(terms, rows)[:-1]
    terms, rows = terms[run_starts], rows[run_starts]
    weights = np.add.reduceat(weights[order].astype(dtype), run_starts, dtype=dtype)
    postings = {}
    term_offsets = find_run_offsets(terms).tolist()
    for start, end in zip(term_offsets, term_offsets[1:]):
        row_indices = rows[start:end]
        values = weights[start:end]
        if end - start >= _DENSITY_THRESHOLD * len(shard):
            dense = np.zeros(len(shard), dtype)
            dense[row_indices] = values
            row_indices, values = slice(None), dense
        postings[int(terms[start])] = row_indices, values
    return postings


def _accumulate_scores(
    queries: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dtype = _choose_accumulator_dtype(queries, shard)
    postings = _build_inverted_index(shard, dtype)
    ids = shard["vec_id"].to_numpy()
    terms, weights, offsets = _flatten_sparse_vectors(queries)
    for query_id, start, end in zip(queries["vec_id"].to_numpy(), offsets, offsets[1:]):
        scores = np.zeros(len(ids), dtype)
        for term, weight in zip(terms[start:end].tolist(), weights[start:end].tolist()):
            if term in postings:
                row_indices, values = postings[term]
                scores[row_indices] += weight * values
        top_k = top_k_indices(scores, k + np.count_nonzero(ids == query_id))
        top_k = top_k[ids[top_k] != query_id]
        yield ids[top_k], scores[top_k]


def find_top_inner_products(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` corpus vectors with the highest inner product for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need a ``vec_id`` and
    parallel arrays of integer ``terms`` and numeric ``weights``; other columns are ignored. Each
    corpus shard gets an inverted index. Every query term scatter-adds its weighted posting list
    into a dense score array, partial selection finds the shard's top ``k``, and the per-shard
    results are merged. Integer weights give exact ``long`` scores and raise an error if a result
    overflows that type; other weights give doubles.

    All rows are candidates, even with a zero or negative score, except those with the query's own
    id. Ties are broken by the smaller id. Weights of a repeated term in a vector are summed. A
    vector is skipped if its id or either array is null, if it contains a null or non-finite value,
    or if its arrays differ in length. Duplicate rows count once. The result is empty without
    queries or candidates.
    """
    for name, df in (("queries", queries), ("corpus", corpus)):
        require_columns(df, ["vec_id", "terms", "weights"], name)
    weight_types = [
        df.schema["weights"].dataType.elementType for df in (queries, corpus)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in weight_types)
        else "double"
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        is_valid = f"size(terms) = size(weights) AND {all_finite_sql('terms')} AND {all_finite_sql('weights')}"
        vector = F.struct(
            "terms", F.col("weights").cast(f"array<{score_type}>").alias("weights")
        )
        return df.filter(is_valid).select(
            F.col("vec_id").cast("long"), vector.alias("vector")
        )

    return search_in_tiles(
        select_valid_vectors(queries),
        select_valid_vectors(corpus),
        partial(_accumulate_scores, k=k),
        k,
        score_type,
    )
