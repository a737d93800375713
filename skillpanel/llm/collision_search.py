"""Approximate nearest neighbour search by query-aware collision counting (Huang et al., 2015).

Each shard is indexed as one sorted array per random projection of its unit vectors. A row collides
with a query in a projection if it falls inside a window centred on the query's projected value. The
windows widen with the search radius (virtual rehashing), and a row is scored against the query once
its collision count reaches a threshold.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skillpanel.errors import InputError, require_columns
from skillpanel.llm.arrays import flatten_lists
from skillpanel.llm.search_tiles import all_finite_sql, top_k_indices, search_in_tiles

# In units of the search radius. Roughly maximizes the collision rate gap between near and far rows.
_BUCKET_HALF_WIDTH = 1.36
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH = 2.0


def collision_threshold(n_projections: int, miss_probability: float) -> int:
    """Return the highest threshold that meets ``miss_probability`` for a row at the radius."""
    collision_probability = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
    pmf = np.ones(1)
    for _ in range(n_projections):
        pmf = np.convolve(pmf, [1 - collision_probability, collision_probability])
    return int(np.searchsorted(np.cumsum(pmf), miss_probability, side="right"))


def _to_scaled_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded vectors and their norms, scaled by powers of two to preserve cosines."""
    values, offsets = flatten_lists(table["vector"])
    vectors = np.zeros((len(table), dim))
    vectors[np.arange(dim) < np.diff(offsets)[:, None]] = values
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


class ProjectionIndex:
    """Sorted projections of unit vectors, offset into disjoint ranges (lanes) of a single array."""

    def __init__(self, unit_vectors: np.ndarray, n_projections: int, seed: int):
        self.directions = np.random.default_rng(seed).normal(
            size=(n_projections, unit_vectors.shape[1])
        )
        self.reach = np.linalg.norm(self.directions, axis=1).max() + 1
        self.lanes = 4 * self.reach * np.arange(n_projections)
        projected = self.directions @ unit_vectors.T + self.lanes[:, None]
        order = np.argsort(projected, axis=1)
        self.n_rows = len(unit_vectors)
        self.rows = order.ravel()
        self.values = np.take_along_axis(projected, order, axis=1).ravel()

    def windows(self, centres: np.ndarray, radius: float) -> list[list[int]]:
        """Return the start indices and end indices of the windows around the centres."""
        bounds = centres + np.array([[-1], [1]]) * _BUCKET_HALF_WIDTH * radius
        shifted_bounds = bounds.clip(-self.reach, self.reach) + self.lanes
        return np.searchsorted(self.values, shifted_bounds).tolist()

    def new_collisions(
        self, inner: list[list[int]], outer: list[list[int]]
    ) -> np.ndarray:
        """Count each row's new collisions when the windows widen from ``inner`` to ``outer``."""
        new_ranges = itertools.chain(zip(outer[0], inner[0]), zip(inner[1], outer[1]))
        colliding_rows = np.concatenate(
            [self.rows[start:end] for start, end in new_ranges]
        )
        return np.bincount(colliding_rows, minlength=self.n_rows)


def _count_collisions(
    queries: pa.Table,
    shard: pa.Table,
    k: int,
    n_projections: int,
    threshold: int,
    seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, shard)
    )
    (vectors, norms), ids = _to_scaled_matrix(shard, dim), shard["vec_id"].to_numpy()
    index = ProjectionIndex(vectors / norms[:, None], n_projections, seed)
    for query_id, query, norm in zip(
        queries["vec_id"].to_numpy(), *_to_scaled_matrix(queries, dim)
    ):
        centres = index.directions @ (query / norm)
        collisions = np.zeros(len(ids), int)
        is_pending = ids != query_id
        cosines = np.full(len(ids), -np.inf)
        windows = index.windows(centres, 0)
        radius = _INITIAL_RADIUS
        while True:
            previous_windows = windows
            windows = index.windows(centres, radius)
            collisions += index.new_collisions(previous_windows, windows)
            candidates = np.flatnonzero(is_pending & (collisions >= threshold))
            is_pending[candidates] = False
            # Sum row by row so that equal vectors get equal scores, which a matrix product may not give.
            cosines[candidates] = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * norm
            )
            verified = np.flatnonzero(cosines > -np.inf)
            top_k = verified[top_k_indices(cosines[verified], k)]
            kth_cosine = cosines[top_k].min() if len(top_k) == k else -np.inf
            kth_distance = math.sqrt(max(0.0, 2 - 2 * kth_cosine))
            if kth_distance <= radius or not is_pending.any():
                break
            radius = min(_RADIUS_GROWTH * radius, kth_distance)
        yield ids[top_k], cosines[top_k]


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    n_projections: int = 128,
    miss_probability: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query by cosine similarity.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding`` columns; other columns are ignored. Every row is indexed, and there is no training
    step. A search stops only when ``k`` verified rows lie within its radius, so on any data the
    probability of missing a true neighbour is at most ``miss_probability``. Scores are exact, in
    double precision. More projections mean more collision counting but fewer comparisons.

    Rows with the query's own id are excluded, and all candidates are returned if there are fewer
    than ``k``. Ties are broken by the smaller id. Shorter vectors are zero-padded. A vector is
    skipped if it or its id is null, if it is empty or all zeros, or if it contains a null or
    non-finite value. Duplicate rows count once. The result is empty without queries or candidates.
    """
    if n_projections < 1 or not 0 < miss_probability < 1:
        raise InputError(
            "n_projections must be positive, and miss_probability between 0 and 1"
        )

    def select_valid_vectors(df: DataFrame, name: str) -> DataFrame:
        require_columns(df, ["vec_id", "embedding"], name)
        valid_df = df.filter(
            f"{all_finite_sql('embedding')} AND exists(embedding, x -> x <> 0)"
        )
        return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")

    threshold = collision_threshold(n_projections, miss_probability)
    search = partial(
        _count_collisions,
        k=k,
        n_projections=n_projections,
        threshold=threshold,
        seed=seed,
    )
    queries_df = select_valid_vectors(queries, "queries")
    corpus_df = select_valid_vectors(corpus, "corpus")
    return search_in_tiles(queries_df, corpus_df, search, k, "double")
