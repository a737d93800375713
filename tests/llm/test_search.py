"""Test exact and approximate vector search against brute force."""

import math

import numpy as np
import pytest

from skillpanel.llm import jobs
from skillpanel.llm.collision_search import ProjectionIndex, find_nearest_neighbours
from skillpanel.llm.exact_search import quantize_embeddings, find_top_inner_products
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    run_reference_sql,
    make_embeddings,
    read_stored_rows,
    with_conflicting_columns,
)

INVALID_EMBEDDINGS = [
    (900, None),
    (901, [None, 1.0]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [9.0]),
]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr("skillpanel.llm.search_tiles.ROWS_PER_TILE", 40)
    monkeypatch.setattr("skillpanel.llm.search_tiles.QUERIES_PER_TILE", 8)


def brute_force_top_k(vectors, query_ids, k, score_fn):
    return [
        (query_id, rank, neighbour_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, neighbour_id) in enumerate(
            sorted(
                (-score_fn(vectors[query_id], v), i)
                for i, v in vectors.items()
                if i != query_id
            )[:k],
            1,
        )
    ]


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def compute_recall(neighbours_df, vectors, query_ids, k):
    """Return recall@k against brute force, asserting that scores and rank order are correct."""
    rows = sorted(map(tuple, neighbours_df.collect()))
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in rows:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )
    ground_truth = {
        (row[0], row[2]) for row in brute_force_top_k(vectors, query_ids, k, cosine)
    }
    return len(ground_truth & {(row[0], row[2]) for row in rows}) / len(ground_truth)


def test_exact_job_matches_reference_sql(spark, data_dir):
    job = jobs.exact_top_matches
    assert_same_table(job(spark, data_dir), run_reference_sql(data_dir, job))


@pytest.mark.parametrize(
    ("unit", "kind"), [(1, "long"), (2**28, "long"), (0.25, "double")]
)
def test_sparse_scores_are_exact_across_tiles(spark, small_tiles, unit, kind):
    rng = np.random.default_rng(0)
    terms = [rng.zipf(1.4, i % 7).clip(max=10**6).tolist() for i in range(150)]
    rows = [
        (i, t, (unit * rng.integers(-2, 3, len(t))).tolist())
        for i, t in enumerate(terms)
    ]
    invalid_rows = [
        (200, None, None),
        (201, [1, 2], [unit]),
        (202, [None], [unit]),
        (None, [1], [unit]),
    ]
    corpus = spark.createDataFrame(
        rows + rows[:9] + invalid_rows,
        f"vec_id long, terms array<long>, weights array<{kind}>",
    )

    def sparse_dot(a, b):
        return sum(x * y for s, x in zip(*a) for t, y in zip(*b) if s == t)

    actual = find_top_inner_products(
        corpus.filter("vec_id % 5 = 0"), with_conflicting_columns(corpus), 12
    )
    expected = brute_force_top_k(
        {i: v for i, *v in rows}, range(0, 150, 5), 12, sparse_dot
    )
    assert sorted(map(tuple, actual.collect())) == expected


def test_quantized_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.0, 0.0]),
        (2, [-1.0, 1.0]),
        (3, []),
        *INVALID_EMBEDDINGS,
    ]
    vectors = quantize_embeddings(make_embeddings(spark, rows), 64)
    actual = find_top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, 20
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 0),
        (0, 2, 3, 0),
        (0, 3, 2, -64 * 64 - 64),
    ]


def test_approximate_job_recall_is_at_least_90_percent(spark, data_dir):
    vectors = dict(read_stored_rows(data_dir, "embeddings", "vec_id", "embedding"))
    vectors = {i: vector for i, vector in vectors.items() if vector}
    query_ids = sorted(i for i in vectors if i % 50 == 0)
    assert (
        compute_recall(
            jobs.approximate_neighbours(spark, data_dir), vectors, query_ids, 5
        )
        >= 0.9
    )


def test_recall_is_high_on_clustered_and_random_vectors(spark):
    rng = np.random.default_rng(1)
    clusters = np.repeat(rng.normal(size=(30, 32)), 50, axis=0) + rng.normal(
        0, 0.1, (1500, 32)
    )
    vectors = dict(
        enumerate(np.vstack([clusters, rng.normal(size=(1500, 32))]).tolist())
    )
    corpus = make_embeddings(spark, vectors.items())
    neighbours_df = find_nearest_neighbours(corpus.filter("vec_id % 50 = 0"), corpus, 5)
    assert compute_recall(neighbours_df, vectors, range(0, 3000, 50), 5) >= 0.95


def test_narrow_windows_produce_few_collisions():
    unit_vectors = np.random.default_rng(2).normal(size=(2000, 32))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    index = ProjectionIndex(unit_vectors, 64, seed=0)
    centres = index.directions @ unit_vectors[7]
    collisions = index.new_collisions(
        index.windows(centres, 0), index.windows(centres, 0.05)
    )
    assert collisions[7] == 64 and collisions.mean() < 4


def test_breaks_ties_by_smaller_id_and_ignores_invalid_vectors(spark, small_tiles):
    rows = [(i, [0.1, 0.7, 0.3]) for i in range(120)] + [
        (904, [0.0, 0.0]),
        (905, []),
        *INVALID_EMBEDDINGS,
    ]
    corpus = with_conflicting_columns(make_embeddings(spark, rows + rows[:3]))
    actual = find_nearest_neighbours(
        corpus.filter("vec_id = 1 OR vec_id >= 900"), corpus, 3
    ).collect()
    assert sorted(row[:3] for row in actual) == [(1, 1, 0), (1, 2, 2), (1, 3, 3)]


def test_approximate_search_returns_distant_candidates_when_fewer_than_k(spark):
    corpus = make_embeddings(
        spark, [(0, [1e300, 0.0]), (1, [-1e-300]), (2, [0.0, 0.0, 2.0])]
    )
    actual = find_nearest_neighbours(corpus.filter("vec_id = 0"), corpus, 5).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    corpus = make_embeddings(spark, rows)
    assert find_nearest_neighbours(corpus, corpus, 5).collect() == []
    assert (
        find_top_inner_products(
            quantize_embeddings(corpus, 64), quantize_embeddings(corpus, 64), 5
        ).collect()
        == []
    )
