"""Test the generic operators against NumPy and brute-force references on skewed and edge-case data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from skillpanel.operators import (
    graph,
    linear,
    lookups,
    moments,
    ordering,
    pairs,
    similarity,
)
from skillpanel.operators.nearest_place import find_nearest_places
from tests import brute_force
from tests.builders import collect_multiset


def test_merged_moments_are_numerically_stable_with_large_mean(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    values = 1e9 + rng.normal(size=500)
    rows = [("spread", int(rng.integers(60)), float(x)) for x in values]
    rows += [("equal", i % 7, 0.1) for i in range(50)] + [
        ("one", 0, 7.0),
        ("one", 1, None),
    ]
    df = spark.createDataFrame(rows, "key string, part int, x double")
    merged_df = moments.merge_moments(
        moments.compute_moments(df, ["key", "part"], "x"), ["key"]
    )
    actual = {row[0]: row[1:] for row in moments.finalize_moments(merged_df).collect()}
    assert actual["spread"] == approx(
        (500, values.mean(), values.std(), values.std(ddof=1))
    )
    assert actual["equal"] == (50, 0.1, 0, 0)
    assert actual["one"] == (1, 7, 0, 0)


def test_empty_moment_state_has_null_stddev(spark):
    states_df = spark.createDataFrame(
        [(0, None, 0.0)], "n bigint, mean double, m2 double"
    )
    assert tuple(moments.finalize_moments(states_df).first()) == (0, None, None, None)


def test_duplicate_rows_are_distributed_across_blocks(spark, as_on_a_cluster):
    df = spark.range(0, 4_000, 1, 8).selectExpr("'hot' AS key", "5D AS x")
    block_sizes = dict(
        ordering.with_ordered_block_ids(df, ["key", "x"])
        .groupBy("block")
        .count()
        .collect()
    )
    assert max(block_sizes.values()) <= 1_000
    running_df = moments.running_moments(df, ["key"], ["x"], "x").select(
        "n", "mean", "m2"
    )
    assert collect_multiset(running_df) == Counter(
        (n, 5.0, 0.0) for n in range(1, 4_001)
    )


def test_exact_percentiles_for_group_spanning_blocks(spark, as_on_a_cluster):
    values = np.random.default_rng(1).integers(-50, 300, 1_001).astype(float)
    rows = [("hot", float(x)) for x in values] + [("hot", None), ("lone", 3.0)]
    quantiles = {"low": 0, "third": 1 / 3, "high": 1}
    df = spark.createDataFrame(rows, "key string, x double")
    percentiles_df = ordering.exact_percentiles(df, ["key"], "x", quantiles)
    actual = {row[0]: row[1:] for row in percentiles_df.collect()}
    assert actual["hot"] == approx(
        (1_001, *np.quantile(values, list(quantiles.values())))
    )
    assert actual["lone"] == (1, 3, 3, 3)


def test_pair_counts_for_baskets_spanning_tiles(spark):
    baskets = [list(range(150)), list(range(0, 128, 2)), [3, 64], [5], []]
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<int>")
    actual = {
        (row.a, row.b): row.n_both for row in pairs.count_item_pairs(df).collect()
    }
    assert actual == brute_force.count_basket_pairs(baskets)


def test_largest_basket_optimization_preserves_frequent_pairs(spark):
    rng = random.Random(7)
    baskets = [
        sorted(rng.sample(range(100), size)) for size in [90, 80, 70, 70, *[6] * 50]
    ]
    df = spark.createDataFrame(list(enumerate(baskets)), "basket int, items array<int>")
    actual = collect_multiset(pairs.count_item_pairs(df, 4, spare_largest=True))
    pair_counts = brute_force.count_basket_pairs(baskets)
    assert actual == Counter((a, b, n) for (a, b), n in pair_counts.items() if n >= 4)


def test_frequent_itemsets_have_no_size_limit(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(14), rng.randint(1, 5))) for _ in range(60)]
    baskets += [[20, 21, 22, 23, 24, 25]] * 3 + [list(range(300))]
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<int>")
    actual = Counter(
        (tuple(row["items"]), row.n) for row in pairs.frequent_sets(df, 4).collect()
    )
    assert actual == Counter(
        brute_force.brute_force_frequent_itemsets(baskets, 4).items()
    )
    assert ((20, 21, 22, 23, 24, 25), 4) in actual


def test_connected_components_on_path_and_star_graphs(spark, as_on_a_cluster):
    rng = random.Random(3)
    path_nodes = rng.sample(range(-200, 200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
    ]
    edges += [(700, 701), (701, 700), (800, 800)]
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = graph.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_multiset(actual_df) == Counter(
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(4)
    names = {
        "".join(rng.choices("ab\U0001f600", k=rng.randint(5, 8))) for _ in range(250)
    }
    names = sorted(
        names | {"x" * 2_500, "x" * 2_499 + "y", "x" * 2_498 + "zz", "abcd", "abdc"}
    )
    df = spark.createDataFrame(list(enumerate(names)), "node bigint, name string")
    actual = {
        (names[a], names[b])
        for a, b in similarity.build_one_edit_edges(df, "name").collect()
    }
    expected = [
        pair for pair in combinations(names, 2) if brute_force.is_one_edit_apart(*pair)
    ]
    assert all(brute_force.is_one_edit_apart(*pair) for pair in actual)
    assert brute_force.find_connected_components(
        names, actual
    ) == brute_force.find_connected_components(names, expected)


@pytest.mark.parametrize(
    "max_direct_unknowns", [4096, 0], ids=["direct", "distributed"]
)
def test_ridge_regression(spark, as_on_a_cluster, max_direct_unknowns):
    rng = np.random.default_rng(5)
    design = rng.normal(size=(40, 4)) * (rng.random((40, 4)) < 0.6)
    response = rng.normal(size=40)
    weights = rng.integers(1, 4, 40)
    rows = [
        ([(term, x) for term, x in enumerate(row) if x], y, w)
        for row, y, w in zip(design.tolist(), response.tolist(), weights.tolist())
    ]
    schema = (
        "terms array<struct<term: bigint, value: double>>, response double, weight int"
    )
    penalties_df = spark.createDataFrame(
        [(1, 2.0), (3, 0.5)], "term bigint, penalty double"
    )
    observations_df = spark.createDataFrame(rows, schema)
    coefficients_df = linear.solve_least_squares(
        observations_df, penalties_df, max_direct_unknowns
    )
    weighted_design_t = design.T * weights
    expected = np.linalg.solve(
        weighted_design_t @ design + np.diag([0, 2, 0, 0.5]),
        weighted_design_t @ response,
    )
    assert dict(coefficients_df.collect()) == approx(
        dict(enumerate(expected)), abs=1e-8
    )


@pytest.mark.parametrize(
    ("settings", "least_share"),
    [({}, 0.95), ({"quality": 0.999, "orderings_per_pass": 1}, 0.995)],
    ids=["default", "first pass falls short"],
)
def test_approximate_neighbours(spark, settings, least_share, caplog):
    caplog.set_level("INFO", similarity.__name__)
    rng = np.random.default_rng(6)
    feature_probs = rng.dirichlet(np.full(40, 0.1), 12)
    counts = np.array([rng.multinomial(25, feature_probs[i % 12]) for i in range(600)])
    counts[:200] = counts[0]
    rows = [(f"e{i}", f"f{j}", int(counts[i, j])) for i, j in zip(*counts.nonzero())]
    df = spark.createDataFrame(
        [*rows, ("alone", "g", 1)], "name string, feature string, n int"
    )
    vectors_df = similarity.build_sparse_vectors(df, "name", "feature")
    neighbours = similarity.find_approximate_neighbours(
        vectors_df, block_size=64, **settings
    ).collect()

    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(600)
    for row in neighbours:
        assert row.cosine == approx(
            cosines[int(row.entity[1:]), int(row.neighbour[1:])]
        )
    assert len({row[:2] for row in neighbours}) == len(neighbours) <= 5 * 600
    assert (
        sum(row.cosine for row in neighbours)
        >= least_share * np.sort(cosines)[:, -5:].sum()
    )
    assert not settings or len(caplog.messages) > 1


def test_neighbour_search_raises_when_quality_target_is_unreachable(spark):
    df = spark.createDataFrame(
        [("a", "f", 1), ("b", "f", 2)], "name string, f string, n int"
    )
    with pytest.raises(RuntimeError, match="stalled"):
        vectors_df = similarity.build_sparse_vectors(df, "name", "f")
        similarity.find_approximate_neighbours(vectors_df, quality=1.1, patience=1)


def test_modularity_converges_in_few_levels_on_path_with_increasing_weights(
    spark, caplog
):
    caplog.set_level("INFO", graph.__name__)
    edges = [(0, node, node + 1, 1.0 + node) for node in range(200)]
    edges_df = spark.createDataFrame(
        edges, "graph int, a bigint, b bigint, weight double"
    )
    community_by_node = dict(graph.modularity_communities(edges_df).collect())

    strength, pair_weights = Counter(), Counter()
    for _, a, b, weight in edges:
        strength.update({community_by_node[a]: weight})
        strength.update({community_by_node[b]: weight})
        pair_weights[community_by_node[a], community_by_node[b]] += weight
    for (a, b), weight in pair_weights.items():
        assert a == b or weight <= strength[a] * strength[b] / strength.total()
    assert len(community_by_node) == 201 and caplog.records[-1].args[0] <= 12


def test_skewed_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(lookups, "HEAVY_KEYS", 2)
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS name"
    df = spark.range(6_000).selectExpr("201501 AS ym", "id AS posting_id", key_expr)
    lookup_df = (
        df.groupBy("name")
        .count()
        .selectExpr("name", "count AS n", "name || '!' AS loud")
    )
    joined_df = lookups.left_join_skewed(
        df, lookup_df.filter("name IS DISTINCT FROM '1'"), "name"
    )
    actual = joined_df.selectExpr(
        "name", "loud", "spark_partition_id() AS task"
    ).collect()
    assert all(
        value == (None if name in (None, "1") else name + "!")
        for name, value, _ in actual
    )
    assert (
        len(actual) == 6_000
        and max(Counter(row.task for row in actual).values()) < 1_000
    )


def test_nearest_places_handles_antimeridian_pole_and_antipode(spark):
    def make_locations_df(*rows):
        return spark.createDataFrame(rows, "lat double, lon double, name string")

    places_df = make_locations_df(
        (0.0, -179.9, "east"),
        (0.0, 179.0, "west"),
        (89.9, 0.0, "pole"),
        (10.0, 1.0, "b"),
        (10.0, -1.0, "a"),
    )
    points_df = make_locations_df(
        (0.0, 179.9, "east"), (89.9, 180.0, "pole"), (10.0, 0.0, "a"), (10.0, 1.0, "b")
    )
    nearest_df = find_nearest_places(points_df, places_df, "name")
    assert collect_multiset(nearest_df.drop("distance_km")) == collect_multiset(
        points_df
    )
    distances = sorted(row.distance_km for row in nearest_df.collect())
    assert distances[:3] == approx([0, 22.239, 22.239], 1e-4)
    antipode_df = find_nearest_places(
        make_locations_df((-10.0, 179.0, None)), places_df.filter("name = 'a'"), "name"
    )
    assert antipode_df.first().distance_km == approx(6371 * np.pi)
