"""Tests for source mixing: per-source targets and how closely the sampled documents match them."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skillpanel.llm import jobs
from skillpanel.llm.mixing import assign_cyclic_weights, mix_sources, plan_mixture
from tests.builders import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets, remaining = {}, sum(sizes.values())
    while capped := [
        s
        for s, w in uncapped.items()
        if remaining * w / sum(uncapped.values()) > 3 * sizes[s]
    ]:
        for name in capped:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del uncapped[name]
    return targets | {
        name: remaining * weight / sum(uncapped.values())
        for name, weight in uncapped.items()
    }


def assert_mixture(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        group = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in group
        )
        sampled_size = sum(r.size * r.copies for r in group)
        copies = [r.copies for r in group]
        assert abs(sampled_size - target) <= max(r.size for r in group) / 2 + 1e-6
        assert max(copies) <= min(3, min(copies) + 1)


def test_job_meets_targets_and_is_deterministic(spark, data_dir):
    rows = jobs.source_mixture(spark, data_dir).collect()
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    assert {row.doc_id: row.size for row in rows} == {
        i: len(split_words(t)) for i, t in texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_mixture(rows)
    assert Counter(rows) == Counter(jobs.source_mixture(spark, data_dir).collect())


def test_broadcast_and_salted_joins_agree_on_skewed_null_and_empty_sources(
    spark, monkeypatch
):
    rows = [
        (i, "w " * (1 + i % 40), None, "hot" if i % 3 else None) for i in range(900)
    ]
    rows += [(1000 + i, text, None, "Ａ") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, None, None, "\U0001f600"),
        (None, "w " * 30_000, None, ""),
        (3, "w", None, "Z"),
    ]
    docs = documents(spark, rows)
    plan = plan_mixture(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()
    assert all(row.size == len(split_words(row.text)) for row in plan) and len(
        plan
    ) == len(rows)
    assert_mixture(plan)

    monkeypatch.setattr("skillpanel.llm.mixing.MAX_BROADCAST_BYTES", 0)
    salted_plan = plan_mixture(
        docs.repartition(5), assign_cyclic_weights(docs, (5, 2, 1))
    )
    assert Counter(salted_plan.collect()) == Counter(plan)


def test_redistributes_excess_until_all_targets_are_feasible(spark):
    sizes = {"a": 10, "b": 100, "c": 890, "unweighted": 0}
    docs = documents(
        spark, [(1, None, None, source, size) for source, size in sizes.items()]
    )
    weights = spark.createDataFrame(
        [("a", 6), ("b", 1), ("b", 1), ("c", 2)], ["source", "weight"]
    )
    plan = plan_mixture(docs, weights, F.col("n_chars")).select("source", "target")
    assert dict(plan.collect()) == {"a": 30, "b": 300, "c": 670, "unweighted": 0}


def test_upsampling_repeats_whole_rows(spark):
    rows = [(1, "a b", None, "rare")] * 2 + [(2, "c " * 100, None, "left out")]
    docs = with_conflicting_columns(documents(spark, rows), "size", "copies")
    mixed = mix_sources(
        docs, spark.createDataFrame([("rare", 1.0)], ["source", "weight"])
    )
    assert_conflicting_columns_preserved(mixed.collect())
    expected = {(1, "size", "copies", epoch): 2 for epoch in range(3)}
    assert (
        collect_multiset(mixed.select("doc_id", "size", "copies", "epoch")) == expected
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []
