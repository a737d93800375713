"""Test that shards cover contiguous key ranges, are balanced by size and have consecutive slots."""

import zlib
from collections import Counter

from skillpanel.llm import jobs
from skillpanel.llm.sharding import assign_shards, write_shards
from tests.builders import collect_multiset
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    run_reference_sql,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)


def test_job_matches_reference_sql_without_python_udfs(
    spark, data_dir, as_on_a_cluster
):
    sharded = jobs.byte_balanced_shards(spark, data_dir)
    expected = run_reference_sql(data_dir, jobs.byte_balanced_shards)
    assert_same_table(sharded.select(expected.column_names), expected)
    texts = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected_metadata = [
        (i, zlib.crc32((text or "").encode()), "bytes", None) for i, text in texts
    ]
    assert collect_multiset(
        sharded.select("doc_id", "text_crc32", "law", "grown_shard")
    ) == Counter(expected_metadata)
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert not [name for name in ("Python", "Arrow", "SinglePartition") if name in plan]


def test_shards_are_balanced_with_hot_key_and_edge_case_rows(spark, as_on_a_cluster):
    rows = [(7, "the same row")] * 600 + [(None, "é" * (i % 9)) for i in range(200)]
    rows += enumerate(EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(documents(spark, rows), "shard", "size")
    assigned_rows = sorted(
        assign_shards(docs, 10).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert_conflicting_columns_preserved(assigned_rows)
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in assigned_rows)
    keys = [(row.doc_id is not None, row.doc_id) for row in assigned_rows]
    assert keys == sorted(keys)
    sizes = [row.size for row in assigned_rows]
    for shard in range(10):
        shard_rows = [row for row in assigned_rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 10) <= max(sizes)


def test_oversized_document_is_not_split_and_shards_round_trip(spark, tmp_path):
    sharded = assign_shards(documents(spark, [(1, "a"), (2, "b" * 10**6), (3, "c")]), 5)
    write_shards(sharded, str(tmp_path / "shards"))
    reloaded = spark.read.parquet(str(tmp_path / "shards"))
    actual = reloaded.selectExpr("doc_id", "length(text)", "shard", "slot")
    assert set(collect_multiset(actual)) == {
        (1, 1, 0, 0),
        (2, 10**6, 2, 0),
        (3, 1, 4, 0),
    }


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
