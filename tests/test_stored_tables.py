"""Test versioned table updates, stratified sampling and scratch storage."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pytest import approx

from skillpanel import runtime
from skillpanel.cli import main
from skillpanel.errors import InputError
from skillpanel.plans.sampling import sample_units
from skillpanel.plans.table_jobs import stratified_posting_sample
from skillpanel.plans.wage_tables import upsert_moments, upsert_estimates
from skillpanel.sources.tables import read_postings_and_skills, read_table
from skillpanel.sources.versioned import VersionedTable
from tests.builders import collect_multiset
from tests.comparison import query_cleaned_views


def test_versioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    def make_totals_df(*rows):
        return spark.createDataFrame(rows, "t int, name string, n bigint")

    table = VersionedTable(spark, str(tmp_path), "totals", ["t"])
    with pytest.raises(InputError):
        table.read()
    table.replace(make_totals_df((1, "a", 1), (2, "a", 1), (3, "a", 1)))
    table.replace(make_totals_df((2, "b", 2)), partitions=[2, 3])
    table.stage(make_totals_df((1, "never committed", 0)))
    assert collect_multiset(table.read()) == Counter([(1, "a", 1), (2, "b", 2)])
    assert table.partitions() == {1, 2, 3} and table.read([3, 4]).count() == 0

    for _ in range(2):
        table.add(
            make_totals_df((1, "a", -1), (2, "b", 5), (2, "c", 1)),
            ["t", "name"],
            batch=0,
        )
    table.upsert(make_totals_df((2, "c", 9)), ["t", "name"], batch=1)
    table.upsert(make_totals_df(), ["t", "name"], batch=2)
    assert collect_multiset(table.read()) == Counter(
        [(1, "a", 0), (2, "b", 7), (2, "c", 9)]
    )
    assert [int(Path(folder).name[1:]) for folder in table.superseded_folders()] == [
        1,
        2,
    ]


def test_upsert_moments_is_idempotent_per_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "moments")
    for batch_id, values in (
        ("a", [2, 4, 4, 4]),
        ("b", [5, 5, 7, 9]),
        ("a", [2, 4, 4, 4]),
    ):
        batch_df = spark.createDataFrame(
            [("key", float(x)) for x in values], "key string, x double"
        )
        upsert_moments(table, batch_df, ["key"], "x", batch_id)
    assert tuple(table.read().first()) == ("key", 8, approx(5), approx(32))


def test_upsert_estimates_is_idempotent_per_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "estimates")
    first_batch = [(1, 10.0), (1, 10.0), (1, 40.0), (2, 0.0)]
    second_batch = [(2, 0.0), (3, 7.0), (1, -999.0)]
    for batch_id, rows in (
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
    ):
        estimates_df = spark.createDataFrame(
            rows, "posting_id bigint, pred_wage double"
        )
        upsert_estimates(table, estimates_df, batch_id)
    assert collect_multiset(table.read()) == Counter(
        [(1, 25.0, None, "kept"), (2, 0.0, 0.0, "updated"), (3, 7.0, None, "inserted")]
    )


def test_stratified_sample_is_exact_unbiased_and_deterministic(
    spark, data_dir, tmp_path
):
    sampled_rows = stratified_posting_sample(spark, data_dir, str(tmp_path)).collect()
    strata = defaultdict(list)
    population = query_cleaned_views(
        data_dir, "SELECT DISTINCT t, ym, posting_id, soc2 FROM ads"
    )
    for t, ym, posting_id, soc2 in population:
        if posting_id is not None and soc2 is not None:
            strata[t, soc2].append((posting_id, ym))
    quotas = {stratum: math.ceil(len(units) / 10) for stratum, units in strata.items()}
    assert Counter((row.ym // 100, row.soc2) for row in set(sampled_rows)) == quotas

    skill_row_counts = Counter(
        query_cleaned_views(data_dir, "SELECT posting_id, ym FROM posting_skills")
    )
    in_lower_half = []
    for row in sampled_rows:
        stratum, unit = (row.ym // 100, row.soc2), (row.posting_id, row.ym)
        stratum_size = len(strata[stratum])
        assert row[3:] == (
            stratum_size,
            stratum_size / quotas[stratum],
            skill_row_counts[unit],
        )
        if stratum_size >= 20:
            in_lower_half.append(sorted(strata[stratum]).index(unit) < stratum_size / 2)
    n = len(in_lower_half)
    assert abs(sum(in_lower_half) - n / 2) <= 2 * math.sqrt(n)

    postings_df, skills_df = read_postings_and_skills(spark, str(tmp_path / "sample"))
    sampled_keys = {(row.posting_id, row.ym) for row in sampled_rows}
    assert set(collect_multiset(postings_df.select("posting_id", "ym"))) == sampled_keys
    assert skills_df.count() == sum(skill_row_counts[key] for key in sampled_keys)
    resampled_df = sample_units(
        read_table(spark, data_dir, "postings").repartition(5), one_in=10, seed=0
    )
    assert collect_multiset(resampled_df) == Counter(row[:5] for row in sampled_rows)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_dir(mock_session)
    mock_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert runtime.resolve_output_folder(mock_session, None).startswith(
        "hdfs:///shared/"
    )


def test_clear_scratch_preserves_unrelated_files_and_checkpoints(
    spark, tmp_path, monkeypatch
):
    assert runtime.shared_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    monkeypatch.setattr(runtime, "shared_dir", lambda _: str(tmp_path))
    (tmp_path / "of another job").mkdir()
    assert runtime.materialize(spark.range(3)).count() == 3
    assert len(list(tmp_path.iterdir())) == 2
    external_df = spark.range(4).checkpoint()
    existing_paths = set(checkpoint_dir.iterdir())
    managed_df = runtime.checkpoint(spark.range(3))
    (managed_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert managed_df.count() == 3
    runtime.clear_scratch(spark)
    assert external_df.count() == 4 and not managed_path.exists()
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


def test_materialize_step_keeps_only_input_and_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "shared_dir", lambda _: str(tmp_path))
    input_df = runtime.materialize(spark.range(5))
    result_df = runtime.materialize_step(
        lambda df: runtime.materialize(df).limit(2), input_df
    )
    assert (input_df.count(), result_df.count(), len(list(tmp_path.glob("*/*")))) == (
        5,
        2,
        2,
    )


def test_cli_lists_and_runs_named_jobs(spark, messy_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "employer_concentration" in capsys.readouterr().out
    for job in ("survey_coverage", "wage_moment_states"):
        assert main(["run", job, "--tables", messy_dir, "--output", str(tmp_path)]) == 0
        assert read_table(spark, str(tmp_path), job).count() > 0
    assert (
        main(
            ["run", "skill_tfidf", "--tables", str(tmp_path), "--output", str(tmp_path)]
        )
        == 2
    )
    assert "missing table" in capsys.readouterr().err
