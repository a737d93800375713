"""Test that task count scales with input size while task size and shuffle count stay bounded."""

import re
from collections import Counter
from contextlib import ExitStack

import pytest

from skillpanel import runtime
from skillpanel.analysis.employers import build_demand_profiles, group_name_typos
from skillpanel.audits.links import audit_duplicate_keys
from skillpanel.operators import similarity
from skillpanel.plans.config import PanelConfig
from skillpanel.plans.fact import build_fact, build_panel_from_fact, write_fact
from skillpanel.plans.panel import build_panel, join_panel_inputs, run_panel
from skillpanel.runtime import materialize
from skillpanel.sources.tables import read_postings_and_skills
from skillpanel.sources.versioned import VersionedTable
from skillpanel.streaming import revisions
from tests.builders import collect_multiset, make_posting, skill, write_tables
from tests.comparison import assert_same_table
from tests.test_panel import read_exported_table
from tests.test_streaming import Inbox


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("skillpanel.runtime.ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def inputs(spark, tmp_path):
    """600 synthetic postings with three skills each, in two clusters of one family."""
    postings = [
        make_posting(i, employer=f"Firm {i % 5}", fips="01001") for i in range(600)
    ]
    skills = [skill(i, *names, "F") for i in range(600) for names in zip("abc", "CCD")]
    tables_dir = write_tables(tmp_path, postings=postings, posting_skills=skills)
    return read_postings_and_skills(spark, tables_dir)


def get_shuffle_partitionings(df):
    """Return the partitioning of each shuffle exchange in the DataFrame's physical plan."""
    return re.findall(
        r"\bExchange (.*)", df._jdf.queryExecution().executedPlan().toString()
    )


PANEL_CONFIGS = {
    "occupation family": PanelConfig(dims=("soc2",)),
    "employer": PanelConfig(dims=("employer",)),
    "monthly": PanelConfig(dims=("soc4",), grain="m"),
    "employer group": PanelConfig(dims=("employer_group",)),
    "industry and occupation": PanelConfig(),
    "county": PanelConfig(dims=("fips",)),
}


@pytest.mark.parametrize("config", PANEL_CONFIGS.values(), ids=PANEL_CONFIGS)
def test_panel_join_partition_size_is_bounded(inputs, small_tasks, config):
    partition_sizes = Counter(
        join_panel_inputs(*inputs, config).selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 1_800 and max(partition_sizes.values()) <= 150


@pytest.fixture
def varied_inputs(spark, tmp_path, small_tasks):
    """800 synthetic postings, each with three skills and a unique employer, county and soc4."""
    postings = [
        make_posting(
            i,
            employer=f"Firm {i}",
            fips=f"{10_000 + i}",
            soc=f"{11 + i // 80}-{i % 80:02}00",
        )
        for i in range(800)
    ]
    skills = [skill(i, *names, "F") for i in range(800) for names in zip("abc", "CCD")]
    tables_dir = write_tables(tmp_path, postings=postings, posting_skills=skills)
    # AQE would otherwise coalesce 100-row partitions for being below the minimum size.
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_min_size = spark.conf.get(min_size_key)
    spark.conf.set(min_size_key, "1")
    yield read_postings_and_skills(spark, tables_dir)
    spark.conf.set(min_size_key, original_min_size)


def assert_cells_were_merged_in_small_tasks(panel):
    """Check task sizes via rows per file, since each merge task writes its own skill cell file."""
    cells = (
        panel.rows.filter("row_kind = 'skill'")
        .selectExpr("input_file_name()", "n")
        .collect()
    )
    assert [n for _, n in cells] == [1] * 2_400
    assert max(Counter(file_name for file_name, _ in cells).values()) <= 150


FINE_GRAINED_PANELS = ["employer", "monthly", "industry and occupation", "county"]


@pytest.mark.parametrize("name", FINE_GRAINED_PANELS)
def test_merge_parallelism_scales_with_cell_count(varied_inputs, name):
    assert_cells_were_merged_in_small_tasks(
        build_panel(*varied_inputs, PANEL_CONFIGS[name])
    )


def test_sized_for_restores_session_conf_after_overlap_and_failure(spark, small_tasks):
    def get_partition_counts():
        conf_keys = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
        return {int(spark.conf.get(key)) for key in conf_keys}

    original_conf = spark.conf.getAll
    with pytest.raises(ConnectionError), ExitStack() as outer_stack:
        outer_stack.enter_context(runtime.sized_for(spark, 900_000))
        with runtime.sized_for(spark, 500_000):
            assert get_partition_counts() == {9_000}
            outer_stack.close()
            assert get_partition_counts() == {5_000}
            raise ConnectionError
    assert spark.conf.getAll == original_conf


def test_sized_for_never_reduces_shuffle_partitions(spark, small_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7_000)
    with runtime.sized_for(session, 1_000):
        (shuffle,) = get_shuffle_partitionings(
            session.range(9).selectExpr("id % 2").distinct()
        )
    assert ", 7000)" in shuffle


@pytest.mark.parametrize("name", FINE_GRAINED_PANELS)
def test_sort_parallelism_scales_with_row_count(varied_inputs, tmp_path, name):
    config = PANEL_CONFIGS[name]
    run_panel(*varied_inputs, config, str(tmp_path))
    export_dir = tmp_path / config.folder_name / "skill_counts"
    _, rows = read_exported_table(export_dir)
    assert len(rows) == 2_400 and rows == sorted(rows)
    assert (
        max(len(part.read_text().splitlines()) for part in export_dir.glob("part-*"))
        <= 150
    )


def test_typo_matching_parallelism_scales_with_name_count(
    spark, small_tasks, monkeypatch
):
    shuffles = []

    def spy_materialize(df):
        shuffles.extend(
            shuffle
            for shuffle in get_shuffle_partitionings(df)
            if "(pattern#" in shuffle
        )
        return materialize(df)

    monkeypatch.setattr("skillpanel.operators.graph.materialize", spy_materialize)
    num_partitions = max(spark.sparkContext.defaultParallelism, 8) + 1
    # Pairs of synthetic names that differ in the last digit. A 12-character name has 25 patterns.
    name_expr = "printf('%04d-%04d-x%d', id DIV 2, id DIV 2, id % 2) AS employer"
    groups_df = group_name_typos(spark.range(4 * num_partitions).selectExpr(name_expr))
    assert collect_multiset(groups_df.select("group_size")) == {
        (2,): 4 * num_partitions
    }
    assert shuffles and all(f", {num_partitions})" in shuffle for shuffle in shuffles)


def test_fact_table_merge_parallelism_scales_with_cell_count(varied_inputs, tmp_path):
    fact = write_fact(*varied_inputs, str(tmp_path))
    assert_cells_were_merged_in_small_tasks(build_panel_from_fact(fact, PanelConfig()))


@pytest.fixture
def batch_shuffles(monkeypatch):
    """Record the posting_id shuffles used to compute each micro-batch's changes to the totals."""
    shuffles_per_batch = []
    original_add = VersionedTable.add

    def spy_add(table, changes_df, *args):
        shuffles_per_batch.append(
            [
                shuffle
                for shuffle in get_shuffle_partitionings(changes_df)
                if "posting_id" in shuffle
            ]
        )
        original_add(table, changes_df, *args)

    monkeypatch.setattr(VersionedTable, "add", spy_add)
    return shuffles_per_batch


def test_revision_parallelism_scales_with_history_size(
    spark, tmp_path, small_tasks, batch_shuffles
):
    inbox = Inbox(spark, tmp_path / "inbox")
    num_cores = spark.sparkContext.defaultParallelism
    job = revisions.skill_weights(inbox.stream("posting_skills"), str(tmp_path))
    n = 100 * (num_cores + 1)
    inbox.deliver("posting_skills", *[skill(i, "a") for i in range(2 * n)])
    job.catch_up()
    inbox.deliver("posting_skills", *[skill(2 * i, "b") for i in range(n)])
    job.catch_up()
    assert collect_multiset(job.result()) == Counter(
        [(2015, "a", 2 * n, 1.5 * n), (2015, "b", n, 0.5 * n)]
    )
    (first_shuffle,), (second_shuffle,) = batch_shuffles
    assert (
        f", {2 * n // 100})" in first_shuffle and f", {3 * n // 100})" in second_shuffle
    )


def test_employer_profiles_shuffle_posting_ids_once(inputs, as_on_a_cluster):
    profiles_df = build_demand_profiles(*inputs, "skill_cluster")
    assert (
        sum(
            "posting_id" in shuffle
            for shuffle in get_shuffle_partitionings(profiles_df)
        )
        == 1
    )
    assert collect_multiset(profiles_df) == Counter(
        (f"firm {i}", c, 120, 120) for i in range(5) for c in "CD"
    )


@pytest.mark.parametrize(
    ("values", "size"),
    [([1, 255], 8), ([0, 256], 10), ([1, 2**32], 22), ([-1, 2], 22), ([0.1, 2], 22)],
)
def test_vector_packing_is_compact_and_lossless(values, size):
    packed = similarity._pack_vector([300, 1], values)
    assert [list(part) for part in similarity._unpack_vector(packed)] == [
        [300, 1],
        values,
    ]
    assert len(packed) == size


def test_matches_below_top_k_threshold_are_pruned_within_block(spark):
    rows = [
        (name, feature, n)
        for name, g_count in zip("abc", (1, 2, 9))
        for feature, n in (("f", 1), ("g", g_count))
    ]
    counts_df = spark.createDataFrame(rows, "name string, feature string, n int")
    _, packed_df, _ = similarity._stored(
        similarity.build_sparse_vectors(counts_df, "name", "feature")
    )
    known_matches = [("a", 2, round(3 / 10**0.5, 9)), ("b", 1, 1.0)]
    top_k_df = spark.createDataFrame(
        known_matches, "entity string, place int, rounded double"
    )
    matches_df = similarity._match_all_blocks(
        similarity._update_cosine_thresholds(packed_df, top_k_df, 2), 1, packed_df, 1, 2
    )
    pairs = {row.entity + row.neighbour for row in matches_df.collect()}
    assert pairs == {"ab", "ba", "bc", "ca", "cb"}


def test_fact_table_is_built_in_one_shuffle(inputs, as_on_a_cluster):
    assert len(get_shuffle_partitionings(build_fact(*inputs))) == 1


def test_panel_from_fact_table_avoids_shuffling_per_posting_cells(
    inputs, tmp_path, monkeypatch
):
    shuffles = []
    expected = build_panel(*inputs, PanelConfig())

    def spy_materialize(df, **kwargs):
        shuffles.extend(get_shuffle_partitionings(df))
        return materialize(df, **kwargs)

    monkeypatch.setattr("skillpanel.plans.panel.materialize", spy_materialize)
    panel = build_panel_from_fact(write_fact(*inputs, str(tmp_path)), PanelConfig())
    assert shuffles and not any(
        "item" in shuffle and "posting_id" in shuffle for shuffle in shuffles
    )
    assert_same_table(panel.rows, expected.rows)


def test_stream_join_shuffles_history_once(
    spark, tmp_path, as_on_a_cluster, batch_shuffles
):
    inbox = Inbox(spark, tmp_path / "inbox")
    streams = inbox.stream("postings"), inbox.stream("posting_skills")
    job = revisions.cluster_demand(*streams, str(tmp_path))
    inbox.deliver(
        "postings",
        make_posting(1),
        make_posting(1, soc="11-1021"),
        make_posting(2),
        make_posting(3),
    )
    inbox.deliver(
        "posting_skills", *[skill(i, name, "C") for i in (1, 2, 4) for name in "ab"]
    )
    job.catch_up()
    assert collect_multiset(job.result()) == Counter(
        [("151132", 2015, "C", 2), ("111021", 2015, "C", 1)]
    )
    assert list(map(len, batch_shuffles)) == [1]


def test_duplicate_key_audit_shuffles_each_table_once(inputs, as_on_a_cluster):
    audit_df = audit_duplicate_keys(*inputs)
    assert (
        sum("posting_id" in shuffle for shuffle in get_shuffle_partitionings(audit_df))
        == 2
    )
    assert collect_multiset(audit_df) == Counter(
        [
            ("postings", 201501, 600, 600, 0, 0, 1),
            ("posting_skills", 201501, 1_800, 1_800, 0, 0, 1),
        ]
    )


def test_duplicate_key_audit_preaggregates_hot_key_before_shuffle(
    spark, as_on_a_cluster
):
    skewed_df = spark.range(40_000).selectExpr(
        "201501 AS ym", "7L AS posting_id", "'a' AS skill", "id % 2 AS is_software"
    )
    audit_df = audit_duplicate_keys(skewed_df, skewed_df)
    assert not any(
        "REPARTITION" in shuffle for shuffle in get_shuffle_partitionings(audit_df)
    )
    assert collect_multiset(audit_df.drop("table_name")) == {
        (201501, 40_000, 1, 1, 1, 40_000): 2
    }
