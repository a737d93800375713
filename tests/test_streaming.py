"""Test streaming jobs with late-arriving rows, restarts and mid-batch failures."""

from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from skillpanel.cli import main
from skillpanel.operators.wages import clean_survey
from skillpanel.sources import files
from skillpanel.sources.side_files import write_survey_cache
from skillpanel.streaming import aggregates, appends, revisions
from skillpanel.streaming.running import read_inbox_stream
from tests.builders import (
    make_arrow_table,
    collect_multiset,
    make_delivery,
    make_posting,
    make_posting_archive,
    skill,
    make_df,
)


class Inbox:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self._numbers = count()

    def stream(self, table_name):
        (self.folder / table_name).mkdir(parents=True, exist_ok=True)
        return read_inbox_stream(
            self.spark, str(self.folder), table_name, max_files_per_batch=1
        )

    def deliver(self, table_name, *rows):
        path = self.folder / table_name / f"{next(self._numbers)}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), path)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a job and fails it just before or after its table commit."""

    def run_with_failure(job, after_commit):
        original_publish = files.publish_text

        def failing_publish(*args):
            if after_commit:
                original_publish(*args)
            raise ConnectionError("made-up failure")

        with monkeypatch.context() as patch:
            patch.setattr(files, "publish_text", failing_publish)
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                job.catch_up()

    return run_with_failure


def test_late_rows_are_counted_by_event_month(inbox, tmp_path, crash):
    job = aggregates.monthly_skill_counts(inbox.stream("posting_skills"), str(tmp_path))
    inbox.deliver(
        "posting_skills", skill(1, "a"), skill(1, "b"), skill(2, "a", ym=202301)
    )
    job.catch_up()
    inbox.deliver("posting_skills", skill(3, "a\t"), skill(None, "a"), skill(4, "na"))
    crash(job, after_commit=True)
    job.catch_up()
    assert collect_multiset(job.result()) == Counter(
        [(201501, "a", 2), (201501, "b", 1), (202301, "a", 1)]
    )


def test_wage_moments_accumulate_across_batches(inbox, tmp_path):
    job = aggregates.wage_moments(inbox.stream("postings"), str(tmp_path))
    inbox.deliver(
        "postings", make_posting(9, soc="55-1011", min_salary=1.0), make_posting(9)
    )
    inbox.deliver(
        "postings", *[make_posting(1, min_salary=wage) for wage in (2, 4, 4, 4)]
    )
    job.catch_up()
    later_postings = [make_posting(2, max_salary=wage) for wage in (5, 5, 7, 9)]
    inbox.deliver("postings", *later_postings, make_posting(3, 201601, min_salary=7.0))
    job.catch_up()
    moments_by_year = {row.t: row[2:] for row in job.result().collect()}
    assert moments_by_year == {2015: approx((8, 5, 2, 2.138090)), 2016: (1, 7, 0, 0)}


def test_stream_join_is_independent_of_arrival_order(inbox, tmp_path, crash):
    streams = inbox.stream("postings"), inbox.stream("posting_skills")
    job = revisions.cluster_demand(*streams, str(tmp_path))
    inbox.deliver("postings", make_posting(1), make_posting(3))
    inbox.deliver("posting_skills", skill(2, "a", "C"), skill(3, "a", "C", ym=201502))
    job.catch_up()
    assert job.result().count() == 0

    inbox.deliver(
        "postings", make_posting(2), make_posting(1, 201507), make_posting(1, 201601)
    )
    inbox.deliver("posting_skills", skill(1, "a", "C"), skill(1, "b", "C"))
    crash(job, after_commit=False)
    relisted_skills = [skill(1, "a", "C", ym=ym) for ym in (201501, 201507, 201601)]
    inbox.deliver("posting_skills", *relisted_skills, skill(2, "d", "D"))
    job.catch_up()
    assert collect_multiset(job.result()) == Counter(
        [("151132", 2015, "C", 2), ("151132", 2015, "D", 1), ("151132", 2016, "C", 1)]
    )


def test_late_skill_lowers_weights_of_earlier_skills(inbox, tmp_path, crash):
    job = revisions.skill_weights(inbox.stream("posting_skills"), str(tmp_path))
    inbox.deliver(
        "posting_skills", skill(1, "a"), skill(2, "a"), skill(1, "z", ym=201502)
    )
    job.catch_up()
    assert collect_multiset(job.result()) == Counter(
        [(2015, "a", 2, 2.0), (2015, "z", 1, 1.0)]
    )

    inbox.deliver("posting_skills", skill(1, "b"), skill(1, "a"))
    crash(job, after_commit=True)
    inbox.deliver("posting_skills", skill(None, "dropped"))
    job.catch_up()
    expected = [(2015, "a", 3, 2.0), (2015, "b", 1, 0.5), (2015, "z", 1, 1.0)]
    assert collect_multiset(job.result()) == Counter(expected)


def test_batch_reads_only_affected_history_partitions(inbox, tmp_path):
    job = revisions.skill_weights(inbox.stream("posting_skills"), str(tmp_path))
    ids = [range_index * revisions.IDS_PER_RANGE for range_index in range(5)]
    inbox.deliver(
        "posting_skills",
        *[skill(i, "a", ym=ym) for i in ids for ym in (201501, 201601)],
    )
    job.catch_up()
    # Corrupt all other partitions so that reading any of their files would fail the batch.
    other_partition_files = [
        path
        for path in (tmp_path / "skill_weights_history").rglob("*.parquet")
        if "t=2015/bucket=0/" not in path.as_posix()
    ]
    for path in other_partition_files:
        path.write_bytes(b"not Parquet")
    inbox.deliver("posting_skills", skill(0, "b"))
    job.catch_up()
    expected = [(2015, "a", 5, 4.5), (2015, "b", 1, 0.5), (2016, "a", 5, 5.0)]
    assert len(other_partition_files) == 9 and collect_multiset(
        job.result()
    ) == Counter(expected)


def test_archives_are_ingested_once_and_rejects_are_quarantined(inbox, tmp_path):
    job = appends.archive_landing(inbox.stream("feed_archives"), str(tmp_path))
    posting = {"JobId": 1, "NAICS3": "511.0"}
    content = make_posting_archive(
        posting, posting, {"JobId": "x"}, {"JobId": 2, "City": "one\ttoo many"}
    )
    ignored = [
        make_delivery(path, content)
        for path in ("a/Main/layout.zip", "a/Skill/2015-01.zip")
    ]
    inbox.deliver(
        "feed_archives", make_delivery("a/Main/2015-01.zip", content), *ignored
    )
    job.catch_up()
    inbox.deliver("feed_archives", make_delivery("a/Main/2015-01_v2.zip", content[:50]))
    inbox.deliver(
        "feed_archives", make_delivery("a/Main/2015-02.zip", make_posting_archive())
    )
    job.catch_up()
    job.catch_up()

    assert collect_multiset(appends.summarize_landing(job.result())) == Counter(
        [
            ("a/Main/2015-01.zip", 201501, True, 2, 1, 2),
            ("a/Main/2015-01_v2.zip", 201501, False, 0, 0, 0),
            ("a/Main/2015-02.zip", 201502, True, 0, 0, 0),
        ]
    )
    assert collect_multiset(
        job.result().filter("outcome = 'landed'").select("naics3")
    ) == {(511,): 2}
    reasons = {
        row.reason for row in job.result().filter("outcome = 'quarantined'").collect()
    }
    assert reasons == {"unreadable", "unreadable_id", "surplus_fields"}


def test_stream_command_enriches_each_posting_once(spark, inbox, tmp_path):
    base_row = {
        "occ_group": "detailed",
        "survey_year": 2015,
        "h_mean": "40",
        "a_mean": "80000",
    }
    survey_rows = [
        base_row | {"occ_code": "15-1132", "tot_emp": "1"},
        base_row | {"tot_emp": "3"},
    ]
    write_survey_cache(
        clean_survey(make_df(spark, "wage_survey", survey_rows)), str(tmp_path)
    )
    path_args = [
        "--inbox",
        inbox.folder,
        "--output",
        tmp_path,
        "--survey-cache",
        tmp_path,
    ]
    for batch in (
        [make_posting(1), make_posting(2, 201601)],
        [make_posting(None), make_posting(3, soc="151132")],
    ):
        inbox.deliver("postings", *batch)
        assert main(["stream", "survey_enrichment", *map(str, path_args)]) == 0
    expected_values = (201501, "15-1132", 80000.0, 40.0, 0.25, 20000.0, 10.0)
    enriched_df = spark.read.parquet(str(tmp_path / "enriched_postings"))
    assert collect_multiset(enriched_df) == Counter(
        [(1, *expected_values), (None, *expected_values)]
    )
