"""Test the zip archive jobs against a reference reader built on the standard library."""

import csv
import io
import zipfile
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skillpanel.audits.jobs import archive_validation
from skillpanel.cli import main
from skillpanel.plans import panel_definitions, panel_jobs, table_jobs
from skillpanel.plans.config import PanelConfig
from skillpanel.plans.deliveries import SkillRecordStore, run_panel_from_archives
from skillpanel.plans.folder_run import build_file_report, run_panel_from_folder
from skillpanel.plans.panel import build_panel
from skillpanel.plans.panel_store import PanelStore
from skillpanel.plans.panel_tables import (
    PanelSchema,
    read_panel_tables,
    union_panel_tables,
)
from skillpanel.sources import unzip
from skillpanel.sources.archives import list_monthly_archives, unpack_archives
from skillpanel.sources.layouts import SKILL_LAYOUT
from skillpanel.sources.tables import read_postings_and_skills, read_table
from skillpanel.sources.unzip import FIELD_SEPARATOR, frame_records
from tests.brute_force import (
    first_archives,
    parse_job_id,
    read_archives,
    text,
    parse_cell,
    strip_control_chars,
)
from tests.builders import (
    POSTING_HEADER,
    SKILL_HEADER,
    collect_multiset,
    make_delivery,
    make_posting,
    make_posting_archive,
    skill,
    make_skill_archive,
    make_df,
    make_tsv,
    write_tables,
    make_zip,
)
from tests.comparison import assert_same_table, run_sql


def _make_edge_case_deliveries():
    # All data here, including the corruption, is synthetic.
    base_posting = {
        "JobId": 1,
        "SOC": "15-1132",
        "NAICS3": "511.0",
        "Lat": "-999",
        "Lon": "1e2",
    }
    postings_zip = make_posting_archive(
        base_posting
        | {
            "Employer": '" M\xfcller\t""&""\r\nSon "',
            "FIPS": "01001",
            "MinSalary": "5.5",
        },
        base_posting | {"JobId": 2, "City": "surplus\tfield"},
        base_posting | {"JobId": "3x", "Employer": 'say "hi" \\'},
        base_posting | {"JobId": 4},
        header=["Extra", *reversed(POSTING_HEADER[:21])],
    )
    skills_tsv = (
        "Skill\tJobId\tSkillCluster\tSkillClusterFamily\r\n"
        '"two\n\nlines"\t1\tC\tF\r\n\r\n\n'
        "short\t1\n"
        "lonely\n"
        "surplus\t1\tC\tF\t\n"
        'n\x0ba\t1\t"\t"\tNA\n'
        "caf\xe9\x85\t4\tC\tF\n"
        "unended\t2\tC\tF"
    )
    skills_zip = make_zip({"skills.txt": skills_tsv})
    uncompressed_zip = make_zip(
        {"skills.txt": skills_tsv}, compression=zipfile.ZIP_STORED
    )
    bad_archives = {
        "02": b"",
        "03": skills_zip[:-30],
        "04": uncompressed_zip.replace(b"lonely", b"lovely"),
        "05": make_zip({"a.txt": skills_tsv, "b.txt": skills_tsv}),
        "06": make_zip({}),
        "07": make_zip({"skills.txt": ""}),
        "08": make_skill_archive((1, "a", "C"), header=SKILL_HEADER[:3]),
        "09": make_skill_archive(),
    }
    return [
        *[
            make_delivery(f"a/Main/2015/deep/m_2015-{month:02d}.zip", postings_zip)
            for month in range(1, 11)
        ],
        *[
            make_delivery(f"a/Skill/s_2015-{month}.zip", content)
            for month, content in bad_archives.items()
        ],
        make_delivery("a/Skill/s_2015-01.zip", skills_zip),
        make_delivery(
            "a/Skill/s_2015-01_v2.zip",
            make_skill_archive((1, "redelivered", "C", "F")),
            day=2,
        ),
        make_delivery("a/Skill/s_2015-01.zip.sum", b"0123", day=3),
        make_delivery("a/Skill/s_2015-02_v2.zip", skills_zip, day=2),
        make_delivery("a/Skill/s_2015-13.zip", skills_zip),
        make_delivery("a/Skill/s_2015-10.ZIP", skills_zip),
        make_delivery("a/Licence/l_2015-01.zip", skills_zip),
        make_delivery("a/s_2015-01.zip", skills_zip),
        make_delivery("b/Skill/s_2015-01.zip", skills_zip),
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), feed_archives=_make_edge_case_deliveries()
    )


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@given(
    st.lists(
        st.lists(st.text('ab"\t\r\n\\\x85', max_size=6), min_size=1, max_size=4),
        max_size=5,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.integers(1, 40),
)
def test_frame_records_round_trips_csv_writer_output(records, quoting, chunk_size):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter="\t", quoting=quoting).writerows(records)
    buffer.seek(0)
    framed = frame_records(iter(lambda: buffer.read(chunk_size), ""))
    assert [record.split(FIELD_SEPARATOR) for record in framed] == records


def test_frame_records_handles_stray_quotes_and_carriage_returns():
    lines = ['5" nail\ta\rb\n', '"a"b\t"never\n', "closed\n"]
    records = [record.split(FIELD_SEPARATOR) for record in frame_records(lines)]
    assert records == [['5" nail', "a\rb"], ["ab", "never\nclosed\n"]]


def test_unclosed_quote_rejects_one_line_with_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(unzip, "CHUNK_CHARACTERS", 50)
    monkeypatch.setattr(unzip, "MAX_RECORD_CHARACTERS", 200)
    records = [
        (i, '"open' if i == 3 else "x" * 500 if i == 70 else "a") for i in range(100)
    ]
    deliveries_df = make_df(
        spark,
        "feed_archives",
        [make_delivery("a/Skill/s.zip", make_skill_archive(*records))],
    )
    unpacked = unpack_archives(deliveries_df, SKILL_LAYOUT)
    assert {row.posting_id for row in unpacked.records().collect()} == set(
        range(100)
    ) - {3, 70}
    rejected_df = unpacked.quarantine().select("record_no", "reason")
    assert set(collect_multiset(rejected_df)) == {
        (4, "unended_record"),
        (71, "unended_record"),
    }


def test_io_error_is_not_treated_as_corrupt_archive():
    class FailingFile(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("made-up failure")

    with pytest.raises(unzip.StorageError):
        unzip._choose_member(unzip._StoredFile(FailingFile(make_skill_archive())), None)


def test_folder_input_matches_archive_table_input(spark, tmp_path):
    # The corrupt archive is synthetic.
    skills_tsv = make_tsv(
        SKILL_HEADER, *[(1, f"skill {i}", "C", "F") for i in range(99)]
    )
    corrupt_zip = bytearray(
        make_zip({"s.txt": skills_tsv}, compression=zipfile.ZIP_BZIP2)
    )
    corrupt_zip[60:70] = bytes(10)
    postings_zip = make_posting_archive({"JobId": 1, "SOC": "15-1132", "NAICS3": "511"})
    hidden_files = {
        "_late/s_2015-01.zip": 1,
        ".s_2015-02.zip": 2,
        "_s 100%_2015-03.zip": 3,
    }
    deliveries = [
        *_make_edge_case_deliveries(),
        *[
            make_delivery(f"c/Main/2015-0{month}.zip", postings_zip)
            for month in (1, 2, 3, 4)
        ],
        *[
            make_delivery(f"c/Skill/{name}", make_skill_archive((1, f"s{n}")))
            for name, n in hidden_files.items()
        ],
        make_delivery("c/Skill/s_2015-04.zip", bytes(corrupt_zip)),
        make_delivery("notes.txt", b""),
    ]
    for row in deliveries:
        path = tmp_path / "root" / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_bytes"])
    deliveries_df = make_df(spark, "feed_archives", deliveries)
    output_dir = str(tmp_path / "out")

    report_df = run_panel_from_folder(spark, str(tmp_path / "root"), output_dir)
    with_size_df = deliveries_df.selectExpr(
        "*", "bigint(length(file_bytes)) AS size_bytes"
    )
    assert_same_table(report_df, build_file_report(with_size_df, PanelConfig()))
    report_by_path = {row.file_path: row[1:] for row in report_df.collect()}
    assert report_by_path["notes.txt"] == (0, False, False, None, None)
    assert report_by_path["a/Skill/s_2015-02.zip"] == (
        0,
        True,
        True,
        "unreadable",
        None,
    )
    assert report_by_path["c/Skill/s_2015-04.zip"][3] == "unreadable"
    assert all(
        report_by_path[f"c/Skill/{name}"][1:] == (True, True, "sound", 1)
        for name in hidden_files
    )

    schema = PanelSchema(PanelConfig())
    input_dir = write_tables(tmp_path / "packed", feed_archives=deliveries)
    written_panel = union_panel_tables(
        read_panel_tables(spark, output_dir, schema), schema
    )
    assert_same_table(
        written_panel.rows,
        _expected_panel(input_dir, schema.config, tmp_path / "expected"),
    )


def test_archive_validation(spark, folder):
    def count_records(archive):
        records = archive.records
        counts = (
            len(records),
            sum(None in record.values() for record in records),
            sum(None in record for record in records),
            sum(parse_job_id(record) is None for record in records),
        )
        return counts if archive.status == "sound" else (None,) * 4

    expected = Counter(
        (a.path, a.dataset, a.status, *count_records(a)) for a in read_archives(folder)
    )
    assert collect_multiset(archive_validation(spark, folder)) == expected


def test_posting_ingestion(spark, folder):
    def parse_field(record, header):
        cell = record.get(header)
        if header.startswith("NAICS"):
            return parse_cell(cell, r"[0-9]{1,9}(\.0)?", lambda code: int(float(code)))
        if header in ("Lat", "Lon") or header.endswith("Salary"):
            return parse_cell(cell, r"-?[0-9]+(\.[0-9]+)?", float)
        return text(cell)

    expected = Counter(
        (
            *feed_month,
            parse_job_id(record),
            *[parse_field(record, header) for header in POSTING_HEADER[1:]],
        )
        for feed_month, archive in first_archives(read_archives(folder), "Main").items()
        for record in archive.accepted()
    )
    assert (
        collect_multiset(table_jobs.ingest_posting_archives(spark, folder)) == expected
    )


def _expected_skill_records(archive):
    return [
        (
            parse_job_id(record),
            *[strip_control_chars(text(record[name])) for name in SKILL_HEADER[1:]],
        )
        for record in archive.accepted()
        if parse_job_id(record) is not None and text(record["Skill"])
    ]


def test_skill_ingestion(spark, folder):
    archives = first_archives(read_archives(folder), "Skill")
    expected = Counter(
        (*key, *row)
        for key in archives
        for row in _expected_skill_records(archives[key])
    )
    assert collect_multiset(table_jobs.ingest_skill_archives(spark, folder)) == expected


def test_ingestion_quarantines_with_reasons_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        assert (
            table_jobs.ingest_skill_archives(spark, awkward_dir, str(tmp_path)).count()
            == 10
        )
    assert (tmp_path / "posting_skills.parquet" / "ym=201501").is_dir()
    quarantine_df = spark.read.parquet(str(tmp_path / "posting_skills_quarantine"))
    reason_counts = Counter(row.reason for row in quarantine_df.collect())
    assert reason_counts == Counter(
        unreadable=3, member_count=2, missing_columns=2, surplus_fields=2
    )
    rejected_row = quarantine_df.filter("file_path = 'b/Skill/s_2015-01.zip'").first()
    assert (rejected_row.record_no, rejected_row.fields) == (
        4,
        ["surplus", "1", "C", "F", ""],
    )


def test_panel_from_ingested_tables_matches_archive_contents(spark, tmp_path):
    postings_zip = make_posting_archive(
        {"AdNo": 1, "SOC": "15-1132", "NAICS3": "511.0"},
        header=["AdNo", *POSTING_HEADER[1:]],
    )
    skills_zip = make_skill_archive(
        (1, "n\x0ba", "\x0c", "na"), header=["AdNo", *SKILL_HEADER[1:]]
    )
    deliveries = [
        make_delivery("a/Main/2015-01.zip", postings_zip),
        make_delivery("a/Skill/2015-01.zip", skills_zip),
    ]
    input_dir = write_tables(tmp_path / "in", feed_archives=deliveries)
    output_dir = str(tmp_path / "out")
    for command in ("check", "ingest"):
        args = [
            "--packed-tables",
            input_dir,
            "--output",
            output_dir,
            "--id-header",
            "AdNo",
        ]
        assert main([command, *args]) == 0
    panel = build_panel(*read_postings_and_skills(spark, output_dir), PanelConfig())
    demand_df = panel.rows.filter("item IS NOT NULL").select(
        "row_kind", "naics3", "item"
    )
    assert collect_multiset(demand_df) == Counter(
        [("skill", 511, "na"), ("cluster", 511, "")]
    )


def test_ingestion_preserves_skill_types(spark, tmp_path):
    postings_zip = make_posting_archive({"JobId": 1, "SOC": "15-1132", "Sector": "51"})
    flagged_skills_zip = make_skill_archive(
        (1, "a", "C", "F", "1.0", "2"),
        (1, "n\x0ba", "C", "F", "-0", "yes"),
        header=[*SKILL_HEADER, "IsSoftware", "IsBaseline"],
    )
    deliveries = [
        make_delivery(f"a/Main/2015-0{month}.zip", postings_zip) for month in (1, 2)
    ]
    deliveries.append(make_delivery("a/Skill/2015-01.zip", flagged_skills_zip))
    deliveries.append(
        make_delivery("b/Skill/2015-02.zip", make_skill_archive((1, "a", "C", "F")))
    )
    input_dir = write_tables(tmp_path / "in", feed_archives=deliveries)
    output_dir = str(tmp_path / "out")
    expected = Counter([("51", "15", 2015, 3, None, None, 0.5)])
    assert (
        collect_multiset(
            table_jobs.skill_types_from_archives(spark, input_dir, output_dir)
        )
        == expected
    )
    assert (
        main(["run", "skill_type_mix", "--tables", output_dir, "--output", output_dir])
        == 0
    )
    assert collect_multiset(read_table(spark, output_dir, "skill_type_mix")) == expected


def _expected_panel(input_dir, config, scratch_dir, select_archives=first_archives):
    archives = read_archives(input_dir)
    posting_archives = select_archives(archives, "Main")
    skill_archives = select_archives(archives, "Skill")
    postings = []
    skills = []
    limit = config.max_records_per_archive
    for feed, ym in posting_archives.keys() & skill_archives.keys():
        if (
            ym in config.file_months
            and posting_archives[feed, ym].status
            == skill_archives[feed, ym].status
            == "sound"
        ):
            for record in posting_archives[feed, ym].accepted(limit):
                postings.append(
                    make_posting(
                        parse_job_id(record), ym, record["SOC"], record["NAICS3"]
                    )
                )
            for record in skill_archives[feed, ym].accepted(limit):
                skills.append(
                    skill(
                        parse_job_id(record), *[record[n] for n in SKILL_HEADER[1:]], ym
                    )
                )
    tables_dir = write_tables(scratch_dir, postings=postings, posting_skills=skills)
    return run_sql(tables_dir, panel_definitions.PANEL_INDUSTRY_OCCUPATION)


def test_panel_from_archives(spark, data_dir, tmp_path):
    expected = _expected_panel(data_dir, PanelConfig(), tmp_path)
    assert_same_table(panel_jobs.panel_from_archives(spark, data_dir), expected)


def test_revision_report_matches_diff_of_full_snapshots(spark, folder, tmp_path):
    def build_snapshot(use_latest):
        def select_archives(archives, dataset):
            valid_archives = [
                a for a in archives if a.dataset == dataset and a.status == "sound"
            ]
            valid_archives.sort(
                key=lambda a: (a.modified_at, a.path), reverse=not use_latest
            )
            return {(a.feed, a.ym): a for a in valid_archives}

        panel = _expected_panel(
            folder, PanelConfig(), tmp_path / str(use_latest), select_archives
        )
        rows = [tuple(row.values()) for row in panel.to_pylist()]
        return {row[:5]: row[5:] for row in rows}

    old = build_snapshot(use_latest=False)
    new = build_snapshot(use_latest=True)
    expected = {}
    for key in old.keys() | new.keys():
        before = old.get(key, (None, None))
        after = new.get(key, (None, None))
        if before != after and before != pytest.approx(after, abs=1e-6):
            change_type = (
                "added" if key not in old else "changed" if key in new else "removed"
            )
            expected[key] = pytest.approx(
                (change_type, before[0], after[0], before[1], after[1])
            )
    report = panel_jobs.panel_revision_report(spark, folder, str(tmp_path)).collect()
    assert expected and {row[:5]: row[5:] for row in report} == expected


def test_revision_report_is_empty_without_redeliveries(spark, tmp_path):
    deliveries = [
        row for row in _make_edge_case_deliveries() if "_v2" not in row["file_path"]
    ]
    tables_dir = write_tables(tmp_path, feed_archives=deliveries)
    assert panel_jobs.panel_revision_report(spark, tables_dir, tables_dir).count() == 0
    assert set(
        collect_multiset(
            PanelStore(spark, tables_dir, PanelConfig()).rows().select("load_no")
        )
    ) == {(1,)}


def test_panel_debug_run(spark, data_dir, tmp_path):
    expected = _expected_panel(data_dir, PanelConfig().for_debugging(), tmp_path)
    assert_same_table(panel_jobs.panel_debug_run(spark, data_dir), expected)


def test_record_limit_includes_rejected_records_and_skipped_months_are_reported(
    spark, awkward_dir, tmp_path, as_on_a_cluster
):
    config = PanelConfig(max_records_per_archive=5)
    deliveries_df = read_table(spark, awkward_dir, "feed_archives")
    panel = run_panel_from_archives(deliveries_df, config, str(tmp_path))
    assert_same_table(
        panel.rows, _expected_panel(awkward_dir, config, tmp_path / "expected")
    )
    skills = {row.skill for row in panel.tables()["skill_counts"].collect()}
    assert skills == {"twolines", "short", "na"}

    report_path = tmp_path / "reports" / "naics3_soc6_y" / "feed_months_left_out"
    skipped_months = collect_multiset(
        spark.read.csv(str(report_path), sep="\t", header=True)
    )
    assert len(skipped_months) == 9
    assert ("a", "201502", "sound", "unreadable") in skipped_months
    assert ("a", "201510", "sound", "missing") in skipped_months
    assert ("b", "201501", "missing", "sound") in skipped_months


def test_large_archive_is_parsed_across_multiple_partitions(spark, as_on_a_cluster):
    content = make_zip(
        {
            "s.txt": make_tsv(
                SKILL_HEADER, *[(i, "a", "C", "F") for i in range(1, 99_001)]
            )
        }
    )
    deliveries_df = make_df(
        spark, "feed_archives", [make_delivery("a/Skill/2015-01.zip", content)]
    )
    entries_df = unpack_archives(
        list_monthly_archives(deliveries_df, SKILL_LAYOUT), SKILL_LAYOUT
    ).entries()
    partition_ids_df = entries_df.filter("record_no = posting_id").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = dict(partition_ids_df.groupBy("task").count().collect())
    assert sum(partition_sizes.values()) == 99_000 and len(partition_sizes) > 3


def test_redelivered_month_merge(spark, folder):
    versions = defaultdict(list)
    for archive in read_archives(folder):
        if archive.dataset == "Skill" and archive.ym and archive.status == "sound":
            versions[archive.feed, archive.ym].append(archive)
    expected = Counter()
    for feed_month, archives in versions.items():
        latest = max(archives, key=lambda archive: (archive.modified_at, archive.path))
        if ids := [row[0] for row in _expected_skill_records(latest)]:
            expected[
                (*feed_month, latest.path, len(archives), len(ids), len(set(ids)))
            ] += 1
    assert (
        collect_multiset(table_jobs.redelivered_month_merge(spark, folder)) == expected
    )


def test_merge_overwrites_month_only_with_newer_valid_delivery(spark, tmp_path):
    def make_skill_delivery(feed, month, version, day, content):
        return make_delivery(f"{feed}/Skill/2015-0{month}_{version}.zip", content, day)

    old_zip = make_skill_archive((1, "old", "C", "F"))
    new_zip = make_skill_archive((2, "new", "C", "F"))
    first_batch = [
        make_skill_delivery("a", month, "v1", 5, old_zip) for month in (1, 2, 3, 4)
    ]
    first_batch.append(make_skill_delivery("b", 1, "v1", 5, old_zip))
    second_batch = [
        make_skill_delivery("a", 1, "v2", 5, new_zip),
        make_skill_delivery("a", 2, "v2", 4, new_zip),
        make_skill_delivery("a", 3, "v2", 6, new_zip[:-5]),
        make_skill_delivery("a", 4, "v2", 6, make_skill_archive()),
    ]
    store = SkillRecordStore(spark, str(tmp_path))
    for deliveries in (first_batch, second_batch):
        store.merge(make_df(spark, "feed_archives", deliveries))
    files_before = set(tmp_path.rglob("*"))
    store.merge(make_df(spark, "feed_archives", first_batch + second_batch))

    assert set(tmp_path.rglob("*")) == files_before
    assert collect_multiset(
        store.records.read().select("feed", "ym", "skill")
    ) == Counter(
        [
            ("a", 201501, "new"),
            ("a", 201502, "old"),
            ("a", 201503, "old"),
            ("b", 201501, "old"),
        ]
    )
