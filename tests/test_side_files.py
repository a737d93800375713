"""Test ingestion of wage releases, predicted-wage files and the taxonomy. Inline figures are synthetic."""

import csv
import io
import re
import zipfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skillpanel.cli import main
from skillpanel.definitions import with_cleaned_input_views
from skillpanel.errors import InputError
from skillpanel.plans.config import PanelConfig
from skillpanel.plans.panel_tables import PanelSchema, read_panel_tables
from skillpanel.plans.table_jobs import survey_refresh
from skillpanel.plans.taxonomy import apply_taxonomy_file
from skillpanel.plans.wage_releases import refresh_survey
from skillpanel.sources.side_files import (
    load_predicted_wage_files,
    read_predicted_wages,
    read_taxonomy,
)
from skillpanel.sources.tables import read_postings_and_skills, read_table
from tests.builders import (
    collect_multiset,
    make_posting,
    skill,
    make_df,
    make_tsv,
    write_tables,
    make_zip,
)
from tests.comparison import assert_same_table, run_sql

OLD_LAYOUT_TSV = make_tsv(
    ("GROUP", "OCC_CODE", "OCC_TITLE", "TOT_EMP", "H_MEAN", "A_MEAN"),
    ("total", "00-0000", "All", 1000, 20, 41600),
    ("", "15-1132", " Café staff ", 100, "40.5", 84240),
    ("", "11-1021", "NA", 300, 50, 104000),
    ("", "27-2011", "Actors", 600, "*", 30000),
    ("", "29-1022", "", "**", 90, 187200),
)
NEW_LAYOUT_TSV = make_tsv(
    ("OCC_CODE", "OCC_TITLE", "OCC_GROUP", "TOT_EMP", "A_MEAN", "H_MEAN"),
    ("15-1130", "Broad", "broad", 900, 1, 1),
    ("15-1132", "Developers", "detailed", 200, 90000, 45),
    ("15-1133", "Unlabelled", "", 200, 90000, 45),
    ("29-1067", "Surgeons", "detailed", 200, "#", "#"),
)


def test_refresh_reads_both_layouts_and_reports_rejected_releases(spark, tmp_path):
    members = {
        "National.txt": "x",
        "a/national.tsv": NEW_LAYOUT_TSV,
        "x_national.tsv": OLD_LAYOUT_TSV,
    }
    releases = {
        "w10nat.zip": make_zip({"national.tsv": OLD_LAYOUT_TSV}, "utf-8"),
        "w11nat.zip": make_zip({"national.tsv": NEW_LAYOUT_TSV}),
        "w15nat.zip": make_zip(members),
        "w16nat.zip": make_zip({"National.tsv": NEW_LAYOUT_TSV}),
        "w17nat.zip": b"not a zip",
        "w19nat.zip": make_zip(members),
        "readme.zip": make_zip(members),
    }
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in releases.items()
    ]
    assert collect_multiset(
        refresh_survey(make_df(spark, "survey_archives", rows), str(tmp_path))
    ) == Counter(
        [
            (2010, "15-1132", " Café staff ", 100, 40.5, 84240.0, 400, 0.25),
            (2010, "11-1021", "NA", 300, 50.0, 104000.0, 400, 0.75),
            (2010, "29-1022", None, None, 90.0, 187200.0, 400, None),
            (2015, "15-1132", "Developers", 200, 45.0, 90000.0, 200, 1.0),
        ]
    )
    rejected_df = spark.read.csv(
        str(tmp_path / "refused_releases"), sep="\t", header=True
    )
    assert dict(rejected_df.collect()) == {
        "w11nat.zip": "missing_columns",
        "w16nat.zip": "missing_member",
        "w17nat.zip": "unreadable",
        "w19nat.zip": "other_year",
        "readme.zip": "other_year",
    }


def test_survey_refresh_matches_reference_sql(spark, data_dir, tmp_path):
    records = []
    for release in pq.read_table(Path(data_dir, "survey_archives.parquet")).to_pylist():
        year = 2000 + int(re.search(r"(\d\d)nat\.zip", release["file_path"])[1])
        with zipfile.ZipFile(io.BytesIO(release["file_bytes"])) as archive:
            content = archive.read(
                next(n for n in archive.namelist() if "national" in n)
            ).decode()
        for record in csv.DictReader(io.StringIO(content, newline=""), delimiter="\t"):
            records.append(
                {"survey_year": year}
                | {k.lower(): v or None for k, v in record.items()}
            )
            records[-1]["grp"] = records[-1].get("group")
    reference_sql = with_cleaned_input_views(
        """SELECT t AS survey_year, soc AS occ_code, tot_emp, h_mean, a_mean,
               sum(tot_emp) OVER (PARTITION BY t)::BIGINT AS year_tot_emp, emp_share
           FROM published_wages"""
    )
    extracted_dir = write_tables(tmp_path, wage_survey=records)
    refreshed_df = survey_refresh(spark, data_dir).drop("occ_title")
    assert_same_table(refreshed_df, run_sql(extracted_dir, reference_sql))


def test_refresh_rejects_year_with_unknown_layout(spark, tmp_path):
    with pytest.raises(InputError, match=r"2010 to 2018, not for \[2019\]"):
        refresh_survey(
            make_df(spark, "survey_archives", []), str(tmp_path), [2018, 2019]
        )


def test_predicted_wages_are_read_by_header_name(spark, tmp_path):
    first_path = tmp_path / "first.txt"
    second_path = tmp_path / "second.txt"
    first_path.write_bytes(
        b"JobId\tPredWage\tNote\n999999999999999999\t1.5E7\tcaf\xe9\nna\tna\t\n"
    )
    second_path.write_text(
        make_tsv(("PredWage", "JobId"), ("-999.0", 5), ("NaN", 5), (0, -999))
    )
    wages_df = load_predicted_wage_files(
        spark, [str(first_path), str(second_path)], str(tmp_path)
    )
    assert collect_multiset(wages_df) == Counter(
        [
            (1, 10**18 - 1, 1.5e7),
            (1, None, None),
            (2, 5, None),
            (2, 5, None),
            (2, None, 0.0),
        ]
    )
    with pytest.raises(InputError, match="Estimate"):
        read_predicted_wages(spark, str(first_path), wage_header="Estimate")


def test_read_taxonomy_preserves_extra_columns(spark, tmp_path):
    path = tmp_path / "taxonomy.txt"
    content = make_tsv(
        ("social", "Skill", "tags"), (1, '"Tea\tm"', "2.0"), (0, "Élan", "")
    )
    path.write_text(content, "utf-8")
    taxonomy_df = read_taxonomy(
        spark, str(path), skill_header="Skill", count_header="tags"
    )
    assert taxonomy_df.columns == ["social", "skill", "num_categories"]
    assert collect_multiset(taxonomy_df) == Counter(
        [("1", "Tea\tm", 2), ("0", "Élan", None)]
    )


def test_taxonomy_file_produces_tagged_skills_and_category_demand(spark, tmp_path):
    records = [("Social||é|", '"a\r\n""b"', 2)] * 2 + [
        ("", "", ""),
        ("X", "na", 1),
        ("X", " c", 0),
    ]
    path = tmp_path / "taxonomy.txt"
    path.write_bytes(
        make_tsv(("Categories", "Skill", "NumCategories"), *records).encode()
    )
    skill_rows = [
        skill(1, 'a\r\n"b'),
        skill(None, 'a\r\n"b'),
        skill(1, "n\ta"),
        skill(1, " c"),
    ]
    folder = write_tables(
        tmp_path / "in", postings=[make_posting(1)], posting_skills=skill_rows
    )
    inputs = read_postings_and_skills(spark, folder)
    output_dir = str(tmp_path / "out")

    taxonomy_rows = apply_taxonomy_file(str(path), *inputs, output_dir).collect()
    assert sorted(map(tuple, taxonomy_rows), key=str) == [
        (" c", 0, ["X"], 0),
        *[('a\r\n"b', 2, ["Social", "é"], 2)] * 2,
        ("na", 1, ["X"], 0),
        (None, None, [], 0),
    ]
    assert (
        main(
            [
                "taxonomy",
                "--file",
                str(path),
                "--tables",
                folder,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert read_table(spark, output_dir, "tagged_skill_rows").count() == 4
    assert (
        read_table(spark, output_dir, "taxonomy_category_demand").first().category
        == "x"
    )


def test_cli_combines_predicted_and_survey_wages(spark, tmp_path):
    (tmp_path / "releases").mkdir()
    (tmp_path / "releases" / "w10nat.zip").write_bytes(
        make_zip({"national": OLD_LAYOUT_TSV}, "utf-8")
    )
    (tmp_path / "estimates.txt").write_text(
        make_tsv(("JobId", "PredWage"), (1, 10), (1, 20))
    )
    postings = [make_posting(1, 201001), make_posting(2, 201001)]
    skill_rows = [skill(1, "a", ym=201001), skill(2, "a", ym=201001)]
    folder = write_tables(tmp_path, postings=postings, posting_skills=skill_rows)
    wage_args = [
        "--survey-cache",
        folder,
        "--predicted-wages",
        f"{folder}/estimates.txt",
    ]

    assert main(["wages", "--zips", f"{folder}/releases", "--output", folder]) == 0
    assert (
        main(
            [
                "panel",
                "--tables",
                folder,
                "--output",
                folder,
                "--dims",
                "naics2",
                *wage_args,
            ]
        )
        == 0
    )
    tables = read_panel_tables(
        spark, folder, PanelSchema(PanelConfig(dims=("naics2",)), True)
    )
    period_row = tables["period_summary"].first()
    assert (
        period_row.n_rows,
        period_row.wage_a_weighted_mean,
        period_row.wage_a_weighted_std,
    ) == (2, 21060, 0)
    assert tables["entity_summary"].columns[-2:] == [
        "wage_a_weighted_mean",
        "wage_h_weighted_mean",
    ]
