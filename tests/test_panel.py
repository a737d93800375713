"""Test the panel against hand-computed results for seven synthetic postings, and test its file I/O."""

import csv
import re
from collections import Counter
from pathlib import Path

import pytest
from pytest import approx

from skillpanel.cli import main
from skillpanel.errors import InputError
from skillpanel.operators.demand import aggregate_panel_cells
from skillpanel.operators.skills import SKILL, has_hot_id, build_skill_profiles
from skillpanel.plans.config import PanelConfig
from skillpanel.plans.fact import build_fact, build_panel_from_fact
from skillpanel.plans.panel import (
    WageSources,
    build_panel,
    join_panel_inputs,
    run_panel,
)
from skillpanel.plans.panel_definitions import PANEL_EMPLOYER
from skillpanel.plans.panel_jobs import panel_employer_groups
from skillpanel.plans.panel_store import PanelStore
from skillpanel.plans.panel_tables import (
    PanelSchema,
    read_panel_tables,
    union_panel_tables,
)
from skillpanel.plans.table_jobs import skill_counts_ordered_export
from skillpanel.sources.tables import read_postings_and_skills
from tests.builders import (
    collect_multiset,
    make_posting,
    make_posting_archive,
    skill,
    make_skill_archive,
    make_df,
    write_tables,
)
from tests.comparison import assert_same_table, run_sql

POSTINGS = {
    "2015-01": [
        (1, "15-1132", "511"),
        (2, "15-1132", "511.0"),
        (3, "55-1011", "928"),
        (4, "na", "511"),
        (5, "11-1021", "-999"),
    ],
    "2015-02": [(6, "41-1011", "445"), (7, "41-2031", "445")],
}
SKILLS = {
    "2015-01": [
        (1, "Python", "Scripting", "IT"),
        (1, "Perl", "Scripting", "IT"),
        (2, "Python", "Scripting", "IT"),
        (2, "Teamwork", "na", "na"),
        (2, "na", "Databases", "IT"),
        *[(posting_id, "SQL", "Databases", "IT") for posting_id in (1, 3, 4, 5, 7)],
    ],
    "2015-02": [(6, "Teamwork", "na", "na")],
}


@pytest.fixture
def feed(tmp_path):
    root = tmp_path / "a feed"
    for month, postings in POSTINGS.items():
        records = [
            dict(zip(("JobId", "SOC", "NAICS3"), posting)) for posting in postings
        ]
        archives = {
            "Main/2015": make_posting_archive(*records),
            "Skill": make_skill_archive(*SKILLS[month]),
        }
        for folder, content in archives.items():
            (root / folder).mkdir(parents=True, exist_ok=True)
            (root / folder / f"part_{month}.zip").write_bytes(content)
    return root


def read_exported_table(folder):
    """Return the header and rows of an exported table, reading its part files in name order."""
    headers, rows = set(), []
    for part_path in sorted(Path(folder).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as part_file:
            header, *records = csv.reader(part_file, delimiter="\t")
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def parse_floats(fields):
    return [float(field) if field else None for field in fields]


def test_panel_from_zip_files_matches_hand_computed_tables(spark, feed, tmp_path):
    assert main(["panel", "--zips", str(feed), "--output", str(tmp_path)]) == 0
    tables = {
        path.name: read_exported_table(path)
        for path in (tmp_path / "naics3_soc6_y").iterdir()
    }
    assert len(tables) == 8
    retail_key = ["445", "411011", "2015"]
    software_key = ["511", "151132", "2015"]
    expected_demand = {
        "skill": [
            (retail_key, "Teamwork", 1, 1),
            (software_key, "Perl", 1, 1 / 3),
            (software_key, "Python", 2, 5 / 6),
            (software_key, "SQL", 1, 1 / 3),
            (software_key, "Teamwork", 1, 1 / 2),
        ],
        "cluster": [
            (software_key, "Databases", 1, 1 / 2),
            (software_key, "Scripting", 2, 2),
        ],
        "family": [(software_key, "IT", 2, 4)],
    }
    for level, expected in expected_demand.items():
        assert tables[f"{level}_counts"][1] == [
            [*key, item, str(n)] for key, item, n, _ in expected
        ]
        weights = tables[f"{level}_weights"][1]
        assert [row[:4] for row in weights] == [
            [*key, item] for key, item, _, _ in expected
        ]
        assert [float(row[4]) for row in weights] == approx(
            [row[3] for row in expected]
        )
    assert tables["cluster_weights"][0] == [
        "naics3",
        "soc6",
        "t",
        "skill_cluster",
        "weight",
    ]

    retail_row, software_row = tables["entity_summary"][1]
    assert retail_row[:3] == retail_key and parse_floats(retail_row[3:]) == [
        1,
        1,
        None,
        1,
        0,
        None,
        0,
        0,
        None,
        0,
    ]
    assert parse_floats(software_row[3:]) == approx(
        [5, 2.6, 0.547723, 3, 1.6, 0.547723, 2, 1, 0, 1], abs=1e-6
    )
    (period_row,) = tables["period_summary"][1]
    breadth_stats = [
        2.333333,
        0.816497,
        2.5,
        1.333333,
        0.816497,
        1.5,
        0.833333,
        0.408248,
        1,
    ]
    assert parse_floats(period_row) == approx([2015, 6, *breadth_stats], abs=1e-6)


def test_rerun_overwrites_tables_and_debug_run_preserves_them(spark, feed, tmp_path):
    command = [
        "panel",
        "--zips",
        str(feed),
        "--output",
        str(tmp_path),
        "--dims",
        "occ_type",
    ]
    folder = tmp_path / "occ_type_y"
    (folder / "skill_counts").mkdir(parents=True)
    (folder / "skill_counts" / "part-99999.csv").write_text("left by an earlier run\n")
    assert main([*command, "--months", "2"]) == 0
    assert main([*command, "--debug"]) == 0
    assert read_exported_table(folder / "skill_counts")[1] == [
        ["is_middle_manager", "2015", "Teamwork", "1"]
    ]
    assert ["other", "2015", "SQL", "1"] in read_exported_table(
        folder / "test_skill_counts"
    )[1]


def test_strict_mode_reports_month_without_skill_archive(spark, feed, tmp_path, capsys):
    (feed / "Main" / "late_2015-03.zip").write_bytes(make_posting_archive({"JobId": 8}))
    assert (
        main(["panel", "--zips", str(feed), "--output", str(tmp_path), "--strict"]) == 2
    )
    assert "without a skill archive: a feed 2015-03" in capsys.readouterr().err


def test_export_is_sorted_and_round_trips(spark, messy_dir, tmp_path, as_on_a_cluster):
    config = PanelConfig(dims=("firm", "naics2"))
    panel = run_panel(
        *read_postings_and_skills(spark, messy_dir), config, str(tmp_path)
    )
    folder = tmp_path / "firm_naics2_y" / "skill_weights"
    keys = [
        (int(t), firm, int(code), item)
        for firm, code, t, item, _ in read_exported_table(folder)[1]
    ]
    assert len(list(folder.glob("part-*"))) > 2
    assert keys == sorted(keys)
    assert ' "A"\r\nB\t' in {key[1] for key in keys}

    tables = read_panel_tables(spark, str(tmp_path), panel.shape)
    assert_same_table(union_panel_tables(tables, panel.shape).rows, panel.rows)


def test_export_row_numbers_are_sequential_across_files(
    spark, messy_dir, tmp_path, as_on_a_cluster
):
    row_count = skill_counts_ordered_export(spark, messy_dir, str(tmp_path)).count()
    header, rows = read_exported_table(tmp_path / "employer_skill_counts")
    assert header == ["employer", "t", "skill", "n", "row_no"]
    assert [int(row[4]) for row in rows] == list(range(1, row_count + 1))


def test_read_panel_tables_rejects_missing_table_and_header_mismatch(spark, tmp_path):
    schema = PanelSchema(PanelConfig(dims=("soc2",)))
    with pytest.raises(InputError, match="missing table"):
        read_panel_tables(spark, str(tmp_path), schema)
    folder = tmp_path / "soc2_y" / "skill_counts"
    folder.mkdir(parents=True)
    (folder / "part-00000.csv").write_text("soc4\tt\tskill\tn\n")
    with pytest.raises(InputError, match="header"):
        read_panel_tables(spark, str(tmp_path), schema)


@pytest.mark.parametrize(
    "settings",
    [
        {"dims": ("soc7",)},
        {"dims": ()},
        {"dims": ("firm", "employer")},
        {"months": (13,)},
    ],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(InputError):
        PanelConfig(**settings)


def test_folder_names():
    assert PanelConfig(ad_wages=True).folder_name == "naics3_soc6_y_wage"
    assert (
        PanelConfig(dims=("employer", "soc4"), grain="m").folder_name == "firm_soc4_m"
    )


def test_missing_input_columns_are_reported(spark):
    postings_df = make_df(spark, "postings", [])
    skills_df = make_df(spark, "posting_skills", [])
    with pytest.raises(InputError, match="postings: naics3"):
        build_panel(postings_df.drop("naics3", "city"), skills_df, PanelConfig())
    with pytest.raises(InputError, match="skill rows: skill_family"):
        build_panel(postings_df, skills_df.drop("skill_family"), PanelConfig())
    with pytest.raises(InputError, match="fact table"):
        build_panel_from_fact(
            build_fact(postings_df, skills_df), PanelConfig(dims=("city",))
        )


def test_fips_state_dimension_filters_incomplete_postings_but_city_does_not(spark):
    postings = [
        make_posting(1, fips="1001", fips_state="01", city="Tarn"),
        make_posting(2, fips_state="01"),
    ]
    skill_rows = [skill(1, "a"), skill(2, "a")]
    inputs = make_df(spark, "postings", postings), make_df(
        spark, "posting_skills", skill_rows
    )
    totals = {}
    for dim in ("fips_state", "city"):
        summaries_df = build_panel(*inputs, PanelConfig(dims=(dim,))).rows.filter(
            "item IS NULL"
        )
        totals[dim] = dict(summaries_df.select("row_kind", "n").collect())
    assert totals == {
        "fips_state": {"entity": 1, "period": 1},
        "city": {"entity": 1, "period": 2},
    }


def test_only_debug_run_strips_control_characters_from_employer_names(spark):
    postings_df = make_df(spark, "postings", [make_posting(1, employer="Ac\tme")])
    skills_df = make_df(spark, "posting_skills", [skill(1, "a")])
    config = PanelConfig(dims=("employer",))
    for run_config, expected_name in (
        (config, "Ac\tme"),
        (config.for_debugging(), "Acme"),
    ):
        counts_df = build_panel(postings_df, skills_df, run_config).tables()[
            "skill_counts"
        ]
        assert collect_multiset(counts_df) == Counter([(expected_name, 2015, "a", 1)])


def test_grouped_panel_merges_employer_name_variants(spark, tmp_path):
    names = [
        "Velmor Foods",
        "VELMOR FOODS, Inc.",
        "Velmor Fods",
        "Tarn",
        "Tern",
        ", Inc.",
        None,
    ]
    postings = [
        make_posting(posting_id, employer=name) for posting_id, name in enumerate(names)
    ]
    skill_rows = [skill(posting_id, "a") for posting_id in range(len(names))]
    panel_df = panel_employer_groups(
        spark, write_tables(tmp_path, postings=postings, posting_skills=skill_rows)
    )
    counts_df = panel_df.filter("row_kind = 'skill'").select("employer", "n")
    assert dict(counts_df.collect()) == {"velmor foods": 3, "tarn": 1, "tern": 1}


def test_grouped_panel_keeps_cleaned_names_matching_null_sentinels(spark):
    names = ["Nan, Inc.", "NA Corp", "Na", "Tarn", "na"]
    postings_df = make_df(
        spark,
        "postings",
        [make_posting(i, employer=name) for i, name in enumerate(names)],
    )
    skills_df = make_df(
        spark, "posting_skills", [skill(i, "a") for i in range(len(names))]
    )
    grouped_df, cleaned_df = (
        build_panel(postings_df, skills_df, PanelConfig(dims=(dim,))).rows
        for dim in ("employer_group", "employer_clean")
    )
    assert collect_multiset(grouped_df) == collect_multiset(cleaned_df)
    assert grouped_df.filter("row_kind = 'period'").first().n == 4


@pytest.mark.parametrize("option", ["--debug", "--strict"])
def test_archive_only_options_are_rejected_with_table_input(
    spark, tmp_path, capsys, option
):
    folder = write_tables(tmp_path)
    assert main(["panel", "--tables", folder, "--output", folder, option]) == 2
    assert "apply to archives" in capsys.readouterr().err


def test_months_without_predicted_wages_are_reported(spark, tmp_path):
    postings = [
        make_posting(1, 201701),
        make_posting(2, 201702),
        make_posting(None, 201703),
        make_posting(3, 202301),
    ]
    predicted_wage_dfs = [
        make_df(spark, "predicted_wages_1", [{"posting_id": i} for i in ids])
        for ids in ([1, 2], [1])
    ]
    inputs = make_df(spark, "postings", postings), make_df(spark, "posting_skills", [])
    panel = run_panel(
        *inputs, PanelConfig(), str(tmp_path), WageSources(predicted_wage_dfs)
    )
    report_path = (
        tmp_path / "reports" / "naics3_soc6_y" / "months_without_predicted_wages"
    )
    assert sorted(read_exported_table(report_path)[1]) == [["2017-02"], ["2017-03"]]
    assert panel.rows.count() == 0
    assert read_exported_table(tmp_path / "naics3_soc6_y" / "family_counts")[1] == []


def test_skill_profiles_aggregate_duplicate_rows_of_hot_posting_id(
    spark, as_on_a_cluster
):
    skills_df = spark.range(90_000).selectExpr(
        "201501 AS ym",
        "if(id % 3 = 0, -1, id) AS posting_id",
        "string(id % 2) AS skill",
    )
    assert not has_hot_id(skills_df.filter("posting_id >= 0"))
    hot_profile = (
        build_skill_profiles(skills_df, [SKILL]).filter("posting_id = -1").first()
    )
    assert sorted(map(tuple, hot_profile.mentions)) == [("0", 15_000), ("1", 15_000)]
    assert (hot_profile.s_n, hot_profile.n_mentions) == (2, 30_000)


def test_panel_with_skewed_posting_id_matches_reference_sql(spark, tmp_path):
    postings = [
        make_posting(1, 201501 + i % 2, employer=f"Firm {i % 1_501}")
        for i in range(4_000)
    ]
    skill_rows = [skill(1, "a", "C"), skill(1, "b", "C"), skill(1, "a", "C", ym=201502)]
    folder = write_tables(tmp_path, postings=postings, posting_skills=skill_rows)
    postings_df, skills_df = read_postings_and_skills(spark, folder)
    assert has_hot_id(postings_df)
    panel = build_panel(postings_df, skills_df, PanelConfig(dims=("employer",)))
    assert_same_table(panel.rows, run_sql(folder, PANEL_EMPLOYER))


def test_panel_plan_scans_and_shuffles_each_input_once_with_pruning(
    spark, messy_dir, as_on_a_cluster
):
    config = PanelConfig(years=(2015,))
    joined_df = join_panel_inputs(*read_postings_and_skills(spark, messy_dir), config)
    cells_df = aggregate_panel_cells(joined_df, config.dims)
    plan = spark._jvm.PythonSQLUtils.explainString(
        cells_df._jdf.queryExecution(), "formatted"
    )
    assert "struct<posting_id:bigint,ym:int,soc:string,naics3:string>" in plan
    assert "is_software" not in plan
    assert plan.count("ReadSchema") == plan.count("In(ym, [201501,") == 2
    assert (
        plan.count("hashpartitioning(posting_id") == 1
        and plan.count("hashpartitioning(") == 2
    )
    assert (
        re.search(r"Keys \[2\]: \[ym#\d+, posting_id#\d+L\]", plan)
        and "Join" not in plan
    )


def test_fact_plan_scans_and_shuffles_inputs_once(spark, messy_dir, as_on_a_cluster):
    fact_df = build_fact(*read_postings_and_skills(spark, messy_dir))
    plan = spark._jvm.PythonSQLUtils.explainString(
        fact_df._jdf.queryExecution(), "formatted"
    )
    assert (
        plan.count("ReadSchema") == 2 and plan.count("hashpartitioning(posting_id") == 1
    )


class TestPanelStore:
    CONFIG = PanelConfig(dims=("soc2",), years=(2014, 2015, 2016))

    @staticmethod
    def inputs(spark, *months, cluster="C"):
        postings = [make_posting(ym, ym) for ym in months]
        skill_rows = [skill(ym, "a", cluster, ym=ym) for ym in months]
        return make_df(spark, "postings", postings), make_df(
            spark, "posting_skills", skill_rows
        )

    def test_failed_run_resumes_from_uncommitted_year(
        self, spark, tmp_path, monkeypatch
    ):
        inputs = self.inputs(spark, 201401, 201501)
        store = PanelStore(spark, str(tmp_path), self.CONFIG)
        store.load(*inputs, [2014], load_no=1)

        def raise_connection_error(*_):
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(
                "skillpanel.sources.files.publish_text", raise_connection_error
            )
            store.resume(*inputs, attempt=1)
        assert list(tmp_path.glob("*/*/year=2015"))
        assert collect_multiset(store.tables()["skill_counts"]) == Counter(
            [("15", 2014, "a", 1)]
        )

        restarted_store = PanelStore(spark, str(tmp_path), self.CONFIG)
        assert restarted_store.resume(*inputs, attempt=2, years_per_step=2) == [
            2015,
            2016,
        ]
        assert restarted_store.resume(*inputs, attempt=3) == []
        periods_df = (
            restarted_store.rows()
            .filter("row_kind = 'period'")
            .select("t", "n", "load_no")
        )
        assert collect_multiset(periods_df) == Counter([(2014, 1, 1), (2015, 1, 2)])

    def test_load_overwrites_year_partitions_idempotently(self, spark, tmp_path):
        store = PanelStore(spark, str(tmp_path), self.CONFIG)
        store.load(
            *self.inputs(spark, 201401, 201501, 201601), [2014, 2015, 2016], load_no=1
        )
        corrected_inputs = self.inputs(spark, 201501, 201502, cluster=None)
        store.load(*corrected_inputs, [2015, 2016], load_no=2)
        files_before = set(tmp_path.rglob("*"))
        store.load(*corrected_inputs, [2015, 2016], load_no=2)

        assert set(tmp_path.rglob("*")) == files_before
        tables = store.tables()
        assert collect_multiset(tables["skill_counts"]) == Counter(
            [("15", 2014, "a", 1), ("15", 2015, "a", 2)]
        )
        assert collect_multiset(tables["cluster_weights"]) == Counter(
            [("15", 2014, "C", 1.0)]
        )

    def test_resume_reloads_partially_loaded_year(self, spark, tmp_path):
        inputs = self.inputs(spark, 201503, 201509)
        store = PanelStore(
            spark, str(tmp_path), PanelConfig(dims=("soc2",), years=(2015,))
        )
        store.load(*inputs, [2015], load_no=1, last_month=201506)
        assert store.resume(*inputs, attempt=1) == [
            2015
        ] and store.finished_years() == {2015}
        assert collect_multiset(store.tables()["skill_counts"]) == Counter(
            [("15", 2015, "a", 2)]
        )

        mismatched_store = PanelStore(
            spark, str(tmp_path), PanelConfig(dims=("soc2",), exclude_soc2=())
        )
        with pytest.raises(InputError, match="exclude_soc2"):
            mismatched_store.resume(*inputs, attempt=2)

    def test_store_command_partitions_monthly_panel_by_year(self, spark, tmp_path):
        folder = write_tables(
            tmp_path, postings=[make_posting(1)], posting_skills=[skill(1, "a")]
        )
        cli_args = [
            "--dims",
            "soc2",
            "--grain",
            "m",
            "--years",
            "2015",
            "--load-no",
            "1",
        ]
        assert main(["store", "--tables", folder, "--output", folder, *cli_args]) == 0
        store = PanelStore(spark, folder, PanelConfig(dims=("soc2",), grain="m"))
        assert store.finished_years() == {2015}
        assert collect_multiset(store.tables()["skill_counts"]) == Counter(
            [("15", 201501, "a", 1)]
        )
