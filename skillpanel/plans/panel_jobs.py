"""Standard panel jobs that run on a folder of input tables.

Each job writes under ``output_dir``, or under a new shared folder if none is given, and returns
the panel in long format.
"""

from pyspark.sql import DataFrame, SparkSession

from skillpanel.operators.wages import clean_survey
from skillpanel.plans.config import MONTHLY, PanelConfig, get_delivered_years
from skillpanel.plans.deliveries import (
    revise_panel_for_redeliveries,
    run_panel_from_archives,
)
from skillpanel.plans.fact import build_panel_from_fact, write_fact
from skillpanel.plans.panel import NO_WAGE_SOURCES, WageSources, run_panel
from skillpanel.plans.panel_store import PanelStore
from skillpanel.plans.panel_tables import (
    Panel,
    export_panel,
    read_panel_tables,
    union_panel_tables,
)
from skillpanel.runtime import resolve_output_folder
from skillpanel.sources.side_files import read_survey_cache, write_survey_cache
from skillpanel.sources.tables import read_postings_and_skills, read_table, read_tables


def _run_panel_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    config: PanelConfig,
    wages: WageSources = NO_WAGE_SOURCES,
) -> Panel:
    inputs = read_postings_and_skills(spark, data_dir)
    return run_panel(*inputs, config, resolve_output_folder(spark, output_dir), wages)


def panel_industry_occupation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main panel: yearly skill demand by three-digit industry and detailed occupation."""
    return _run_panel_job(spark, data_dir, output_dir, PanelConfig()).rows


def panel_occupation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly skill demand by detailed occupation only, through 2023."""
    config = PanelConfig(dims=("soc6",), years=get_delivered_years(2023))
    return _run_panel_job(spark, data_dir, output_dir, config).rows


def panel_employer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly skill demand by employer name, exactly as advertised."""
    return _run_panel_job(
        spark, data_dir, output_dir, PanelConfig(dims=("employer",))
    ).rows


def panel_employer_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly skill demand by employer, merging legal-form, case and typo variants."""
    panel = _run_panel_job(
        spark, data_dir, output_dir, PanelConfig(dims=("employer_group",))
    )
    return panel.rows.withColumnRenamed("employer_group", "employer")


def panel_county(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly skill demand by county."""
    return _run_panel_job(spark, data_dir, output_dir, PanelConfig(dims=("fips",))).rows


def panel_occupation_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly skill demand for top managers, professionals, middle managers and others."""
    return _run_panel_job(
        spark, data_dir, output_dir, PanelConfig(dims=("occ_type",))
    ).rows


def panel_industry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly skill demand by four-digit industry, excluding sectors 32 and 92."""
    config = PanelConfig(dims=("naics4",), exclude_naics2=(32, 92))
    return _run_panel_job(spark, data_dir, output_dir, config).rows


def panel_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly skill demand by four-digit occupation group."""
    return _run_panel_job(
        spark, data_dir, output_dir, PanelConfig(dims=("soc4",), grain=MONTHLY)
    ).rows


def panel_advertised_wages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main panel from postings with advertised pay, adding wage summary statistics."""
    return _run_panel_job(spark, data_dir, output_dir, PanelConfig(ad_wages=True)).rows


def panel_predicted_wages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main panel from postings present in both predicted wage tables."""
    predicted_wages = read_tables(
        spark, data_dir, "predicted_wages_1", "predicted_wages_2"
    )
    return _run_panel_job(
        spark, data_dir, output_dir, PanelConfig(), WageSources(predicted_wages)
    ).rows


def panel_survey_wages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cache the survey, then build the main panel with advertised and employment-weighted wages."""
    folder = resolve_output_folder(spark, output_dir)
    write_survey_cache(clean_survey(read_table(spark, data_dir, "wage_survey")), folder)
    wages = WageSources(survey=read_survey_cache(spark, folder))
    return _run_panel_job(
        spark, data_dir, folder, PanelConfig(ad_wages=True), wages
    ).rows


def panel_from_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main panel end to end from the zipped monthly deliveries."""
    archives = read_table(spark, data_dir, "feed_archives")
    return run_panel_from_archives(
        archives, PanelConfig(), resolve_output_folder(spark, output_dir)
    ).rows


def panel_debug_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a debug panel from the first rows of four months' archives, beside the real output."""
    archives = read_table(spark, data_dir, "feed_archives")
    config = PanelConfig().for_debugging()
    return run_panel_from_archives(
        archives, config, resolve_output_folder(spark, output_dir)
    ).rows


def panel_from_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, then derive skill demand by sector and management level from it."""
    folder = resolve_output_folder(spark, output_dir)
    fact = write_fact(*read_postings_and_skills(spark, data_dir), folder)
    config = PanelConfig(dims=("naics2", "occ_type"), years=get_delivered_years(2023))
    return export_panel(build_panel_from_fact(fact, config), folder).rows


def panel_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel by sector and occupation family, and load it back from the text alone."""
    folder = resolve_output_folder(spark, output_dir)
    schema = _run_panel_job(
        spark, data_dir, folder, PanelConfig(dims=("naics2", "soc2"))
    ).shape
    return union_panel_tables(read_panel_tables(spark, folder, schema), schema).rows


def panel_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """A restart drill: leave the panel by occupation family half-way through 2015, then resume."""
    inputs = read_postings_and_skills(spark, data_dir)
    config = PanelConfig(dims=("soc2",))
    store = PanelStore(spark, resolve_output_folder(spark, output_dir), config)
    store.load(*inputs, get_delivered_years(2014), load_no=1)
    store.stage(*inputs, [2015], load_no=1, tables=store.shape.tables[:3])
    store.resume(*inputs, attempt=2, years_per_step=len(config.years))
    return store.rows().withColumnRenamed("load_no", "attempt")


def panel_year_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the panel by sector through June 2020, then upsert the years 2020 to 2023."""
    inputs = read_postings_and_skills(spark, data_dir)
    config = PanelConfig(dims=("naics2",), years=get_delivered_years(2023))
    store = PanelStore(spark, resolve_output_folder(spark, output_dir), config)
    store.load(*inputs, get_delivered_years(2020), load_no=1, last_month=202006)
    store.load(*inputs, range(2020, 2024), load_no=2)
    return store.rows()


def panel_revision_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored main panel for redelivered months and return the row-level diff."""
    archives = read_table(spark, data_dir, "feed_archives")
    folder = resolve_output_folder(spark, output_dir)
    return revise_panel_for_redeliveries(archives, PanelConfig(), folder)
