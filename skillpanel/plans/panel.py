"""Build the skill-demand panel: clean and join postings and skills, then aggregate by entity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.analysis.employers import with_employer_groups
from skillpanel.errors import require_columns
from skillpanel.functions.periods import in_months, format_month, year_of
from skillpanel.functions.text import strip_controls
from skillpanel.operators.demand import (
    PERIOD,
    build_demand_rows,
    aggregate_panel_cells,
    build_summary_rows,
)
from skillpanel.operators.postings import (
    POSTING_KEY,
    exclude_values,
    filter_non_null,
    select_keyed_postings,
    filter_valid_pay,
    get_source_columns,
)
from skillpanel.operators.skills import (
    NAME_COLUMNS,
    collapse_duplicates,
    explode_mentions,
    join_profiles,
)
from skillpanel.operators.wages import join_predicted_wages, join_survey_wages
from skillpanel.plans.config import MONTHLY, PanelConfig
from skillpanel.plans.panel_tables import (
    ADVERTISED_WAGE_COLUMNS,
    PERIOD_ONLY_MEASURES,
    Panel,
    PanelSchema,
    export_panel,
)
from skillpanel.plans.reports import write_report
from skillpanel.runtime import materialize, run_concurrently, sized_for
from skillpanel.sources import files


@dataclass(frozen=True)
class WageSources:
    """Optional wage inputs. Each one restricts the panel to the postings that it covers.

    ``predicted`` holds tables of estimates by posting id; ``survey`` is a cleaned wage survey.
    """

    predicted: Sequence[DataFrame] = ()
    survey: DataFrame | None = None


NO_WAGE_SOURCES = WageSources()


def _get_carried_columns(config: PanelConfig, wages: WageSources) -> list[str]:
    columns = [*config.dims, *(ADVERTISED_WAGE_COLUMNS if config.ad_wages else ())]
    return columns if wages.survey is None or "soc" in columns else [*columns, "soc"]


def get_input_columns(
    config: PanelConfig, wages: WageSources = NO_WAGE_SOURCES
) -> set[str]:
    """Return the raw posting columns that a run reads."""
    return get_source_columns(
        [*POSTING_KEY, *config.required, *_get_carried_columns(config, wages)]
    )


def with_period(df: DataFrame, config: PanelConfig) -> DataFrame:
    """Add the period column ``t``: the source file's year, or its month in a monthly panel."""
    return df.withColumn(
        "t", F.col("ym") if config.grain == MONTHLY else year_of(F.col("ym"))
    )


def prepare_postings(
    raw_postings: DataFrame, config: PanelConfig, wages: WageSources = NO_WAGE_SOURCES
) -> DataFrame:
    """Filter postings to the panel's scope and select their key, period, dimensions and wages."""
    if "employer_group" in config.dims:
        raw_postings = with_employer_groups(raw_postings)
    require_columns(raw_postings, get_input_columns(config, wages), "the postings")
    filtered = filter_non_null(
        raw_postings.filter(in_months(config.file_months)), *config.required
    )
    if "soc" in config.required:
        filtered = exclude_values(filtered, "soc2", config.exclude_soc2)
    if "naics3" in config.required:
        filtered = exclude_values(filtered, "naics2", config.exclude_naics2)
    if config.ad_wages:
        filtered = filter_valid_pay(filtered)
    postings = select_keyed_postings(filtered, *_get_carried_columns(config, wages))
    if config.strip_employer_controls and "employer" in config.dims:
        postings = postings.withColumn("employer", strip_controls(F.col("employer")))
    if wages.survey is not None:
        postings = join_survey_wages(postings, wages.survey).drop(
            "a_mean", "h_mean", "emp_share"
        )
    if wages.predicted:
        postings = join_predicted_wages(collapse_duplicates(postings), wages.predicted)
    return with_period(postings, config)


def aggregate_panel(fact: DataFrame, schema: PanelSchema) -> Panel:
    """Aggregate the fact rows into cells in a single scan and build the long-format panel."""
    return build_panel_from_cells(
        aggregate_panel_cells(fact, schema.config.dims, schema.wages), schema
    )


def build_panel_from_cells(cells: DataFrame, schema: PanelSchema) -> Panel:
    """Materialize the cells, partitioned by ``kind``, and derive the long-format panel."""
    dims = schema.config.dims
    cells = materialize(cells, partition_by=["kind"])
    summaries = build_summary_rows(cells, dims, schema.wages)
    if schema.survey_wages:
        is_period = F.col("row_kind") == PERIOD
        summaries = summaries.withColumns(
            {name: F.when(is_period, F.col(name)) for name in PERIOD_ONLY_MEASURES}
        )
    panel_df = build_demand_rows(cells, dims).unionByName(
        summaries, allowMissingColumns=True
    )
    return Panel(panel_df.selectExpr(*schema.columns), schema, cells.count())


def join_panel_inputs(
    raw_postings: DataFrame,
    raw_skills: DataFrame,
    config: PanelConfig,
    wages: WageSources = NO_WAGE_SOURCES,
    row_counts: Sequence[int] = (),
) -> DataFrame:
    """Join postings to skills for the configured months, after checking for skewed posting ids.

    Postings without skills, and skills filed in a different month from their posting, are dropped.
    ``row_counts`` gives the row counts of both raw tables in those months, if already known.
    """
    postings = prepare_postings(raw_postings, config, wages)
    require_columns(raw_skills, [*POSTING_KEY, *NAME_COLUMNS], "the skill rows")
    month_filter = in_months(config.file_months)
    joined = join_profiles(
        postings,
        raw_postings.filter(month_filter),
        raw_skills.filter(month_filter),
        counts=row_counts,
    )
    return explode_mentions(joined)


def build_panel(
    raw_postings: DataFrame,
    raw_skills: DataFrame,
    config: PanelConfig,
    wages: WageSources = NO_WAGE_SOURCES,
) -> Panel:
    """Compute the panel for the configured months in one pass over :func:`join_panel_inputs`.

    Parallelism scales with the input row count, because high-cardinality dimensions produce about
    as many cells as input rows.
    """
    schema = PanelSchema(config, survey_wages=wages.survey is not None)
    require_columns(raw_postings, ["ym"], "the postings")
    require_columns(raw_skills, ["ym"], "the skill rows")
    spark = raw_postings.sparkSession
    month_filter = in_months(config.file_months)
    row_counts = run_concurrently(
        spark, [df.filter(month_filter).count for df in (raw_postings, raw_skills)]
    )
    with sized_for(spark, sum(row_counts)):
        return aggregate_panel(
            join_panel_inputs(raw_postings, raw_skills, config, wages, row_counts),
            schema,
        )


def months_without_predicted_wages(
    raw_postings: DataFrame, predicted_wages: Sequence[DataFrame], config: PanelConfig
) -> DataFrame:
    """Return the configured months that have postings, but none in every predicted wage table."""
    postings = raw_postings.filter(in_months(config.file_months))
    matched = join_predicted_wages(
        select_keyed_postings(postings).distinct(), predicted_wages
    )
    months = postings.select("ym").distinct()
    missing_months = months.join(matched.select("ym").distinct(), "ym", "left_anti")
    return missing_months.select(format_month(F.col("ym")).alias("month"))


def get_report_folder(output_dir: str, config: PanelConfig) -> str:
    """Return the folder for a run's reports and rejected input, separate from the panel tables."""
    return files.join(output_dir, "reports", config.table_prefix + config.folder_name)


def run_panel(
    raw_postings: DataFrame,
    raw_skills: DataFrame,
    config: PanelConfig,
    output_dir: str,
    wages: WageSources = NO_WAGE_SOURCES,
) -> Panel:
    """Build a panel and overwrite its eight tables in ``<output_dir>/<config.folder_name>``."""
    panel = build_panel(raw_postings, raw_skills, config, wages)
    if wages.predicted:
        missing_months = months_without_predicted_wages(
            raw_postings, wages.predicted, config
        )
        write_report(
            missing_months,
            get_report_folder(output_dir, config),
            "months_without_predicted_wages",
        )
    return export_panel(panel, output_dir)
