"""The posting-skill fact table, cleaned and joined once for panels over any of its dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.functions.periods import in_months
from skillpanel.operators.demand import aggregate_stored_panel_cells
from skillpanel.operators.postings import select_keyed_postings
from skillpanel.operators.skills import (
    BREADTH_COLUMNS,
    NAME_COLUMNS,
    explode_mentions,
    join_profiles,
)
from skillpanel.plans.config import PanelConfig
from skillpanel.plans.panel import build_panel_from_cells, with_period
from skillpanel.plans.panel_tables import Panel, PanelSchema
from skillpanel.runtime import sized_for
from skillpanel.sources.tables import store_table

FACT_DIMENSIONS = (
    "soc6",
    "soc4",
    "soc2",
    "occ_type",
    "naics3",
    "naics2",
    "employer",
    "fips",
)
# Duplicates are exploded in chunks of this size to keep the sequence arrays small.
_EXPLODE_CHUNK_SIZE = 10_000


def build_fact(raw_postings: DataFrame, raw_skills: DataFrame) -> DataFrame:
    """Return one row per pair of posting row and skill row with the same id and month.

    Postings with null dimensions are kept. The tables are joined once, with duplicates tracked in
    ``copies``. The evenly sized join tasks also expand the duplicates again, so the expanded rows
    are never shuffled.
    """
    postings = select_keyed_postings(raw_postings, "t", *FACT_DIMENSIONS)
    profiles = join_profiles(postings, raw_postings, raw_skills)
    return (
        explode_mentions(profiles)
        .withColumn(
            "done", F.expr(f"explode(sequence(0L, copies - 1, {_EXPLODE_CHUNK_SIZE}L))")
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(1L, least(copies - done, {_EXPLODE_CHUNK_SIZE})))"
            ),
        )
        .select(
            "posting_id", "ym", "t", *FACT_DIMENSIONS, *NAME_COLUMNS, *BREADTH_COLUMNS
        )
    )


def write_fact(
    raw_postings: DataFrame, raw_skills: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``fact`` table, partitioned by year, and return the stored table."""
    return store_table(build_fact(raw_postings, raw_skills), output_dir, "fact", ["t"])


def build_panel_from_fact(fact: DataFrame, config: PanelConfig) -> Panel:
    """Build the panel from the stored fact table, without cleaning or joining the raw tables."""
    if config.ad_wages or not set(config.dims) <= set(FACT_DIMENSIONS):
        raise InputError(
            f"the fact table has no wages and only {', '.join(FACT_DIMENSIONS)}"
        )
    rows = fact.filter(F.col("t").isin(*config.years) & in_months(config.file_months))
    exclusions = {
        "soc": ("soc2", config.exclude_soc2),
        "naics3": ("naics2", config.exclude_naics2),
    }
    for required_col in config.required:
        filter_col, excluded = exclusions.get(required_col, (required_col, ()))
        rows = rows.filter(
            F.col(filter_col).isNotNull() & ~F.col(filter_col).isin(*excluded)
        )
    rows = with_period(rows, config).selectExpr("*", "1L AS copies", "1L AS n_joined")
    with sized_for(fact.sparkSession, rows.count()):
        return build_panel_from_cells(
            aggregate_stored_panel_cells(rows, config.dims), PanelSchema(config)
        )
