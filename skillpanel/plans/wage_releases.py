"""Refresh the cached wage survey from its yearly zipped releases."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.functions.periods import release_year
from skillpanel.operators.wages import FIRST_LABELLED_YEAR, SURVEY_YEARS, clean_survey
from skillpanel.plans.reports import write_report
from skillpanel.runtime import run_concurrently
from skillpanel.sources.archives import MISSING_COLUMNS, unpack_archives
from skillpanel.sources.layouts import WAGE_RELEASE_LAYOUT
from skillpanel.sources.side_files import read_survey_cache, write_survey_cache
from skillpanel.sources.unzip import SOUND


def refresh_survey(
    releases: DataFrame, cache_dir: str, years: Collection[int] = SURVEY_YEARS
) -> DataFrame:
    """Clean and union the releases for the given years, overwrite the cache, and read it back.

    Releases that are for other years, are corrupt or have no national table are reported in
    ``refused_releases``.
    """
    if unsupported_years := sorted(set(years) - set(SURVEY_YEARS)):
        supported_range = f"{SURVEY_YEARS[0]} to {SURVEY_YEARS[-1]}"
        raise InputError(
            f"the wage survey's layout is known for {supported_range}, not for {unsupported_years}"
        )
    releases_with_year = releases.withColumn(
        "survey_year", release_year(F.col("file_path"))
    )
    is_requested = F.coalesce(F.col("survey_year").isin(*years), F.lit(False))
    unpacked = unpack_archives(
        releases_with_year.filter(is_requested), WAGE_RELEASE_LAYOUT
    ).checkpointed()

    # The group column, whose name depends on the year, is needed to tell totals from occupations.
    group_header = F.expr(
        f"if(survey_year < {FIRST_LABELLED_YEAR}, 'GROUP', 'OCC_GROUP')"
    )
    reject_reason = F.when(F.col("status") != SOUND, F.col("status")).when(
        ~F.array_contains("header", group_header), MISSING_COLUMNS
    )
    invalid_releases = (
        unpacked.verdicts().select("file_path", reject_reason.alias("reason")).dropna()
    )
    skipped_releases = releases_with_year.filter(~is_requested).selectExpr(
        "file_path", "'other_year' AS reason"
    )
    survey = clean_survey(
        unpacked.without(invalid_releases.select("file_path")).records()
    )

    spark = releases.sparkSession
    writes = [
        partial(write_survey_cache, survey, cache_dir),
        partial(
            write_report,
            invalid_releases.unionByName(skipped_releases),
            cache_dir,
            "refused_releases",
        ),
    ]
    run_concurrently(spark, writes)
    return read_survey_cache(spark, cache_dir)
