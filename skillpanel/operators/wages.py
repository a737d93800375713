"""Clean the national wage survey, and join survey and predicted wages to postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.errors import require_columns
from skillpanel.functions.periods import year_of
from skillpanel.functions.text import parse_digits, parse_number
from skillpanel.operators.postings import filter_with_posting_id

# Survey years with a known schema, and the first year that labels rows as "detailed".
SURVEY_YEARS = range(2010, 2019)
FIRST_LABELLED_YEAR = 2012


def in_survey_years() -> Column:
    """Return a predicate for whether ``ym`` falls in a year covered by the wage survey."""
    return F.col("ym").between(SURVEY_YEARS[0] * 100, SURVEY_YEARS[-1] * 100 + 99)


def filter_detailed_occupations(raw_survey: DataFrame) -> DataFrame:
    """Keep the detailed occupation rows of the supported years. Suppressed values become null."""
    year = F.col("survey_year")
    is_detailed = F.when(year < FIRST_LABELLED_YEAR, F.col("grp").isNull()).otherwise(
        F.col("occ_group") == "detailed"
    )
    return raw_survey.filter(
        year.between(SURVEY_YEARS[0], SURVEY_YEARS[-1]) & is_detailed
    ).select(
        "survey_year",
        "occ_code",
        "occ_title",
        parse_digits(F.col("tot_emp"), max_digits=12).alias("tot_emp"),
        parse_number(F.col("h_mean")).alias("h_mean"),
        parse_number(F.col("a_mean")).alias("a_mean"),
    )


def filter_published_wages(raw_survey: DataFrame) -> DataFrame:
    """Keep the detailed occupation rows that have both an hourly and an annual mean wage."""
    return filter_detailed_occupations(raw_survey).filter(
        "h_mean IS NOT NULL AND a_mean IS NOT NULL"
    )


def clean_survey(raw_survey: DataFrame) -> DataFrame:
    """Return the rows with published wages, each with its share of their yearly employment."""
    year_total = F.sum("tot_emp").over(Window.partitionBy("survey_year"))
    published = filter_published_wages(raw_survey).withColumn(
        "year_tot_emp", year_total
    )
    return published.withColumn("emp_share", F.try_divide("tot_emp", "year_tot_emp"))


def get_survey_employment(raw_survey: DataFrame) -> DataFrame:
    """Return ``employment`` by year ``t`` and occupation ``soc``, where published."""
    published = filter_published_wages(raw_survey).selectExpr(
        "survey_year AS t", "occ_code AS soc", "tot_emp"
    )
    return (
        published.dropna().groupBy("t", "soc").agg(F.sum("tot_emp").alias("employment"))
    )


def join_survey_wages(postings: DataFrame, survey: DataFrame) -> DataFrame:
    """Join the cleaned wage survey on ``soc`` and year, adding wages weighted by employment share.

    Postings without a matching survey row are dropped. ``postings`` may be a streaming DataFrame.
    """
    survey_wages = survey.selectExpr(
        "occ_code AS soc",
        "survey_year",
        "a_mean",
        "h_mean",
        "emp_share",
        "a_mean * emp_share AS wage_a_weighted",
        "h_mean * emp_share AS wage_h_weighted",
    )
    with_year = postings.withColumn("survey_year", year_of(F.col("ym")))
    return with_year.join(survey_wages, ["soc", "survey_year"]).drop("survey_year")


def join_predicted_wages(
    postings: DataFrame, estimates: Sequence[DataFrame]
) -> DataFrame:
    """Keep postings found in every estimates table, multiplying ``copies`` by the match count."""
    if "copies" not in postings.columns:
        postings = postings.withColumn("copies", F.lit(1))
    for table in estimates:
        require_columns(table, ["posting_id"], "the predicted wages")
        id_counts = (
            filter_with_posting_id(table)
            .groupBy("posting_id")
            .agg(F.count("*").alias("listings"))
        )
        matched = postings.join(id_counts, "posting_id")
        postings = matched.withColumn("copies", F.expr("copies * listings")).drop(
            "listings"
        )
    return postings
