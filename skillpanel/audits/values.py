"""Value-level audits: missing values, malformed codes and hierarchy conflicts."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.functions.codes import is_well_formed_soc
from skillpanel.functions.periods import year_of
from skillpanel.functions.text import is_number_marker, is_text_marker, known_text
from skillpanel.operators.postings import posting_column
from skillpanel.operators.skills import NAME_COLUMNS, clean_skills
from skillpanel.operators.wages import filter_detailed_occupations
from skillpanel.runtime import repartition_if_small


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count rows, nulls, missing-value markers and other distinct values per year and column.

    Columns of the same type are unpivoted and aggregated together, so each is scanned once and no
    numeric column is cast to string.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in raw_df.drop("ym").dtypes:
        columns_by_type[dtype].append(name)
    with_year = repartition_if_small(raw_df.withColumn("t", year_of(F.col("ym"))), "t")
    histograms = []
    for dtype, columns in columns_by_type.items():
        is_marker = is_text_marker if dtype == "string" else is_number_marker
        unpivoted = with_year.unpivot("t", columns, "column_name", "value")
        counts = unpivoted.groupBy("t", "column_name", "value").count()
        histograms.append(
            counts.withColumn("is_marker", is_marker(F.col("value"))).drop("value")
        )
    return (
        reduce(DataFrame.unionByName, histograms)
        .groupBy("t", "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(is_marker IS NULL, count, 0)) AS n_null"),
            F.expr("sum(if(is_marker, count, 0)) AS n_marker"),
            F.expr("count_if(NOT is_marker) AS n_distinct"),
        )
    )


def union_with_table_name(
    postings_report: DataFrame, skills_report: DataFrame
) -> DataFrame:
    """Union the audit results of both input tables, adding a ``table_name`` column."""
    return postings_report.selectExpr("'postings' AS table_name", "*").unionByName(
        skills_report.selectExpr("'posting_skills' AS table_name", "*")
    )


def profile_missing_values(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Run :func:`profile_columns` on both input tables and union the results."""
    return union_with_table_name(profile_columns(postings), profile_columns(skills))


def validate_codes(postings: DataFrame) -> DataFrame:
    """Count checked and failed posting rows per year for each SOC, NAICS and FIPS check."""
    naics = {depth: posting_column(f"naics{depth}") for depth in (3, 4, 5, 6)}
    is_three_digits = F.coalesce(naics[3].between(100, 999), F.lit(False))
    expected_fips = F.concat(
        posting_column("fips_state"), posting_column("fips_county")
    )
    # A check evaluates to null on rows it does not apply to.
    checks = {
        "soc": is_well_formed_soc(posting_column("soc")),
        "naics3": F.when(
            ~is_text_marker(F.col("naics3").cast("string")), is_three_digits
        ),
        **{
            f"naics{depth}": F.floor(naics[depth] / 10) == naics[depth - 1]
            for depth in (4, 5, 6)
        },
        "fips": known_text(F.col("fips")) == expected_fips,
    }
    results = postings.select(
        posting_column("t").alias("t"),
        *[passed.alias(name) for name, passed in checks.items()],
    )
    return (
        results.unpivot("t", list(checks), "check_name", "passed")
        .groupBy("t", "check_name")
        .agg(
            F.expr("count(passed) AS n_checked"),
            F.expr("count_if(NOT passed) AS n_failed"),
        )
    )


def find_hierarchy_conflicts(skills: DataFrame) -> DataFrame:
    """List the parents of each skill or cluster that has several, flagging the most frequent."""
    paths = (
        clean_skills(skills)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(ym) AS first_ym"),
            F.expr("max(ym) AS last_ym"),
        )
    )
    edges = paths.selectExpr(
        """stack(2, 'skill', skill, skill_cluster, 'cluster', skill_cluster, skill_family)
           AS (link_kind, child, parent)""",
        "n",
        "first_ym",
        "last_ym",
    )
    child_window = Window.partitionBy("link_kind", "child")
    return (
        edges.dropna()
        .groupBy("link_kind", "child", "parent")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("min(first_ym) AS first_ym"),
            F.expr("max(last_ym) AS last_ym"),
        )
        .withColumn(
            "is_main",
            F.row_number().over(child_window.orderBy(F.desc("n"), "parent")) == 1,
        )
        .withColumn("n_parents", F.count("*").over(child_window))
        .filter("n_parents > 1")
        .drop("n_parents")
    )


def survey_coverage(wage_survey: DataFrame) -> DataFrame:
    """Count detailed occupations and workers with and without a published hourly wage, per year."""
    return (
        filter_detailed_occupations(wage_survey)
        .fillna({"tot_emp": 0})
        .groupBy("survey_year")
        .agg(
            F.expr("count(h_mean) AS n_with_wage"),
            F.expr("count_if(h_mean IS NULL) AS n_without_wage"),
            F.expr("sum(if(h_mean IS NULL, 0, tot_emp)) AS emp_with_wage"),
            F.expr("sum(if(h_mean IS NULL, tot_emp, 0)) AS emp_without_wage"),
        )
        .selectExpr(
            "*",
            "try_divide(emp_with_wage, emp_with_wage + emp_without_wage) AS covered_share",
        )
    )
