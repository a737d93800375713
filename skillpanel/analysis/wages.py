"""Analysis of advertised, predicted and survey wages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.functions.text import known_number
from skillpanel.operators.demand import count_distinct_postings
from skillpanel.operators.lookups import left_join_skewed
from skillpanel.operators.moments import (
    merge_moments,
    running_moments,
    sample_std,
    state_aggregates,
)
from skillpanel.operators.ordering import exact_percentiles, with_running_totals
from skillpanel.operators.postings import (
    POSTING_KEY,
    filter_civilian,
    select_complete_postings,
    filter_non_null,
    filter_with_posting_id,
    select_keyed_postings,
    filter_valid_pay,
)
from skillpanel.operators.skills import build_baskets, clean_skills, collapse_duplicates
from skillpanel.operators.wages import (
    in_survey_years,
    filter_published_wages,
    get_survey_employment,
)


def select_positive_wages(postings: DataFrame, *columns: str) -> DataFrame:
    """Select the key, ``wage_a`` and ``columns`` from civilian postings with a positive wage."""
    wages = select_keyed_postings(
        filter_non_null(filter_valid_pay(filter_civilian(postings)), *columns),
        *columns,
        "wage_a",
    )
    return wages.filter("wage_a > 0")


def wage_percentiles(postings: DataFrame) -> DataFrame:
    """Compute exact 10th, 50th and 90th percentiles of advertised wages by occupation and year."""
    wages = select_keyed_postings(
        filter_valid_pay(filter_civilian(postings)), "soc6", "t", "wage_a"
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles = exact_percentiles(wages, ["soc6", "t"], "wage_a", quantiles)
    return percentiles.withColumn("spread", F.try_divide("p90", "p10"))


def running_wage_moments(postings: DataFrame) -> DataFrame:
    """The moment state of an occupation family's pay after each posting, by month and id."""
    wages = select_keyed_postings(
        filter_non_null(filter_valid_pay(postings), "soc2"), "soc2", "wage_a"
    )
    states = running_moments(wages, ["soc2"], [*POSTING_KEY, "wage_a"], "wage_a")
    return states.select("soc2", "n", *POSTING_KEY, "wage_a", "mean", "m2")


def compute_skill_wage_premium(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute each skill's mean wage and its premium relative to the occupation-year mean."""
    wages = select_positive_wages(postings, "soc6", "t").withColumn(
        "market", F.struct("soc6", "t")
    )
    market_means = wages.groupBy("market").agg(
        F.count("*").alias("n"), F.avg("wage_a").alias("norm")
    )
    per_posting = (
        left_join_skewed(wages, market_means, "market")
        .groupBy(*POSTING_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(wage_a) AS pay"),
            F.expr("sum(wage_a / norm) AS relative_pay"),
        )
    )
    return (
        per_posting.join(
            build_baskets(clean_skills(skills, ["skill"])), list(POSTING_KEY)
        )
        .withColumn("skill", F.explode("items"))
        .groupBy("skill")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(pay) / sum(n) AS wage_mean"),
            F.expr("sum(relative_pay) / sum(n) AS premium"),
        )
    )


def _select_wage_estimates(raw_df: DataFrame, output_col: str) -> DataFrame:
    return filter_with_posting_id(raw_df).select(
        "posting_id", known_number(F.col("pred_wage")).alias(output_col)
    )


def _sum_pairwise_abs_diffs(estimates: DataFrame) -> DataFrame:
    """Sum ``|pred_1 - pred_2|`` over all estimate pairs per posting, without a cross join.

    In sorted order, each estimate is added once per smaller estimate in the other table and
    subtracted once per larger one.
    """
    histogram = (
        estimates.groupBy("posting_id", F.coalesce("pred_1", "pred_2").alias("wage"))
        .agg(F.expr("count(pred_1) AS n1"), F.expr("count(pred_2) AS n2"))
        .filter("wage IS NOT NULL")
    )
    cumulative_counts = with_running_totals(
        histogram, ["posting_id"], ["wage"], ["n1", "n2"]
    )
    weight_sql = (
        "n1 * (2 * n2_before + n2 - n2_total) + n2 * (2 * n1_before + n1 - n1_total)"
    )
    return cumulative_counts.groupBy("posting_id").agg(
        F.expr(f"sum(wage * ({weight_sql})) AS gaps")
    )


def predicted_wage_summary(
    postings: DataFrame, first_estimates: DataFrame, second_estimates: DataFrame
) -> DataFrame:
    """Summarize two wage estimate tables and their mean absolute gap by occupation and year.

    The result matches a three-way inner join in which duplicate ids fan out. That join is never
    materialized: each posting contributes moment states weighted by its number of row combinations.
    """
    estimates = (
        _select_wage_estimates(first_estimates, "pred_1").withColumn(
            "in_first", F.lit(True)
        )
    ).unionByName(
        _select_wage_estimates(second_estimates, "pred_2"), allowMissingColumns=True
    )
    per_id = estimates.groupBy("posting_id").agg(
        F.expr("count(in_first) AS rows_1"),
        F.expr("count_if(in_first IS NULL) AS rows_2"),
        *state_aggregates("pred_1", "first_"),
        *state_aggregates("pred_2", "second_"),
    )
    matched = (
        collapse_duplicates(
            select_keyed_postings(filter_civilian(postings), "soc6", "t").drop("ym")
        )
        .join(per_id.filter("rows_1 > 0 AND rows_2 > 0"), "posting_id")
        .join(_sum_pairwise_abs_diffs(estimates), "posting_id", "left")
    )
    states = matched.selectExpr(
        "soc6",
        "t",
        """stack(4,
            'rows', copies * rows_1 * rows_2, 0D, 0D,
            'pred_1', copies * rows_2 * first_n, first_mean, copies * rows_2 * first_m2,
            'pred_2', copies * rows_1 * second_n, second_mean, copies * rows_1 * second_m2,
            'gap', copies * first_n * second_n, try_divide(gaps, first_n * second_n), 0D
        ) AS (measure, n, mean, m2)""",
    )
    merged = merge_moments(states, ["soc6", "t", "measure"]).withColumn(
        "std", sample_std()
    )
    pivot_columns = {
        "n": ("rows", "n"),
        "pred_1_mean": ("pred_1", "mean"),
        "pred_1_std": ("pred_1", "std"),
        "pred_2_mean": ("pred_2", "mean"),
        "pred_2_std": ("pred_2", "std"),
        "mean_abs_gap": ("gap", "mean"),
    }
    return merged.groupBy("soc6", "t").agg(
        *[
            F.expr(f"max(if(measure = '{measure}', {statistic}, NULL)) AS {name}")
            for name, (measure, statistic) in pivot_columns.items()
        ]
    )


def compare_wage_sources(
    postings: DataFrame, estimates: DataFrame, wage_survey: DataFrame
) -> DataFrame:
    """Compare mean advertised, predicted and survey annual wages by occupation and year."""
    predicted = (
        _select_wage_estimates(estimates, "wage")
        .groupBy("posting_id")
        .agg(F.avg("wage").alias("wage"))
    )
    surveyed = (
        filter_published_wages(wage_survey)
        .groupBy(F.col("occ_code").alias("soc"), F.col("survey_year").alias("t"))
        .agg(F.avg("a_mean").alias("survey_mean"))
    )
    advertised = (
        select_keyed_postings(
            filter_non_null(filter_valid_pay(postings), "soc"), "soc", "t", "wage_a"
        )
        .groupBy("posting_id", "soc", "t")
        .agg(F.expr("count(*) AS n"), F.expr("sum(wage_a) AS pay"))
    )
    return (
        advertised.join(predicted, "posting_id", "left")
        .groupBy("soc", "t")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(pay) / sum(n) AS ad_mean"),
            F.expr("sum(n * wage) / sum(if(wage IS NULL, NULL, n)) AS pred_mean"),
        )
        .join(surveyed, ["soc", "t"], "left")
        .withColumn("ad_to_survey", F.try_divide("ad_mean", "survey_mean"))
    )


def compare_postings_to_employment(
    postings: DataFrame, wage_survey: DataFrame
) -> DataFrame:
    """Compute each occupation's ratio of posting share to employment share per survey year."""
    survey_year_postings = postings.filter(in_survey_years())
    complete_postings = select_complete_postings(
        survey_year_postings, "posting_id", "t", "soc"
    )
    year_window = Window.partitionBy("t")
    return (
        count_distinct_postings(complete_postings, ["t", "soc"], "n_postings")
        .join(get_survey_employment(wage_survey), ["t", "soc"], "full")
        .fillna({"n_postings": 0})
        .withColumn(
            "posting_share",
            F.try_divide("n_postings", F.sum("n_postings").over(year_window)),
        )
        .withColumn(
            "emp_share",
            F.try_divide("employment", F.sum("employment").over(year_window)),
        )
        .withColumn("representation", F.try_divide("posting_share", "emp_share"))
    )
