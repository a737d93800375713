"""Skill demand trends over time. "Previous year" always means the preceding calendar year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.functions.periods import from_month_index, to_month_index, year_of
from skillpanel.operators.demand import (
    with_previous_year,
    count_distinct_postings,
    count_postings_per_item,
)
from skillpanel.operators.lookups import left_join_skewed
from skillpanel.operators.postings import filter_civilian, select_keyed_postings
from skillpanel.operators.skills import (
    SKILL,
    clean_skills,
    explode_mentions,
    join_profiles,
    join_posting_columns,
)
from skillpanel.runtime import materialize


def compute_skill_share_trend(skills: DataFrame) -> DataFrame:
    """Compute each skill's share of postings in the current and previous year.

    A skill gets a zero-count row in the year it disappears.
    """
    skills_with_year = clean_skills(skills, ["skill"]).withColumn(
        "t", year_of(F.col("ym"))
    )
    counts = materialize(count_postings_per_item(skills_with_year, ["t"], "skill"))
    totals = counts.filter("skill IS NULL")
    yoy_totals = with_previous_year(totals, [], "n").toDF("t", "size", "old_size")
    return (
        with_previous_year(counts.filter("skill IS NOT NULL"), ["skill"], "n")
        .join(yoy_totals.filter("size IS NOT NULL"), "t")
        .selectExpr(
            "skill",
            "t",
            "coalesce(current, 0) AS n",
            "n / size AS posting_share",
            "coalesce(previous, 0) / old_size AS previous_share",
            "try_divide(posting_share, previous_share) AS growth",
        )
        .withColumn("first_year", F.min("t").over(Window.partitionBy("skill")))
    )


def compute_occupation_skill_change(
    postings: DataFrame, skills: DataFrame
) -> DataFrame:
    """Compare each occupation's weighted skill mix with that of the previous year."""
    occupations = select_keyed_postings(filter_civilian(postings), "soc6", "t")
    profiles = join_profiles(occupations, postings, skills, [SKILL])
    weights = (
        explode_mentions(profiles)
        .groupBy("soc6", "skill", "t")
        .agg(F.expr("sum(copies / s_n) AS weight"))
    )
    occupation_year_window = Window.partitionBy("soc6", "t")
    shares = with_previous_year(weights, ["soc6", "skill"], "weight").withColumns(
        {
            name: F.col(name) / F.sum(name).over(occupation_year_window)
            for name in ("current", "previous")
        }
    )
    changes = shares.groupBy("soc6", "t").agg(
        F.expr("""coalesce(sum(current * previous), 0)
               / sqrt(sum(current * current) * sum(previous * previous)) AS cosine"""),
        F.expr("sum(least(coalesce(current, 0), coalesce(previous, 0))) AS overlap"),
        F.expr("count_if(previous IS NULL) AS n_added"),
        F.expr("count_if(current IS NULL) AS n_dropped"),
        F.expr("count(current * previous) AS n_kept"),
    )
    return changes.filter("cosine IS NOT NULL")


def compute_shift_share(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute a year-over-year shift-share decomposition of demand for each skill family.

    Demand is evaluated for each combination of current or previous occupation mix and rates.
    ``share_old_mix - share_before`` is the within-occupation effect, and ``share_old_rates -
    share_before`` is the mix effect. Only occupations with postings in both years are included.
    """
    families = clean_skills(skills, ["skill_family"])
    joined = join_posting_columns(filter_civilian(postings), families, "soc6", "t")
    counts = count_postings_per_item(joined, ["soc6", "t"], "skill_family")
    yoy_counts = materialize(with_previous_year(counts, ["soc6", "skill_family"], "n"))
    year_window = Window.partitionBy("t")
    occupation_mix = (
        yoy_counts.filter("skill_family IS NULL AND current > 0 AND previous > 0")
        .selectExpr("soc6", "t", "current AS size", "previous AS old_size")
        .withColumn("mix", F.col("size") / F.sum("size").over(year_window))
        .withColumn("old_mix", F.col("old_size") / F.sum("old_size").over(year_window))
    )
    rates = (
        yoy_counts.filter("skill_family IS NOT NULL")
        .fillna(0)
        .join(occupation_mix, ["soc6", "t"])
        .selectExpr("*", "current / size AS rate", "previous / old_size AS old_rate")
    )
    return rates.groupBy("t", "skill_family").agg(
        F.expr("sum(old_mix * old_rate) AS share_before"),
        F.expr("sum(mix * rate) AS share_after"),
        F.expr("sum(old_mix * rate) AS share_old_mix"),
        F.expr("sum(mix * old_rate) AS share_old_rates"),
    )


def compute_monthly_cluster_demand(skills: DataFrame) -> DataFrame:
    """Count distinct postings ``n`` per ``month`` index and cluster; a null cluster is the total."""
    counts = count_postings_per_item(
        clean_skills(skills, ["skill_cluster"]), ["ym"], "skill_cluster"
    )
    return materialize(
        counts.select(to_month_index(F.col("ym")).alias("month"), "skill_cluster", "n")
    )


def compute_rolling_cluster_demand(skills: DataFrame) -> DataFrame:
    """Compute monthly and trailing 12-month demand per cluster, gap-filled from its first month."""
    monthly = compute_monthly_cluster_demand(skills)
    counts = monthly.filter("skill_cluster IS NOT NULL")
    last_month = monthly.agg(F.max("month")).scalar()
    month_spine = (
        counts.groupBy("skill_cluster")
        .agg(F.min("month").alias("first_month"))
        .withColumn("last_month", last_month)
        .selectExpr(
            "skill_cluster", "explode(sequence(first_month, last_month)) AS month"
        )
    )
    trailing_totals = (
        monthly.filter("skill_cluster IS NULL")
        .selectExpr("explode(sequence(month, month + 11)) AS month", "n")
        .groupBy("month")
        .agg(F.sum("n").alias("all_12m"))
    )
    trailing_window = (
        Window.partitionBy("skill_cluster").orderBy("month").rowsBetween(-11, 0)
    )
    return (
        month_spine.join(counts, ["skill_cluster", "month"], "left")
        .fillna({"n": 0})
        .withColumn("n_12m", F.sum("n").over(trailing_window))
        .join(trailing_totals, "month", "left")
        .withColumn("ym", from_month_index(F.col("month")))
        .selectExpr("skill_cluster", "ym", "n", "n_12m", "n_12m / all_12m AS share_12m")
    )


def restate_cluster_demand(skills: DataFrame) -> DataFrame:
    """Count yearly postings per cluster, as originally reported and restated to current clusters.

    A skill's current cluster is the one with the most postings in the latest year it was
    classified. ``n_gained`` counts postings included only in the restated figure, and ``n_lost``
    those included only in the original.
    """
    skills_with_year = clean_skills(skills, ["skill", "skill_cluster"]).withColumn(
        "t", year_of(F.col("ym"))
    )
    cluster_counts = count_distinct_postings(
        skills_with_year, ["skill", "t", "skill_cluster"]
    )
    sort_key = "struct(skill_cluster IS NULL, -t, -n, skill_cluster)"
    current_clusters = cluster_counts.groupBy("skill").agg(
        F.expr(f"min_by(skill_cluster, {sort_key}) AS current"), F.sum("n").alias("n")
    )
    return (
        left_join_skewed(skills_with_year, current_clusters, "skill")
        .selectExpr("t", "posting_id", "stack(2, skill_cluster, true, current, false)")
        .toDF("t", "posting_id", "skill_cluster", "as_filed")
        .filter("skill_cluster IS NOT NULL")
        .groupBy("t", "skill_cluster", "posting_id")
        .agg(F.expr("any(as_filed) AS filed"), F.expr("any(NOT as_filed) AS restated"))
        .groupBy("t", "skill_cluster")
        .agg(
            F.expr("count_if(filed) AS n_filed"),
            F.expr("count_if(restated) AS n_restated"),
            F.expr("count_if(NOT filed) AS n_gained"),
            F.expr("count_if(NOT restated) AS n_lost"),
        )
    )
