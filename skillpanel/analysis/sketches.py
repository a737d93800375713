"""Fast approximate aggregates using mergeable sketches whose size does not grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.postings import (
    POSTING_KEY,
    filter_civilian,
    filter_non_null,
    select_keyed_postings,
    filter_valid_pay,
)
from skillpanel.operators.skills import (
    build_baskets,
    clean_classified_skills,
    clean_skills,
    collapse_duplicates,
    join_posting_columns,
)
from skillpanel.runtime import materialize_with_metrics

# 2^13 HyperLogLog registers give a relative standard error of about 1.1%.
HLL_PRECISION = 13
# Quantile rank error is at most 1/1000 from the sketch plus 1/200 from sampling it at fixed ranks.
QUANTILE_ACCURACY = 1000
SKETCH_QUANTILE_POINTS = 200


def estimate_cluster_postings(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Estimated distinct postings per occupation family, year and skill cluster."""
    clusters = clean_classified_skills(skills, "skill_cluster")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("posting_id", HLL_PRECISION))
    joined = join_posting_columns(filter_civilian(postings), clusters, "soc2", "t")
    return joined.groupBy("soc2", "t", "skill_cluster").agg(
        estimate.alias("n_estimate")
    )


def build_employer_sketches(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the employers requesting each skill in each year."""
    joined = join_posting_columns(
        postings, clean_skills(skills, ["skill"]), "employer", "t"
    )
    sketch = F.hll_sketch_agg(F.xxhash64("employer"), HLL_PRECISION)
    return joined.groupBy("skill", "t").agg(sketch.alias("sketch"))


def estimate_employer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct employers per skill, using only the sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("skill").orderBy("t")
    )
    return sketches.select(
        "skill",
        "t",
        F.hll_sketch_estimate("sketch").alias("employers_year"),
        F.hll_sketch_estimate(cumulative_sketch).alias("employers_so_far"),
    )


def estimate_skill_wage_quartiles(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute the exact count and approximate quartiles of advertised wages per skill.

    Spark's quantile sketch does not support weights, and duplicate postings must not fan out the
    join. Postings with the same duplicate count therefore share a sketch, which is sampled at
    evenly spaced ranks. The quartiles are computed from those samples, each weighted by the number
    of rows it represents.
    """
    wages = collapse_duplicates(
        select_keyed_postings(filter_valid_pay(postings), "wage_a")
    )
    ranks = ", ".join(
        f"{(i + 0.5) / SKETCH_QUANTILE_POINTS}D" for i in range(SKETCH_QUANTILE_POINTS)
    )
    sketches = (
        wages.join(build_baskets(clean_skills(skills, ["skill"])), list(POSTING_KEY))
        .withColumn("skill", F.explode("items"))
        .groupBy("skill", "copies")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr(
                f"percentile_approx(wage_a, array({ranks}), {QUANTILE_ACCURACY}) AS readings"
            ),
        )
    )
    skill_window = Window.partitionBy("skill")
    ranked = (
        sketches.withColumn("wage", F.explode("readings"))
        .groupBy("skill", "wage")
        .agg(F.sum("n").alias("mass"))
        .withColumn("rank", F.sum("mass").over(skill_window.orderBy("wage")))
        .withColumn("total", F.sum("mass").over(skill_window))
    )
    return ranked.groupBy("skill").agg(
        F.expr(f"sum(mass) DIV {SKETCH_QUANTILE_POINTS} AS n"),
        *[
            F.expr(f"min(if(100 * rank >= {p} * total, wage, NULL)) AS p{p}")
            for p in (25, 50, 75)
        ],
    )


def find_employer_skill_heavy_hitters(
    postings: DataFrame, skills: DataFrame, inverse_min_share: int = 5000
) -> DataFrame:
    """Find employer-skill pairs that make up at least ``1 / inverse_min_share`` of joined rows.

    A pair can reach the threshold only if its employer does, and at most ``inverse_min_share``
    employers can. A first pass over posting keys finds those employers, and a second pass computes
    exact counts for their pairs only.
    """
    cleaned_skills = clean_skills(skills, ["skill"])
    skill_counts = cleaned_skills.groupBy(*POSTING_KEY).agg(F.count("*").alias("size"))
    employer_counts, metrics = materialize_with_metrics(
        join_posting_columns(postings, skill_counts, "employer")
        .groupBy("employer")
        .agg(F.expr("sum(copies * size) AS n")),
        total="coalesce(sum(n), 0)",
    )
    min_count = -(-metrics["total"] // inverse_min_share)
    frequent_employers = F.broadcast(
        employer_counts.filter(f"n >= {min_count}").select("employer")
    )
    candidates = filter_non_null(postings, "employer").join(
        frequent_employers, "employer", "left_semi"
    )
    return (
        join_posting_columns(candidates, cleaned_skills, "employer")
        .groupBy("employer", "skill")
        .agg(F.sum("copies").alias("n_estimate"))
        .filter(f"n_estimate >= {min_count}")
        .withColumn("n_total", F.lit(metrics["total"]).cast("bigint"))
    )
