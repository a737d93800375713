"""Deterministic stratified sampling of postings, for trial runs unbiased by file order."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.postings import (
    POSTING_KEY,
    filter_non_null,
    filter_with_posting_id,
    select_keyed_postings,
    posting_column,
)
from skillpanel.runtime import materialize, run_concurrently
from skillpanel.sources.tables import store_table

STRATUM_KEY = ("t", "soc2")
SAMPLING_UNIT_KEY = [*POSTING_KEY, "soc2"]


def sample_units(
    raw_postings: DataFrame, one_in: int, seed: int, num_buckets: int = 1024
) -> DataFrame:
    """Draw exactly one in ``one_in`` postings, rounded up, of each year and occupation family.

    Units are ordered by a hash and the first ones taken. The hash also cuts a stratum into slices
    that are ranked separately, and the slices beyond the quota are never sorted at all.
    """
    units = select_keyed_postings(
        filter_non_null(raw_postings, "soc2"), *STRATUM_KEY
    ).distinct()
    units = units.withColumn("ticket", F.xxhash64(*SAMPLING_UNIT_KEY, F.lit(seed)))
    units = units.withColumn("slice", F.expr(f"pmod(ticket, {num_buckets})"))
    stratum_window = Window.partitionBy(*STRATUM_KEY)
    bucket_offsets = (
        units.groupBy(*STRATUM_KEY, "slice")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "earlier",
            F.sum("count").over(stratum_window.orderBy("slice")) - F.col("count"),
        )
        .withColumn("quota", F.expr(f"(stratum_size + {one_in - 1}) DIV {one_in}"))
        .filter("earlier < quota")
    )
    bucket_window = Window.partitionBy(*STRATUM_KEY, "slice").orderBy(
        "ticket", *POSTING_KEY
    )
    return (
        units.join(bucket_offsets, [*STRATUM_KEY, "slice"])
        .withColumn("place", F.row_number().over(bucket_window))
        .filter("earlier + place <= quota")
        .selectExpr(
            *SAMPLING_UNIT_KEY, "stratum_size", "stratum_size / quota AS sample_weight"
        )
    )


def write_sample(
    raw_postings: DataFrame,
    raw_skills: DataFrame,
    output_dir: str,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write the sampled raw postings and all their skill rows as an input folder for any job.

    Returns the sampled units with their weights and skill row counts.
    """
    sampled_units = materialize(sample_units(raw_postings, one_in, seed))
    keyed_postings = filter_with_posting_id(raw_postings).withColumn(
        "soc2", posting_column("soc2")
    )
    postings = keyed_postings.join(sampled_units, SAMPLING_UNIT_KEY).select(
        *raw_postings.columns, "sample_weight"
    )
    skills = raw_skills.join(sampled_units, list(POSTING_KEY), "left_semi").select(
        raw_skills.columns
    )
    writes = [
        partial(store_table, postings, output_dir, "sample/postings.parquet"),
        partial(store_table, skills, output_dir, "sample/posting_skills.parquet"),
    ]
    _, stored_skills = run_concurrently(sampled_units.sparkSession, writes)
    skill_counts = stored_skills.groupBy(*POSTING_KEY).agg(
        F.count("*").alias("n_skill_rows")
    )
    return sampled_units.join(skill_counts, list(POSTING_KEY), "left").fillna(
        {"n_skill_rows": 0}
    )
