"""Streaming aggregations backed by Spark's state store.

The state has one entry per output row, regardless of the number of postings. Each micro-batch
upserts the changed rows and rewrites only the affected year partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skillpanel.functions.periods import year_of
from skillpanel.operators.moments import finalize_moments, compute_moments
from skillpanel.operators.postings import (
    filter_civilian,
    clean_postings,
    filter_valid_pay,
)
from skillpanel.operators.skills import clean_skills
from skillpanel.sources.versioned import VersionedTable
from skillpanel.streaming.running import StreamJob


def _build_upsert_writer(
    agg_df: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    table.create(agg_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, keys, batch_id)

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def monthly_skill_counts(skills: DataFrame, folder: str) -> StreamJob:
    """Maintain row counts per month and skill."""
    name = "monthly_skill_counts"
    table = VersionedTable(skills.sparkSession, folder, name, ["t"])
    counts = (
        clean_skills(skills, ["skill"])
        .groupBy("ym", "skill")
        .agg(F.count("*").alias("n"))
    )
    writer = _build_upsert_writer(
        counts.withColumn("t", year_of(F.col("ym"))), table, ["ym", "skill"]
    )
    return StreamJob(writer, folder, name, lambda: table.read().drop("t"))


def wage_moments(postings: DataFrame, folder: str) -> StreamJob:
    """Maintain the mean and both standard deviations of advertised pay per occupation and year."""
    name, keys = "wage_moments", ["soc6", "t"]
    table = VersionedTable(postings.sparkSession, folder, name, ["t"])
    wages = clean_postings(filter_valid_pay(filter_civilian(postings)), *keys, "wage_a")
    writer = _build_upsert_writer(
        finalize_moments(compute_moments(wages, keys, "wage_a")), table, keys
    )
    return StreamJob(writer, folder, name, table.read)
