"""Wage tables that are updated incrementally, without rereading the source postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.functions.text import is_number_marker
from skillpanel.operators.moments import merge_moments, compute_moments
from skillpanel.operators.postings import filter_with_posting_id
from skillpanel.sources.versioned import VersionedTable


def upsert_moments(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    batch: str,
) -> None:
    """Merge a batch of values into each key's stored moments. A replayed batch is ignored."""
    moments_df = compute_moments(df, keys, value_col)
    if table.exists():
        moments_df = merge_moments(moments_df.unionByName(table.read()), keys)
    table.replace(moments_df, batch=batch)


def average_estimates_per_posting(raw_estimates: DataFrame) -> DataFrame:
    """Return the mean of each posting's distinct wage estimates."""
    valid_df = filter_with_posting_id(raw_estimates).filter(
        ~is_number_marker(F.col("pred_wage"))
    )
    return valid_df.groupBy("posting_id").agg(
        F.expr("avg(DISTINCT pred_wage) AS pred_wage")
    )


def upsert_estimates(
    table: VersionedTable, raw_estimates: DataFrame, batch: str
) -> None:
    """Upsert a batch of wage estimates into the table. A replayed batch is ignored.

    ``outcome`` records whether each posting was kept, inserted or updated, and ``previous_wage``
    holds the overwritten value.
    """
    updates_df = average_estimates_per_posting(raw_estimates).withColumnRenamed(
        "pred_wage", "offered"
    )
    if table.exists():
        existing_df = table.read().selectExpr("posting_id", "pred_wage AS stored")
        joined_df = existing_df.join(updates_df, "posting_id", "full")
    else:
        joined_df = updates_df.withColumn("stored", F.lit(None).cast("double"))
    merged_df = joined_df.selectExpr(
        "posting_id",
        "coalesce(offered, stored) AS pred_wage",
        "CASE WHEN offered IS NOT NULL THEN stored END AS previous_wage",
        """CASE WHEN offered IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome""",
    )
    table.replace(merged_df, batch=batch)
