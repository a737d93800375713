"""Lookup joins on a join key that is heavily skewed and often null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.runtime import materialize

# A key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
HEAVY_KEYS = 1_000


def left_join_skewed(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join postings to a lookup table of any size, whose ``n`` is the posting count per key.

    Hot keys are resolved with a broadcast join. Rows with a hot or null key get a salted join key
    that matches nothing, which spreads them evenly across the shuffle of the main join.
    """
    value_cols = lookup_df.drop(key, "n").columns
    packed_df = materialize(
        lookup_df.dropna(subset=key).select(
            key, "n", F.struct(value_cols).alias("found")
        )
    )
    hot_keys_df = (
        packed_df.orderBy(F.desc("n"), key)
        .limit(HEAVY_KEYS)
        .selectExpr(key, "found AS heavy")
    )
    salted_key = "(NULL AS key, xxhash64(ym, posting_id) AS lane)"
    unsalted_key = f"({key} AS key, 0L AS lane)"
    return (
        rows.join(F.broadcast(hot_keys_df), key, "left")
        .selectExpr(
            "*",
            f"if({key} IS NULL OR heavy IS NOT NULL, {salted_key}, {unsalted_key}) AS route",
        )
        .join(
            packed_df.selectExpr(f"{unsalted_key} AS route", "found"), "route", "left"
        )
        .select(
            *rows.columns,
            *[F.nvl("heavy", "found")[name].alias(name) for name in value_cols],
        )
    )
