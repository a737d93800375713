"""Ranks, running totals and exact percentiles that never sort a whole group in one task.

Rows are range-partitioned into blocks, so a skewed group is spread across multiple tasks. Each
block is scanned independently and then offset by the totals of the preceding blocks.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.runtime import checkpoint

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_IN_BLOCK = f"(monotonically_increasing_id() & {2**33 - 1})"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 5
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows even for
    a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Sort all rows and add a global row number starting at 1. The result stays sorted."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("block", F.spark_partition_id())
    )
    block_sizes = dict(sorted_df.groupBy("block").count().collect())
    block_ids = range(max(block_sizes, default=0))
    offsets = itertools.accumulate(
        (block_sizes.get(block, 0) for block in block_ids), initial=1
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[block]"
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_sql} + {_POSITION_IN_BLOCK}")
    ).drop("block")


def with_ordered_block_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``block`` id that is non-decreasing in sort order. Tied rows can span blocks."""
    tagged_df = df.withColumn("block", F.spark_partition_id())
    repartitioned_df = tagged_df.repartitionByRange(*order_by, "block")
    return checkpoint(repartitioned_df.withColumn("block", F.spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before``, the sum over a group's preceding rows, and ``<amount>_total``."""
    blocks_df = with_ordered_block_ids(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    running_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    block_sums_df = blocks_df.groupBy(*keys, "block").agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )
    offsets_df = block_sums_df.select(
        *keys,
        "block",
        *[
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in amount_cols
        ],
        *[
            (F.sum(name).over(group_window.orderBy("block")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in amount_cols
        ],
    )
    return blocks_df.join(offsets_df, [*keys, "block"]).withColumns(
        {
            f"{name}_before": F.expr(f"{name}_before - {name}")
            + F.sum(name).over(running_window)
            for name in amount_cols
        }
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count ``n`` and the named quantiles per group, using linear interpolation."""
    histogram_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("n")).dropna()
    ranked_df = with_running_totals(histogram_df, keys, [value_col], ["n"])

    def value_at_rank(rank: str) -> str:
        return f"max(CASE WHEN n_before <= {rank} THEN {value_col} END)"

    quantile_aggs = []
    for name, quantile in quantiles.items():
        position = f"{float(quantile)}D * (n_total - 1)"
        low = value_at_rank(f"floor({position})")
        high = value_at_rank(f"ceil({position})")
        fraction = f"max({position} - floor({position}))"
        quantile_aggs.append(F.expr(f"{low} + ({high} - {low}) * {fraction} AS {name}"))
    return ranked_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_aggs)
