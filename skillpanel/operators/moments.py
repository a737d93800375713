"""Mergeable moment states: a count ``n``, a ``mean`` and ``m2``, the sum of squared deviations.

States are merged as in Chan, Golub and LeVeque (1983). Means are centred on a reference mean from
the group (``anchor``), which avoids the catastrophic cancellation of raw sums of squares and keeps
``m2`` exactly 0 for equal values. A column ``prefix`` lets one table hold several measures' states.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.ordering import with_ordered_block_ids


def _mean_sql(value_col: str) -> str:
    return (
        f"if(min({value_col}) = max({value_col}), min({value_col}), avg({value_col}))"
    )


def _m2_sql(value_col: str) -> str:
    return f"if(min({value_col}) = max({value_col}), 0D, regr_sxx({value_col}, {value_col}))"


def state_aggregates(
    value_col: str, prefix: str = "", weight_sql: str = "1"
) -> list[Column]:
    """Return aggregate expressions for the moment state of a column's non-null values.

    Each value is counted ``weight_sql`` times. The weight must be constant within the group, so it
    has to be a literal or one of the grouping columns.
    """
    return [
        F.expr(f"count({value_col}) * {weight_sql} AS {prefix}n"),
        F.expr(f"{_mean_sql(value_col)} AS {prefix}mean"),
        F.expr(f"{_m2_sql(value_col)} * {weight_sql} AS {prefix}m2"),
    ]


def with_reference_means(
    states_df: DataFrame, keys: Sequence[str], prefixes: Sequence[str]
) -> DataFrame:
    """Add the mean of each group's largest state as ``anchor``. Groups must have few states."""
    group_window = Window.partitionBy(*keys)
    reference_means = [
        F.max_by(f"{p}mean", f"{p}n").over(group_window).alias(f"{p}anchor")
        for p in prefixes
    ]
    return states_df.select("*", *reference_means)


def merge_aggregates(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that merge a group's states, given their reference mean."""
    n = f"{prefix}n"
    offset = f"({prefix}mean - {prefix}anchor)"
    mean_offset = f"try_divide(sum({n} * {offset}), sum({n}))"
    between_m2 = f"sum({n} * {offset} * {offset}) - sum({n} * {offset}) * {mean_offset}"
    return [
        F.expr(f"sum({n}) AS {prefix}n"),
        F.expr(f"max({prefix}anchor) + {mean_offset} AS {prefix}mean"),
        F.expr(f"sum({prefix}m2) + greatest({between_m2}, 0D) AS {prefix}m2"),
    ]


def sample_std(prefix: str = "") -> Column:
    """Return the sample standard deviation of a state, or null for fewer than two values."""
    return F.expr(
        f"CASE WHEN {prefix}n > 1 THEN sqrt({prefix}m2 / ({prefix}n - 1)) END"
    )


def compute_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the moment state of a column per group. Supports streaming DataFrames."""
    return df.groupBy(*keys).agg(*state_aggregates(value_col))


def merge_moments(states_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge any number of moment states into one state per group.

    States with equal counts are pooled first, using built-in functions with map-side aggregation.
    A group of N values is then left with fewer than sqrt(2N) states, one per distinct count.
    """
    non_empty_df = states_df.filter("n > 0").withColumnRenamed("n", "size")
    pooled_df = non_empty_df.groupBy(*keys, "size").agg(
        F.expr("sum(size) AS n"),
        F.expr(f"{_mean_sql('mean')} AS mean"),
        F.expr(f"sum(m2) + size * {_m2_sql('mean')} AS m2"),
    )
    return (
        with_reference_means(pooled_df, keys, [""])
        .groupBy(*keys)
        .agg(*merge_aggregates())
    )


def finalize_moments(states_df: DataFrame) -> DataFrame:
    """Replace ``m2`` with ``std_pop`` and ``std_samp``. Both are 0 for one value, null for none."""
    std_cols = {
        "std_pop": F.expr("sqrt(try_divide(m2, n))"),
        "std_samp": F.when(F.expr("n = 1"), 0.0).otherwise(sample_std()),
    }
    return states_df.withColumns(std_cols).drop("m2")


def running_moments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative moment state of each row's group, up to and including that row.

    Rows with a null value are dropped. Skewed groups are split into blocks, and each row's running
    state within its block is merged with the state of the group's preceding blocks.
    """
    blocks_df = with_ordered_block_ids(
        df.filter(f"{value_col} IS NOT NULL"), [*keys, *order_by]
    )
    block_window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums_df = (
        compute_moments(blocks_df, [*keys, "block"], value_col)
        .withColumn("anchor", F.first("mean").over(block_window))
        .select(
            *keys,
            "block",
            "anchor",
            F.sum("n").over(preceding_window).alias("count"),
            F.sum(F.expr("n * (mean - anchor)"))
            .over(preceding_window)
            .alias("offsets"),
            F.sum(F.expr("m2 + n * pow(mean - anchor, 2)"))
            .over(preceding_window)
            .alias("squares"),
        )
    )
    preceding_states_df = prefix_sums_df.selectExpr(
        *keys,
        "block",
        "coalesce(count, 0) AS n_before",
        "coalesce(anchor + offsets / count, 0) AS mean_before",
        "greatest(squares - offsets * offsets / count, 0) AS m2_before",
    )
    running_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    joined_df = blocks_df.join(preceding_states_df, [*keys, "block"]).select(
        "*",
        F.count(value_col).over(running_window).alias("n_here"),
        F.avg(F.col(value_col) - F.col("mean_before"))
        .over(running_window)
        .alias("gap"),
        F.var_pop(value_col).over(running_window).alias("variance_here"),
    )
    block_fraction = "(n_here / (n_before + n_here))"
    return joined_df.selectExpr(
        *df.columns,
        "n_before + n_here AS n",
        f"mean_before + gap * {block_fraction} AS mean",
        f"m2_before + variance_here * n_here + gap * gap * n_before * {block_fraction} AS m2",
    )
