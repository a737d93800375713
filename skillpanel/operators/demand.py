"""Panel measures: demand per skill, cluster and family, and summary statistics of skill breadth.

The input is postings joined to their skills, where each row represents ``copies`` joined rows.
Rows with a null dimension are excluded from entity aggregates but included in period aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.operators.moments import (
    merge_aggregates,
    sample_std,
    state_aggregates,
    with_reference_means,
)
from skillpanel.operators.skills import BREADTH_COLUMNS, CLUSTER, FAMILY, LEVELS, SKILL
from skillpanel.runtime import repartition_by_row_count

ENTITY = "entity"
PERIOD = "period"
ROW_KINDS = (*(level.kind for level in LEVELS), ENTITY, PERIOD)
# These row kinds count distinct postings, so they need posting ids. All others are additive.
_DISTINCT_COUNT_KINDS = (CLUSTER.kind, FAMILY.kind)

_IS_SUMMARY = f"kind >= {len(LEVELS)}"
_ROW_KIND_SQL = f"array{ROW_KINDS}[kind] AS row_kind"


def _entry_struct_sql(kind: str, **fields: str) -> str:
    field_names = ["item", *BREADTH_COLUMNS, "share", "n"]
    fields_sql = ", ".join(
        f"{fields.get(name, 'NULL')} AS {name}" for name in field_names
    )
    return f"({ROW_KINDS.index(kind)} AS kind, {fields_sql})"


def aggregate_panel_cells(
    fact_df: DataFrame,
    dims: Sequence[str],
    wage_cols: Sequence[str] = (),
    kinds: Sequence[str] = ROW_KINDS,
) -> DataFrame:
    """Aggregate the joined rows into panel cells with a single scan and a single aggregation.

    ``kind`` is an index into :data:`ROW_KINDS`. Summary cells form a histogram of breadths with
    wage moment states, which stays small even for the largest entity. The histogram includes only
    rows with a non-null ``n_joined``, weighted by that value.
    """
    has_entity = " AND ".join(f"{dim} IS NOT NULL" for dim in dims)
    breadth_fields = {name: name for name in BREADTH_COLUMNS}
    entries = [
        _entry_struct_sql(
            level.kind,
            item=level.column,
            share=f"try_divide(copies, {level.breadth})",
            n=f"if({has_entity} AND {level.column} IS NOT NULL, copies, NULL)",
        )
        for level in LEVELS
    ]
    entries.append(
        _entry_struct_sql(
            ENTITY, n=f"if({has_entity}, n_joined, NULL)", **breadth_fields
        )
    )
    entries.append(_entry_struct_sql(PERIOD, n="n_joined", **breadth_fields))
    entries = [entry for kind, entry in zip(ROW_KINDS, entries) if kind in kinds]
    n_postings = (
        "count(DISTINCT posting_id)"
        if set(kinds) & set(_DISTINCT_COUNT_KINDS)
        else "0L"
    )
    masked_cols = {
        **{
            dim: F.expr(f"if(kind = {ROW_KINDS.index(PERIOD)}, NULL, {dim})")
            for dim in dims
        },
        **{wage: F.expr(f"if({_IS_SUMMARY}, {wage}, NULL)") for wage in wage_cols},
        "each": F.expr(f"if({_IS_SUMMARY}, n, NULL)"),
    }
    return (
        fact_df.selectExpr(
            *dims, "t", "posting_id", *wage_cols, f"inline(array({', '.join(entries)}))"
        )
        .filter("n IS NOT NULL")
        .withColumns(masked_cols)
        .groupBy(
            "kind",
            *dims,
            "t",
            "item",
            *BREADTH_COLUMNS,
            *(["each"] if wage_cols else []),
        )
        .agg(
            F.expr(f"{n_postings} AS n_postings"),
            F.expr("sum(n) AS n"),
            F.expr("sum(share) AS weight"),
            *[
                agg
                for wage in wage_cols
                for agg in state_aggregates(wage, f"{wage}_", "each")
            ],
        )
    )


def aggregate_stored_panel_cells(fact_df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Run :func:`aggregate_panel_cells` on stored rows, cheap to scan but not partitioned by id.

    Additive measures are aggregated without repartitioning. Only rows with a cluster or family
    are shuffled by posting id, for the distinct counts.
    """
    additive_df = aggregate_panel_cells(
        fact_df,
        dims,
        kinds=[kind for kind in ROW_KINDS if kind not in _DISTINCT_COUNT_KINDS],
    )
    classified_df = fact_df.filter(
        f"{CLUSTER.column} IS NOT NULL OR {FAMILY.column} IS NOT NULL"
    )
    repartitioned_df = repartition_by_row_count(
        classified_df, classified_df.count(), "posting_id"
    )
    return additive_df.unionByName(
        aggregate_panel_cells(repartitioned_df, dims, kinds=_DISTINCT_COUNT_KINDS)
    )


def build_demand_rows(cells_df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Return the count and weight per ``row_kind``, entity, period ``t`` and ``item``.

    For a skill, ``n`` counts joined rows. For a cluster or family it counts distinct postings, so
    a posting with many related skills counts once. ``weight`` sums 1 / breadth over joined rows.
    """
    count_sql = f"if(kind = {ROW_KINDS.index(SKILL.kind)}, n, n_postings) AS n"
    return cells_df.filter(f"NOT {_IS_SUMMARY}").selectExpr(
        _ROW_KIND_SQL, *dims, "t", "item", count_sql, "weight"
    )


def build_summary_rows(
    cells_df: DataFrame, dims: Sequence[str], wage_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics over joined rows, per entity and period and per period overall.

    Returns the row count ``n``, the mean, sample standard deviation and exact median of each
    breadth, and the mean and sample standard deviation of each wage column.
    """
    keys = ["row_kind", *dims, "t"]
    histogram_df = cells_df.filter(_IS_SUMMARY).selectExpr(_ROW_KIND_SQL, "*")
    states_df = histogram_df.selectExpr(
        "*",
        *[f"n AS {name}_n" for name in BREADTH_COLUMNS],
        *[f"double({name}) AS {name}_mean" for name in BREADTH_COLUMNS],
        *[f"0D AS {name}_m2" for name in BREADTH_COLUMNS],
    )
    prefixes = [f"{name}_" for name in (*BREADTH_COLUMNS, *wage_cols)]
    merged_df = (
        with_reference_means(states_df, keys, prefixes)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            *[
                F.expr(f"percentile({name}, 0.5, n) AS {name}_median")
                for name in BREADTH_COLUMNS
            ],
            *[agg for prefix in prefixes for agg in merge_aggregates(prefix)],
        )
    )
    return merged_df.select(
        *keys,
        "n",
        *[f"{prefix}mean" for prefix in prefixes],
        *[sample_std(prefix).alias(f"{prefix}std") for prefix in prefixes],
        *[f"{name}_median" for name in BREADTH_COLUMNS],
    )


def count_distinct_postings(
    df: DataFrame, keys: Sequence[str], output_col: str = "n"
) -> DataFrame:
    """Count distinct posting ids per group. Spark shuffles by id first, which mitigates skew."""
    return df.groupBy(*keys).agg(F.expr(f"count(DISTINCT posting_id) AS {output_col}"))


def count_postings_per_item(
    df: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Count distinct postings ``n`` per group and item. The null-item row holds the group total."""
    exploded_df = df.withColumn(item_col, F.expr(f"explode(array({item_col}, NULL))"))
    return count_distinct_postings(exploded_df, [*keys, item_col])


def with_previous_year(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's values for years ``t`` and ``t - 1`` as ``current`` and ``previous``.

    A key present in only one of the two years has null for the other.
    """
    year_structs_sql = (
        f"array(struct(t, {value_col} AS current, NULL AS previous),"
        f" struct(t + 1 AS t, NULL AS current, {value_col} AS previous))"
    )
    return (
        df.selectExpr(*keys, f"inline({year_structs_sql})")
        .groupBy(*keys, "t")
        .agg(F.expr("max(current) AS current"), F.expr("max(previous) AS previous"))
    )
