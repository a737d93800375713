"""The eight output tables of a panel, and their conversion to and from long format.

The long format holds all measures in one DataFrame, with ``row_kind`` as the discriminator column.
It is computed, sorted and materialized once; the tables are projections of it.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillpanel.operators.demand import ENTITY, PERIOD
from skillpanel.operators.skills import BREADTH_COLUMNS, LEVELS
from skillpanel.plans.config import DIMENSIONS, PanelConfig
from skillpanel.runtime import checkpoint, run_concurrently, sized_for
from skillpanel.sources import files
from skillpanel.sources.delimited import read_tsv, write_tsv

ADVERTISED_WAGE_COLUMNS = ("wage_a", "wage_h")
SURVEY_WAGE_COLUMNS = ("wage_a_weighted", "wage_h_weighted")
# Survey wages are constant within an occupation and year, so their standard deviation is only
# reported in the period summary.
PERIOD_ONLY_MEASURES = tuple(f"{wage}_std" for wage in SURVEY_WAGE_COLUMNS)


class TableSpec(NamedTuple):
    """An output table's name, ``row_kind`` filter and mapping of long-format columns to headers."""

    name: str
    row_kind: str
    columns: dict[str, str]

    def select(self, df: DataFrame) -> DataFrame:
        """Select this table's rows and columns from the long-format panel."""
        select_exprs = [f"{name} AS {header}" for name, header in self.columns.items()]
        return df.filter(f"row_kind = '{self.row_kind}'").selectExpr(*select_exprs)


@dataclass(frozen=True)
class PanelSchema:
    """The columns and output tables derived from a panel configuration."""

    config: PanelConfig
    survey_wages: bool = False

    @property
    def keys(self) -> list[str]:
        """The key columns of the long-format panel."""
        return ["row_kind", *self.config.dims, "t", "item"]

    @property
    def wages(self) -> list[str]:
        """The wage columns aggregated in the summary tables."""
        advertised = ADVERTISED_WAGE_COLUMNS if self.config.ad_wages else ()
        return [*advertised, *(SURVEY_WAGE_COLUMNS if self.survey_wages else ())]

    @property
    def statistics(self) -> list[str]:
        """The measure columns of the period summary, excluding its row count."""
        breadth_stats = [
            f"{name}_{stat}"
            for name in BREADTH_COLUMNS
            for stat in ("mean", "std", "median")
        ]
        return breadth_stats + [
            f"{name}_{stat}" for name in self.wages for stat in ("mean", "std")
        ]

    @property
    def columns(self) -> list[str]:
        """All columns of the long-format panel."""
        return [*self.keys, "n", "weight", *self.statistics]

    @property
    def tables(self) -> list[TableSpec]:
        """Specs for the count and weight tables at three levels and the two summary tables."""
        key_columns = {name: name for name in (*self.config.dims, "t")}
        demand_tables = [
            TableSpec(
                f"{level.kind}_{suffix}",
                level.kind,
                key_columns | {"item": level.column, measure: measure},
            )
            for suffix, measure in (("counts", "n"), ("weights", "weight"))
            for level in LEVELS
        ]
        period_measures = {"n": "n_rows"} | {name: name for name in self.statistics}
        entity_measures = {
            k: v for k, v in period_measures.items() if k not in PERIOD_ONLY_MEASURES
        }
        return [
            *demand_tables,
            TableSpec("entity_summary", ENTITY, key_columns | entity_measures),
            TableSpec("period_summary", PERIOD, {"t": "t"} | period_measures),
        ]

    def schema_of(self, table: TableSpec) -> StructType:
        """Return the Spark schema of an output table."""
        types = {"t": "int", "item": "string", "n": "bigint"}
        types |= {dim: DIMENSIONS[dim][0] for dim in self.config.dims}
        fields = [
            f"{header} {types.get(name, 'double')}"
            for name, header in table.columns.items()
        ]
        return StructType.fromDDL(", ".join(fields))


@dataclass(frozen=True)
class Panel:
    """A long-format panel. ``n_cells`` counts the materialized cells it derives from, if any."""

    rows: DataFrame
    shape: PanelSchema
    n_cells: int = 0

    def tables(self) -> dict[str, DataFrame]:
        """Return the eight output tables by name."""
        return {table.name: table.select(self.rows) for table in self.shape.tables}


def export_panel(panel: Panel, output_dir: str) -> Panel:
    """Overwrite the eight TSV tables, each sorted by period, dimensions and item.

    The rows of each kind are sorted once, and read only by the tables of that kind. Parallelism
    for aggregating and sorting scales with the cell count. The returned panel reads the
    materialized cells and summaries, so using it does not recompute them.
    """
    schema = panel.shape
    spark = panel.rows.sparkSession
    folder = files.join(output_dir, schema.config.folder_name)
    prefix = schema.config.table_prefix
    sort_columns = ["t", *schema.config.dims, "item"]

    def select_row_kinds(*kinds: str) -> tuple[DataFrame, list[TableSpec]]:
        tables = [table for table in schema.tables if table.row_kind in kinds]
        columns = dict.fromkeys(
            [*schema.keys, *(name for t in tables for name in t.columns)]
        )
        return (
            panel.rows.filter(F.col("row_kind").isin(*kinds)).select(*columns),
            tables,
        )

    def write_tables(sorted_df: DataFrame, tables: list[TableSpec]) -> None:
        writes = [
            partial(write_tsv, t.select(sorted_df), folder, prefix + t.name)
            for t in tables
        ]
        run_concurrently(spark, writes)

    def export_demand(kind: str) -> DataFrame:
        df, tables = select_row_kinds(kind)
        write_tables(checkpoint(df.orderBy(sort_columns)), tables)
        return df

    def export_summaries() -> DataFrame:
        df, tables = select_row_kinds(ENTITY, PERIOD)
        # Checkpoint first: a global sort scans its input twice and would recompute the summaries.
        df = checkpoint(df)
        write_tables(df.orderBy(sort_columns), tables)
        return df

    exports = [
        export_summaries,
        *(partial(export_demand, level.kind) for level in LEVELS),
    ]
    with sized_for(spark, panel.n_cells):
        dfs = run_concurrently(spark, exports)
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return Panel(unioned.selectExpr(*schema.columns), schema, panel.n_cells)


def read_panel_tables(
    spark: SparkSession, output_dir: str, schema: PanelSchema
) -> dict[str, DataFrame]:
    """Read the eight exported tables, raising if one is missing or does not match its schema."""
    folder = files.join(output_dir, schema.config.folder_name)
    prefix = schema.config.table_prefix
    return {
        table.name: read_tsv(
            spark, folder, prefix + table.name, schema.schema_of(table)
        )
        for table in schema.tables
    }


def union_panel_tables(tables: dict[str, DataFrame], schema: PanelSchema) -> Panel:
    """Union the eight tables back into a long-format panel."""
    dfs = [
        tables[table.name].selectExpr(
            f"'{table.row_kind}' AS row_kind",
            *[f"{header} AS {name}" for name, header in table.columns.items()],
        )
        for table in schema.tables
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return Panel(merge_measures(unioned, schema).selectExpr(*schema.columns), schema)


def merge_measures(df: DataFrame, schema: PanelSchema) -> DataFrame:
    """Merge each item's count and weight, which come from separate tables, into one row."""
    measures = [name for name in df.columns if name not in schema.keys]
    return df.groupBy(*schema.keys).agg(
        *[F.expr(f"max({name}) AS {name}") for name in measures]
    )


def diff_panels(
    old_df: DataFrame, new_df: DataFrame, schema: PanelSchema, tolerance: float = 1e-6
) -> DataFrame:
    """Compare two long-format panels and return the ``added``, ``removed`` and ``changed`` rows."""
    measures = ["weight", *schema.statistics]
    old_df, new_df = (
        df.select(
            F.struct(schema.keys).alias("key"), F.struct("n", *measures).alias(name)
        )
        for df, name in ((old_df, "old"), (new_df, "new"))
    )
    measures_changed = " OR ".join(
        f"nvl(abs(old.{name} - new.{name}) > {tolerance}D, old.{name} IS DISTINCT FROM new.{name})"
        for name in measures
    )
    diff_df = old_df.join(new_df, "key", "full").selectExpr(
        "key.*",
        f"""CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                 WHEN old.n <> new.n OR {measures_changed} THEN 'changed' END AS revision""",
        *[
            f"{side}.{name} AS {name}_{side}"
            for name in ("n", "weight")
            for side in ("old", "new")
        ],
    )
    return diff_df.filter("revision IS NOT NULL")
