"""Year-partitioned panel storage with incremental loads, revisions and resumable runs.

Medians and distinct counts cannot be merged, but no measure spans years. A year is therefore the
unit of work: it is computed in full, and its eight tables are committed atomically.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.functions.periods import year_of
from skillpanel.plans.config import MONTHLY, PanelConfig
from skillpanel.plans.panel import NO_WAGE_SOURCES, WageSources, build_panel
from skillpanel.plans.panel_tables import (
    Panel,
    PanelSchema,
    TableSpec,
    merge_measures,
    diff_panels,
)
from skillpanel.sources.versioned import VersionedTable


class PanelStore:
    """Parquet store for the eight tables of one configuration, partitioned by year and table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: PanelConfig,
        wages: WageSources = NO_WAGE_SOURCES,
    ):
        self.shape = PanelSchema(config, survey_wages=wages.survey is not None)
        self._wages = wages
        name = f"{config.table_prefix}{config.folder_name}_by_year"
        self._stored = VersionedTable(spark, folder, name, ["year", "table_name"])

    def finished_years(self) -> set[int]:
        """Return the years committed with all their configured months, including empty years."""
        metadata = self._stored.notes()
        return {
            year
            for year in self._stored.partitions()
            if set(self._narrowed([year]).file_months)
            <= set(metadata.get(str(year), ()))
        }

    def next_load_no(self) -> int:
        """Return the latest load number plus one."""
        return self._stored.notes().get("load_no", 0) + 1

    def load(
        self,
        raw_postings: DataFrame,
        raw_skills: DataFrame,
        years: Sequence[int],
        load_no: int,
        last_month: int | None = None,
    ) -> None:
        """Compute the given years and overwrite their partitions.

        Loads are idempotent: a retry with the same load number and months is skipped.
        """
        months_by_year = {
            str(year): self._narrowed([year], last_month).file_months for year in years
        }
        metadata = {
            "settings": self._checked_settings(),
            "load_no": load_no,
            **months_by_year,
        }
        config = self._narrowed(years, last_month)
        panel = build_panel(raw_postings, raw_skills, config, self._wages)
        batch_id = f"load {load_no} of {sorted(years)} through {max(config.file_months, default=None)}"
        self._stored.replace(
            self._by_table(panel, self.shape.tables, load_no), years, batch_id, metadata
        )

    def revise(
        self,
        raw_postings: DataFrame,
        raw_skills: DataFrame,
        years: Sequence[int],
        load_no: int,
    ) -> DataFrame:
        """Reload the given years and return the rows that were added, removed or changed."""
        old_df = self.rows(years)
        if years:
            self.load(raw_postings, raw_skills, years, load_no)
        return diff_panels(old_df, self.rows(years), self.shape)

    def resume(
        self,
        raw_postings: DataFrame,
        raw_skills: DataFrame,
        attempt: int,
        years_per_step: int = 1,
    ) -> list[int]:
        """Load the configured years that are not finished yet, and return them.

        Each step is committed separately, so a failure loses at most ``years_per_step`` years.
        """
        self._checked_settings()
        pending_years = sorted(set(self.shape.config.years) - self.finished_years())
        for start in range(0, len(pending_years), years_per_step):
            self.load(
                raw_postings,
                raw_skills,
                pending_years[start : start + years_per_step],
                attempt,
            )
        return pending_years

    def stage(
        self,
        raw_postings: DataFrame,
        raw_skills: DataFrame,
        years: Sequence[int],
        load_no: int,
        tables: Sequence[TableSpec],
    ) -> str:
        """Write the given tables without committing them, and return the staging folder.

        Staged tables are not visible to readers, and the next load replaces them.
        """
        panel = build_panel(
            raw_postings, raw_skills, self._narrowed(years), self._wages
        )
        return self._stored.stage(self._by_table(panel, tables, load_no))

    def tables(self) -> dict[str, DataFrame]:
        """Return the eight committed tables by name. Each one scans only its own partitions."""
        df = self._stored.read()
        return {
            table.name: table.select(df.filter(F.col("table_name") == table.name))
            for table in self.shape.tables
        }

    def rows(self, years: Sequence[int] | None = None) -> DataFrame:
        """Return the committed panel in long format, with the ``load_no`` that wrote each row."""
        merged = merge_measures(
            self._stored.read(years).drop("year", "table_name"), self.shape
        )
        return merged.selectExpr(*self.shape.columns, "load_no")

    def _narrowed(
        self, years: Sequence[int], last_month: int | None = None
    ) -> PanelConfig:
        config = self.shape.config
        return replace(
            config, years=tuple(years), last_month=last_month or config.last_month
        )

    def _checked_settings(self) -> dict:
        """Return all settings except the date range, raising if they differ from those stored."""
        wage_settings = {
            "predicted": len(self._wages.predicted),
            "survey": self.shape.survey_wages,
        }
        settings = {
            name: list(value) if isinstance(value, tuple) else value
            for name, value in (asdict(self.shape.config) | wage_settings).items()
            if name not in ("years", "last_month")
        }
        stored = self._stored.notes().get("settings", settings)
        if mismatches := [
            f"{name}={value}"
            for name, value in stored.items()
            if value != settings[name]
        ]:
            raise InputError(f"the stored panel was built with {', '.join(mismatches)}")
        return settings

    def _by_table(
        self, panel: Panel, tables: Sequence[TableSpec], load_no: int
    ) -> DataFrame:
        """Explode each row into one row per target table, keeping only that table's measures."""
        table_exprs = [
            f"if(row_kind = '{table.row_kind}', '{table.name}', NULL)"
            for table in tables
        ]
        exploded = panel.rows.selectExpr(
            "*", f"explode(array({', '.join(table_exprs)})) AS table_name"
        )
        is_weight_table = F.col("table_name").isin(
            [t.name for t in tables if "weight" in t.columns]
        )
        period = F.col("t")
        return exploded.filter("table_name IS NOT NULL").withColumns(
            {
                "n": F.when(~is_weight_table, F.col("n")),
                "weight": F.when(is_weight_table, F.col("weight")),
                "load_no": F.lit(load_no),
                "year": (
                    year_of(period) if self.shape.config.grain == MONTHLY else period
                ),
            }
        )
