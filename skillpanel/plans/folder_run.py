"""Run the panel job on a folder of feeds and report the status of every file found."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skillpanel.audits.archives import catalog_archives, validate_archives
from skillpanel.plans.config import PanelConfig
from skillpanel.plans.deliveries import run_panel_from_archives
from skillpanel.plans.panel import get_report_folder
from skillpanel.runtime import run_concurrently
from skillpanel.sources.folders import list_files_recursively
from skillpanel.sources.tables import store_table


def build_file_report(files: DataFrame, config: PanelConfig) -> DataFrame:
    """Report for each file whether it is an archive, whether the run selects it, and its status."""
    catalog = catalog_archives(files, config).selectExpr(
        "file_path", "true AS is_archive", "is_chosen"
    )
    return (
        files.select("file_path", "size_bytes")
        .join(catalog, "file_path", "left")
        .join(
            validate_archives(files).select("file_path", "status", "n_records"),
            "file_path",
            "left",
        )
        .fillna(False)
    )


def run_panel_from_folder(
    spark: SparkSession, root: str, output_dir: str, config: PanelConfig = PanelConfig()
) -> DataFrame:
    """Write the eight panel tables for feeds under ``root``; store and return the file report."""
    files = list_files_recursively(spark, root)
    report_dir = get_report_folder(output_dir, config)
    steps = [
        partial(
            store_table, build_file_report(files, config), report_dir, "files_found"
        ),
        partial(run_panel_from_archives, files, config, output_dir),
    ]
    return run_concurrently(spark, steps)[0]
