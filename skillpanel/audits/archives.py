"""Pre-flight checks on delivered archives, for use before a long run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.functions.periods import in_months
from skillpanel.plans.config import PanelConfig
from skillpanel.sources.archives import list_archives, unpack_archives
from skillpanel.sources.layouts import POSTING_LAYOUT, SKILL_LAYOUT, Layout
from skillpanel.sources.unzip import SOUND

# Report column -> SQL predicate for the records it counts.
RECORD_COUNTS = {
    "n_records": "record_no > 0",
    "n_short": "extra_fields < 0",
    "n_surplus": "extra_fields > 0",
    "n_bad_id": "record_no > 0 AND posting_id IS NULL",
}


def catalog_archives(deliveries: DataFrame, config: PanelConfig) -> DataFrame:
    """List all archives, flagging those a run would select.

    A selected archive is also flagged if its feed and month lack the matching posting or skill
    archive.
    """
    archives = list_archives(deliveries)
    if "size_bytes" not in archives.columns:
        archives = archives.withColumn(
            "size_bytes", F.length("file_bytes").cast("bigint")
        )
    selected_paths = (
        archives.filter(in_months(config.file_months))
        .groupBy("feed", "ym")
        .agg(
            F.expr(
                f"min(if(dataset = '{POSTING_LAYOUT.dataset}', file_path, NULL)) AS postings"
            ),
            F.expr(
                f"min(if(dataset = '{SKILL_LAYOUT.dataset}', file_path, NULL)) AS skills"
            ),
        )
    )
    return archives.join(selected_paths, ["feed", "ym"], "left").selectExpr(
        "file_path",
        "feed",
        "dataset",
        "ym",
        "size_bytes",
        "file_path <=> postings OR file_path <=> skills AS is_chosen",
        "is_chosen AND (postings IS NULL OR skills IS NULL) AS lacks_partner",
    )


def validate_archives(
    deliveries: DataFrame, layouts: Sequence[Layout] = (POSTING_LAYOUT, SKILL_LAYOUT)
) -> DataFrame:
    """Report each posting and skill archive's status, and count malformed records in valid ones."""
    archives = list_archives(deliveries).drop("feed", "ym", "modified_at")
    entry_dfs = [
        unpack_archives(
            archives.filter(F.col("dataset") == layout.dataset), layout
        ).entries(["posting_id"])
        for layout in layouts
    ]
    count_exprs = [
        F.expr(f"CASE WHEN status = '{SOUND}' THEN count_if({condition}) END AS {name}")
        for name, condition in RECORD_COUNTS.items()
    ]
    all_entries = reduce(DataFrame.unionByName, entry_dfs)
    return all_entries.groupBy("file_path", "dataset", "status").agg(*count_exprs)
