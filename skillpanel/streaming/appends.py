"""Append-only streaming jobs. Spark's file sink commits each micro-batch exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.operators.postings import clean_postings
from skillpanel.operators.wages import join_survey_wages
from skillpanel.sources import files
from skillpanel.sources.archives import (
    list_monthly_archives,
    rejection_reason,
    unpack_archives,
)
from skillpanel.sources.layouts import POSTING_LAYOUT, Layout
from skillpanel.sources.unzip import SOUND
from skillpanel.streaming.running import StreamJob


def _build_append_job(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> StreamJob:
    path = files.join(folder, name)
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    reader = df.sparkSession.read.schema(df.schema)
    return StreamJob(writer, folder, name, lambda: reader.parquet(path))


def survey_enrichment(postings: DataFrame, survey: DataFrame, folder: str) -> StreamJob:
    """Append postings enriched with cleaned wage survey data, joined on occupation and year."""
    enriched_df = join_survey_wages(
        clean_postings(postings, "posting_id", "ym", "soc"), survey
    )
    output_df = enriched_df.select(
        "posting_id", "ym", *enriched_df.drop("posting_id", "ym").columns
    )
    return _build_append_job(output_df, folder, "enriched_postings")


def archive_landing(
    deliveries: DataFrame, folder: str, layout: Layout = POSTING_LAYOUT
) -> StreamJob:
    """Unpack incoming posting archives, including redeliveries, and append their records.

    The table is partitioned by ``outcome`` so that a single commit covers all three outputs:
    ``landed`` typed records, ``quarantined`` archives and records with their rejection reason,
    and a ``receipt`` for each valid archive.
    """
    entries = unpack_archives(
        list_monthly_archives(deliveries, layout), layout
    ).entries()
    missing_id_reason = F.when(
        F.expr("record_no > 0 AND posting_id IS NULL"), "unreadable_id"
    )
    validated_df = entries.withColumn(
        "reason", F.coalesce(rejection_reason(), missing_id_reason)
    ).withColumns(
        {
            "fields": F.expr("if(reason IS NULL, NULL, fields)"),
            "outcome": F.expr("""CASE WHEN reason IS NOT NULL THEN 'quarantined'
                        WHEN record_no = 0 THEN 'receipt' ELSE 'landed' END"""),
        }
    )
    return _build_append_job(
        validated_df.drop("dataset", "extra_fields"),
        folder,
        "posting_landing",
        "outcome",
    )


def summarize_landing(landing_df: DataFrame) -> DataFrame:
    """Return the validity and record counts of each archive in the landing table."""
    return landing_df.groupBy("file_path", "ym").agg(
        F.expr(f"every(status = '{SOUND}') AS is_sound"),
        F.expr("count_if(outcome = 'landed') AS n_landed"),
        F.expr(
            "count(DISTINCT if(outcome = 'landed', posting_id, NULL)) AS n_postings"
        ),
        F.expr("count_if(outcome = 'quarantined' AND record_no > 0) AS n_rejected"),
    )
