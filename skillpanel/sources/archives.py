"""List, select and read delivered zip archives.

A deliveries DataFrame has a ``file_path`` of the form ``feed/dataset/.../name`` and either the
content in ``file_bytes`` or a ``file_uri`` that executors stream it from.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from skillpanel.errors import InputError, require_columns
from skillpanel.functions.periods import in_months, month_in_path
from skillpanel.runtime import (
    SMALL_INPUT_BYTES,
    checkpoint,
    num_cpu_bound_partitions,
    is_small,
)
from skillpanel.sources import unzip
from skillpanel.sources.layouts import Layout
from skillpanel.sources.unzip import SOUND

MISSING_COLUMNS = "missing_columns"
EXTRA_FIELDS = "surplus_fields"
UNTERMINATED_RECORD = "unended_record"

_BLOCK_SCHEMA = from_arrow_schema(pa.schema(unzip.BLOCK_FIELDS))


def list_archives(deliveries: DataFrame) -> DataFrame:
    """Filter to zip files under a dataset folder, adding ``feed``, ``dataset`` and ``ym``."""
    require_columns(deliveries, ["file_path"], "the deliveries")
    segments = F.split("file_path", "/")
    is_archive = (F.size(segments) >= 3) & F.element_at(segments, -1).contains(".zip")
    return deliveries.where(is_archive).withColumns(
        {
            "feed": F.get(segments, 0),
            "dataset": F.get(segments, 1),
            "ym": month_in_path(F.col("file_path")),
        }
    )


def list_monthly_archives(
    deliveries: DataFrame, layout: Layout, months: Collection[int] | None = None
) -> DataFrame:
    """Return a dataset's archives with a month in their path, optionally limited to ``months``."""
    month_filter = F.col("ym").isNotNull() if months is None else in_months(months)
    return list_archives(deliveries).where(
        (F.col("dataset") == layout.dataset) & month_filter
    )


def get_first_archive_per_month(archives: DataFrame) -> DataFrame:
    """Deduplicate archives by feed, dataset and month, keeping the path that sorts first."""
    first_paths_df = archives.groupBy("feed", "dataset", "ym").agg(
        F.min("file_path").alias("file_path")
    )
    return archives.join(first_paths_df.select("file_path"), "file_path", "left_semi")


@dataclass(frozen=True)
class Unpacked:
    """Decompressed archives, held as blocks of records that are parsed on read."""

    blocks: DataFrame
    layout: Layout

    def checkpointed(self) -> "Unpacked":
        """Checkpoint the blocks, so reading statuses, records and rejects decompresses only once."""
        return replace(self, blocks=checkpoint(self.blocks))

    def only(self, keys_df: DataFrame) -> "Unpacked":
        """Keep the archives that match a row of ``keys_df`` on all of its columns."""
        return replace(
            self, blocks=self.blocks.join(keys_df, keys_df.columns, "left_semi")
        )

    def without(self, keys_df: DataFrame) -> "Unpacked":
        """Exclude the archives that :meth:`only` would keep."""
        return replace(
            self, blocks=self.blocks.join(keys_df, keys_df.columns, "left_anti")
        )

    def verdicts(self) -> DataFrame:
        """Return one row per archive with its ``status`` and ``header``."""
        return self.blocks.where("first_record = 0").drop("first_record", "records")

    def entries(self, columns: Collection[str] | None = None) -> DataFrame:
        """Return one row per record, numbered from 1, plus a status row numbered 0 per archive.

        ``fields`` holds the raw values and ``extra_fields`` the field count minus the header's.
        The layout's ``columns`` are parsed to their types. Missing trailing fields are null.
        """
        selected_fields = [
            f for f in self.layout.fields if columns is None or f.column in columns
        ]
        header_positions = [
            F.array_position("header", field.header) for field in selected_fields
        ]
        indexed_df = self.blocks.withColumns(
            {
                "places": F.array(*header_positions).cast("array<int>"),
                "width": F.size("header"),
            }
        )
        split_records = F.transform(
            "records", lambda record: F.split(record, unzip.FIELD_SEPARATOR)
        )
        exploded_df = indexed_df.select(
            "*", F.posexplode_outer(split_records).alias("offset", "fields")
        )
        return exploded_df.select(
            *[name for name in self.blocks.columns if name not in _BLOCK_SCHEMA.names],
            "status",
            F.expr("first_record + coalesce(offset, 0) AS record_no"),
            "fields",
            F.expr("array_size(fields) - width AS extra_fields"),
            *[
                field.parse(F.expr(f"get(fields, places[{i}] - 1)")).alias(field.column)
                for i, field in enumerate(selected_fields)
            ],
        )

    def records(self, columns: Collection[str] | None = None) -> DataFrame:
        """Return typed records from valid archives, except unterminated ones or those with extra fields."""
        valid_df = self.entries(columns).where("extra_fields <= 0")
        return valid_df.drop("status", "record_no", "fields", "extra_fields")

    def quarantine(self) -> DataFrame:
        """Return the invalid archives and records that :meth:`records` excludes, with reasons."""
        reason = rejection_reason().alias("reason")
        validated_df = self.entries([]).select(
            "file_path", "record_no", reason, "fields"
        )
        return validated_df.where("reason IS NOT NULL")


def rejection_reason() -> Column:
    """Return the rejection reason for a row of :meth:`Unpacked.entries`, or null if it is valid."""
    status = F.col("status")
    return (
        F.when(status != SOUND, status)
        .when(F.col("extra_fields") > 0, EXTRA_FIELDS)
        .when(F.expr("record_no > 0 AND fields IS NULL"), UNTERMINATED_RECORD)
    )


def unpack_archives(
    archives: DataFrame, layout: Layout, max_records: int | None = None
) -> Unpacked:
    """Decompress archives in parallel. Corrupt ones get an error status and do not fail the job.

    Zip streams are not splittable, so each archive is decompressed by a single task. The blocks are
    then shuffled to parallelize the parsing of large archives and to colocate small ones by month.
    ``max_records`` limits the number of records read from each archive, for trial runs.
    """
    if not set(unzip.CONTENT_COLUMNS) & set(archives.columns):
        raise InputError("the deliveries need a column file_bytes or file_uri")
    encoding, member = layout.encoding, layout.member
    num_partitions = num_cpu_bound_partitions(archives)
    is_large = not is_small(archives)
    if "size_bytes" in archives.columns and not archives.isStreaming:
        # Spark's estimate covers only the file listing, not the size of the listed files.
        n_bytes = archives.agg(F.sum("size_bytes")).first()[0] or 0
        num_partitions = num_cpu_bound_partitions(archives, n_bytes)
        is_large = n_bytes >= SMALL_INPUT_BYTES
    blocks_df = archives.repartition(num_partitions, "file_path").mapInArrow(
        lambda batches: unzip.decompress_archives(
            batches, encoding, member, max_records
        ),
        StructType([*archives.drop(*unzip.CONTENT_COLUMNS).schema, *_BLOCK_SCHEMA]),
    )
    required_headers = F.lit(
        [field.header for field in layout.fields if field.required]
    )
    has_missing_columns = F.size(F.array_except(required_headers, "header")) > 0
    validated_df = blocks_df.withColumn(
        "status",
        F.when(has_missing_columns, MISSING_COLUMNS).otherwise(F.col("status")),
    ).where(f"first_record = 0 OR status = '{SOUND}'")
    return Unpacked(_repartition_blocks(validated_df, adaptively=is_large), layout)


def _repartition_blocks(blocks_df: DataFrame, adaptively: bool) -> DataFrame:
    """Colocate the first blocks of archives by month, and hash the rest in contiguous buckets.

    An archive of n blocks yields about sqrt(n) buckets, balancing parallelism and output file count.
    """
    bucket_expr = f"floor(sqrt(first_record DIV {unzip.RECORDS_PER_BLOCK}))"
    partition_col = "ym" if "ym" in blocks_df.columns else "file_path"
    keyed_df = blocks_df.selectExpr(
        "*",
        f"if({bucket_expr} = 0, hash({partition_col}), hash(file_path, {bucket_expr})) AS run",
    )
    if adaptively and not blocks_df.isStreaming:
        return keyed_df.hint("rebalance", "run").drop("run")
    return keyed_df.repartition(num_cpu_bound_partitions(blocks_df), "run").drop("run")
