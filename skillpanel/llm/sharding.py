"""Split rows into contiguous shards of near-equal byte size using prefix sums (no Python UDFs)."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.llm.frames import wrap_rows, unwrap_rows
from skillpanel.operators.ordering import with_ordered_block_ids


def stored_size_bytes(text: Column | str) -> Column:
    """Return the UTF-8 size of a text plus one terminator byte. A null text has size 1."""
    return F.coalesce(F.octet_length(text).cast("long"), F.lit(0)) + 1


def _block_start_offset(block_totals: Sequence[int]) -> Column:
    prefix_sums = itertools.accumulate(block_totals, initial=0)
    return F.expr(f"array({', '.join(f'{offset}L' for offset in prefix_sums)})[block]")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based, gapless ``slot`` in that shard.

    Rows are range-partitioned by ``order_by``. Per-partition totals give each partition's byte
    offset, and a running sum within the partition gives each row's. The full byte range is split
    evenly and each row is assigned to the shard containing its midpoint, so no shard deviates from
    the mean size by more than the largest row. No task processes a whole shard or all rows of one
    key.

    ``size`` defaults to the :func:`stored_size_bytes` of ``text``, so null and empty texts have
    size 1; a size that is null or below 1 counts as 1. Null keys sort first. Rows with equal keys
    are ordered by size, and duplicate rows each get their own slot. A row larger than a shard is
    never split, which can leave adjacent shards empty. Empty input returns no rows.
    """
    if n_shards < 1:
        raise InputError("n_shards must be at least 1")
    size = F.greatest(
        stored_size_bytes("text") if size is None else size.cast("long"), F.lit(1)
    )
    blocks = with_ordered_block_ids(
        wrap_rows(docs, key=F.struct(*order_by), size=size), ["key", "size"]
    )

    block_totals = blocks.groupBy("block").agg(F.sum("size"), F.count("*")).collect()
    n_blocks = 1 + max((block_id for block_id, _, _ in block_totals), default=0)
    block_bytes = [0] * n_blocks
    block_rows = [0] * n_blocks
    for block_id, n_bytes, n_rows in block_totals:
        block_bytes[block_id], block_rows[block_id] = n_bytes, n_rows

    block_window = Window.partitionBy("block").orderBy("key", "size")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    with_shards = blocks.withColumns(
        {
            "end": _block_start_offset(block_bytes)
            + F.sum("size").over(cumulative_window),
            "row_no": _block_start_offset(block_rows)
            + F.row_number().over(block_window),
        }
    ).withColumn(
        "shard",
        F.expr(
            f"CAST(2 * end - size AS decimal(20)) * {n_shards} div {2 * sum(block_bytes) or 1}"
        ),
    )
    # Small enough to broadcast: one row per shard.
    shard_starts = F.broadcast(
        with_shards.groupBy("shard").agg(F.min("row_no").alias("first"))
    )
    with_slots = with_shards.join(shard_starts, "shard").withColumns(
        {"shard": F.col("shard").cast("int"), "slot": F.col("row_no") - F.col("first")}
    )
    return unwrap_rows(with_slots, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
