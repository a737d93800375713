"""Shuffle identical windows of a corpus into bounded-size shards and remove the repeats.

A *window* is a fixed number of consecutive units (bytes or words) of one document. Its *anchor*
(minimizer) is the smallest hash among its shorter n-grams, so identical windows have the same
anchor (Schleimer et al., 2003). Consecutive windows that share an anchor form a *segment*. The
pipeline has four stages:

1. Store documents in compressed blocks, so each window is identified by a block and an offset.
2. Count anchors. A segment whose anchor occurs once cannot contain a repeat and is not shuffled.
3. Partition the remaining segments into shards by anchor, where a matcher compares their text.
4. Shuffle the offsets of repeated windows back to their blocks and remove the text they cover.

Hashes are only used for partitioning: a collision adds a little work but never changes the result.
Two measures limit the skew caused by very common passages. First, a block shuffles at most two
representatives of each set of identical segments; the rest become *back-references* (``echoes``)
that reuse a representative's match result. Second, segments with a hot anchor are split into single
windows, which are partitioned by a hash of their full content.

Each shuffle row packs one block's data for one destination into arrays.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillpanel.errors import require_columns
from skillpanel.llm.arrays import (
    to_binary_array,
    extract_byte_ranges,
    flatten_bytes,
    reduce_windows,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_contiguous_array,
    slice_by_cost,
    concat_ranges,
    release_memory,
    find_run_offsets,
    mix64,
    rebatch_by_size,
)
from skillpanel.llm.frames import choose_num_partitions, unwrap_rows
from skillpanel.runtime import materialize_with_metrics

BLOCK_BYTES = 2**22
ANCHORS_PER_BIN = 2**20
HOT_ANCHOR_COUNT = 4096

_UNIQUE, _SHARED, _HOT = range(3)
_STRIP_WINDOWS = 2**15
_STRETCHES_PER_PORTION = 2**17
_POSITION_MASK = np.uint64(2**24 - 1)

# Each record covers ``count`` windows starting at ``first``. In a match record, a negative ``like``
# marks them as repeats; otherwise they reuse the results of the windows starting at ``like``.
_SEGMENT_DTYPE = np.dtype(
    [("first", "<i4"), ("count", "<i4"), ("n_bytes", "<i4"), ("rank", "<i8")]
)
_MATCH_DTYPE = np.dtype([("first", "<i4"), ("count", "<i4"), ("like", "<i4")])

_SHUFFLE_SCHEMA = "shard long, block long, stretches binary, text binary, echoes binary"
_MATCH_SCHEMA = "block long, repeats binary, echoes binary"
_RESULT_SCHEMA = "text binary, n_units long, n_removed long, spans array<struct<start: long, end: long>>"


class TextUnits(Protocol):
    """A block's texts, concatenated into one sequence of units."""

    data: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray

    def grams(self, starts: slice | np.ndarray) -> np.ndarray:
        """Return the hashes of the n-grams starting at the given unit offsets."""

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte ranges in ``data``."""

    def removable(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unit ranges to include any units that must be removed along with them."""


@dataclass(frozen=True)
class RepeatMatcher:
    """Configuration that defines a repeat and how to detect it within a shard.

    ``match`` takes the texts, window counts and ranks of a shard's segments, and returns a mask of
    windows that together cover everything to remove. The rank is the ``doc_id`` if ``by_document``
    is set; otherwise all occurrences are treated equally and the rank has no meaning.
    """

    window: int
    gram: int
    read: Callable[[pa.Array], TextUnits]
    match: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
    by_document: bool
    unit_bytes: int
    stretches_per_shard: int

    @property
    def stretch_windows(self) -> int:
        """The mean number of windows per segment."""
        return (self.window - self.gram + 2) // 2


class Stretches(NamedTuple):
    """Segments of ``count`` windows starting at ``first``, each with a partition ``key``."""

    first: np.ndarray
    count: np.ndarray
    key: np.ndarray
    rank: np.ndarray

    def pick(self, indexer) -> "Stretches":
        """Select segments by index array, boolean mask or slice."""
        return Stretches(*(column[indexer] for column in self))


def find_segments(
    units: TextUnits, doc_ids: np.ndarray, matcher: RepeatMatcher
) -> Stretches:
    """Group all windows of a block into segments, keyed by anchor."""
    n_grams = matcher.window - matcher.gram + 1
    n_windows = units.offsets[-1] - matcher.window + 1
    start_chunks = [np.zeros(0, int)]
    anchor_chunks = [np.zeros(0, int)]
    for start in range(0, n_windows, _STRIP_WINDOWS):
        hashes = units.grams(
            slice(start, min(start + _STRIP_WINDOWS, n_windows) + n_grams - 1)
        )
        hashes_with_pos = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = reduce_windows(hashes_with_pos, n_grams, np.minimum)
        run_starts = find_run_offsets(minimizers)[:-1]
        start_chunks.append(start + run_starts)
        anchor_chunks.append(
            start + (minimizers[run_starts] & _POSITION_MASK).astype(int)
        )
    bounds = np.concatenate([*start_chunks, [n_windows]])
    anchor_pos = np.concatenate(anchor_chunks)
    runs = find_run_offsets(anchor_pos)
    bounds = bounds[runs]
    anchor_pos = anchor_pos[runs[:-1]]

    doc_idx = np.searchsorted(units.offsets, anchor_pos, side="right") - 1
    starts = np.maximum(bounds[:-1], units.offsets[doc_idx])
    counts = (
        np.minimum(bounds[1:], units.offsets[doc_idx + 1] - matcher.window + 1) - starts
    )
    ranks = doc_ids[doc_idx] if matcher.by_document else starts
    return Stretches(starts, counts, mix64(units.grams(anchor_pos)), ranks).pick(
        counts > 0
    )


def _to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(columns, dtype=dtype).view(np.ndarray)


def _compress_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    data = values.view(np.uint8).data
    bounds = (offsets * values.itemsize).tolist()
    return pa.array(
        [compress(data[start:end]) for start, end in zip(bounds, bounds[1:])],
        pa.binary(),
    )


def _decompress_ragged(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    chunks = list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))
    values = np.frombuffer(b"".join(chunks), dtype)
    return (
        values,
        lengths_to_offsets([len(chunk) for chunk in chunks]) // values.itemsize,
    )


def _range_partition_keys(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map hash keys to equal-width ranges, so sorted keys get sorted partition ids."""
    return ((keys >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)).astype(
        int
    )


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for rows in rebatch_by_size(batches, limit):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows)
        n_bytes = pc.sum(pc.binary_length(rows["text"]), min_count=0).as_py()
        yield pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "n_bytes": [n_bytes]}
        )


def _deserialize_block(payload: pa.Scalar) -> pa.Table:
    release_memory()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def _read_segments(
    payload: pa.Scalar, matcher: RepeatMatcher
) -> tuple[TextUnits, Stretches]:
    rows = _deserialize_block(payload)
    units = matcher.read(rows["text"])
    return units, find_segments(units, rows["rank"].to_numpy(), matcher)


def _list_anchors(
    batches: Iterable[pa.RecordBatch], matcher: RepeatMatcher, n_bins: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct anchors by bin, identified by the bin and a 32-bit tag."""
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
            keys, counts = np.unique(
                _read_segments(payload, matcher)[1].key, return_counts=True
            )
            bins = _range_partition_keys(keys, n_bins)
            bin_offsets = find_run_offsets(bins)
            yield pa.record_batch(
                {
                    "bin": bins[bin_offsets[:-1]],
                    "block": np.full(len(bin_offsets) - 1, block_id),
                    "first": bin_offsets[:-1],
                    "tags": to_binary_array(keys.astype("<u4"), bin_offsets),
                    "counts": to_binary_array(
                        counts.clip(max=2**16 - 1).astype("<u2"), bin_offsets
                    ),
                }
            )


def _classify_anchors(anchors: pa.Table, hot_threshold: int) -> pa.Table:
    """Classify one bin's anchors by frequency, dropping blocks with no shared or hot anchors."""
    tags, offsets = flatten_bytes(anchors["tags"])
    offsets, anchor_idx = (
        offsets // 4,
        np.unique(tags.view("<u4"), return_inverse=True)[1],
    )
    totals = np.bincount(anchor_idx, flatten_bytes(anchors["counts"])[0].view("<u2"))
    labels = np.searchsorted([1, hot_threshold], totals).astype(np.uint8)[anchor_idx]
    n_shared, n_hot = (
        np.diff(lengths_to_offsets(labels == label)[offsets])
        for label in (_SHARED, _HOT)
    )
    columns = {
        "grades": to_binary_array(labels, offsets),
        "n_shared": n_shared,
        "n_hot": n_hot,
    }
    anchor_labels = pa.table(
        {"block": anchors["block"], "first": anchors["first"], **columns}
    )
    return anchor_labels.filter(n_shared + n_hot > 0)


def _deduplicate_segments(
    units: TextUnits, segments: Stretches, window: int
) -> tuple[Stretches, pa.Array, np.ndarray]:
    """Return representative segments, their texts, and back-references for the duplicates.

    Among identical segments, those with the lowest rank share one match result and all the others
    share another, so each of the two groups needs only one representative.
    """
    starts, counts, _, ranks = segments
    texts = extract_byte_ranges(
        units.data, *units.byte_ranges(starts, starts + counts + window - 1)
    )
    text_ids = texts.dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(text_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, text_ids, ranks)
    group_ids = 2 * text_ids + (ranks > min_ranks[text_ids])
    indices = np.arange(len(text_ids))
    representatives = np.zeros(2 * len(text_ids), int)
    np.maximum.at(representatives, group_ids, indices)
    is_representative = representatives[group_ids] == indices
    backrefs = _to_records(
        _MATCH_DTYPE, starts, counts, starts[representatives[group_ids]]
    )[~is_representative]
    return segments.pick(is_representative), texts.filter(is_representative), backrefs


def _split_into_windows(
    units: TextUnits, segments: Stretches, matcher: RepeatMatcher
) -> Stretches:
    starts = concat_ranges(segments.first, segments.count)
    last_gram_offset = matcher.window - matcher.gram
    keys = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, last_gram_offset, matcher.gram), last_gram_offset]:
        keys = mix64(keys + units.grams(starts + offset))
    ranks = np.repeat(segments.rank, segments.count) if matcher.by_document else starts
    return Stretches(starts, np.ones_like(starts), keys, ranks)


def _iter_shuffle_batches(
    units: TextUnits, segments: Stretches, labels: np.ndarray, matcher: RepeatMatcher
) -> Iterator[tuple[Stretches, pa.Array, np.ndarray]]:
    """Yield a block's shuffle data in bounded batches of segments, texts and back-references."""
    for label in (_SHARED, _HOT):
        indices = np.flatnonzero(labels == label)
        for start in range(0, len(indices), _STRETCHES_PER_PORTION):
            batch = segments.pick(indices[start : start + _STRETCHES_PER_PORTION])
            representatives, texts, backrefs = _deduplicate_segments(
                units, batch, matcher.window
            )
            if label == _SHARED:
                yield representatives, texts, backrefs
                continue
            for chunk in slice_by_cost(representatives.count, _STRETCHES_PER_PORTION):
                windows = _split_into_windows(
                    units, representatives.pick(chunk), matcher
                )
                windows, texts, window_backrefs = _deduplicate_segments(
                    units, windows, matcher.window
                )
                yield windows, texts, np.concatenate([backrefs, window_backrefs])
                backrefs = backrefs[:0]


def _route_segments(
    block: pa.Table,
    anchor_labels: pa.Table,
    matcher: RepeatMatcher,
    n_shards: int,
    schema: pa.Schema,
) -> pa.Table:
    units, segments = _read_segments(block["rows"][0], matcher)
    keys, anchor_idx = np.unique(segments.key, return_inverse=True)
    flat_labels, bounds = flatten_bytes(anchor_labels["grades"])
    labels = np.full(len(keys), _UNIQUE, np.uint8)
    labels[concat_ranges(anchor_labels["first"].to_numpy(), np.diff(bounds))] = (
        flat_labels
    )

    batches = []
    for outgoing, texts, backrefs in _iter_shuffle_batches(
        units, segments, labels[anchor_idx], matcher
    ):
        shard_ids = _range_partition_keys(outgoing.key, n_shards)
        order = np.argsort(shard_ids, kind="stable")
        outgoing = outgoing.pick(order)
        bounds = find_run_offsets(shard_ids[order])
        data, offsets = flatten_bytes(texts.take(order))
        records = _to_records(
            _SEGMENT_DTYPE,
            outgoing.first,
            outgoing.count,
            np.diff(offsets),
            outgoing.rank,
        )
        # Back-references pass through the shards unchanged, so distribute them evenly.
        backref_bounds = np.arange(len(bounds)) * len(backrefs) // (len(bounds) - 1)
        columns = [
            shard_ids[order][bounds[:-1]],
            np.full(len(bounds) - 1, block["block"][0].as_py()),
            _compress_ragged(records, bounds),
            _compress_ragged(data, offsets[bounds]),
            _compress_ragged(backrefs, backref_bounds),
        ]
        batches.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(batches, schema)


def _match_shard(shard: pa.Table, matcher: RepeatMatcher) -> pa.Table:
    release_memory()
    segments, row_offsets = _decompress_ragged(shard["stretches"], _SEGMENT_DTYPE)
    texts = to_binary_array(
        _decompress_ragged(shard["text"], np.uint8)[0],
        lengths_to_offsets(segments["n_bytes"]),
    )
    is_repeat = matcher.match(texts, segments["count"], segments["rank"].copy())
    windows = concat_ranges(segments["first"], segments["count"])[is_repeat]
    row_idx = np.repeat(offsets_to_parent_indices(row_offsets), segments["count"])[
        is_repeat
    ]
    runs = find_run_offsets(windows - np.arange(len(windows)), row_idx)
    repeats = _to_records(
        _MATCH_DTYPE, windows[runs[:-1]], np.diff(runs), np.full(len(runs) - 1, -1)
    )
    repeats_by_row = _compress_ragged(
        repeats, np.searchsorted(row_idx[runs[:-1]], np.arange(len(row_offsets)))
    )
    return pa.table(
        {"block": shard["block"], "repeats": repeats_by_row, "echoes": shard["echoes"]}
    )


def _merge_removed_spans(
    units: TextUnits, matches: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge repeated windows into maximal unit spans; return document indices, starts and ends."""
    repeats, backrefs = (
        _decompress_ragged(matches[name], _MATCH_DTYPE)[0]
        for name in ("repeats", "echoes")
    )
    is_repeat = np.zeros(units.offsets[-1] + 1, bool)
    is_repeat[concat_ranges(repeats["first"], repeats["count"])] = True
    # Two passes, because a segment can reference one whose windows are back-references themselves.
    for _ in range(2):
        for chunk in slice_by_cost(backrefs["count"], 2**18):
            dst_starts, counts, src_starts = (
                backrefs[name][chunk] for name in _MATCH_DTYPE.names
            )
            is_repeat[concat_ranges(dst_starts, counts)] = is_repeat[
                concat_ranges(src_starts, counts)
            ]

    bounds = np.flatnonzero(np.diff(is_repeat, prepend=False))
    starts, ends = units.removable(bounds[::2], bounds[1::2] + window - 1)
    doc_idx = np.searchsorted(units.offsets, starts, side="right") - 1
    runs = find_run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
    return doc_idx[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]


def _remove_block_repeats(
    block: pa.Table, matches: pa.Table, matcher: RepeatMatcher, schema: pa.Schema
) -> pa.Table:
    rows = _deserialize_block(block["rows"][0])
    units = matcher.read(rows["text"])
    doc_idx, starts, ends = _merge_removed_spans(units, matches, matcher.window)
    span_offsets = np.searchsorted(doc_idx, np.arange(len(rows) + 1))
    doc_starts = units.offsets[doc_idx]
    spans = pa.record_batch({"start": starts - doc_starts, "end": ends - doc_starts})

    byte_spans = np.column_stack(units.byte_ranges(starts, ends))
    lengths = np.diff(byte_spans.ravel(), prepend=0, append=len(units.data))
    remaining_bytes = units.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    texts = to_binary_array(
        remaining_bytes,
        units.text_offsets - lengths_to_offsets(lengths[1::2])[span_offsets],
    )
    columns = [
        rows["row"],
        pc.if_else(to_contiguous_array(rows["text"].is_null()), None, texts),
        np.diff(units.offsets),
        np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), spans.to_struct_array()
        ),
    ]
    return pa.table(columns, schema.names).cast(schema)


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block with fresh column ids, needed to cogroup ``df`` with data derived from it."""
    return df.toDF(*df.columns).groupBy("block")


def remove_repeats(
    docs: DataFrame, matcher: RepeatMatcher, count_col: str
) -> DataFrame:
    """Remove repeats from ``text``, returning the remaining bytes and details of what was removed.

    Adds the original number of units as ``count_col``, ``n_removed``, and the removed ``spans`` as
    half-open unit ranges. A null text stays null, and a null ``doc_id`` ranks last.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    rows = docs.select(
        F.struct("*").withField("text", F.lit(False)).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"),
        F.col("text").cast("string"),
    )
    serialized = rows.mapInArrow(
        partial(_serialize_blocks, limit=BLOCK_BYTES), "rows binary, n_bytes long"
    )
    blocks, corpus_metrics = materialize_with_metrics(
        serialized.withColumn("block", F.monotonically_increasing_id()),
        n_bytes="nvl(sum(n_bytes), 0)",
    )
    blocks = blocks.drop("n_bytes")

    n_anchors = corpus_metrics["n_bytes"] / (
        matcher.unit_bytes * matcher.stretch_windows
    )
    n_bins = choose_num_partitions(docs, n_anchors, ANCHORS_PER_BIN)
    hot_threshold = HOT_ANCHOR_COUNT
    anchor_counts = blocks.mapInArrow(
        partial(_list_anchors, matcher=matcher, n_bins=n_bins),
        "bin long, block long, first long, tags binary, counts binary",
    )
    anchor_labels, shuffle_metrics = materialize_with_metrics(
        anchor_counts.groupBy("bin").applyInArrow(
            lambda anchors: _classify_anchors(anchors, hot_threshold),
            "block long, first long, grades binary, n_shared long, n_hot long",
        ),
        n=f"nvl(sum(n_shared + {matcher.stretch_windows} * n_hot), 0)",
    )

    n_shards = choose_num_partitions(
        docs, shuffle_metrics["n"], matcher.stretches_per_shard
    )
    shuffle_schema = to_arrow_schema(StructType.fromDDL(_SHUFFLE_SCHEMA))
    matches = (
        _group_by_block(blocks)
        .cogroup(_group_by_block(anchor_labels.select("block", "first", "grades")))
        .applyInArrow(
            lambda left, right: _route_segments(
                left, right, matcher, n_shards, shuffle_schema
            ),
            _SHUFFLE_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _match_shard(shard, matcher), _MATCH_SCHEMA)
    )

    schema = StructType([rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    deduplicated = (
        _group_by_block(blocks)
        .cogroup(_group_by_block(matches))
        .applyInArrow(
            lambda left, right: _remove_block_repeats(
                left, right, matcher, arrow_schema
            ),
            schema,
        )
    )
    renamed = deduplicated.withColumnRenamed("n_units", count_col)
    return unwrap_rows(renamed, "text", count_col, "n_removed", "spans")
