"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.llm.arrays import (
    flatten_bytes,
    read_at_byte_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from skillpanel.llm.repeats import RepeatMatcher, remove_repeats
from skillpanel.llm.suffix_array import SuffixSorter

SHARD_BYTES = 2**22


class _ByteUnits:
    """A block's texts as UTF-8 bytes, with n-grams of ``gram`` bytes (a multiple of 8)."""

    def __init__(self, texts: pa.Array, gram: int, whole_characters: bool):
        self.data, self.text_offsets = flatten_bytes(texts)
        self.offsets = self.text_offsets
        self._eight_bytes = read_at_byte_offsets(self.data, "<u8")
        self._gram = gram
        self._whole_characters = whole_characters

    def grams(self, starts: slice | np.ndarray) -> np.ndarray:
        hashes = np.uint64(self._gram)
        for offset in range(0, self._gram, 8):
            hashes = (hashes >> np.uint64(32) ^ hashes) + self._eight_bytes[offset:][
                starts
            ]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        return hashes

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    def removable(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._whole_characters:
            is_continuation = np.append(self.data & 0xC0 == 0x80, False)
            is_continuation[self.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        return starts, ends


def later_windows(
    texts: pa.Array, counts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each window of ``length`` bytes that also occurs in a text with a smaller document id.

    Identical texts are stored once. Identical windows are adjacent in the suffix array, so the
    minimum id is computed over each run of suffixes with a common prefix of ``length`` bytes.
    """
    encoded = texts.dictionary_encode()
    text_ids, (data, offsets) = encoded.indices.to_numpy(), flatten_bytes(
        encoded.dictionary
    )
    n_windows = np.diff(offsets) - length + 1
    text_min_ids = np.full(len(n_windows), np.iinfo(np.int64).max)
    np.minimum.at(text_min_ids, text_ids, doc_ids)
    starts = concat_ranges(offsets[:-1], n_windows)
    window_min_ids = np.repeat(text_min_ids, n_windows)

    sorter = SuffixSorter(data)
    for bucket in sorter.sorted_buckets(starts):
        matches_previous = sorter.agree(starts[bucket[:-1]], starts[bucket[1:]], length)
        runs = np.flatnonzero(np.concatenate([[True], ~matches_previous, [True]]))
        run_min_ids = np.minimum.reduceat(window_min_ids[bucket], runs[:-1])
        window_min_ids[bucket] = np.repeat(run_min_ids, np.diff(runs))
    return window_min_ids[
        concat_ranges(lengths_to_offsets(n_windows)[text_ids], counts)
    ] < np.repeat(doc_ids, counts)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, whole_characters: bool = True
) -> DataFrame:
    """Remove substrings of ``min_bytes`` or more that also occur in a document with a smaller id.

    Replaces ``text`` with the remaining text and adds its original ``n_bytes``, ``n_removed``, and
    the removed ``spans`` as maximal half-open byte ranges. Matches are computed on the original
    input, may overlap, and never cross document boundaries. With ``whole_characters``, a character
    is removed if any of its bytes is; otherwise removal is byte-exact and ``text`` is binary,
    since it may no longer be valid UTF-8.

    Suffixes are partitioned so that those with a common prefix of ``min_bytes`` land in the same
    shard (see :mod:`skillpanel.llm.repeats`), and each shard is sorted one bucket at a time. The
    result is exact at any corpus size.

    A null text stays null and counts as 0 bytes; texts shorter than ``min_bytes`` are unchanged.
    Repeats within a document are kept, as are repeats across rows with the same id, such as
    duplicate rows. A null id is treated as the largest. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise InputError("min_bytes must be at least 8")
    gram = 8 * min(max(1, min_bytes // 16), 4)
    matcher = RepeatMatcher(
        window=min_bytes,
        gram=gram,
        read=partial(_ByteUnits, gram=gram, whole_characters=whole_characters),
        match=partial(later_windows, length=min_bytes),
        by_document=True,
        unit_bytes=1,
        stretches_per_shard=max(1, 2 * SHARD_BYTES // (3 * min_bytes - gram)),
    )
    deduplicated = remove_repeats(docs, matcher, "n_bytes")
    return (
        deduplicated.withColumn("text", F.col("text").cast("string"))
        if whole_characters
        else deduplicated
    )
