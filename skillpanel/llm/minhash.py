"""Shingling, MinHash signatures, and filtering and exact verification of candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_cost,
    concat_ranges,
    find_run_offsets,
    mix64,
    sorted_distinct,
    hash_windows,
)
from skillpanel.llm.words import WordSpans, dictionary_encode_words

SKETCH_SCHEMA = "n_shingles long, signature binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. They become candidates if they match on any of ``bands``
    bands of ``band_rows`` signature values; with the defaults, a pair at the threshold is missed
    with a probability of 3 in a million. Signatures are then compared ``batch_rows`` values at a
    time, and a pair is pruned once its posterior probability of reaching the threshold falls below
    ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    batch_rows: int = 32
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows, self.batch_rows) < 1:
            raise InputError("shingles, bands and batches must have a positive size")
        if not 0 < self.percent < 100 or not 0 < self.miss_probability < 1:
            raise InputError(
                "percent must lie between 0 and 100, miss_probability between 0 and 1"
            )

    @property
    def n_hashes(self) -> int:
        """Number of hash values in a signature."""
        return self.bands * self.band_rows

    def buckets(self) -> Column:
        """Return an array column with one LSH bucket key per band of the ``signature`` column."""
        starts = range(1, self.n_hashes + 1, self.band_rows)
        bands = [
            (F.lit(pos), F.substring("signature", pos, self.band_rows))
            for pos in starts
        ]
        return F.array(*[F.xxhash64(*band) for band in bands])

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair meets the similarity threshold.

        Under a uniform prior, the similarity follows Beta(matches + 1, mismatches + 1), whose tail
        is a binomial sum (Satuluri and Parthasarathy, 2012).
        """
        p, n = self.percent / 100, n_compared + 1
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n_matches + 1)
        )

    def checkpoints(self) -> list[tuple[int, int]]:
        """Return the cumulative (values compared, minimum matches required) after each batch."""
        ends = [*range(self.batch_rows, self.n_hashes, self.batch_rows), self.n_hashes]
        return [
            (
                end,
                sum(self.posterior(m, end) < self.miss_probability for m in range(end)),
            )
            for end in ends
        ]


def _locate_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded words, the shingle start indices into them, and per-text shingle offsets.

    Zeros are appended to each text, so one shorter than a shingle yields a single padded shingle.
    """
    n_words = np.diff(offsets)
    starts = offsets + width * np.arange(len(offsets))
    padded = np.zeros(starts[-1], words.dtype)
    padded[concat_ranges(starts[:-1], n_words)] = words
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return (
        padded,
        concat_ranges(starts[:-1], n_shingles),
        lengths_to_offsets(n_shingles),
    )


def sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> dict:
    """Compute ``n_shingles`` and the MinHash ``signature`` (one byte per hash) of each text."""
    words = WordSpans(pc.ascii_lower(texts))
    width = similarity.shingle_words
    padded, starts, offsets = _locate_shingles(words.hashes(), words.offsets, width)
    shingles = hash_windows(padded, width)[starts]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    text_idx = offsets_to_parent_indices(offsets)
    n_shingles = np.bincount(
        text_idx[find_run_offsets(shingles, text_idx)[:-1]], minlength=len(texts)
    )

    rng = np.random.default_rng(similarity.seed)
    multipliers = rng.integers(2**32, size=similarity.n_hashes, dtype=np.uint32) | 1
    values = shingles.astype(np.uint32) | 1
    nonempty_rows = np.flatnonzero(n_shingles)
    min_hashes = np.zeros((len(texts), similarity.n_hashes), np.uint64)
    text_starts = offsets[nonempty_rows]
    permuted = np.zeros_like(values)
    for column, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        min_hashes[nonempty_rows, column] = np.minimum.reduceat(permuted, text_starts)
    signature_offsets = similarity.n_hashes * np.arange(len(texts) + 1)
    signature = to_binary_array(
        mix64(min_hashes.ravel()).astype(np.uint8), signature_offsets
    )
    return {"n_shingles": n_shingles, "signature": signature}


def filter_candidate_pairs(
    signatures: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    checkpoints: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass every checkpoint. Most others are pruned at the first one."""
    n_matches, start = np.zeros(len(a), np.int32), 0
    for end, min_matches in checkpoints:
        batch = np.ascontiguousarray(signatures[:, start:end])
        n_matches += (batch.take(a, axis=0) == batch.take(b, axis=0)).sum(
            axis=1, dtype=np.uint16
        )
        passed = n_matches >= min_matches
        a = a[passed]
        b = b[passed]
        n_matches = n_matches[passed]
        start = end
    return a, b


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids, with offsets.

    Shingles are dictionary-encoded rather than hashed, so ids cannot collide.
    """
    words = dictionary_encode_words(pc.ascii_lower(texts))
    padded, starts, offsets = _locate_shingles(words.ids + 1, words.offsets, width)
    word_ids = sliding_window_view(padded, width)[starts].ravel()
    shingles = (
        to_binary_array(word_ids, width * np.arange(len(starts) + 1))
        .dictionary_encode()
        .indices
    )
    packed_keys = sorted_distinct(
        offsets_to_parent_indices(offsets) << 32 | shingles.to_numpy()
    )
    return packed_keys & 0xFFFFFFFF, np.searchsorted(
        packed_keys >> 32, np.arange(len(offsets))
    )


def verify_candidate_pairs(
    texts: pa.Array,
    groups: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify row pairs by exact Jaccard similarity and return a spanning forest of the matches.

    Rows with the same value in ``groups`` are known to be connected. Each returned edge merges two
    groups, and pairs that are already connected are skipped.
    """
    if not len(a):
        return a, b
    rows, inverse = np.unique([a, b], return_inverse=True)
    a, b = inverse.reshape(2, -1)[:, np.argsort(a, kind="stable")]
    shingles, offsets = _build_shingle_sets(texts.take(rows), similarity.shingle_words)
    groups, sizes = groups[rows], np.diff(offsets)
    last_seen_row = np.full(len(shingles), -1)
    is_edge = np.zeros(len(a), bool)
    runs = find_run_offsets(a)
    for row, start, end in zip(a[runs[:-1]], runs, runs[1:]):
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        unconnected_pairs = start + np.flatnonzero(groups[b[start:end]] != groups[row])
        for part in slice_by_cost(sizes[b[unconnected_pairs]], 2**16):
            pairs = unconnected_pairs[part]
            others = b[pairs]
            is_shared = (
                last_seen_row[shingles[concat_ranges(offsets[others], sizes[others])]]
                == row
            )
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=int
            )
            is_similar = 100 * n_shared >= similarity.percent * (
                sizes[row] + sizes[others] - n_shared
            )
            merged_groups, first_idx = np.unique(
                groups[others[is_similar]], return_index=True
            )
            is_edge[pairs[is_similar][first_idx]] = True
            groups[np.isin(groups, merged_groups)] = groups[row]
    return rows[a[is_edge]], rows[b[is_edge]]
