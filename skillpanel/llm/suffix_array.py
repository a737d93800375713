"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The *sample* is the set of positions whose residue modulo :data:`COVER_PERIOD` is in
:data:`DIFFERENCE_COVER`. For any two positions, some shift smaller than the period moves both into
the sample. Once the sampled suffixes are ranked, two suffixes that share their first
``COVER_PERIOD`` bytes can be ordered by comparing one pair of ranks, however long their common
prefix is. Each bucket of suffixes can therefore be sorted independently, and the full suffix array
is never held in memory.
"""

from collections.abc import Iterator

import numpy as np

from skillpanel.llm.arrays import read_at_byte_offsets, find_run_offsets

# A minimum-size set of residues whose pairwise differences cover every residue modulo the period.
COVER_PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))
_SHIFT_IN_COVER = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None, :]).argmax(axis=2)


class _PartialOrdering:
    """Items sorted by the keys applied so far. ``tied`` holds the positions of unresolved ties."""

    def __init__(self, keys: np.ndarray):
        self.items = np.argsort(keys)
        self.tied = np.arange(len(keys))
        self.first_equal = np.zeros(len(keys), int)
        self._settle(keys[self.items])

    def _settle(self, sorted_keys: np.ndarray) -> None:
        runs = find_run_offsets(sorted_keys)
        sizes = np.diff(runs)
        self.first_equal[self.tied] = np.repeat(self.tied[runs[:-1]], sizes)
        self.tied, self.tie_sizes = (
            self.tied[np.repeat(sizes > 1, sizes)],
            sizes[sizes > 1],
        )

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run of tied items by 32-bit keys, given one key per tied position."""
        composite_keys = self.first_equal[self.tied] << 32 | keys
        order = np.argsort(composite_keys, kind="stable")
        self.items[self.tied] = self.items[self.tied[order]]
        self._settle(composite_keys[order])


class SuffixSorter:
    """Sorts any subset of a text's suffixes. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        self._eight_bytes = read_at_byte_offsets(text, ">u8", COVER_PERIOD)
        self._ranks = self._rank_sample(len(text))

    def _heads(self, starts: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts].astype(np.uint64)

    def _by_prefix(self, starts: np.ndarray) -> _PartialOrdering:
        """Sort suffixes by their first ``COVER_PERIOD`` bytes."""
        ordering = _PartialOrdering(self._heads(starts))
        for depth in range(8, COVER_PERIOD, 4):
            next_bytes = self._heads(starts[ordering.items[ordering.tied]] + depth)
            ordering.refine((next_bytes >> np.uint64(32)).view(np.int64))
        return ordering

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Ranks keep decreasing past the text end."""
        sample = np.add.outer(
            np.arange(0, length, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        n_samples = np.searchsorted(sample, length)
        ordering = self._by_prefix(sample[:n_samples])
        ranks = np.arange(
            n_samples - 1, -2 * len(DIFFERENCE_COVER) - 1, -1, dtype=np.int32
        )
        ranks[ordering.items] = ordering.first_equal
        step = len(DIFFERENCE_COVER)
        while len(tied := ordering.tied):
            items = ordering.items[tied]
            next_ranks = n_samples + ranks[np.minimum(items + step, n_samples)]
            ordering.refine(
                np.where(items + step < n_samples, next_ranks, n_samples - 1 - items)
            )
            ranks[ordering.items[tied]] = ordering.first_equal[tied]
            step *= 2
        return ranks

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        return self._ranks[
            starts // COVER_PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[starts % COVER_PERIOD]
        ]

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Argsort suffixes by prefix, then break all ties with a quicksort on sample ranks."""
        ordering = self._by_prefix(starts)
        rng = np.random.default_rng(0)
        while len(ordering.tied):
            tied_starts = starts[ordering.items[ordering.tied]]
            sizes = ordering.tie_sizes
            pivots = np.repeat(
                tied_starts[np.cumsum(sizes) - 1 - rng.integers(sizes)], sizes
            )
            shifts = _COMMON_SHIFT[tied_starts % COVER_PERIOD, pivots % COVER_PERIOD]
            ordering.refine(
                1
                + np.sign(
                    self._rank(tied_starts + shifts) - self._rank(pivots + shifts)
                )
            )
        return ordering.items

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield indices into ``starts`` in suffix order, in buckets of about ``bucket_size``.

        Splitters come from an evenly spaced sample. Suffixes with the same first 8 bytes share a
        bucket.
        """
        sample = np.sort(self._heads(starts[:: max(1, bucket_size // 64)]))
        splitters = np.unique(sample[min(64, bucket_size) :: min(64, bucket_size)])
        bucket_ids = np.zeros(len(starts), np.min_scalar_type(len(splitters)))
        for offset in range(0, len(starts), bucket_size):
            chunk = slice(offset, offset + bucket_size)
            bucket_ids[chunk] = np.searchsorted(splitters, self._heads(starts[chunk]))
        for bucket_id in range(len(splitters) + 1):
            indices = np.flatnonzero(bucket_ids == bucket_id)
            if len(indices):
                yield indices[self._sort(starts[indices])]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffix pairs that share their first ``length`` bytes (at least 8)."""
        candidates = np.arange(len(left))
        for depth in [length - 8, *range(0, length - 8, 8)]:
            shifted = self._eight_bytes[depth:]
            candidates = candidates[
                shifted[left[candidates]] == shifted[right[candidates]]
            ]
        return np.bincount(candidates, minlength=len(left)) > 0
