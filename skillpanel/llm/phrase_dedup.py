"""Remove every occurrence of long repeated word sequences using Aho-Corasick automata."""

import itertools
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.llm.arrays import (
    concat_ranges,
    find_run_offsets,
    mix64,
    sorted_distinct,
    hash_windows,
)
from skillpanel.llm.repeats import RepeatMatcher, remove_repeats
from skillpanel.llm.words import WordSpans, dictionary_encode_words

SHARD_WORDS = 2**20
# An automaton uses about 130 bytes of memory per phrase word.
AUTOMATON_WORDS = 2**19


class _WordUnits(WordSpans):
    """A block of texts split into words, with hashed n-grams of ``gram`` words."""

    def __init__(self, texts: pa.Array, gram: int):
        super().__init__(texts)
        self._grams = hash_windows(self.hashes(), gram)

    def grams(self, starts: slice | np.ndarray) -> np.ndarray:
        return self._grams[starts]

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]

    def removable(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


def _fingerprints(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    return hash_windows(
        mix64(words.astype(np.uint64) + np.uint64(seed << 32 | 1)), length
    )


def find_repeated_phrases(
    words: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return start indices of distinct, verified phrases that cover all repeated windows.

    Fingerprints identify candidate repeats among the windows at ``starts``. Every ``length``-th
    window plus the last is enough to cover a repeated passage. Each selected window is compared
    word by word with another occurrence; on a hash collision, the search retries with a new seed.
    """
    phrases = sliding_window_view(words, length)
    for seed in itertools.count():
        fingerprints = _fingerprints(words, length, seed)[starts]
        order = np.argsort(fingerprints)
        group_offsets = find_run_offsets(fingerprints[order])
        group_ids = np.zeros(len(starts), int)
        group_ids[order] = np.repeat(
            np.arange(len(group_offsets) - 1), np.diff(group_offsets)
        )
        repeated = np.flatnonzero(np.diff(group_offsets)[group_ids] > 1)

        run_offsets = find_run_offsets(starts[repeated] - np.arange(len(repeated)))
        in_cover = (
            concat_ranges(np.zeros(len(run_offsets) - 1, int), np.diff(run_offsets))
            % length
            == 0
        )
        in_cover[run_offsets[1:] - 1] = True
        selected = starts[repeated[in_cover]]
        group_starts = group_offsets[group_ids[repeated[in_cover]]]
        first = starts[order[group_starts]]
        second = starts[order[group_starts + 1]]
        if np.array_equal(
            phrases[selected], phrases[np.where(selected == first, second, first)]
        ):
            return sorted_distinct(first)


def locate_phrases(
    words: np.ndarray, phrase_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the word positions where any phrase starts, using Aho-Corasick matching."""
    # Trie nodes scan their edges linearly, so encode each word as two characters to limit fan-out.
    code_points = np.column_stack([1 + words % 255, 0x10000 + words // 255])
    encoded = code_points.astype("<u4").tobytes().decode("utf-32-le")
    is_match = np.zeros(len(words), bool)
    phrases_per_automaton = max(1, AUTOMATON_WORDS // length)
    for batch_start in range(0, len(phrase_starts), phrases_per_automaton):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start in phrase_starts[
            batch_start : batch_start + phrases_per_automaton
        ].tolist():
            automaton.add_word(encoded[2 * start : 2 * (start + length)])
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(encoded)), int)
        is_match[ends // 2 + 1 - length] = True
    return is_match


def recurring_windows(
    texts: pa.Array, counts: np.ndarray, _ranks: np.ndarray, length: int
) -> np.ndarray:
    """Flag a subset of ``length``-word windows covering the same words as all repeated windows."""
    words = dictionary_encode_words(texts.view(pa.string()))
    starts = concat_ranges(words.offsets[:-1], counts)
    return locate_phrases(
        words.ids, find_repeated_phrases(words.ids, starts, length), length
    )[starts]


def remove_repeated_phrases(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by a ``min_words``-word sequence that occurs more than once.

    Replaces ``text`` with the remaining text, preserving whitespace around the removed spans. Adds
    the original ``n_words``, ``n_removed``, and the removed ``spans`` as maximal half-open word
    ranges. Sequences are matched exactly on the original input, ignoring whitespace between words.
    All occurrences are removed, including the first and any repeats within a single document.

    Each shard verifies its repeated passages and compiles them into an automaton. Documents are
    split into segments, and each segment is routed to the only shard whose phrases it can contain
    (see :mod:`skillpanel.llm.repeats`), so total work does not grow with the number of shards. The
    result is exact at any scale.

    A null text stays null and counts as 0 words; texts shorter than ``min_words`` are unchanged.
    Ids are ignored and may be null, so duplicate rows count as repeats of each other. Empty input
    returns no rows.
    """
    if min_words < 2:
        raise InputError("min_words must be at least 2")
    ngram_size = min(8, min_words // 2)
    matcher = RepeatMatcher(
        window=min_words,
        gram=ngram_size,
        read=partial(_WordUnits, gram=ngram_size),
        match=partial(recurring_windows, length=min_words),
        by_document=False,
        unit_bytes=5,
        stretches_per_shard=max(1, 2 * SHARD_WORDS // (3 * min_words - ngram_size)),
    )
    return remove_repeats(docs, matcher, "n_words").withColumn(
        "text", F.col("text").cast("string")
    )
