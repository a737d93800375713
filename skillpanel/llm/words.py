"""Whitespace tokenization: column expressions, dictionary encoding and word hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skillpanel.llm.arrays import (
    flatten_bytes,
    read_at_byte_offsets,
    lengths_to_offsets,
    to_contiguous_array,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and trim, returning an empty string for null."""
    collapsed = F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.coalesce(F.trim(collapsed), F.lit(""))


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )


class EncodedWords(NamedTuple):
    """Words encoded as indices into a ``vocabulary`` that is local to this batch of texts."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def dictionary_encode_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Dictionary-encode the words of ``texts``, giving each distinct word a unique id."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.indices.to_numpy(), offsets, encoded.dictionary)


class WordSpans:
    """Word byte ranges, from ``starts`` to ``ends``, in the concatenated text buffer ``data``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = flatten_bytes(texts)
        in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        chunks = read_at_byte_offsets(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tails = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tails)
        tail_offsets = 8 * concat_ranges(np.ones_like(n_tails), n_tails)
        tails = (
            chunks[self.starts[word_idx] + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tails) + tail_offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))
