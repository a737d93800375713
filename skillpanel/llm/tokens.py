"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skillpanel.errors import InputError
from skillpanel.llm.arrays import (
    to_binary_array,
    extract_byte_ranges,
    flatten_bytes,
    lengths_to_offsets,
    to_contiguous_array,
    slice_by_cost,
    estimate_text_bytes,
)
from skillpanel.llm.words import dictionary_encode_words

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 2**25
_CACHE_SCHEMA = pa.schema([("word", pa.string()), ("ids", pa.binary())])
_SENTENCE_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the ``end_id`` (EOS token) appended to every document.

    Set ``by_words`` only if the tokenizer discards whitespace and uses no context across whitespace
    or between an ASCII letter and the sentence punctuation after it. Each distinct word is then
    encoded once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @classmethod
    def load(
        cls,
        filename: str,
        end_id: int,
        by_words: bool = False,
        directory: str | None = None,
    ) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Executors do not need a copy of the file.
        """
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise InputError("name the tokenizer's folder, or set TOKENIZER_DIR")
        return cls(
            Path(directory, filename).read_text(encoding="utf-8"), end_id, by_words
        )


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([vocabulary.end_id], TOKEN_DTYPE).tobytes()
        self._by_words = vocabulary.by_words
        self._cache = _CACHE_SCHEMA.empty_table()
        token_to_id = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [token_to_id[token] for token in token_to_id if token.endswith(suffix)]
            ] = True

    def documents(self, texts: pa.ChunkedArray) -> list[bytes]:
        """Encode each text as packed :data:`TOKEN_DTYPE` ids followed by the end id.

        Null texts are treated as empty.
        """
        encode = self._word_by_word if self._by_words else self._whole
        chunks = slice_by_cost(estimate_text_bytes(texts), 2**21)
        return [ids + self._end for chunk in chunks for ids in encode(texts[chunk])]

    def _whole(self, texts: pa.ChunkedArray) -> list[bytes]:
        encode = self._tokenizer.encode
        encodings = (
            encode(text or "", add_special_tokens=False) for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]

    def _word_by_word(self, texts: pa.ChunkedArray) -> list[bytes]:
        word_ids, text_offsets, words = dictionary_encode_words(texts.cast(pa.string()))
        trimmed = pc.ascii_rtrim(words, _SENTENCE_PUNCTUATION)
        # Only split off punctuation after an ASCII letter: some other letters normalise to a
        # combining accent, which merges with the punctuation.
        stems = pc.if_else(
            pc.ascii_is_alpha(pc.utf8_slice_codeunits(trimmed, -1)), trimmed, words
        )
        data, offsets = flatten_bytes(words)
        punctuation = extract_byte_ranges(
            data, offsets[:-1] + pc.binary_length(stems).to_numpy(), offsets[1:]
        )
        encoded_parts = self._looked_up(
            pa.concat_arrays([stems, punctuation.view(pa.string())])
        )
        encoded_words = pc.binary_join_element_wise(
            encoded_parts[: len(words)], encoded_parts[len(words) :], b""
        )
        data, offsets = flatten_bytes(encoded_words.take(word_ids))
        return to_binary_array(data, offsets[text_offsets]).to_pylist()

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only the cache misses."""
        unique_words = words.unique()
        cache_hits = self._cache.filter(pc.is_in(self._cache["word"], unique_words))
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cache_hits["word"]))
        )
        is_alpha = pc.utf8_is_alpha(cache_misses)
        batches = []
        for encode, mask in (
            (self._together, is_alpha),
            (self._apart, pc.invert(is_alpha)),
        ):
            pending_words = cache_misses.filter(mask)
            for start in range(0, len(pending_words), _WORDS_PER_CALL):
                batch_words = pending_words[start : start + _WORDS_PER_CALL]
                ids = encode(batch_words.to_numpy(zero_copy_only=False).tolist())
                batches.append(pa.record_batch([batch_words, ids], _CACHE_SCHEMA))
        new_entries = pa.Table.from_batches(batches, _CACHE_SCHEMA).combine_chunks()
        if self._cache.nbytes < _MAX_CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return to_contiguous_array(lookup["ids"]).take(
            pc.index_in(words, lookup["word"])
        )

    def _together(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as a single string, which is faster.

        Falls back to pretokenized encoding if the tokens do not mark the end of each word.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary_array(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._apart(words)
        )

    def _apart(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_DTYPE), lengths_to_offsets(token_counts)
        )
