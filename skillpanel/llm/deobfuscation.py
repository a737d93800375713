"""Restore words obfuscated with homoglyphs, inserted separators or repeated letters.

Obfuscation is modelled as a noisy channel: a letter may be replaced by a homoglyph (``1d10t``),
followed by a separator (``i.d.i.o.t``, ``i d i o t``) or repeated (``idiooot``). Each character of
a *span* therefore has several candidate readings, which form a lattice. The Viterbi algorithm finds
the lowest-cost path under the channel model and a character 4-gram model trained on the corpus.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import require_columns
from skillpanel.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_cost,
    find_run_offsets,
    rebatch_by_size,
)
from skillpanel.llm.frames import map_text_batches
from skillpanel.llm.words import split_words

# Maps each digit or symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}

# Costs are fixed-point integers, so that sums do not depend on the order of addition.
COST_UNITS_PER_NAT = 64
# Costs of reading a homoglyph as a letter, and of keeping a literal digit or symbol among letters.
_LOOK_ALIKE = 2 * COST_UNITS_PER_NAT
_DIGIT = 9 * COST_UNITS_PER_NAT
_SYMBOL = 4 * COST_UNITS_PER_NAT
# Cost of dropping a separator, or of keeping one in a span that is spelled out letter by letter.
_UNUSUAL_SEPARATOR_COST = 4 * COST_UNITS_PER_NAT
# Costs of dropping a repeated character from a run of three or more, and from a run of two.
_STRETCHED = 1 * COST_UNITS_PER_NAT
_DOUBLED = 6 * COST_UNITS_PER_NAT

# The model's alphabet is the word boundary, a to z with accents stripped, and five buckets for all
# other letters. A context is the last three symbols of the current word.
_BOUNDARY, _SKIP, _SYMBOLS = 0, -1, 32
_CONTEXTS, _GRAMS = _SYMBOLS**3, _SYMBOLS**4
_NO_ARC = -1

# Longer spans are decoded in chunks of this many characters.
_MAX_SPAN_LENGTH = 64
_OBFUSCATION_PATTERN = re.compile(rf"(\w)\1|[{re.escape(''.join(HOMOGLYPHS))}]|[\W_]\w")
_PUNCTUATION = "\"'(),.:;?!"


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _char_to_symbol(character: str) -> int:
    if not character.isalpha():
        return _BOUNDARY
    base = unicodedata.normalize("NFKD", character).lower()[0]
    return 1 + ord(base) - ord("a") if "a" <= base <= "z" else 27 + ord(base) % 5


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    distinct = np.flatnonzero(np.bincount(code_points.ravel()))
    lookup = np.zeros(distinct[-1] + 1, np.int32)
    lookup[distinct] = [_char_to_symbol(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_GRAMS, np.int64)
    for table in rebatch_by_size(batches, 2**18):
        symbols = _to_symbols(
            _to_code_points(f"   {' '.join(table['text'].to_pylist())} ")
        )
        bigrams = symbols[:-1] * _SYMBOLS + symbols[1:]
        np.add.at(counts, bigrams[:-2] * _SYMBOLS**2 + bigrams[2:], 1)
    yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Return the negative log-probability of each 4-gram's last symbol, smoothed by interpolation."""
    counts = counts.reshape((_SYMBOLS,) * 4).astype(float)
    counts[:, :, _BOUNDARY, _BOUNDARY] = 0
    # Contexts reset at a word boundary, so marginalize out the symbols that precede it.
    for axis in (1, 2):
        boundary_counts = np.moveaxis(counts, axis, 0)[_BOUNDARY]
        total = boundary_counts.sum(axis=tuple(range(axis)))
        boundary_counts[...] = 0
        boundary_counts[(_BOUNDARY,) * axis] = total
    probabilities = 1 / _SYMBOLS
    for n_marginalized in (3, 2, 1, 0):
        ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
        total = ngram_counts.sum(axis=-1, keepdims=True)
        prior_weight = 4 + total / 16
        probabilities = (ngram_counts + prior_weight * probabilities) / (
            total + prior_weight
        )
    costs = (
        np.rint(-COST_UNITS_PER_NAT * np.log(probabilities)).astype(np.int16).ravel()
    )
    costs[_BOUNDARY] = 0
    return costs


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a 4-gram cost table on all texts. It has 2^20 entries regardless of corpus size."""
    require_columns(docs, ["text"], "documents")
    texts = docs.select(F.col("text").cast("string")).dropna()
    ngrams = (
        texts.mapInArrow(_count_ngrams, "gram long, n long")
        .groupBy("gram")
        .sum("n")
        .toArrow()
    )
    return _compute_smoothed_costs(
        np.bincount(ngrams[0].to_numpy(), ngrams[1].to_numpy(), _GRAMS)
    )


def build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emissions and costs of four arcs per character of newline-terminated spans.

    The arcs emit the character itself, either of two substitute letters, or nothing (code point 0).
    """
    emissions = np.zeros((len(code_points), 4), np.int32)
    costs = np.full(emissions.shape, _NO_ARC, np.int32)
    emissions[:, 0], costs[:, 0] = code_points, 0
    is_letter = _to_symbols(code_points) != _BOUNDARY
    is_glyph = is_letter.copy()
    non_letters = np.flatnonzero(~is_letter)
    for glyph, letters in HOMOGLYPHS.items():
        positions = non_letters[code_points[non_letters] == ord(glyph)]
        is_glyph[positions] = True
        costs[positions, 0] = (
            _DIGIT if glyph.isdigit() else 0 if glyph in _PUNCTUATION else _SYMBOL
        )
        emissions[positions, 1 : 1 + len(letters)] = _to_code_points(letters)
        costs[positions, 1 : 1 + len(letters)] = _LOOK_ALIKE

    span_ids = offsets_to_parent_indices(offsets)
    n_glyphs = lengths_to_offsets(is_glyph)
    is_interior = (n_glyphs[offsets][span_ids] < n_glyphs[1:]) & (
        n_glyphs[1:] < n_glyphs[offsets][span_ids + 1]
    )
    separators = np.flatnonzero(is_interior & ~is_glyph)
    is_interior_letter = is_letter & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    is_spelled_out = ~np.logical_or.reduceat(is_interior_letter, offsets[:-1])[
        span_ids[separators]
    ]
    costs[separators, 0] = _UNUSUAL_SEPARATOR_COST * is_spelled_out
    costs[separators, 3] = _UNUSUAL_SEPARATOR_COST * ~is_spelled_out

    is_repeat = is_glyph & (code_points == np.roll(code_points, 1))
    run_lengths = np.diff(find_run_offsets(code_points))
    in_long_run = np.repeat(run_lengths > 2, run_lengths)
    costs[is_repeat, 3] = np.where(in_long_run[is_repeat], _STRETCHED, _DOUBLED)
    # A run of three or more identical symbols is decorative, so keeping it has no penalty.
    costs[in_long_run & is_glyph & (costs[:, 0] == _SYMBOL), 0] = 0
    return emissions, costs


def viterbi_decode(
    symbols: np.ndarray, arc_costs: np.ndarray, offsets: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the arc on the lowest-cost path at each character, decoding all spans in lockstep.

    One path survives per span and context. Every span ends in a boundary, so exactly one of its
    paths reaches the end.
    """
    span = np.arange(len(offsets) - 1)
    context = np.zeros_like(span)
    cost = np.zeros_like(span)
    active = span
    backpointers = []
    while len(active):
        path, arc = np.nonzero(
            arc_costs[offsets[span[active]] + len(backpointers)] != _NO_ARC
        )
        parent = active[path]
        span = span[parent]
        context = context[parent]
        cost = cost[parent]
        position = offsets[span] + len(backpointers)
        symbol = symbols[position, arc]
        ngram = context * _SYMBOLS + symbol
        is_skip = symbol == _SKIP
        cost += arc_costs[position, arc] + np.where(is_skip, 0, model[ngram])
        context = np.where(
            is_skip, context, np.where(symbol == _BOUNDARY, 0, ngram % _CONTEXTS)
        )

        state = span * _CONTEXTS + context
        order = np.argsort(state << 24 | cost, kind="stable")
        best = order[find_run_offsets(state[order])[:-1]]
        span = span[best]
        context = context[best]
        cost = cost[best]
        position = position[best]
        is_last = position + 1 == offsets[span + 1]
        active = np.flatnonzero(~is_last)
        backpointers.append(
            (parent[best], position, arc[best], np.flatnonzero(is_last))
        )

    best_arcs = np.zeros(len(symbols), int)
    paths = np.zeros(0, int)
    for parent, position, arc, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        best_arcs[position[paths]], paths = arc[paths], parent[paths]
    return best_arcs


def _decode_spans(spans: list[str], model: np.ndarray) -> list[str]:
    offsets = lengths_to_offsets([len(span) + 1 for span in spans])
    emissions, costs = build_lattice(_to_code_points("\n".join([*spans, ""])), offsets)
    symbols = _to_symbols(emissions)
    symbols[:, 3] = _SKIP
    arcs = viterbi_decode(symbols, costs, offsets, model)
    code_points = emissions[np.arange(len(arcs)), arcs][arcs < 3]
    return code_points.astype("<i4").tobytes().decode("utf-32-le").split("\n")[:-1]


def restore_spans(spans: list[str], model: np.ndarray) -> list[str]:
    """Decode the spans that contain a letter and may be obfuscated.

    All spans are first NFKC-normalized, which maps full-width, bold and circled letters to plain ones.
    """
    restored = [
        s if s.isascii() else unicodedata.normalize("NFKC", s).lower() for s in spans
    ]
    chunks, span_indices = [], []
    for i, span in enumerate(restored):
        if _OBFUSCATION_PATTERN.search(span) and any(map(str.isalpha, span)):
            restored[i] = ""
            for start in range(0, len(span), _MAX_SPAN_LENGTH):
                chunks.append(span[start : start + _MAX_SPAN_LENGTH])
                span_indices.append(i)
    decoded = []
    for batch in slice_by_cost(np.array([len(chunk) for chunk in chunks]), 2**15):
        decoded += _decode_spans(chunks[batch], model)
    boundaries = find_run_offsets(np.array(span_indices)).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        restored[span_indices[start]] = "".join(decoded[start:end])
    return restored


def restore_texts(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Lowercase and deobfuscate texts, collapsing whitespace. Nulls become empty strings.

    A span is a word or a sequence of single-character words. Each distinct span is decoded once,
    independently of its neighbours.
    """

    def join_with_spaces(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts), " "
        )

    words, offsets = split_words(pc.utf8_lower(texts.cast(pa.string())))
    is_single_char = pc.utf8_length(pc.ascii_trim(words, _PUNCTUATION)).to_numpy() <= 1
    is_span_start = np.ones(len(words) + 1, bool)
    is_span_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_span_start[offsets] = True
    span_offsets = np.flatnonzero(is_span_start)
    spans = join_with_spaces(words, span_offsets).dictionary_encode()
    restored_dictionary = restore_spans(
        spans.dictionary.to_numpy(zero_copy_only=False).tolist(), model
    )
    restored_spans = pa.array(restored_dictionary, pa.string()).take(spans.indices)
    return join_with_spaces(restored_spans, np.searchsorted(span_offsets, offsets))


def deobfuscate(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add a ``restored`` column by applying :func:`restore_texts` to ``text`` with a trained model."""
    require_columns(docs, ["text"], "documents")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def restore_batch(texts: pa.Array) -> dict:
        return {"restored": restore_texts(texts, broadcast_model.value)}

    return map_text_batches(docs, restore_batch, "restored string", 2**22)
