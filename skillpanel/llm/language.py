"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. Each
phrase costs the bits of a pointer into the reference, and the total estimates the text's cross
entropy. A suffix automaton of the reference finds every longest match in one step per byte.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import InputError, require_columns
from skillpanel.llm.arrays import lengths_to_offsets, concat_ranges
from skillpanel.llm.frames import uniform, map_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Texts are split into chunks (lanes) of this size and parsed in lockstep. Each starts a new phrase.
LANE_BYTES = 1000

_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_EDGE_DTYPE = np.dtype([("state", "<i4"), ("byte", "u1"), ("target", "<i4")])


def normalize_text(text: str) -> bytes:
    """Return lowercase UTF-8 without ASCII digits or punctuation, with one space around each word."""
    return b" ".join([b"", *text.lower().encode().translate(_TO_SPACES).split(), b""])


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the edges of an automaton that accepts the substrings of ``reference`` from state 0."""
    edges = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return np.fromiter(
        ((s, *edge) for s, out in enumerate(edges) for edge in out.items()), _EDGE_DTYPE
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language's ``name`` with the size and suffix automaton of its reference text."""

    name: str
    specimen_bytes: int
    edges: np.ndarray

    @property
    def phrase_bits(self) -> float:
        """The bits needed to encode one phrase, as a reference text position or a literal byte."""
        return math.log2(self.specimen_bytes + 256)

    def count_phrases(self, columns: list[np.ndarray]) -> np.ndarray:
        """Count phrases per lane. ``columns[i]`` holds byte ``i`` of each lane that is long enough."""
        alphabet = np.unique(self.edges["byte"])
        symbols = np.zeros(256, np.int32)
        width = len(alphabet) + 1
        symbols[alphabet] = np.arange(1, width)
        # A transition is twice the next state's row offset, plus 1 if a new phrase begins.
        # A byte missing from the reference text leads to an extra dead state with no edges.
        dead_state = self.edges["target"].max() + 1
        root_edges = self.edges[self.edges["state"] == 0]
        restart_states = np.full(width, dead_state, np.int32)
        restart_states[symbols[root_edges["byte"]]] = root_edges["target"]
        transitions = np.tile(2 * width * restart_states + 1, dead_state + 1)
        edge_indices = width * self.edges["state"] + symbols[self.edges["byte"]]
        transitions[edge_indices] = 2 * width * self.edges["target"]

        row_offsets = np.zeros(len(columns[0]), np.int32)
        counts = np.ones(len(columns[0]), np.int32)
        for column in columns:
            transition = transitions.take(
                row_offsets[: len(column)] + symbols.take(column)
            )
            counts[: len(column)] += transition & 1
            row_offsets = transition >> 1
        return counts


def cross_parse(texts: list[bytes], languages: list[LanguageModel]) -> np.ndarray:
    """Return phrase counts for non-empty texts, with one row per text and one column per language."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    n_lanes = -(-lengths // LANE_BYTES)
    text_ids = np.repeat(np.arange(len(texts)), n_lanes)
    lane_offsets = LANE_BYTES * concat_ranges(np.zeros_like(n_lanes), n_lanes)
    lane_lengths = np.minimum(lengths[text_ids] - lane_offsets, LANE_BYTES)
    order = np.argsort(-lane_lengths, kind="stable")
    starts = (lengths_to_offsets(lengths)[text_ids] + lane_offsets)[order]
    n_active_lanes = np.searchsorted(
        -lane_lengths[order], -np.arange(lane_lengths.max())
    )
    columns = [
        data[step:].take(starts[:count]) for step, count in enumerate(n_active_lanes)
    ]
    counts = [
        np.bincount(text_ids[order], language.count_phrases(columns))
        for language in languages
    ]
    return np.column_stack(counts)


def _build_automata(passages: pa.Array) -> pa.Array:
    references = [normalize_text(text) for text in passages.to_pylist()]
    edges = [build_suffix_automaton(reference).tobytes() for reference in references]
    sizes = [len(reference) for reference in references]
    return pa.record_batch({"size": sizes, "edges": edges}).to_struct_array()


def train_languages(
    labelled_df: DataFrame,
    max_passages: int = 400,
    passage_chars: int = 320,
    seed: int = 0,
) -> list[LanguageModel]:
    """Train one model per ``lang`` from the labelled ``text``, and return them sorted by name.

    The sample size is bounded: a language's reference text concatenates one passage of
    ``passage_chars`` from each of at most ``max_passages`` distinct texts, sampled by hash. Rows
    with a null label or no letters are skipped, and duplicates count once. More than
    :data:`MAX_LANGUAGES` labels raise an error, which bounds the size of the broadcast model.
    """
    require_columns(labelled_df, ["text", "lang"], "labelled documents")
    df = labelled_df.selectExpr("string(lang) AS lang", "string(text) AS text").dropna()
    has_letter = F.col("text").rlike(r"\p{L}")
    df = df.filter(has_letter).withColumn("draw", uniform(F.lit(seed), "text"))
    counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise InputError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not counts:
        return []

    # Oversample by 2x so that enough rows pass the filter even though the counts are approximate.
    fractions = F.create_map(
        *[F.lit(x) for lang, n in counts for x in (lang, 2 * max_passages / n)]
    )
    start_sql = f"1 + pmod(hash(draw), greatest(length(text) - {passage_chars} + 1, 1))"
    passages_sql = f"collect_set(struct(draw, substring(text, {start_sql}, {passage_chars}) AS passage))"
    references_df = (
        df.filter(F.col("draw") < fractions[F.col("lang")])
        .groupBy("lang")
        .agg(
            F.expr(
                f"array_join(slice(sort_array({passages_sql}), 1, {max_passages}).passage, ' ') text"
            )
        )
    )
    automata_df = references_df.select(
        "lang", F.arrow_udf(_build_automata, "size long, edges binary")("text")
    )
    return [
        LanguageModel(lang, size, np.frombuffer(edges, _EDGE_DTYPE))
        for lang, (size, edges) in sorted(automata_df.collect())
    ]


def _predict_languages(texts: pa.Array, languages: list[LanguageModel]) -> dict:
    texts = texts.to_pylist()
    is_scorable = np.array(
        [bool(languages) and any(map(str.isalpha, text or "")) for text in texts]
    )
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    match_lengths = np.zeros(len(texts))
    if is_scorable.any():
        normalized_texts = [
            normalize_text(texts[i]) for i in np.flatnonzero(is_scorable)
        ]
        phrase_counts = cross_parse(normalized_texts, languages)
        bits = np.array([language.phrase_bits for language in languages])
        costs = phrase_counts * (bits / bits.mean())
        best = costs.argmin(axis=1)
        predictions[is_scorable] = [languages[i].name for i in best]
        scores[is_scorable] = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(
            axis=1
        )
        match_lengths[is_scorable] = [
            len(text) for text in normalized_texts
        ] / phrase_counts[np.arange(len(best)), best]
    return {
        "lang_pred": pa.array(predictions),
        "score": scores,
        "match_length": match_lengths,
    }


def identify_languages(docs: DataFrame, languages: list[LanguageModel]) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest normalized phrase count for the whole text.

    Counts are normalized by the cost per phrase, so a larger reference text has no advantage.
    ``score`` is the predicted language's softmax probability over the negated normalized counts.
    ``match_length`` is its mean phrase length in bytes, which is near 1 for an unknown script.

    Only ``text`` is read, so identical texts get identical results, and no shuffle is needed. Ties
    go to the first language. A text that is null or has no letters gets ``und`` and zeros, as does
    every text if ``languages`` is empty. An empty input gives an empty result.
    """
    require_columns(docs, ["text"], "documents")
    broadcast_models = docs.sparkSession.sparkContext.broadcast(languages)
    schema = "lang_pred string, score double, match_length double"
    return map_text_batches(
        docs,
        lambda texts: _predict_languages(texts, broadcast_models.value),
        schema,
        2**23,
    )
