"""Toxicity scoring of deobfuscated text, using lexical cues learned from labels.

A *cue* is a whole word or a stem (prefix) of longer words. One clear insult makes a document toxic
regardless of its length, so cues are combined in a noisy-OR model, each with its own activation
probability. A small logistic regression then combines the noisy-OR probability with cue density,
because an ambiguous word often appears once in a long, non-toxic text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import require_columns
from skillpanel.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_size,
    sorted_distinct,
)
from skillpanel.llm.deobfuscation import restore_texts, train_character_model
from skillpanel.llm.frames import uniform, map_text_batches
from skillpanel.llm.minhash import SKETCH_SCHEMA, SimilarityConfig, sketch_texts
from skillpanel.llm.words import dictionary_encode_words
from skillpanel.runtime import materialize, materialize_with_metrics

STEM_LENGTHS = range(4, 10)

# Examples that share a bucket in any LSH band are treated as near-duplicates.
_NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, bands=12, band_rows=4)
# Cap the votes per example and cue, so that a single long text cannot make a cue significant.
_MAX_VOTES = 4
# Prior standard deviation of the density weights; the noisy-OR weight uses 1.
_DENSITY_SPREAD = 3.0
_EVIDENCE_SCHEMA = "cues array<long>, n_hits long, n_words long"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters of the toxicity classifier.

    Attributes:
        characters: Character model used for deobfuscation.
        cues: Selected words and stems. A trailing space marks a whole word.
        chances: Noisy-OR activation probability of each cue.
        leak: Noisy-OR probability for a text with no cues.
        weights: Logistic regression weights.
    """

    characters: np.ndarray
    cues: list[str]
    chances: np.ndarray
    leak: float
    weights: np.ndarray


class _CueMatches:
    """Matches of ``cues`` in deobfuscated texts. If ``cues`` is None, all candidates are matched.

    For each (``text``, ``cue``) pair, ``votes`` counts the distinct words that match the cue, up to
    ``_MAX_VOTES``. A single repeated word gets only two votes, however often a line is duplicated.
    """

    def __init__(self, restored: pa.Array, cues: list[str] | None = None):
        ids, offsets, tokens = dictionary_encode_words(restored)
        is_word = pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern_regex(tokens.filter(~is_word), r"[^\pL\pM]+")
        words = pa.concat_arrays([tokens.filter(is_word), parts.flatten()]).cast(
            pa.string()
        )
        part_token_ids = np.flatnonzero(~is_word)[parts.value_parent_indices()]
        token_ids, n_letters = np.append(
            np.flatnonzero(is_word), part_token_ids
        ), pc.utf8_length(words)
        has_stem = {length: n_letters.to_numpy() > length for length in STEM_LENGTHS}
        stems = [
            pc.utf8_slice_codeunits(words.filter(has_stem[n]), 0, n)
            for n in STEM_LENGTHS
        ]
        candidates = pa.concat_arrays(
            [pc.binary_join_element_wise(words, " ", ""), *stems]
        )
        token_ids = np.concatenate(
            [token_ids, *(token_ids[has_stem[n]] for n in STEM_LENGTHS)]
        )
        self.cues = candidates.unique() if cues is None else pa.array(cues, pa.string())
        self.cues = self.cues.filter(pc.not_equal(self.cues, " "))

        cue_ids = pc.index_in(candidates, self.cues).fill_null(-1).to_numpy()
        token_cues = sorted_distinct((token_ids << 32 | cue_ids)[cue_ids >= 0])
        n_cues = np.bincount(token_cues >> 32, minlength=len(tokens))
        is_hit = n_cues[ids] > 0
        text_ids = offsets_to_parent_indices(offsets)[is_hit]
        text_tokens, token_counts = np.unique(
            text_ids << 32 | ids[is_hit], return_counts=True
        )
        token_ids = text_tokens & 0xFFFFFFFF
        cue_ids = (
            token_cues[
                concat_ranges(lengths_to_offsets(n_cues)[token_ids], n_cues[token_ids])
            ]
            & 0xFFFFFFFF
        )
        parent_idx = offsets_to_parent_indices(lengths_to_offsets(n_cues[token_ids]))
        text_cues = (text_tokens - token_ids)[parent_idx] | cue_ids
        matches, first_idx, n_forms = np.unique(
            text_cues, return_index=True, return_counts=True
        )
        self.text = matches >> 32
        self.cue = matches & 0xFFFFFFFF
        self.votes = np.maximum(
            n_forms, token_counts[parent_idx[first_idx]].clip(max=2)
        ).clip(max=_MAX_VOTES)
        self._n_hits = np.bincount(text_ids, minlength=len(restored))
        self._n_words = np.diff(offsets)

    def evidence(self) -> dict:
        """Return each text's distinct cue indices, matched word count and total word count."""
        offsets = np.searchsorted(self.text, np.arange(len(self._n_words) + 1))
        cues = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.cue)
        return {"cues": cues, "n_hits": self._n_hits, "n_words": self._n_words}


def _noisy_or_probability(
    cue_ids: np.ndarray, offsets: np.ndarray, cue_probs: np.ndarray, leak: float
) -> np.ndarray:
    log_prob_inactive = np.bincount(
        offsets_to_parent_indices(offsets),
        np.log1p(-cue_probs)[cue_ids],
        len(offsets) - 1,
    )
    return 1 - (1 - leak) * np.exp(log_prob_inactive)


def _build_features(
    evidence: pa.Table, cue_probs: np.ndarray, leak: float
) -> np.ndarray:
    """Build the feature matrix from the noisy-OR log odds and three density features.

    The density features (intercept, log hit count, log word count) are zero for texts without cues.
    """
    noisy_or_prob = _noisy_or_probability(
        *flatten_lists(evidence["cues"]), cue_probs, leak
    ).clip(max=0.999)
    n_hits = evidence["n_hits"].to_numpy()
    n_words = evidence["n_words"].to_numpy()
    density = [
        np.ones(len(noisy_or_prob)),
        np.log(n_hits.clip(1)),
        np.log(n_words.clip(1) / 100),
    ]
    return np.column_stack(
        [
            np.log(noisy_or_prob / (1 - noisy_or_prob)),
            *(np.array(density) * (n_hits > 0)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, one per ``doc_id``."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.withColumn("draw", uniform(F.lit(seed), "doc_id"))
        .filter(F.col("draw") < 2 * max_examples / max(valid_labels.count(), 1))
        .groupBy("doc_id", "draw")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    joined = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return joined.groupBy("draw", "toxic").agg(F.max("text").alias("text"))


def _restore_and_deduplicate(examples: DataFrame, char_model: np.ndarray) -> DataFrame:
    """Deobfuscate the texts and drop near-duplicates, which would count as independent evidence."""

    def restore_and_sketch(texts: pa.Array) -> dict:
        return {
            "text": restore_texts(texts, char_model),
            **sketch_texts(texts, _NEAR_DUPLICATE_CONFIG),
        }

    sketched = materialize(
        map_text_batches(
            examples, restore_and_sketch, f"text string, {SKETCH_SCHEMA}", 2**21
        )
    )
    banded = sketched.select(
        "draw", "toxic", F.explode(_NEAR_DUPLICATE_CONFIG.buckets()).alias("bucket")
    )
    first_per_bucket = banded.groupBy("toxic", "bucket").agg(
        F.min("draw").alias("draw")
    )
    representatives = (
        first_per_bucket.groupBy("draw")
        .count()
        .filter(F.col("count") == _NEAR_DUPLICATE_CONFIG.bands)
    )
    return sketched.join(F.broadcast(materialize(representatives)), "draw", "left_semi")


def _count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, 2**20):
        matches = _CueMatches(batch["text"])
        votes = matches.votes
        is_toxic = batch["toxic"].to_numpy()[matches.text]
        counts = {
            "n_texts": np.ones(len(votes)),
            "n": votes,
            "n_toxic": votes * is_toxic,
        }
        sums = {
            name: np.bincount(matches.cue, v, len(matches.cues))
            for name, v in counts.items()
        }
        yield pa.record_batch({"cue": matches.cues, **sums})


def _select_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Select up to ``max_cues`` cues that occur mostly in toxic texts.

    Cues must pass a log-likelihood ratio threshold that accounts for multiple comparisons.
    """
    count_cols = ["n_texts", "n", "n_toxic"]
    votes, metrics = materialize_with_metrics(
        examples.mapInArrow(
            _count_votes, "cue string, n_texts double, n double, n_toxic double"
        )
        .groupBy("cue")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter("n_texts > 2"),
        n_cues="count(*)",
        base="(sum(n_toxic) + 1) / (sum(n) + 2)",
    )
    if not metrics["n_cues"]:
        return []
    base_rate = metrics["base"]
    rate = F.col("n_toxic") / F.col("n")
    kl_divergence = rate * F.log(rate / base_rate) + (1 - rate) * F.log(
        (1 - rate + 1e-12) / (1 - base_rate)
    )
    significant = (
        votes.filter(rate > max(0.5, base_rate))
        .withColumn("surprise", F.col("n") * kl_divergence)
        .filter(F.col("surprise") > math.log(metrics["n_cues"]))
    )
    return sorted(
        row.cue for row in significant.orderBy(F.desc("surprise"), "cue").take(max_cues)
    )


def fit_noisy_or(
    examples: pa.Table, n_cues: int, iterations: int = 100
) -> tuple[np.ndarray, float]:
    """Fit the cue probabilities and leak by expectation-maximisation.

    Each estimate is smoothed with one pseudo-observation. A cue that merely co-occurs with truly
    toxic cues is explained away by its non-toxic examples.
    """
    (cue_ids, offsets), toxic = (
        flatten_lists(examples["cues"]),
        examples["toxic"].to_numpy(),
    )
    example_ids = offsets_to_parent_indices(offsets)
    cue_counts = np.bincount(cue_ids, minlength=n_cues)
    cue_probs, leak = np.full(n_cues, 0.5), 0.1
    for _ in range(iterations):
        posterior_scale = toxic / _noisy_or_probability(
            cue_ids, offsets, cue_probs, leak
        )
        cue_probs = (
            cue_probs * np.bincount(cue_ids, posterior_scale[example_ids], n_cues) + 0.5
        ) / (cue_counts + 1)
        leak = (leak * posterior_scale.sum() + 0.1) / (len(toxic) + 1)
    return cue_probs, float(leak)


def fit_logistic_weights(
    features: np.ndarray, toxic: np.ndarray, iterations: int = 50
) -> np.ndarray:
    """Fit logistic regression weights with damped Newton steps.

    A Gaussian prior shrinks the weights towards leaving the noisy-OR probability unchanged.
    """
    prior_mean = weights = np.eye(features.shape[1])[0]
    prior_precision = np.where(prior_mean, 1, _DENSITY_SPREAD**-2)
    for _ in range(iterations):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (toxic - probs) - prior_precision * (
            weights - prior_mean
        )
        neg_hessian = features.T * (probs * (1 - probs)) @ features + np.diag(
            prior_precision
        )
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / (1 + np.linalg.norm(step))
    return weights


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Train the character model on all ``docs`` and fit the cues on a sample of ``labels``.

    ``labels`` needs a ``doc_id`` and a binary ``toxic`` column. Up to ``max_examples`` full texts
    are sampled by id hash, and up to ``max_cues`` cues are selected. Rows with a null id, label or
    text are skipped. Duplicate ids count once, as toxic if any of their labels is toxic. With no
    examples, the model has no cues and every text scores 0.1.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "toxic"], "labels")
    char_model = train_character_model(docs)
    examples = _restore_and_deduplicate(
        _sample_examples(docs, labels, max_examples, seed), char_model
    )
    cues = _select_cues(examples.select("toxic", "text"), max_cues)

    evidence = map_text_batches(
        examples, lambda t: _CueMatches(t, cues).evidence(), _EVIDENCE_SCHEMA, 2**21
    )
    sample = (
        evidence.select("draw", "toxic", "cues", "n_hits", "n_words")
        .toArrow()
        .sort_by("draw")
    )
    cue_probs, leak = fit_noisy_or(sample, len(cues))
    weights = fit_logistic_weights(
        _build_features(sample, cue_probs, leak), sample["toxic"].to_numpy()
    )
    return ToxicityModel(char_model, cues, cue_probs, leak, weights)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> dict:
    matches = _CueMatches(restore_texts(texts, model.characters), model.cues)
    evidence = matches.evidence()
    features = _build_features(pa.table(evidence), model.chances, model.leak)
    return {
        "score": _sigmoid((features * model.weights).sum(axis=1)),
        "cues": pa.ListArray.from_arrays(
            evidence["cues"].offsets, matches.cues.take(matches.cue)
        ),
    }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and the matched ``cues`` for each full, deobfuscated text.

    Only ``text`` is read, so identical texts get identical scores and no shuffle is needed. Null or
    empty texts score the same as any text without cues. Empty input returns no rows.
    """
    require_columns(docs, ["text"], "documents")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score double, cues array<string>"
    return map_text_batches(
        docs, lambda texts: _score_texts(texts, broadcast_model.value), schema, 2**22
    )
