"""Test byte-level and phrase-level deduplication against brute force. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skillpanel.llm import jobs, phrase_dedup
from skillpanel.llm.phrase_dedup import remove_repeated_phrases
from skillpanel.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from skillpanel.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import collect_multiset
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    run_reference_sql,
    documents,
    replace_random_words,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_remove_repeats(tokens, window, is_repeat):
    """Return the retained tokens (bytes or words) and the maximal spans of removed tokens."""
    removed = np.zeros(len(tokens) + 1, bool)
    for start in range(len(tokens) - window + 1):
        if is_repeat(tokens[start : start + window]):
            removed[start : start + window] = True
    bounds = np.flatnonzero(np.diff(removed, prepend=False)).tolist()
    return [t for t, is_removed in zip(tokens, removed) if not is_removed], tuple(
        zip(bounds[::2], bounds[1::2])
    )


def expected_byte_dedup(rows, window):
    docs = [
        (i, float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: -doc[1]):
        min_rank.update(
            (data[i : i + window], rank) for i in range(len(data) - window + 1)
        )
    for doc_id, rank, data in docs:
        retained, spans = brute_force_remove_repeats(
            data, window, lambda ngram, rank=rank: min_rank[ngram] < rank
        )
        yield doc_id, len(data), len(data) - len(retained), spans, bytes(retained)


def expected_word_dedup(rows, window):
    docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngram_counts = Counter(
        w[i : i + window] for _, w in docs for i in range(len(w) - window + 1)
    )
    for doc_id, words in docs:
        retained, spans = brute_force_remove_repeats(
            words, window, lambda ngram: ngram_counts[ngram] > 1
        )
        yield doc_id, len(words), len(words) - len(retained), spans, tuple(retained)


def make_repetitive_corpus():
    rng = random.Random(1)
    passage = make_random_text("passage", 70)
    page = make_random_text("page", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{make_random_text(i, i % 9)} {passage} {make_random_text(-i, i % 7)}"
            for i in range(120)
        ],
        *[replace_random_words(page, i, 4) for i in range(12)],
        *[" ".join(page.split()[i : i + 30 + i]) for i in range(10)],
        page.replace(" ", " \n\t"),
        *[make_random_text("once", 60) + " and " + make_random_text("once", 60)],
        *["a" * 5000, "a" * 49, "a" * 51, "\0" * 70, "\0" * 60],
        *["la " * 900, "ho " * 36, "hi " * 35],
        *["".join(rng.choices("ab ", k=2500)) for _ in range(4)],
        *["é" * 40 + "è", "ê" + "é" * 40 + "ç"],
        make_random_text("long", 30_000) + " " + passage,
    ]
    rng.shuffle(texts)
    duplicate_text = make_random_text("twice", 50)
    null_id_text = make_random_text("unnamed", 50)
    edge_case_rows = [
        (-5, duplicate_text),
        (-5, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, page),
        (3, page),
    ]
    return [*enumerate(texts), *edge_case_rows]


@pytest.fixture(params=["as shipped", "tiny blocks and hot anchors"])
def any_sizes(request, monkeypatch):
    if request.param != "as shipped":
        monkeypatch.setattr("skillpanel.llm.repeats.BLOCK_BYTES", 20_000)
        monkeypatch.setattr("skillpanel.llm.repeats.ANCHORS_PER_BIN", 2000)
        monkeypatch.setattr("skillpanel.llm.repeats.HOT_ANCHOR_COUNT", 10)
        monkeypatch.setattr("skillpanel.llm.repeats._STRETCHES_PER_PORTION", 500)
        monkeypatch.setattr("skillpanel.llm.repeats._STRIP_WINDOWS", 1000)
        monkeypatch.setattr("skillpanel.llm.suffix_dedup.SHARD_BYTES", 400_000)
        monkeypatch.setattr("skillpanel.llm.phrase_dedup.SHARD_WORDS", 50_000)
        monkeypatch.setattr("skillpanel.llm.phrase_dedup.AUTOMATON_WORDS", 200)


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(b"\0 a ab \xffa abc".split()), st.integers(1, 90))
    ),
    st.integers(8, 200),
)
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size):
    text = b"".join(pattern * count for pattern, count in runs)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = sorter.sorted_buckets(np.arange(len(text)), bucket_size)
    actual = [start for bucket in buckets for start in bucket]
    assert actual == sorted(range(len(text)), key=lambda start: text[start:])


def test_bucket_size_is_bounded_for_random_text():
    text = np.frombuffer(make_random_text(1, 20_000).encode(), np.uint8)
    buckets = list(SuffixSorter(text).sorted_buckets(np.arange(len(text)), 4096))
    assert max(map(len, buckets)) < 2 * 4096


@pytest.mark.parametrize("window", [9, 50])
def test_repeated_bytes_match_brute_force(spark, any_sizes, window):
    rows = make_repetitive_corpus()
    deduplicated = remove_repeated_bytes(
        documents(spark, rows), window, whole_characters=False
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            bytes(r.text or b""),
        )
        for r in deduplicated
    ]
    assert Counter(actual) == Counter(expected_byte_dedup(rows, window))


@pytest.mark.parametrize("window", [3, 35])
def test_repeated_phrases_match_brute_force(spark, any_sizes, window):
    rows = make_repetitive_corpus()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            tuple(split_words(r.text)),
        )
        for r in remove_repeated_phrases(documents(spark, rows), window).collect()
    ]
    assert Counter(actual) == Counter(expected_word_dedup(rows, window))


def test_fingerprint_collision_retries_with_new_seed(monkeypatch):
    original_fingerprints = phrase_dedup._fingerprints
    monkeypatch.setattr(
        phrase_dedup,
        "_fingerprints",
        lambda w, n, seed: original_fingerprints(w, n, seed) * np.uint64(seed),
    )
    word_ids = np.array([1, 2, 3, 4, 5, 2, 3, 4, 6])
    (start,) = phrase_dedup.find_repeated_phrases(word_ids, np.arange(7), 3)
    assert word_ids[start : start + 3].tolist() == [2, 3, 4]


def test_removed_spans_align_to_utf8_character_boundaries(spark):
    # In UTF-8, é and ũ share their last byte, and è and ç share their first.
    rows = [(1, "é" + "x" * 12 + "è"), (2, "<ũ" + "x" * 12 + "ç>"), (3, None)]
    deduplicated = remove_repeated_bytes(documents(spark, rows), 10).select(
        "doc_id", "text", "n_removed"
    )
    assert set(collect_multiset(deduplicated)) == {
        (*rows[0], 0),
        (2, "<>", 16),
        (3, None, 0),
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_preserves_extra_columns_and_handles_empty_input(spark, remove):
    timestamp = datetime(2024, 1, 2, 3, 4)
    docs = documents(spark, [(1, make_random_text(1, 40), "en"), (2, None), (3, "")])
    docs = with_conflicting_columns(docs, "n_removed").withColumn(
        "seen", F.array(F.lit(timestamp))
    )
    deduplicated = remove(docs).orderBy("doc_id").collect()
    assert_conflicting_columns_preserved(deduplicated)
    assert [(row.text, row.lang, row.n_removed, row.seen) for row in deduplicated] == [
        (make_random_text(1, 40), "en", 0, [timestamp]),
        (None, None, 0, [timestamp]),
        ("", None, 0, [timestamp]),
    ]
    assert remove(documents(spark, [])).collect() == []


def test_phrase_job_matches_reference_sql(spark, data_dir):
    job = jobs.repeated_phrase_removal
    assert_same_table(job(spark, data_dir), run_reference_sql(data_dir, job))


def test_byte_job_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(retained).hexdigest())
        for doc_id, n_bytes, n_removed, spans, retained in expected_byte_dedup(rows, 50)
    ]
    assert collect_multiset(jobs.repeated_byte_removal(spark, data_dir)) == Counter(
        expected
    )
