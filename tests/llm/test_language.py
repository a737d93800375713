"""Test cross-parsing against brute force and check held-out accuracy. Languages are synthetic."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillpanel.errors import InputError
from skillpanel.llm import jobs
from skillpanel.llm.language import (
    LANE_BYTES,
    LanguageModel,
    cross_parse,
    identify_languages,
    build_suffix_automaton,
    train_languages,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "ab ed ik ol um", "cc": "жи ло да ну"}


def brute_force_phrase_count(text, reference_text):
    count = 0
    for chunk in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        count, phrase = count + 1, b""
        for byte in chunk:
            phrase += bytes([byte])
            if phrase not in reference_text:
                count, phrase = count + 1, bytes([byte])
    return count


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (i, make_random_text(i, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(20)
    ]
    rows += [(1, make_random_text(0, 60, SYLLABLES["aa"]), "aa")] * 500 + [
        (2, None, "dd"),
        (3, "word", None),
    ]
    return train_languages(documents(spark, rows))


@settings(max_examples=100, deadline=None)
@given(st.text("abc", min_size=1), st.lists(st.text("abcd", min_size=1), min_size=1))
def test_cross_parse_matches_brute_force(reference_text, texts):
    reference_text, texts = reference_text.encode(), [
        text.encode() for text in [*texts, texts[0] * 300]
    ]
    phrase_counts = cross_parse(
        texts,
        [
            LanguageModel(
                "xx", len(reference_text), build_suffix_automaton(reference_text)
            )
        ],
    )
    assert phrase_counts[:, 0].tolist() == [
        brute_force_phrase_count(text, reference_text) for text in texts
    ]


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    rows = jobs.language_predictions(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    eval_rows = [
        r for r in rows if r.held_out and labels[r.doc_id] and r.lang_pred != "und"
    ]
    assert (
        sum(r.lang_pred == labels[r.doc_id] for r in eval_rows)
        >= 0.98 * len(eval_rows)
        > 0
    )


def test_predicts_from_full_text_and_marks_edge_cases_undetermined(spark, languages):
    mostly_bb = (
        make_random_text(100, 500, SYLLABLES["aa"])
        + " "
        + make_random_text(101, 30_000, SYLLABLES["bb"])
    )
    texts = [
        mostly_bb,
        "ЖИЛО, ДАНУ!",
        "Bade 12 kilomu",
        None,
        "",
        "12 + 34 \U0001f600",
        "漢字漢字",
    ]
    rows = [(None, text, "wrong") for text in texts * 2]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    predictions = identify_languages(docs, languages).collect()
    assert_conflicting_columns_preserved(predictions)
    assert predictions[:7] == predictions[7:]
    assert [row.lang_pred for row in predictions[:6]] == [
        "bb",
        "cc",
        "aa",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score, 1) for row in predictions[:6]] == [1, 1, 1, 0, 0, 0]
    assert predictions[6].match_length < 1.5 < predictions[2].match_length


def test_duplicates_do_not_skew_training_sample(languages):
    assert [language.name for language in languages] == ["aa", "bb", "cc"]
    assert languages[0].specimen_bytes == pytest.approx(
        languages[1].specimen_bytes, rel=0.05
    )


def test_sample_is_bounded_and_ties_resolve_to_first_language(spark):
    docs = documents(
        spark,
        [
            (i, make_random_text(i, 80), lang)
            for i in range(200)
            for lang in ("yy", "xx")
        ],
    )
    tied_models = train_languages(docs, max_passages=10, passage_chars=50)
    assert all(400 < model.specimen_bytes <= 511 for model in tied_models)
    predictions = identify_languages(docs, tied_models).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("xx", 0.5)}


def test_handles_empty_training_and_prediction_inputs(spark, languages):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, languages).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "word")]), train_languages(empty_df)
    )
    assert predictions_df.first().lang_pred == "und"


def test_rejects_too_many_languages(spark):
    with pytest.raises(InputError, match="more than 256 languages"):
        train_languages(documents(spark, [(i, "word", str(i)) for i in range(300)]))
