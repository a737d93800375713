"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import itertools
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillpanel.llm import deobfuscation, jobs
from skillpanel.llm.deobfuscation import (
    deobfuscate,
    build_lattice,
    restore_texts,
    viterbi_decode,
)
from skillpanel.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "moron", "glumpfa", "glumpfö", "glumpfig"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_random_text(i, 60) + " coffee" for i in range(300)]
    for i in range(0, 300, 4):
        texts[i] += f" {INSULTS[i % len(INSULTS)]}, {make_random_text(-i, 5)}"
    near_duplicates = [
        replace_random_words(f"{make_random_text('flood', 200)} bystander", i, 1)
        + " idiot"
        for i in range(100)
    ]
    rows = [
        *enumerate(texts + near_duplicates),
        (None, "idiot"),
        (999, None),
        (0, texts[0]),
    ]
    labels = [(i, int(i % 4 == 0 or i >= 300)) for i in range(400)]
    labels += [(0, 1), (None, 1), (1, None), (999, 1)]
    return train_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("5TUP1D!", "stupid!"),
        ("bade i d i o t kilo", "bade idiot kilo"),
        ("m.o.r.o.n.", "moron."),
        ("w-0-r-t-h-l-3-$-$", "worthless"),
        ("stuuuuupiiid", "stupid"),
        ("worthlesssss", "worthless"),
        ("ＭＯＲ０Ｎ", "moron"),
        ("ⓘ ⓓ ⓘ ⓞ ⓣ", "idiot"),
        ("moron$$$ idiot!!", "moron$$$ idiot!!"),
        ("Coffee,\n\t2024 bade-kilo", "coffee, 2024 bade-kilo"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert restore_texts(pa.array([written]), model.characters).to_pylist() == [meant]


def test_deobfuscate_adds_restored_text_to_every_row(spark, model):
    docs = documents(spark, [(1, "Bade 1d10t"), (2, None), (3, "")])
    restored = deobfuscate(docs, model.characters).select("doc_id", "restored")
    assert dict(restored.collect()) == {1: "bade idiot", 2: "", 3: ""}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("io1.d$ ", min_size=1, max_size=6), min_size=1, max_size=4))
def test_viterbi_finds_minimum_cost_path(model, spans):
    offsets = np.cumsum([0] + [len(span) + 1 for span in spans])
    candidates, costs = build_lattice(
        np.array([*map(ord, "\n".join(spans) + "\n")]), offsets
    )
    symbols = deobfuscation._to_symbols(candidates)
    symbols[:, 3] = -1

    def compute_path_cost(start, arcs):
        total = context = 0
        for position, arc in enumerate(arcs, start):
            total = total + int(costs[position, arc])
            symbol = int(symbols[position, arc])
            if symbol >= 0:
                total += int(model.characters[32 * context + symbol])
                context = (32 * context + symbol) % 32**3 if symbol else 0
        return total

    best_path = viterbi_decode(symbols, costs, offsets, model.characters)
    for start, end in zip(offsets, offsets[1:]):
        paths = itertools.product(
            *[np.flatnonzero(row >= 0) for row in costs[start:end]]
        )
        assert compute_path_cost(start, best_path[start:end]) == min(
            compute_path_cost(start, path) for path in paths
        )


def test_flags_obfuscated_and_embedded_insults_but_not_clean_texts(spark, model):
    book = make_random_text("book", 30_000)
    toxic = [
        "bade 1d10t",
        "s t u p i d",
        "“moron”",
        "glumpfest",
        f"{book} m0r0n",
        "(idiot)",
    ]
    clean = [book, "bystander", "a" * 50_000, "x " * 5000, *EDGE_CASE_TEXTS]
    rows = [(None, text) for text in (toxic + clean) * 2]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert_conflicting_columns_preserved(scored)
    assert [row.score >= 0.3 for row in scored] == [text in toxic for _, text in rows]
    assert len({row.score for row in scored if row.text in clean}) == 1
    assert "idiot " in scored[0].cues and all(0 <= row.score <= 1 for row in scored)


def test_learns_stem_from_variants_in_three_texts_but_ignores_repeated_word(spark):
    texts = [
        make_random_text(i, 60) + (" idiot" if i % 4 == 0 else "") for i in range(200)
    ]
    for i, suffixes in ((1, "abcd"), (2, "efgh"), (3, "ijkl")):
        texts[i] += "".join(f" wrunx{suffix}" for suffix in suffixes) + " footer" * 50
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0 or i < 4)) for i in range(200)], LABEL_SCHEMA
    )
    trained_model = train_toxicity(documents(spark, list(enumerate(texts))), labels)
    scored = score_toxicity(
        documents(spark, [(1, "wrunxz wrunxy"), (2, "footer")]), trained_model
    )
    assert {row.doc_id: row.score >= 0.3 for row in scored.collect()} == {
        1: True,
        2: False,
    }


def test_training_and_scoring_handle_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert score_toxicity(empty_df, model).collect() == []
    untrained_model = train_toxicity(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    scored = score_toxicity(documents(spark, [(1, "1d10t")]), untrained_model)
    assert scored.first().score == pytest.approx(0.1)


def test_job_meets_held_out_precision_and_recall_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out_ids = {
        i
        for i in labels
        if zlib.crc32(str(i).encode()) % 4 == 2 and labels[i] is not None
    }
    # Flip every held-out label in the job's input, so any leakage would hurt precision and recall.
    flipped_labels = [
        {"doc_id": i, "toxic": 1 - y if i in held_out_ids else y}
        for i, y in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(Path(data_dir, "documents.parquet"), tmp_path)

    rows = jobs.toxicity_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(read_stored_rows(data_dir, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert all(row.held_out for row in rows if row.doc_id in held_out_ids)
    flagged_ids = {row.doc_id for row in rows if row.predicted} & held_out_ids
    toxic_ids = {i for i in held_out_ids if labels[i]}
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(flagged_ids) and len(
        flagged_ids & toxic_ids
    ) >= 0.85 * len(toxic_ids)
