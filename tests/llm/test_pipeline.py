"""Tests for the corpus pipeline and the CLI. All injected texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from skillpanel.llm import jobs
from skillpanel.llm.__main__ import main
from skillpanel.runtime import materialize, materialize_step
from skillpanel.sources.tables import read_table
from tests.builders import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.test_lost_output import losing_shuffle_output

STAGES = dict(corpus_pipeline.STAGES)

DUPLICATE_TEXT = make_random_text("twice", 30)
EDGE_CASE_ROWS = [
    *[(i, text, "aa") for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[(20, DUPLICATE_TEXT, "aa", "web")] * 2,
    (None, DUPLICATE_TEXT, None, "web"),
    (21, make_random_text("long", 20_000), None, None),
    (None,),
]
# Stage name -> the doc IDs from EDGE_CASE_ROWS that the stage retains.
EXPECTED_RETAINED_IDS = {
    "language_id": [3, 5, 7, 20, 20, None, 21],
    "near_dedup": [*range(8), 20, 21, None],
    "suffix_array_dedup": [*range(8), 20, 20, 21, None],
}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    page = make_random_text("page", 200)
    passage = make_random_text("passage", 60)
    clean = {i: make_random_text(i, 80) for i in range(40)}
    injected = {
        100: page,
        101: page,
        102: replace_random_words(page, 1, 2),
        103: f"{make_random_text(99, 90)} {passage}",
    }
    injected |= {
        104: f"{make_random_text(104, 90)}\n{passage}",
        105: "1234 !!",
        106: "漢字" * 50,
        107: passage,
    }
    rows = [(i, text, "aa", "rare" if i < 4 else "web") for i, text in clean.items()]
    rows += [(i, text, None, "web") for i, text in injected.items()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = []

    def materialize_and_record(*args):
        stage_outputs.append(materialize_step(*args))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_step", materialize_and_record)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(
        docs.dtypes == documents(spark, []).dtypes for docs in stage_outputs[:-1]
    )
    identified, near_deduped, substring_deduped, mixed, _ = (
        docs.collect() for docs in stage_outputs
    )

    assert {row.doc_id for row in identified} == {*clean, *injected} - {105, 106}
    assert {row.lang for row in identified} == {"aa"}
    assert {row.doc_id for row in near_deduped} == {*clean, 100, 103, 104, 107}
    expected_texts = clean | {
        100: page,
        103: injected[103],
        104: make_random_text(104, 90) + "\n",
    }
    assert {row.doc_id: row.text for row in substring_deduped} == expected_texts
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    copies = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(substring_deduped) and all(
        n == (3 if i < 4 else 1) for i, n in copies.items()
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copies


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "size", "epoch", "spans"
    )
    result = STAGES[name](spark, docs, "")
    rows = result.collect()
    if name == "packing":
        assert sum(row.start == 0 for row in rows) == len(EDGE_CASE_ROWS)
        return
    assert result.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(rows)
    assert {row[-4:] for row in rows} == {tuple(docs.columns[-4:])}
    id_counts = Counter(row.doc_id for row in rows)
    assert (
        id_counts == Counter(EXPECTED_RETAINED_IDS[name])
        if name in EXPECTED_RETAINED_IDS
        else id_counts[20] == 6
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, materialize(documents(spark, [])), "").collect() == []


@pytest.mark.parametrize("job", [jobs.packed_pieces, jobs.repeated_byte_removal])
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, data_dir, as_on_a_cluster, job
):
    with losing_shuffle_output(spark, at_stages=(2, 4, 7, 8)):
        recovered = collect_multiset(job(spark, data_dir))
    assert recovered == collect_multiset(job(spark, data_dir))


def test_cli_writes_output_and_reports_missing_tables(
    spark, data_dir, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path)]
    assert main(["byte_balanced_shards", "--tables", data_dir, *output_args]) == 0
    assert (
        len(
            collect_multiset(
                read_table(spark, str(tmp_path), "byte_balanced_shards").select("shard")
            )
        )
        == 16
    )
    assert main(["toxicity_scores", "--tables", str(tmp_path), *output_args]) == 2
    assert "missing table" in capsys.readouterr().err
