"""Test near-duplicate groups against a brute-force all-pairs comparison. All texts are synthetic."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skillpanel.llm import jobs
from skillpanel.llm.arrays import flatten_bytes
from skillpanel.llm.minhash import (
    SimilarityConfig,
    filter_candidate_pairs,
    sketch_texts,
)
from skillpanel.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(rows, width):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            overlap = len(a & b)
            if labels[i] != labels[j] and 100 * overlap >= 80 * (
                len(a) + len(b) - overlap
            ):
                labels = [labels[i] if g == labels[j] else g for g in labels]
    for (doc_id, _), label, shingles in zip(rows, labels, shingle_sets):
        ids = [i for (i, _), g in zip(rows, labels) if g == label and i is not None]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr("skillpanel.llm.near_duplicates.TILE_NODES", 16)
    monkeypatch.setattr("skillpanel.llm.near_duplicates.CELL_NODES", 8)
    page = make_random_text("page", 150)
    footer = make_random_text("footer", 60)
    book = make_random_text("book", 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[replace_random_words(page, i, 1 + i % 5) for i in range(150)],
        *[f"{make_random_text(i, 4 + i % 20)} {footer}" for i in range(100)],
        *[make_numbered_words(8 * i, 8 * i + 100) for i in range(40)],
        *[
            make_numbered_words(1000, 1043),
            make_numbered_words(1000, 1053),
            make_numbered_words(2000, 2042),
            make_numbered_words(2000, 2053),
        ],
        *["Two Words", "two\n\twords", "two words more", "É", "é"],
        *[make_random_text("copy", 30)] * 60,
        *[book, replace_random_words(book, 1, 100)],
    ]
    edge_case_rows = [
        (None, "two words"),
        (None, make_random_text("alone", 20)),
        (20, footer),
        (20, footer),
    ]
    rows = [*[(7919 * i % 1009, text) for i, text in enumerate(texts)], *edge_case_rows]
    actual = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert collect_multiset(actual) == Counter(expected_groups(rows, 4))


def test_job_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert collect_multiset(jobs.near_duplicate_components(spark, data_dir)) == Counter(
        expected_groups(rows, 4)
    )


def test_keeps_exactly_one_row_per_group(spark):
    page = make_random_text(1, 200)
    other_page = make_random_text(2, 200)
    null_id_page = make_random_text(3, 200)
    rows = [
        (5, page),
        (3, replace_random_words(page, 1, 1)),
        (3, replace_random_words(page, 2, 1)),
        (None, page),
    ]
    rows += [
        (7, other_page),
        (7, other_page),
        (None, null_id_page),
        (None, null_id_page),
        (8, None),
        (9, " "),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated := deduplicated.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter([3, 7, None, 8, 9])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        density[80_000:].sum() / density.sum()
    )


@pytest.mark.parametrize(("shift", "survivors"), [(10, 500), (40, 0)])
def test_candidate_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shift, survivors
):
    config = SimilarityConfig(shingle_words=1)
    texts = [
        make_numbered_words(1000 * i + s, 1000 * i + s + 90)
        for i in range(500)
        for s in (0, shift)
    ]
    signatures = flatten_bytes(sketch_texts(pa.array(texts), config)["signature"])[0]
    left = np.arange(0, 1000, 2)
    retained, _ = filter_candidate_pairs(
        signatures.reshape(1000, -1), left, left + 1, config.checkpoints()
    )
    assert len(retained) == survivors
