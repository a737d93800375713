"""Test that sequence packing preserves every document's tokens and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skillpanel.llm import jobs
from skillpanel.llm.packing import (
    Layout,
    Piece,
    assemble_sequences,
    attention_cost,
    iter_balanced_steps,
    pack_documents,
    pack_tiers,
)
from skillpanel.llm.tokens import TOKEN_DTYPE, Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\u0301\u2003'sΣİe.9\0\U0001f600",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_production_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return Encoder(vocabulary), make_reference_encoder(vocabulary)


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, vocabulary.end_id], TOKEN_DTYPE).tobytes()

    return encode


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by ``key_col`` in offset order, asserting there are no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


@settings(max_examples=200, deadline=None)
@example(["İ. \u095a, it's. <|endoftext|>. 1a!? ... \u0301."])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
        | st.none(),
        min_size=1,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    cached, reference = encoders
    assert cached.documents(pa.chunked_array([texts], pa.string())) == list(
        map(reference, texts)
    )


@given(st.lists(st.integers(1, 150), max_size=60))
def test_packs_each_token_once_and_pads_at_most_one_window(lengths):
    tiers = pack_tiers(lengths, (16, 32, 64))
    pieces = [
        piece for windows in tiers.values() for window in windows for piece in window
    ]
    tokens = sorted((p.doc, p.start + i) for p in pieces for i in range(p.length))
    assert tokens == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]
    gaps = [
        size - sum(p.length for p in w)
        for size, windows in tiers.items()
        for w in windows
    ]
    assert all(gap >= 0 for gap in gaps) and np.count_nonzero(gaps) <= 1


def test_long_windows_are_filled_from_shorter_tiers():
    assert pack_tiers([40, 20, 4, 9, 7], (16, 32, 64)) == {
        64: [[Piece(40, 0, 0), Piece(20, 1, 0), Piece(4, 2, 0)]],
        32: [],
        16: [[Piece(9, 3, 0), Piece(7, 4, 0)]],
    }


def test_steps_balance_attention_cost_across_replicas():
    lengths = [int(random.Random(i).lognormvariate(7, 1)) + 1 for i in range(5000)]
    total_cost = total_capacity = 0
    for step in iter_balanced_steps(
        pack_tiers(lengths, (4096,))[4096], replicas=8, per_replica=2
    ):
        replica_costs = Counter()
        for replica, window in step:
            replica_costs[replica] += attention_cost(window)
        total_cost = total_cost + replica_costs.total()
        total_capacity = total_capacity + 8 * max(replica_costs.values())
    assert total_cost / total_capacity > 0.99


def test_job_packs_all_tokens_with_little_padding(spark, data_dir, encoders):
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        ids, doc_pieces = encoders[1](text), by_doc.pop(doc_id)
        assert (
            {p.doc_tokens for p in doc_pieces}
            == {sum(p.length for p in doc_pieces)}
            == {len(ids) // 4}
        )
        assert all(
            p.ids_crc32 == zlib.crc32(ids[4 * p.start :][: 4 * p.length])
            for p in doc_pieces
        )
    assert not by_doc
    lengths = [
        sum(p.length for p in s)
        for s in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    padded_lengths = [length if length.bit_count() == 1 else 4096 for length in lengths]
    assert (
        max(lengths) == 4096
        and len(set(padded_lengths)) > 1
        and sum(lengths) / sum(padded_lengths) > 0.99
    )


def test_edge_case_and_duplicate_rows_round_trip_across_multiple_pools(
    spark, monkeypatch
):
    monkeypatch.setattr("skillpanel.llm.packing.TASK_BYTES", 60_000)
    monkeypatch.setattr("skillpanel.llm.packing.POOL_BYTES", 2_000)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=50256)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, make_random_text(1, 20_000)),
    ]
    rows += [(9, make_random_text(2, 30))] * 90
    docs = with_conflicting_columns(documents(spark, rows), "start", "ids")
    pieces = pack_documents(
        docs, vocabulary, Layout((32, 128), replicas=2, tokens_per_replica=128)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, pad_id=7).collect()
    }
    for row in sequences.values():
        ids = np.frombuffer(row.ids, TOKEN_DTYPE)
        assert len(ids) == row.context and (ids[sum(row.lengths) :] == 7).all()

    def get_token_bytes(piece):
        return bytes(
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        )

    instances = group_contiguous_pieces(pieces.collect(), "instance", "start").values()
    actual = [
        (group[0].doc_id, b"".join(map(get_token_bytes, group))) for group in instances
    ]
    encode = make_reference_encoder(vocabulary)
    assert Counter(actual) == Counter((doc_id, encode(text)) for doc_id, text in rows)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
