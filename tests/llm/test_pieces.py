from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import piece_lattice
from riskloom.llm.piece_lattice import PieceLattice
from riskloom.llm.pieces import decode_documents, encode_documents, read_model
from riskloom.llm.queries import sampled_pieces
from riskloom.llm.tables import read_table
from tests.llm.samples import (
    to_multiset,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice.from_model(read_model())


def test_samples_follow_the_exact_distribution():
    piece_probs = {
        b"a": 0.2,
        b"b": 0.1,
        b"c": 0.1,
        b"ab": 0.05,
        b"ba": 0.1,
        b"aba": 0.01,
        b"bab": 0.02,
    }
    vocab = [*piece_probs, *(bytes([byte]) for byte in range(256))]
    alpha = 0.7
    num_samples = 40_000
    small_lattice = PieceLattice(
        vocab,
        np.log([piece_probs.get(piece, 1e-6) for piece in vocab]),
        range(7, 263),
        b"",
    )

    def list_segmentations(text):
        prefixes = filter(text.startswith, piece_probs)
        return (
            [
                (prefix, *rest)
                for prefix in prefixes
                for rest in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    weights = {
        pieces: math.prod(map(piece_probs.get, pieces)) ** alpha
        for pieces in list_segmentations(b"ababacab")
    }
    samples = small_lattice.sample(
        pa.array(["ababacab"] * num_samples),
        np.random.default_rng(0).integers(2**62, size=num_samples),
        alpha,
    )
    counts = Counter(
        tuple(vocab[piece_id] for piece_id in piece_ids)
        for piece_ids in samples.to_pylist()
    )
    assert set(counts) == set(weights)
    for pieces, weight in weights.items():
        assert counts[pieces] / num_samples == pytest.approx(
            weight / sum(weights.values()), abs=0.006
        )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\r<s>é0x"), min_size=1))
def test_arbitrary_text_round_trips(lattice, texts):
    piece_ids = lattice.sample(pa.array(texts), np.arange(len(texts)), 0.1)
    assert lattice.decode(piece_ids).to_pylist() == [text.encode() for text in texts]


def test_sampling_is_independent_of_batching_and_window_size(lattice, monkeypatch):
    texts = [generate_text(1, 300), "", "a" * 500 + " " * 300, generate_text(2, 300)]
    batched_samples = lattice.sample(pa.array(texts), np.arange(4), 0.2).to_pylist()
    monkeypatch.setattr(piece_lattice, "_WINDOW_BYTES", 50)
    assert batched_samples == [
        lattice.sample(pa.array([text]), np.array([n]), 0.2)[0].as_py()
        for n, text in enumerate(texts)
    ]


def test_sentencepiece_decodes_query_output(spark, small_dir):
    decoder = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    rows = sampled_pieces(spark, small_dir).collect()
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)
    expected_df = read_table(spark, small_dir, "documents").select("doc_id", "text")
    assert to_multiset(
        (row.doc_id, decoder.decode(row.piece_ids)) for row in rows
    ) == to_multiset(expected_df)


def test_encode_and_decode_handle_edge_cases(spark):
    encoded_df = encode_documents(
        create_test_df(spark, make_edge_case_documents()), read_model()
    )
    assert to_multiset(decode_documents(encoded_df, read_model())) == to_multiset(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )
    assert encode_documents(create_test_df(spark, []), read_model()).collect() == []
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [1, None, -4, 10**6, 2])], "doc_id long, piece_ids array<int>"
    )
    assert to_multiset(decode_documents(invalid_ids_df, read_model())) == to_multiset(
        [(1, ""), (2, "")]
    )


def test_sampling_is_determined_by_row_key_and_seed(spark):
    docs_df = create_test_df(
        spark, [(1, generate_text(0, 200)), (2, generate_text(0, 200))]
    )

    def sample_piece_ids(df, seed):
        return dict(
            encode_documents(df, read_model(), seed=seed)
            .select("doc_id", "piece_ids")
            .collect()
        )

    baseline = sample_piece_ids(docs_df, 0)
    assert baseline == sample_piece_ids(docs_df.coalesce(1), 0)
    assert baseline[2] != baseline[1] != sample_piece_ids(docs_df, 1)[1]
