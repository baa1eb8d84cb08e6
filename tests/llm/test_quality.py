from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm.byte_network import CHUNK_BYTES, STRIDE, ByteNetwork, TrainingConfig
from riskloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from riskloom.llm.queries import document_quality
from riskloom.llm.tables import read_table
from tests.helpers import compute_pairwise_auc
from tests.llm.samples import (
    to_multiset,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(
            rng.normal(0, 0.2, weights.shape)
            for weights in ByteNetwork.untrained(rng).weights
        )
    )


def test_held_out_accuracy_and_auc_meet_thresholds(spark, medium_dir):
    rows = (
        document_quality(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, medium_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.95
    assert (
        compute_pairwise_auc((row.quality, row.score) for row in held_out_rows) >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(document_quality(spark, str(tmp_path))) == to_multiset(
        document_quality(spark, small_dir)
    )


def test_gradients_match_finite_differences_of_inference_loss(network):
    text_bytes = np.random.default_rng(1).integers(
        97, 123, CHUNK_BYTES + STRIDE, np.uint8
    )
    gradients = network.gradients(
        np.stack([text_bytes[:CHUNK_BYTES], text_bytes[STRIDE:]])[None], np.array([1])
    )

    def compute_loss(weight_index, delta):
        perturbed_network = ByteNetwork(
            *(
                weights + (delta if i == weight_index else 0)
                for i, weights in enumerate(network.weights)
            )
        )
        return -np.log(
            perturbed_network.probabilities(pa.array([text_bytes.tobytes()]))[0]
        )

    for weight_index, gradient in enumerate(gradients):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(weight_index, step) - compute_loss(weight_index, -step)
        ) / 2e-3 == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_long_text_score_depends_on_last_byte_but_not_adjacent_rows(network):
    text = "a" * 100_003
    original_score, modified_score, _, duplicate_score = network.probabilities(
        pa.array([text, text[:-1] + "#", "other", text])
    )
    assert original_score != modified_score
    assert original_score == pytest.approx(duplicate_score, abs=1e-12)


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 50)
                if n % 2
                else generate_text(n, 50).replace(" ", "### ")
            ),
        )
        for n in range(60)
    ] + make_edge_case_documents()
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (777, 0),
        (9001, 1),
        (9008, 1),
    ]
    docs_df = create_test_df(spark, rows)
    model = fit_quality_model(
        docs_df,
        create_test_df(spark, labels, LABELS_SCHEMA),
        max_documents=30,
        schedule=TrainingConfig(steps=100),
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    retained_ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert set(retained_ids) & set(range(60)) == set(range(1, 60, 2))
    assert retained_ids.count(9007) == 2 and -5 in retained_ids and None in retained_ids
    scores = dict(docs_df.select("doc_id", quality_score(docs_df, model)).collect())
    assert scores[9001] == pytest.approx(scores[9002])


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        create_test_df(spark, []), create_test_df(spark, [], LABELS_SCHEMA)
    )
    docs_df = create_test_df(spark, [(1, "text"), (2, None)])
    assert [
        score for score, in docs_df.select(quality_score(docs_df, model)).collect()
    ] == [0.5, 0.5]
