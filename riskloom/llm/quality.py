"""Score document quality with a byte-level network trained on a bounded sample of labelled documents."""

from __future__ import annotations

import io
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_network import (
    CHUNK_BYTES,
    STRIDE,
    ByteNetwork,
    TrainingConfig,
    pad_texts,
    train,
)
from riskloom.llm.execution import bounded_sample, materialize, sliced_udf
from riskloom.sources.files import read_bytes, write_bytes

MIN_SCORE = 0.3


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. Null IDs are never held out."""
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_chunks: int = 24,
    schedule: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a model on (doc_id, text) and (doc_id, quality), where quality 1 is good and 0 is bad.

    Training uses at most `max_documents` labelled documents, sampled by hash, and at most `max_chunks` evenly
    spaced chunks from each. The defaults cap the training data at 25 MB regardless of corpus size. Labels that
    are null, conflict with each other or have no matching document are dropped.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(materialize(valid_labels), F.col("doc_id"), max_documents)
    )
    sample_chunks_udf = sliced_udf(
        docs.sparkSession, partial(_sample_chunks, max_chunks), "binary"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sample_chunks_udf("text")).alias("chunks"))
    )
    rows = sorted(examples.collect())
    chunks = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return train(chunks, np.array([row.label for row in rows]), schedule)


def save_network(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    """Write the weights as a single NumPy archive to any file system that Spark can access."""
    buffer = io.BytesIO()
    np.savez(buffer, *network.weights)
    write_bytes(spark, path, buffer.getvalue())


def load_network(spark: SparkSession, path: str) -> ByteNetwork:
    with np.load(io.BytesIO(read_bytes(spark, path))) as weights:
        return ByteNetwork(*weights.values())


def quality_score(docs: DataFrame, network: ByteNetwork) -> Column:
    """Return the probability that a document is good, based only on its full text. Null is scored as empty text."""
    return sliced_udf(
        docs.sparkSession, partial(_score, ByteNetwork(*network.weights)), "double"
    )(docs["text"])


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns. Duplicates are all kept or all dropped."""
    return docs.filter(quality_score(docs, network) >= min_score)


def _score(network: ByteNetwork, texts: pa.Array) -> pa.Array:
    return pa.array(network.probabilities(texts))


def _sample_chunks(max_chunks: int, texts: pa.Array) -> pa.Array:
    data, offsets = pad_texts(texts)
    windows = sliding_window_view(data, CHUNK_BYTES)
    starts_per_text = (
        np.linspace(first, last, min(max_chunks, (last - first) // STRIDE + 2)).astype(
            np.int64
        )
        for first, last in zip(offsets[:-1], offsets[1:] - CHUNK_BYTES)
    )
    return pa.array(
        [windows[starts].tobytes() for starts in starts_per_text], pa.binary()
    )
