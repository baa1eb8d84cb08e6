"""SentencePiece tokenization with subword sampling that is deterministic per row and decodes losslessly."""

from __future__ import annotations

import os
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import to_struct_array
from riskloom.llm.execution import sliced_udf
from riskloom.llm.piece_lattice import PieceLattice

DEFAULT_MODEL = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """Read a model file, by default from TOKENIZER_DIR. The bytes are shipped to executors with the tasks."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def encode_documents(
    docs: DataFrame, model: bytes, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Tokenize each (doc_id, text) row, returning (doc_id, piece_ids, n_pieces, round_trip).

    The segmentation depends only on the text, the doc_id and `seed`, so it is stable across reruns and task
    retries. Use a different seed for each epoch. A larger `alpha` favors the most likely segmentation.
    `round_trip` is true if decoding the ids reproduces the text byte for byte.

    Null and empty texts have no pieces, and long texts are never truncated. Duplicate rows get identical pieces,
    and rows with a null doc_id share one seed. Other columns are ignored, and empty input gives empty output.
    """
    encode_udf = sliced_udf(
        docs.sparkSession,
        partial(_encode, model, alpha),
        "piece_ids array<int>, round_trip boolean",
    )
    row_seed = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("string"))
    return docs.select("doc_id", encode_udf("text", row_seed).alias("encoded")).select(
        "doc_id",
        "encoded.piece_ids",
        F.size("encoded.piece_ids").cast("long").alias("n_pieces"),
        "encoded.round_trip",
    )


def decode_documents(encoded_docs: DataFrame, model: bytes) -> DataFrame:
    """Decode (doc_id, piece_ids) rows to (doc_id, text). Null lists and null, special or unknown ids produce no text."""
    decode_udf = sliced_udf(
        encoded_docs.sparkSession, partial(_decode, model), "binary"
    )
    return encoded_docs.select(
        "doc_id", decode_udf("piece_ids").cast("string").alias("text")
    )


@lru_cache(maxsize=2)
def _load_lattice(model: bytes) -> PieceLattice:
    return PieceLattice.from_model(model)


def _encode(model: bytes, alpha: float, texts: pa.Array, seeds: pa.Array) -> pa.Array:
    pieces = _load_lattice(model).sample(texts, seeds.to_numpy(), alpha)
    original_bytes = texts.cast(pa.binary()).fill_null(b"")
    return to_struct_array(
        piece_ids=pieces, round_trip=pc.equal(_decode(model, pieces), original_bytes)
    )


def _decode(model: bytes, pieces: pa.Array) -> pa.Array:
    return _load_lattice(model).decode(pieces)
