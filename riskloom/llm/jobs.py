"""Batch jobs that run the corpus operators on stored tables. Existing tables are never overwritten."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from riskloom.llm.archive import ContentArchive
from riskloom.llm.chat_layouts import normalize_turns, find_unmatched_records
from riskloom.llm.chat_template import format_conversations
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.embedding_duplicates import CosineSettings, group_similar_vectors
from riskloom.llm.execution import write_table
from riskloom.llm.near_duplicates import MinHashSettings, drop_near_duplicates
from riskloom.llm.pieces import decode_documents, encode_documents, read_model
from riskloom.llm.pii.detector import PiiDetector, redact_documents
from riskloom.llm.pii.examples import generate_synthetic_examples
from riskloom.llm.pii.training import fit_detector
from riskloom.llm.quality import (
    MIN_SCORE,
    drop_low_quality,
    fit_quality_model,
    load_network,
    save_network,
)
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.style_tree import extract_main_text
from riskloom.llm.warc import build_response_records, read_warc_files, write_warc_files


def archive_pages(
    spark: SparkSession, pages: str, archive: str, captured_at: datetime | None = None
) -> None:
    """Store a (page_id, url, html) table as a content-addressed archive. `captured_at` defaults to the current time."""
    ContentArchive.create(
        build_response_records(
            spark.read.parquet(pages), captured_at or datetime.now(UTC)
        ),
        archive,
    )


def import_warc(spark: SparkSession, warc: str, archive: str) -> None:
    """Store a directory of WARC files as a content-addressed archive."""
    ContentArchive.create(read_warc_files(spark, warc), archive)


def export_warc(
    spark: SparkSession, archive: str, warc: str, min_revisit_bytes: int | None = None
) -> None:
    """Export an archive as WARC. Duplicate payloads of at least `min_revisit_bytes`, if set, become revisit records."""
    content_archive = ContentArchive.open(spark, archive)
    records = (
        content_archive.records()
        if min_revisit_bytes is None
        else content_archive.deduplicated_records(min_revisit_bytes)
    )
    write_warc_files(records, warc)


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Write the main text of each page with site boilerplate removed."""
    write_table(extract_main_text(spark.read.parquet(pages)), output)


def train_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    max_documents: int = 8000,
) -> None:
    """Train the quality model on labelled documents and save it as a single file."""
    save_network(
        spark,
        fit_quality_model(
            spark.read.parquet(documents), spark.read.parquet(labels), max_documents
        ),
        model,
    )


def filter_quality(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    min_score: float = MIN_SCORE,
) -> None:
    """Score documents with a saved quality model and write those that pass the `min_score` threshold."""
    write_table(
        drop_low_quality(
            spark.read.parquet(documents), load_network(spark, model), min_score
        ),
        output,
    )


def deduplicate(
    spark: SparkSession, documents: str, output: str, shingle_words: int = 5
) -> None:
    """Write one document per near-duplicate cluster, using a similarity threshold of 0.8."""
    write_table(
        drop_near_duplicates(
            spark.read.parquet(documents), MinHashSettings(shingle_words)
        ),
        output,
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = 10,
) -> None:
    """Write the documents that have no word n-gram overlap with any benchmark item."""
    write_table(
        drop_contaminated(
            spark.read.parquet(documents), spark.read.parquet(benchmark), window_words
        ),
        output,
    )


def cut_repeats(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 200
) -> None:
    """Write each document's duplicate byte ranges and its content with those ranges removed."""
    write_table(remove_repeats(spark.read.parquet(documents), min_bytes), output)


def train_redactor(spark: SparkSession, documents: str, model: str) -> None:
    """Train the PII detector and save it as a single file.

    Use the annotations in the `spans` column if present; otherwise inject synthetic PII into the documents.
    """
    docs = spark.read.parquet(documents)
    is_annotated = dict(docs.dtypes).get("spans", "").startswith("array<struct")
    fit_detector(docs if is_annotated else generate_synthetic_examples(docs)).save(
        spark, model
    )


def redact(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Replace PII found by a saved detector with placeholders and write the redacted documents."""
    write_table(
        redact_documents(spark.read.parquet(documents), PiiDetector.load(spark, model)),
        output,
    )


def group_embeddings(
    spark: SparkSession, embeddings: str, output: str, min_cosine: float = 0.9
) -> None:
    """Write each vector's near-duplicate count, its component id and whether it is kept after deduplication."""
    write_table(
        group_similar_vectors(
            spark.read.parquet(embeddings), CosineSettings(min_cosine)
        ),
        output,
    )


def format_chats(spark: SparkSession, records: str, output: str) -> None:
    """Format JSON chat records (conv_id, turn, record) and write the `formatted` and `unmatched` tables."""
    raw_records = spark.read.parquet(records)
    write_table(
        format_conversations(normalize_turns(raw_records)), f"{output}/formatted"
    )
    write_table(find_unmatched_records(raw_records), f"{output}/unmatched")


def encode(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
) -> None:
    """Write a sampled SentencePiece tokenization of each document. Different seeds produce different samples."""
    write_table(
        encode_documents(
            spark.read.parquet(documents), read_model(tokenizer), alpha, seed
        ),
        output,
    )


def decode(
    spark: SparkSession, encoded: str, output: str, tokenizer: str | None = None
) -> None:
    """Decode stored SentencePiece token ids and write the resulting text."""
    write_table(
        decode_documents(spark.read.parquet(encoded), read_model(tokenizer)), output
    )
