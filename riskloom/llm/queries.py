"""Named corpus queries. Each applies one operator to a full table and returns one verifiable row per input row."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.archive import ContentArchive, build_capture_index
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.embedding_duplicates import group_similar_vectors
from riskloom.llm.execution import create_temp_dir
from riskloom.llm.near_duplicates import MinHashSettings, group_near_duplicates
from riskloom.llm.pieces import encode_documents, read_model
from riskloom.llm.pii.candidates import STRICT_GENERATORS
from riskloom.llm.pii.examples import generate_synthetic_examples
from riskloom.llm.pii.training import fit_detector
from riskloom.llm.quality import (
    MIN_SCORE,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.spans import total_length
from riskloom.llm.style_tree import extract_main_text
from riskloom.llm.tables import read_table
from riskloom.llm.warc import build_response_records, read_warc_files, write_warc_files


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, export it as WARC files with revisit records, and index them."""
    archive_dir = create_temp_dir(spark, "archive")
    archive = ContentArchive.create(
        build_response_records(read_table(spark, sf_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    write_warc_files(archive.deduplicated_records(), f"{archive_dir}/warc")
    return build_capture_index(read_warc_files(spark, f"{archive_dir}/warc"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strictly validated PII spans, plus all spans to redact."""
    docs = read_table(spark, sf_dir, "documents")
    detections = docs.select(
        "doc_id",
        fit_detector(generate_synthetic_examples(docs))
        .spans(F.col("text"))
        .alias("spans"),
    )
    strict_spans = F.filter("spans", lambda span: span["is_strict"])

    def count_strict_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(count_strict_spans(generator.kind) for generator in STRICT_GENERATORS),
        F.sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHashSettings(shingle_words=4)
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated substrings of at least 200 bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document with a network trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    network = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score(docs, network).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity threshold of 0.9."""
    return group_similar_vectors(read_table(spark, sf_dir, "embeddings"))


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and report whether it decodes back to the original text."""
    return encode_documents(read_table(spark, sf_dir, "documents"), read_model())
