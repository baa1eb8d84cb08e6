"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark` tables.
All stages except the last preserve the input columns. Null text is treated as empty, and every stage accepts an
empty table. See the operator docstrings for how null and duplicate IDs are handled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.execution import create_temp_dir, write_table
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.pieces import encode_documents, read_model
from riskloom.llm.pii.detector import redact_documents
from riskloom.llm.pii.examples import generate_synthetic_examples
from riskloom.llm.pii.training import fit_detector
from riskloom.llm.quality import drop_low_quality, fit_quality_model, is_held_out
from riskloom.llm.tables import read_table
from riskloom.sources.files import load_or_run_stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model and drop the documents it classifies as low quality."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs, fit_quality_model(docs, labels.filter(~is_held_out(labels["doc_id"])))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return redact_documents(docs, fit_detector(generate_synthetic_examples(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with subword sampling and verify that the tokens decode to the original text."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to a shared temporary directory."""
    return run_with_checkpoints(spark, sf_dir, create_temp_dir(spark, "pipeline"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline with checkpoints in `output`, so a failed run resumes after its last completed stage.

    Each completed stage writes a NAME.json manifest with its table name and row count. Every attempt writes to a new
    table, so nothing is overwritten and partial output is never read. Use a new directory for different input.
    """

    def run_and_write_stage(
        name: str, stage: Callable[..., DataFrame], docs: DataFrame
    ) -> dict:
        table_name = f"{name}-{uuid.uuid4().hex}"
        return {
            "table": table_name,
            "rows": write_table(
                stage(spark, docs, sf_dir), f"{output}/{table_name}"
            ).count(),
        }

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        manifest = load_or_run_stage(
            spark,
            f"{output}/{name}.json",
            partial(run_and_write_stage, name, stage, docs),
        )
        docs = spark.read.parquet(f"{output}/{manifest['table']}")
    return docs
