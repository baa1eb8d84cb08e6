"""Update the labels of stored transactions as verdicts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import to_date
from riskloom.monitoring.outcomes import latest_verdicts
from riskloom.operators.skew import KeySample, lookup
from riskloom.session import checkpoint
from riskloom.sources.sinks import (
    append_new,
    distinct_values,
    finish_upsert,
    read_partitions,
    read_table,
    rewrite,
)
from riskloom.sources.tables import TRANSACTIONS, VERDICTS

LABELLED_SCHEMA = f"{TRANSACTIONS.schema}, original_is_fraud int, verdict_id bigint, decided_at timestamp_ntz, tx_date date"


def store_transactions(spark: SparkSession, transactions: str, output: str) -> None:
    """Add the transactions that `labelled_transactions` doesn't hold yet, with their own labels."""
    path = f"{output}/labelled_transactions"
    finish_upsert(spark, path, LABELLED_SCHEMA, "tx_date")
    initial_columns = {
        "original_is_fraud": F.col("is_fraud"),
        "verdict_id": F.lit(None).cast("bigint"),
        "decided_at": F.lit(None).cast("timestamp_ntz"),
        "tx_date": to_date("tx_time"),
    }
    rows = (
        TRANSACTIONS.read(spark, transactions).distinct().withColumns(initial_columns)
    )
    append_new(rows, path, ["transaction_id"], "tx_date")


def merge_verdicts(spark: SparkSession, verdicts: str, output: str) -> DataFrame:
    """Apply a load of verdicts to `labelled_transactions` and return the labels as they then stand.

    A row changes only for a verdict later than the one it carries, so loads may come in any order
    and more than once. Verdicts on unknown transactions are kept in `unmatched_verdicts` and tried
    again with every load, until their transaction is known. One narrow join finds the dates that
    change, and only those are read in full and rewritten.
    """
    path = f"{output}/labelled_transactions"
    unmatched_path = f"{output}/unmatched_verdicts"
    finish_upsert(spark, path, LABELLED_SCHEMA, "tx_date")
    finish_upsert(spark, unmatched_path, VERDICTS.schema)
    unmatched = read_table(spark, unmatched_path, VERDICTS.schema)
    pending = checkpoint(
        VERDICTS.read(spark, verdicts).unionByName(unmatched).distinct()
    )

    verdict_columns = ["decided_at", "verdict_id", "is_fraud"]
    verdict_struct = F.struct(*verdict_columns)
    incoming_verdict = F.col("ruling")
    updates = checkpoint(
        latest_verdicts(pending).select(
            "transaction_id", verdict_struct.alias("ruling")
        )
    )
    needs_update = incoming_verdict.isNotNull() & (
        F.isnull("verdict_id") | (incoming_verdict > verdict_struct)
    )
    matched = read_table(spark, path, LABELLED_SCHEMA).join(updates, "transaction_id")
    matched = checkpoint(
        matched.select("transaction_id", "tx_date", needs_update.alias("is_overruled"))
    )
    if affected_dates := distinct_values(matched.filter("is_overruled"), "tx_date"):
        affected_rows = read_partitions(
            spark, path, LABELLED_SCHEMA, "tx_date", affected_dates
        )
        labels = {
            name: F.when(needs_update, incoming_verdict[name]).otherwise(F.col(name))
            for name in verdict_columns
        }
        rewrite(
            affected_rows.join(updates, "transaction_id", "left")
            .withColumns(labels)
            .drop("ruling"),
            path,
            "tx_date",
        )

    matched_ids = matched.select("transaction_id")
    sample = KeySample.of(pending.select("transaction_id"))
    rewrite(
        lookup(
            pending,
            matched_ids,
            "transaction_id",
            sample,
            salt_by="verdict_id",
            how="left_anti",
        ),
        unmatched_path,
    )
    label_changed = ~F.col("is_fraud").eqNullSafe(F.col("original_is_fraud"))
    return read_table(spark, path, LABELLED_SCHEMA).select(
        "transaction_id",
        "tx_time",
        "is_fraud",
        "verdict_id",
        "decided_at",
        label_changed.alias("label_changed"),
    )
