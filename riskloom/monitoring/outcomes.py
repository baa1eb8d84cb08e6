"""Join logged predictions to ground-truth transaction labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import to_date
from riskloom.functions.labels import fraud_count, normal_count
from riskloom.functions.numbers import total
from riskloom.functions.risk import risk_tier
from riskloom.operators.skew import KeySample, lookup, apply_with_skew_isolation


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per transaction by `decided_at`, breaking ties by highest `verdict_id`."""
    latest = F.max(F.struct("decided_at", "verdict_id", "is_fraud"))
    return (
        verdicts.groupBy("transaction_id")
        .agg(latest.alias("latest"))
        .select("transaction_id", "latest.*")
    )


def scored_attempts(log: DataFrame) -> DataFrame:
    """Return the attempts that produced a score, without deduplicating."""
    scored = log.filter(F.col("risk_score").isNotNull())
    return scored.select(
        "log_id", "logged_at", "transaction_id", "model_version", "risk_score"
    )


def get_labelled_predictions(log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return deduplicated scored attempts whose transaction has a verdict, adding `is_fraud` and `log_date`."""
    labels = latest_verdicts(verdicts).select("transaction_id", "is_fraud")

    def join_labels(attempts: DataFrame, sample: KeySample) -> DataFrame:
        return lookup(
            attempts.distinct(),
            labels,
            "transaction_id",
            sample,
            salt_by="log_id",
            how="inner",
        )

    labelled = apply_with_skew_isolation(
        scored_attempts(log),
        "transaction_id",
        KeySample.of(log.select("transaction_id")),
        join_labels,
    )
    return labelled.withColumn("log_date", to_date("logged_at"))


def summarize_tier_outcomes(
    log: DataFrame, verdicts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count fraudulent, normal and unlabelled transactions per model and risk tier, and sum the labelled amounts.

    Uses each model's first score for a transaction. A verdict overrides the transaction's original label.
    """
    first_scores = (
        log.filter(F.col("risk_score").isNotNull())
        .groupBy("transaction_id", "model_version")
        .agg(
            F.min_by("risk_score", F.struct("logged_at", "log_id")).alias("risk_score")
        )
    )
    verdict_labels = latest_verdicts(verdicts).select(
        "transaction_id", F.col("is_fraud").alias("verdict")
    )
    unique_transactions = transactions.select(
        "transaction_id", "amount", "is_fraud"
    ).dropDuplicates(["transaction_id"])
    label, amount = F.col("is_fraud"), F.col("amount")
    return (
        first_scores.join(verdict_labels, "transaction_id", "left")
        .join(unique_transactions, "transaction_id", "left")
        .withColumn("is_fraud", F.coalesce("verdict", "is_fraud"))
        .groupBy("model_version", risk_tier("risk_score").alias("risk_category"))
        .agg(
            F.count("*").alias("tx_count"),
            fraud_count().alias("fraud_count"),
            normal_count().alias("normal_count"),
            F.count_if(label.isNull()).alias("unknown_count"),
            total(F.when(label == 1, amount)).alias("fraud_amount"),
            total(F.when(label == 0, amount)).alias("normal_amount"),
        )
    )
