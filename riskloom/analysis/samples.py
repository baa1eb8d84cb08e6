"""Reproducible samples for plotting and inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.timeline import PAYMENT_COLUMNS, deduplicate_payments
from riskloom.functions.labels import fraud_count, normal_count
from riskloom.operators.histograms import shared_histograms
from riskloom.operators.sampling import (
    DEFAULT_SEED,
    sample_unique,
    sample_with_duplicates,
)
from riskloom.session import checkpoint

SAMPLE_ROWS = 10_000
BALANCED_HISTOGRAM_BINS = 30


def uniform_sample(
    transactions: DataFrame, size: int = SAMPLE_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer. Duplicate rows count as separate candidates."""
    return sample_with_duplicates(
        transactions.select(*PAYMENT_COLUMNS, "is_fraud"), size, seed
    )


def balanced_sample(transactions: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deduplicate payments, keep all frauds and downsample normal payments without replacement to match."""
    labelled = transactions.filter(F.col("is_fraud").isNotNull())
    payments = checkpoint(
        deduplicate_payments(labelled, "is_fraud", "tx_time", "amount")
    )
    num_fraud, num_normal = payments.agg(fraud_count(), normal_count()).first()
    normal_sample = sample_unique(
        payments.filter("is_fraud = 0"), "transaction_id", num_fraud, num_normal, seed
    )
    return payments.filter("is_fraud = 1").unionByName(normal_sample)


def amount_histogram_by_label(
    sample: DataFrame, bins: int = BALANCED_HISTOGRAM_BINS
) -> DataFrame:
    """Compute an amount histogram per label, with shared bin edges so the distributions are comparable."""
    return shared_histograms(sample, "is_fraud", "amount", bins, "tx_count")
