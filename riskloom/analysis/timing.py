"""Fraud statistics by hour, weekday and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import to_date
from riskloom.functions.labels import (
    fraud_count,
    fraud_rate,
    labelled_count,
    normal_count,
)
from riskloom.functions.numbers import round_half_even, rounded_fraction
from riskloom.functions.risk import is_late_night


def fraud_by_hour(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud statistics and mean amount by hour of day, rounded to four decimal places."""
    return transactions.groupBy(F.hour("tx_time").alias("hour_of_day")).agg(
        fraud_count().alias("fraud_count"),
        labelled_count().alias("total_count"),
        rounded_fraction(fraud_count(), labelled_count(), 4).alias("fraud_rate"),
        round_half_even(F.avg("amount"), 4).alias("avg_amount"),
    )


def fraud_by_day(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(to_date("tx_time").alias("tx_date")).agg(
        fraud_count().alias("fraud_count"),
        labelled_count().alias("total_count"),
        fraud_rate().alias("fraud_rate"),
    )


def compare_night_and_day(transactions: DataFrame) -> DataFrame:
    period = F.when(is_late_night("tx_time") == 1, "late_night").otherwise("daytime")
    return transactions.groupBy(period.alias("period")).agg(
        fraud_count().alias("fraud_count"),
        labelled_count().alias("total_count"),
        fraud_rate().alias("fraud_rate"),
    )


def label_counts(transactions: DataFrame) -> DataFrame:
    """Count normal, fraudulent and total rows by hour and, separately, by weekday (Monday is 0)."""
    time_dimensions = [
        F.hour("tx_time").alias("hour"),
        F.weekday("tx_time").alias("day_of_week"),
    ]
    return (
        transactions.unpivot("is_fraud", time_dimensions, "dimension", "slot")
        .groupBy("dimension", "slot")
        .agg(
            normal_count().alias("normal_count"),
            fraud_count().alias("fraud_count"),
            F.count("*").alias("row_count"),
        )
    )
