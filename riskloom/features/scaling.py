"""Standardization of numeric features, using statistics that are fitted once and saved for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.timeline import (
    count_within,
    sample_payment_keys,
    seconds_since_last,
    build_payment_window,
)
from riskloom.functions.clock import DAY
from riskloom.functions.columns import null_if_key_missing
from riskloom.sources.files import read_json, write_json

# Features that are scaled for scoring and monitored for drift, mapped to their scaled column names.
SCALED_COLUMN_NAMES = {
    "amount": "amount_scaled",
    "transaction_hour": "hour_scaled",
    "seconds_since_last_transaction": "seconds_since_last_scaled",
    "tx_count_24h": "tx_count_24h_scaled",
}


def build_scaler_inputs(transactions: DataFrame) -> DataFrame:
    """Return one row per distinct transaction, with its timestamp and the input features in `SCALED_COLUMN_NAMES`."""
    window = build_payment_window("customer_id")
    velocity = {
        "seconds_since_last_transaction": seconds_since_last(window),
        "tx_count_24h": count_within(window, DAY),
    }
    features = {
        "transaction_hour": F.hour("tx_time"),
        **null_if_key_missing("customer_id", velocity),
    }
    payments = transactions.select("transaction_id", "customer_id", "tx_time", "amount")
    features_df = window.over_distinct(
        payments, features, sample_payment_keys(transactions)
    )
    return features_df.select("transaction_id", "tx_time", *SCALED_COLUMN_NAMES)


@dataclass(frozen=True)
class ScalerStats:
    """Mean and population standard deviation per feature. The mean is None if a feature has no non-null values."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ScalerStats:
        """Compute the statistics for each column, using a standard deviation of 1 for constant or all-null columns."""
        means, stddevs = df.agg(
            F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
        ).first()
        return cls(
            dict(zip(columns, means)),
            {name: stddev or 1.0 for name, stddev in zip(columns, stddevs)},
        )

    def scaled(self, name: str) -> Column:
        return (F.col(name) - F.lit(self.means[name]).cast("double")) / self.deviations[
            name
        ]

    def filled(self, name: str) -> Column:
        """Return the unscaled column with nulls imputed by the fitted mean, or 0 if there is no mean."""
        return F.coalesce(name, F.lit(self.means[name] or 0.0))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScalerStats:
        return cls(**read_json(spark, path))
