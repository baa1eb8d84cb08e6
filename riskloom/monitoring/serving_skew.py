"""Training-serving skew: compare training features with the values available at payment time.

Training uses every earlier payment; serving uses only those that had also been ingested. Each payment therefore adds
two events to its customer's and its merchant's timeline, one at event time and one at arrival time, and both versions
of a feature are running aggregates over that timeline. No joins are needed, and hot keys are split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features.timeline import (
    count_within,
    sample_payment_keys,
    build_payment_window,
)
from riskloom.functions.clock import HOUR, SECOND, MICROSECOND, to_date, to_epoch_micros
from riskloom.functions.numbers import nan_to_null
from riskloom.operators.skew import KeySample, apply_with_skew_isolation
from riskloom.operators.windows import SplitWindow

# Maximum absolute difference at which two values are considered equal.
TOLERANCE = 1e-6
_COUNT_HOURS = (1, 24)
_EVENTS_PER_PAYMENT = 2

# Maps each feature name to its (training value, serving value).
_TrainingServingPairs = dict[str, tuple[Column, Column]]


def compute_daily_skew(
    transactions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the payment count, mismatch count, and mean and max absolute difference per feature and `tx_date`.

    Duplicate rows count once. A null on only one side counts as a mismatch but is excluded from the difference
    statistics. A feature is null on both sides if the payment lacks the ID that it is keyed on.
    """
    sample = sample_payment_keys(transactions, fan_out=_EVENTS_PER_PAYMENT)
    by_customer = _compare_feature_versions(
        transactions, "customer_id", "amount", _customer_features, sample
    )
    by_merchant = _compare_feature_versions(
        transactions, "merchant_id", "is_fraud", _merchant_features, sample
    )
    training = F.col("versions.trained")
    serving = F.col("versions.served")
    difference = F.when(training == serving, 0.0).otherwise(F.abs(training - serving))
    return (
        by_customer.unionByName(by_merchant)
        .groupBy("feature", "tx_date")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if(
                (training.isNull() != serving.isNull()) | (difference > tolerance)
            ).alias("skewed_count"),
            F.avg(difference).alias("mean_abs_difference"),
            F.max(difference).alias("max_abs_difference"),
        )
    )


def _compare_feature_versions(
    transactions: DataFrame,
    key: str,
    value: str,
    features: Callable[[SplitWindow], _TrainingServingPairs],
    sample: KeySample,
) -> DataFrame:
    """Return one row per payment and feature of `key`, with `tx_date` and the training and serving `versions`."""

    def clean_feature(feature: Column) -> Column:
        return F.when(F.col(key).isNotNull(), nan_to_null(feature.cast("double")))

    def compute_versions(payments: DataFrame, subset_sample: KeySample) -> DataFrame:
        history = build_payment_window(key)
        versions = {
            name: F.struct(
                clean_feature(training).alias("trained"),
                clean_feature(serving).alias("served"),
            )
            for name, (training, serving) in features(history).items()
        }
        df = history.with_columns(
            _events(payments.distinct()), versions, subset_sample
        ).filter("is_made")
        return df.withColumn("tx_date", to_date("tx_time")).unpivot(
            "tx_date", list(versions), "feature", "versions"
        )

    return apply_with_skew_isolation(
        transactions.select("transaction_id", key, value, "tx_time", "ingested_at"),
        key,
        sample,
        compute_versions,
    )


def _events(payments: DataFrame) -> DataFrame:
    """Emit two events per payment: one at event time (`is_made`) and one `lag` later, when serving can use it."""
    available_at = F.greatest("tx_time", "ingested_at")
    return (
        payments.withColumn(
            "lag", to_epoch_micros(available_at) - to_epoch_micros("tx_time")
        )
        .withColumn("is_made", F.explode(F.lit([True, False])))
        .withColumn(
            "tx_time",
            F.when(F.col("is_made"), F.col("tx_time")).otherwise(available_at),
        )
        .drop("ingested_at")
    )


def _customer_features(history: SplitWindow) -> _TrainingServingPairs:
    is_payment = F.col("is_made")
    is_arrival = ~F.col("is_made")
    event_time = to_epoch_micros("tx_time")

    def seconds_since(timestamp: Column) -> Column:
        return F.zeroifnull(
            (event_time - history.max(timestamp, delay=MICROSECOND)) / SECOND
        )

    def count_in_window(duration: int) -> tuple[Column, Column]:
        """Return training and serving counts. Serving counts a payment from its arrival until it leaves the window."""
        arrives_in_window = F.col("lag") < duration
        arrived = history.count(is_arrival & arrives_in_window, MICROSECOND)
        expired = history.count(is_payment & arrives_in_window, duration + MICROSECOND)
        return count_within(history, duration, is_payment), arrived - expired

    training_ratio, serving_ratio = (
        F.try_divide("amount", mean + 1)
        for mean in _training_and_serving_means(history, "amount")
    )
    return {
        "seconds_since_last_transaction": (
            seconds_since(F.when(is_payment, event_time)),
            seconds_since(F.when(is_arrival, event_time - F.col("lag"))),
        ),
        **{
            f"tx_count_{hours}h": count_in_window(hours * HOUR)
            for hours in _COUNT_HOURS
        },
        "amount_vs_personal_avg": (training_ratio, serving_ratio),
    }


def _merchant_features(history: SplitWindow) -> _TrainingServingPairs:
    return {"merchant_fraud_rate": _training_and_serving_means(history, "is_fraud")}


def _training_and_serving_means(
    history: SplitWindow, name: str
) -> tuple[Column, Column]:
    """Return a column's running mean for training and for serving.

    If all earlier values have arrived, both use the same sum, so summation order cannot cause a mismatch.
    """
    value_cols = [
        F.when(F.col("is_made") == is_payment, F.col(name))
        for is_payment in (True, False)
    ]
    training_count, serving_count = (
        history.count(col.isNotNull(), delay=MICROSECOND) for col in value_cols
    )
    training_sum, serving_sum = (
        history.sum(col, delay=MICROSECOND) for col in value_cols
    )
    return F.try_divide(training_sum, training_count), F.try_divide(
        F.when(serving_count == training_count, training_sum).otherwise(serving_sum),
        serving_count,
    )
