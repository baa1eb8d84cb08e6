"""Customer velocity features: payment count, total amount and distinct merchants over trailing windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features.spend import RunningSpend
from riskloom.features.timeline import (
    PAYMENT_COLUMNS,
    gap_micros,
    sample_payment_keys,
    build_payment_window,
)
from riskloom.functions.clock import DAY, HOUR, MICROSECOND, to_epoch_micros
from riskloom.functions.columns import to_ddl, null_if_key_missing
from riskloom.operators.skew import KeySample, apply_with_skew_isolation
from riskloom.operators.windows import SplitWindow

WINDOW_HOURS = (1, 6, 24, 168)
WINDOW_FEATURE_TYPES = {
    f"{metric}_{hours}h": data_type
    for hours in WINDOW_HOURS
    for metric, data_type in (
        ("tx_count", "bigint"),
        ("tx_amount_sum", "double"),
        ("unique_merchants", "bigint"),
    )
}
WINDOW_SCHEMA = to_ddl(WINDOW_FEATURE_TYPES)
VISIT_GAP_COLUMNS = ("_since_visit", "_until_visit")


def add_velocity_features(
    payments: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Add the `WINDOW_FEATURE_TYPES` columns over [t - w, t) and `velocity_acceleration` (null if no customer ID)."""

    def add_features(df: DataFrame, sample: KeySample) -> DataFrame:
        visit_window = build_payment_window("customer_id", "merchant_id")
        window = build_payment_window("customer_id")
        df = visit_window.with_columns(df, visit_gaps(visit_window), sample)
        return window.with_columns(
            df, null_if_key_missing("customer_id", window_features(window)), sample
        )

    features_df = apply_with_skew_isolation(
        payments, "customer_id", sample or sample_payment_keys(payments), add_features
    )
    return features_df.drop(*VISIT_GAP_COLUMNS).withColumn(
        "velocity_acceleration", velocity_acceleration()
    )


def visit_gaps(visit_window: SplitWindow) -> dict[str, Column]:
    """Return the microseconds since the customer's previous payment and until their next at the same merchant."""
    tx_micros = to_epoch_micros("tx_time")
    return dict(
        zip(
            VISIT_GAP_COLUMNS,
            (gap_micros(visit_window), visit_window.following(tx_micros) - tx_micros),
        )
    )


def window_features(window: SplitWindow) -> dict[str, Column]:
    """Build the expressions for `WINDOW_FEATURE_TYPES`. Input rows must have the `visit_gaps` columns.

    Distinct merchants are counted by sessionizing visits instead of collecting sets. For window length w,
    visits to a merchant at most w apart form a session. A merchant is in the window exactly when one of its
    sessions started before t and did not end before t - w, so the count is sessions started minus sessions ended.
    """
    has_merchant = F.col("merchant_id").isNotNull()
    prior_count = window.count(delay=MICROSECOND)
    prior_spend = RunningSpend(window, delay=MICROSECOND)
    features = {}
    for hours in WINDOW_HOURS:
        lookback = hours * HOUR
        expiry = lookback + MICROSECOND
        is_start, is_end = (
            has_merchant & (F.isnull(gap) | (F.col(gap) > lookback))
            for gap in VISIT_GAP_COLUMNS
        )
        tx_count = prior_count - window.count(delay=expiry)
        features[f"tx_count_{hours}h"] = tx_count
        features[f"tx_amount_sum_{hours}h"] = F.when(
            tx_count > 0, prior_spend.younger_than(expiry)
        ).otherwise(0.0)
        features[f"unique_merchants_{hours}h"] = window.count(
            is_start, MICROSECOND
        ) - window.count(is_end, expiry)
    return features


def velocity_acceleration() -> Column:
    return F.col("tx_count_1h") / (F.col("tx_count_6h") + 1)


def preceding_in_day(window: SplitWindow) -> Column:
    """Count preceding payments at most 24 hours older, including those with the same timestamp."""
    return window.count() - 1 - window.count(delay=DAY + MICROSECOND)


def add_trailing_24h_features(transactions: DataFrame) -> DataFrame:
    """Return payment and label columns with `tx_count_24h`, `amount_sum_24h` and `hours_since_last`.

    Uses the analysts' window definition: the current payment plus preceding payments less than 24 hours
    older. The sum is null if all amounts in the window are null. Rows without a customer ID are dropped.
    """
    window = build_payment_window("customer_id")
    has_amount = F.col("amount").isNotNull()
    amount_count = window.count(has_amount) - window.count(has_amount, delay=DAY)
    features = {
        "tx_count_24h": window.count() - window.count(delay=DAY),
        "amount_sum_24h": F.when(
            amount_count > 0, RunningSpend(window).younger_than(DAY)
        ),
        "hours_since_last": gap_micros(window) / HOUR,
    }
    payments = transactions.filter(F.col("customer_id").isNotNull()).select(
        *PAYMENT_COLUMNS, "is_fraud"
    )
    return window.with_columns(payments, features, sample_payment_keys(transactions))
