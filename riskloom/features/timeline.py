"""Payment ordering and deduplication helpers shared by all history-based features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import (
    SECOND,
    MICROSECOND,
    to_epoch_micros,
    timestamp_literal,
)
from riskloom.operators.skew import KeySample
from riskloom.operators.windows import SplitWindow

PAYMENT_COLUMNS = ("transaction_id", "customer_id", "merchant_id", "tx_time", "amount")


def deduplicate_payments(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `transaction_id` with the given columns, assuming rows that share an ID are duplicates."""
    return transactions.select(*dict.fromkeys(["transaction_id", *columns])).distinct()


def is_before(cutoff: datetime) -> Column:
    return F.col("tx_time") < timestamp_literal(cutoff)


def sample_payment_keys(transactions: DataFrame, fan_out: int = 1) -> KeySample:
    """Build a key sample that all customer and merchant windows over these transactions can reuse."""
    return KeySample.of(transactions.select(*PAYMENT_COLUMNS), fan_out)


def build_payment_window(*keys: str) -> SplitWindow:
    """Build a window partitioned by `keys` and ordered by time, breaking ties by transaction ID."""
    return SplitWindow(keys, [to_epoch_micros("tx_time"), "transaction_id"])


def gap_micros(window: SplitWindow) -> Column:
    """Return the microseconds since the previous payment, or null for the first payment."""
    return to_epoch_micros("tx_time") - window.previous(to_epoch_micros("tx_time"))


def seconds_since_last(window: SplitWindow) -> Column:
    return F.zeroifnull(gap_micros(window) / SECOND)


def count_within(
    window: SplitWindow, lookback_micros: int, condition: Column | None = None
) -> Column:
    """Count payments in [t - lookback_micros, t), optionally filtered by `condition`."""
    return window.count(condition, delay=MICROSECOND) - window.count(
        condition, delay=lookback_micros + MICROSECOND
    )
