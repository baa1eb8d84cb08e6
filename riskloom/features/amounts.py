"""Features that compare a payment's amount with the customer's typical spend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import flag
from riskloom.functions.risk import BURST_TX_PER_HOUR, ROUNDING_TOLERANCE, is_late_night


def amount_deviation_features(mean: Column, std: Column) -> dict[str, Column]:
    """Return the amount-to-mean ratio and z-score, adding 1 to each denominator to smooth a small mean or std."""
    amount = F.col("amount")
    return {
        "amount_vs_personal_avg": F.try_divide(amount, mean + 1),
        "amount_zscore": (amount - mean) / (std + 1),
    }


def high_amount_interactions(mean: Column) -> dict[str, Column]:
    """Flag amounts above the customer's mean that occur late at night or at high velocity (`tx_count_1h`)."""
    is_above_mean = F.col("amount") - mean > ROUNDING_TOLERANCE * F.abs(mean)
    return {
        "late_night_high_amount": flag(is_above_mean & (is_late_night("tx_time") == 1)),
        "high_velocity_high_amount": flag(
            is_above_mean & (F.col("tx_count_1h") > BURST_TX_PER_HOUR)
        ),
    }
