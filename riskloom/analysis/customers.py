"""Customer profiles and related reports. Rows with a null `customer_id` are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.functions.clock import full_days_between
from riskloom.functions.labels import fraud_count, labelled_count
from riskloom.functions.numbers import round_half_even, rounded_fraction, total
from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.windows import with_global_rank

DECIMALS = 2
HIGH_RISK_THRESHOLD = 0.10


def group_by_customer(transactions: DataFrame) -> GroupedData:
    return transactions.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")


def profiles(transactions: DataFrame) -> DataFrame:
    """Compute activity, spending, fraud rate and lifetime per customer."""
    return group_by_customer(transactions).agg(
        F.count("*").alias("tx_count"),
        round_half_even(F.avg("amount"), DECIMALS).alias("avg_amount"),
        round_half_even(F.stddev_samp("amount"), DECIMALS).alias("std_amount"),
        round_half_even(total("amount"), DECIMALS).alias("total_amount"),
        _rounded_fraud_rate(),
        F.min("tx_time").alias("first_tx"),
        F.max("tx_time").alias("last_tx"),
        full_days_between(F.min("tx_time"), F.max("tx_time")).alias("lifetime_days"),
    )


def get_high_risk_customers(transactions: DataFrame) -> DataFrame:
    """Return customers whose fraud rate, rounded as in `profiles`, exceeds `HIGH_RISK_THRESHOLD`."""
    return (
        group_by_customer(transactions)
        .agg(
            F.count("*").alias("tx_count"),
            fraud_count().alias("fraud_count"),
            _rounded_fraud_rate(),
        )
        .filter(F.col("fraud_rate") > HIGH_RISK_THRESHOLD)
    )


def compute_repeat_customer_share(transactions: DataFrame) -> DataFrame:
    customer_count = F.count("*")
    repeat_count = F.count_if(F.col("count") > 1)
    return (
        group_by_customer(transactions)
        .count()
        .agg(
            customer_count.alias("customer_count"),
            repeat_count.alias("repeat_customer_count"),
            F.try_divide(100 * repeat_count, customer_count).alias("repeat_percent"),
        )
    )


def rank_by_activity(transactions: DataFrame) -> DataFrame:
    """Rank all customers by descending transaction count, breaking ties by `customer_id`."""
    tx_counts = group_by_customer(transactions).agg(F.count("*").alias("tx_count"))
    return with_global_rank(
        tx_counts, "activity_rank", [-F.col("tx_count"), "customer_id"]
    )


def compute_spending_ranges(transactions: DataFrame) -> DataFrame:
    """Compute the minimum, exact median and maximum amount for each customer with a non-null amount."""
    percentiles = {
        "customer_amount_min": 0,
        "customer_amount_median": 50,
        "customer_amount_max": 100,
    }
    return exact_percentiles(
        transactions.filter(F.col("customer_id").isNotNull()),
        ["customer_id"],
        "amount",
        percentiles,
    )


def _rounded_fraud_rate() -> Column:
    return rounded_fraction(fraud_count(), labelled_count(), DECIMALS).alias(
        "fraud_rate"
    )
