"""Merchant profiles, watchlists and fraud concentration. Per-merchant reports exclude null `merchant_id` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import to_date
from riskloom.functions.labels import fraud_count, fraud_rate, labelled_count
from riskloom.functions.numbers import (
    ceil_div,
    floor_div,
    round_half_even,
    rounded_fraction,
    total,
)
from riskloom.functions.risk import MERCHANT_RISK_CLASSES, bin_label, bin_number
from riskloom.operators.reports import aggregate_to_rows, rank_top_n
from riskloom.operators.windows import with_global_rank

DECIMALS = 4
HIGH_RISK_THRESHOLD = 0.05
# A merchant or category must exceed this transaction count for its fraud rate to be considered reliable.
ESTABLISHED_TX_THRESHOLD = 100
TOP_MERCHANTS = 10
TOP_CATEGORIES = 15
# 2^14 HyperLogLog registers give a standard error of 0.8%; sketches for small merchants stay sparse.
SKETCH_PRECISION = 14


def group_by_merchant(transactions: DataFrame) -> GroupedData:
    return transactions.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id")


def profiles(transactions: DataFrame) -> DataFrame:
    """Compute volume, fraud rate, exact distinct customer count and risk class per merchant."""
    return (
        group_by_merchant(transactions)
        .agg(
            F.count("*").alias("tx_count"),
            round_half_even(F.avg("amount"), DECIMALS).alias("avg_amount"),
            round_half_even(total("amount"), DECIMALS).alias("total_volume"),
            fraud_count().alias("fraud_count"),
            _rounded_fraud_rate(),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn("risk_category", bin_label(_risk_class(), MERCHANT_RISK_CLASSES))
    )


def get_top_fraud_merchants(
    transactions: DataFrame, size: int = TOP_MERCHANTS
) -> DataFrame:
    """Return the top `size` merchants by fraud rate, regardless of transaction count."""
    fraud_rates = group_by_merchant(
        transactions.filter(F.col("is_fraud").isNotNull())
    ).agg(
        labelled_count().alias("labelled_count"),
        (100 * fraud_rate()).alias("fraud_percent"),
    )
    ranked = rank_top_n(
        fraud_rates, size, [F.desc("fraud_percent"), "merchant_id"], "merchant_rank"
    )
    return ranked.select(
        "merchant_id", "merchant_rank", "labelled_count", "fraud_percent"
    )


def get_high_risk_merchants(transactions: DataFrame) -> DataFrame:
    """Rank merchants exceeding both `HIGH_RISK_THRESHOLD` and `ESTABLISHED_TX_THRESHOLD` by descending fraud rate."""
    high_risk_merchants = (
        group_by_merchant(transactions)
        .agg(
            F.count("*").alias("tx_count"),
            fraud_count().alias("fraud_count"),
            _rounded_fraud_rate(),
        )
        .filter(
            (F.col("fraud_rate") > HIGH_RISK_THRESHOLD)
            & (F.col("tx_count") > ESTABLISHED_TX_THRESHOLD)
        )
    )
    in_top_ten = (F.col("merchant_rank") <= TOP_MERCHANTS).alias("in_top_ten")
    ranked = with_global_rank(
        high_risk_merchants, "merchant_rank", [-F.col("fraud_rate"), "merchant_id"]
    )
    return ranked.select(
        "merchant_id",
        "merchant_rank",
        "tx_count",
        "fraud_count",
        "fraud_rate",
        in_top_ten,
    )


def risk_distribution(transactions: DataFrame) -> DataFrame:
    """Count merchants per risk class, including empty classes. Merchants with no fraud have no risk class."""

    def build_row_exprs(risk_class: int, name: str) -> dict[str, Column]:
        merchant_count = F.count_if(F.col("risk_class") == risk_class)
        return {
            "risk_category": F.lit(name),
            "category_order": F.lit(risk_class),
            "merchant_count": merchant_count,
            "merchant_percent": F.try_divide(
                100 * merchant_count, F.count("risk_class")
            ),
        }

    binned = (
        group_by_merchant(transactions)
        .agg(_rounded_fraud_rate())
        .select(_risk_class().alias("risk_class"))
    )
    return aggregate_to_rows(
        binned,
        (
            build_row_exprs(i, name)
            for i, name in enumerate(MERCHANT_RISK_CLASSES, start=1)
        ),
    )


def riskiest_categories(
    transactions: DataFrame, size: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top `size` categories by fraud rate.

    Only categories with more than `ESTABLISHED_TX_THRESHOLD` labelled rows qualify. Category names
    are not normalized, so spelling variants are grouped separately.
    """
    fraud_rates = (
        transactions.filter(
            F.col("merchant_category").isNotNull() & F.col("is_fraud").isNotNull()
        )
        .groupBy("merchant_category")
        .agg(labelled_count().alias("labelled_count"), fraud_rate().alias("fraud_rate"))
        .filter(F.col("labelled_count") > ESTABLISHED_TX_THRESHOLD)
    )
    ranked = rank_top_n(
        fraud_rates, size, [F.desc("fraud_rate"), "merchant_category"], "category_rank"
    )
    return ranked.select(
        "merchant_category", "category_rank", "labelled_count", "fraud_rate"
    )


def compute_fraud_concentration(transactions: DataFrame) -> DataFrame:
    """Compute the cumulative fraud share of the top 1%, 2%, ... 100% of merchants by fraud count.

    Merchants are grouped by fraud count instead of ranked individually. With n frauds in total
    there are at most about sqrt(2n) distinct counts, few enough for an unpartitioned window.
    """
    frauds = F.col("frauds")
    merchants = F.col("merchants")
    cumulative_window = Window.orderBy(frauds.desc())
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fraud_distribution = (
        group_by_merchant(transactions)
        .agg(fraud_count().alias("frauds"))
        .groupBy(frauds)
        .agg(F.count("*").alias("merchants"))
        .withColumns(
            {
                "merchants_so_far": F.sum(merchants).over(cumulative_window),
                "frauds_so_far": F.sum(merchants * frauds).over(cumulative_window),
                "all_merchants": F.sum(merchants).over(total_window),
                "all_frauds": F.sum(merchants * frauds).over(total_window),
            }
        )
    )
    cumulative_merchants = F.col("merchants_so_far")
    total_merchants = F.col("all_merchants")
    first_percent = (
        floor_div(100 * (cumulative_merchants - merchants), total_merchants) + 1
    )
    last_percent = floor_div(100 * cumulative_merchants, total_merchants)
    top_percent = F.explode(
        F.when(first_percent <= last_percent, F.sequence(first_percent, last_percent))
    )
    top_merchant_count = ceil_div(F.col("top_percent") * total_merchants, 100)
    top_fraud_count = (
        F.col("frauds_so_far") - (cumulative_merchants - top_merchant_count) * frauds
    )
    return (
        transactions.sparkSession.range(1, 101, numPartitions=1)
        .toDF("top_percent")
        .join(
            fraud_distribution.withColumn("top_percent", top_percent),
            "top_percent",
            "left",
        )
        .select(
            F.col("top_percent").cast("int"),
            F.zeroifnull(top_merchant_count).alias("merchant_count"),
            F.zeroifnull(top_fraud_count).alias("fraud_count"),
            F.try_divide(top_fraud_count, "all_frauds").alias("fraud_share"),
        )
    )


def approx_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per merchant and month, and overall by merging the monthly HLL sketches."""
    month = F.trunc(to_date("tx_time"), "month").alias("month")
    # Hash the ID first because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION)
    return (
        transactions.filter(
            F.col("merchant_id").isNotNull() & F.col("customer_id").isNotNull()
        )
        .groupBy("merchant_id", month)
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("rows").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def _rounded_fraud_rate() -> Column:
    return rounded_fraction(fraud_count(), labelled_count(), DECIMALS).alias(
        "fraud_rate"
    )


def _risk_class() -> Column:
    return bin_number("fraud_rate", MERCHANT_RISK_CLASSES)
