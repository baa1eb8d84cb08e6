"""Transaction amount distributions and fraud rates by amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import matching_condition_names
from riskloom.functions.risk import AMOUNT_RANGES, bin_number
from riskloom.operators.histograms import density_curves, histograms
from riskloom.operators.quantiles import approx_percentiles, exact_percentiles
from riskloom.operators.reports import aggregate_to_rows
from riskloom.operators.skew import broadcast_if_small

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
# Box plot fences lie this many IQRs beyond Q1 and Q3. Values within FENCE_TOLERANCE of a fence are not outliers.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def build_amount_series(transactions: DataFrame) -> DataFrame:
    """Return amounts as (series, value) rows for two series: `all`, and `below_p95`, which excludes the long tail."""
    p95 = exact_percentiles(transactions, [], "amount", {"p95": 95}).first().p95
    series = matching_condition_names(
        {"all": F.col("amount").isNotNull(), "below_p95": F.col("amount") < F.lit(p95)}
    )
    return transactions.select(
        F.explode(series).alias("series"), F.col("amount").alias("value")
    )


def histogram(transactions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return histograms(build_amount_series(transactions), bins, "tx_count")


def density(transactions: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    return density_curves(build_amount_series(transactions), points).withColumnRenamed(
        "value", "amount"
    )


def boxplot_by_label(transactions: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each label."""
    amounts = transactions.select("is_fraud", "amount").dropna()
    quartiles = exact_percentiles(
        amounts, ["is_fraud"], "amount", {"q1": 25, "median": 50, "q3": 75}
    )
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + FENCE_TOLERANCE
    inlier_amount = F.when(
        F.col("amount").between(F.col("q1") - margin, F.col("q3") + margin),
        F.col("amount"),
    )
    return (
        amounts.join(broadcast_if_small(quartiles), "is_fraud")
        .groupBy(
            "is_fraud", F.col("value_count").alias("tx_count"), "q1", "median", "q3"
        )
        .agg(
            F.min(inlier_amount).alias("whisker_low"),
            F.max(inlier_amount).alias("whisker_high"),
            F.count_if(inlier_amount.isNull()).alias("outlier_count"),
        )
    )


def approx_quantiles_by_label(transactions: DataFrame) -> DataFrame:
    """Compute approximate quartiles and tail percentiles for all, fraudulent, normal and unlabelled rows."""
    label = F.col("is_fraud")
    segment = (
        F.when(label == 1, "fraud").when(label == 0, "normal").otherwise("unlabelled")
    )
    percentiles = {f"p{percentile}": percentile for percentile in (25, 50, 75, 95, 99)}
    return (
        transactions.filter(F.col("amount").isNotNull())
        .select(F.explode(F.array(F.lit("all"), segment)).alias("segment"), "amount")
        .groupBy("segment")
        .agg(
            F.count("*").alias("value_count"),
            *approx_percentiles("amount", percentiles),
        )
    )


def fraud_by_range(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate for each bin in `AMOUNT_RANGES`, including empty bins."""

    def build_row_exprs(range_order: int, name: str) -> dict:
        label = F.when(F.col("range_order") == range_order, F.col("is_fraud"))
        return {
            "amount_range": F.lit(name),
            "range_order": F.lit(range_order),
            "labelled_count": F.count(label),
            "fraud_rate": F.avg(label),
        }

    binned = transactions.withColumn("range_order", bin_number("amount", AMOUNT_RANGES))
    return aggregate_to_rows(
        binned,
        (build_row_exprs(i, name) for i, name in enumerate(AMOUNT_RANGES, start=1)),
    )
