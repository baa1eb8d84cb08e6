"""Reports on transaction velocity and fraud, built on the output of `add_trailing_24h_features`."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import alias_columns
from riskloom.functions.labels import fraud_rate
from riskloom.operators.histograms import bin_range, equal_width_bin
from riskloom.operators.reports import aggregate_to_rows, rank_top_n
from riskloom.session import checkpoint

VELOCITY_LEVELS = 20
SHORT_GAP_HOURS = 48
GAP_BINS = 48
CORRELATION_COLUMNS = (
    "amount",
    "hour",
    "tx_count_24h",
    "amount_sum_24h",
    "hours_since_last",
    "is_fraud",
)


def fraud_by_daily_count(
    activity: DataFrame, levels: int = VELOCITY_LEVELS
) -> DataFrame:
    """Compute the fraud rate for each of the lowest `levels` distinct values of `tx_count_24h`."""
    rates = activity.groupBy("tx_count_24h").agg(
        F.count("*").alias("row_count"), fraud_rate().alias("fraud_rate")
    )
    return rates.orderBy("tx_count_24h").limit(levels)


def summarize_gaps_by_label(activity: DataFrame) -> DataFrame:
    """Compute the mean time since the previous payment and a histogram of gaps below `SHORT_GAP_HOURS`, per label."""
    gap = F.col("hours_since_last")
    gaps = checkpoint(activity.select("is_fraud", gap).dropna())
    is_short = gap < SHORT_GAP_HOURS
    lo, hi = (
        F.lit(edge).cast("double")
        for edge in gaps.filter(is_short).agg(*alias_columns(bin_range(gap))).first()
    )
    return (
        gaps.groupBy(
            "is_fraud",
            F.when(is_short, equal_width_bin(gap, lo, hi, GAP_BINS))
            .otherwise(-1)
            .alias("bin"),
        )
        .agg(F.count("*").alias("gaps"), F.sum(gap).alias("hours"))
        .groupBy("is_fraud")
        .agg(
            F.sum("gaps").alias("gap_count"),
            (F.sum("hours") / F.sum("gaps")).alias("mean_gap_hours"),
            lo.alias("lo_hours"),
            hi.alias("hi_hours"),
            F.map_from_entries(F.collect_list(F.struct("bin", "gaps"))).alias("filled"),
        )
        .withColumn(
            "bin_counts",
            F.array(
                *[F.zeroifnull(F.col("filled")[index]) for index in range(GAP_BINS)]
            ),
        )
        .drop("filled")
    )


def correlations(activity: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of `CORRELATION_COLUMNS`, excluding rows with a null in any of them."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    def build_row_exprs(left_column: str, right_column: str) -> dict[str, Column]:
        r = F.try_divide(
            F.covar_pop(left_column, right_column),
            F.stddev_pop(left_column) * F.stddev_pop(right_column),
        )
        return {
            "feature_a": F.lit(right_column),
            "feature_b": F.lit(left_column),
            "correlation": F.when(
                has_variance(left_column) & has_variance(right_column), r
            ),
            "row_count": F.count("*"),
        }

    # Skip the null check on `amount_sum_24h`: it is non-null whenever `amount` is, and filtering on
    # that large expression makes query optimization slow.
    columns_to_check = [
        name for name in CORRELATION_COLUMNS if name != "amount_sum_24h"
    ]
    complete = (
        activity.withColumn("hour", F.hour("tx_time"))
        .select(*CORRELATION_COLUMNS)
        .dropna(subset=columns_to_check)
    )
    return aggregate_to_rows(
        complete,
        (build_row_exprs(*pair) for pair in combinations(CORRELATION_COLUMNS, 2)),
    )


def rank_by_label_correlation(correlation_pairs: DataFrame) -> DataFrame:
    """Rank features by absolute correlation with `is_fraud`, given the output of `correlations`."""
    abs_corrs = correlation_pairs.filter(F.col("feature_a") == "is_fraud").select(
        F.col("feature_b").alias("feature"),
        F.abs("correlation").alias("abs_correlation"),
    )
    return rank_top_n(
        abs_corrs,
        len(CORRELATION_COLUMNS),
        [F.desc_nulls_last("abs_correlation"), "feature"],
        "feature_rank",
    )
