"""Exact ranking metrics for scored rows that have an `is_fraud` label.

Rows are first counted per distinct score, which handles ties, and the counts are then accumulated in
descending score order. One model usually accounts for most rows, so its scores are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import alias_columns
from riskloom.functions.labels import (
    confusion_counts,
    confusion_metrics,
    fraud_count,
    normal_count,
)
from riskloom.functions.numbers import floor_div, total
from riskloom.operators.windows import SplitWindow
from riskloom.session import checkpoint

# `approx_auc` uses equal-width log-odds bins, which are finest near 0 and 1, where scores cluster.
_BINS_PER_LOG_ODDS = 200
_LEAST_PROBABILITY = 1e-12
# Bucket count for `compute_cutoff_counts_near_best_f2`. A power of two avoids rounding error at the boundaries.
_PROBABILITY_RANGES = 1024


def compute_cutoff_counts(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str = "is_fraud"
) -> DataFrame:
    """Return class counts for each group and distinct score (`cutoff`).

    `positives` and `negatives` count the rows at that score, `tp` and `fp` those at or above it, and
    `all_positives` and `all_negatives` the whole group.
    """
    counts = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(*keys, F.col(score_col).alias("cutoff"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) == 0).alias("negatives"),
        )
        .filter(F.col("cutoff").isNotNull())
    )
    window = SplitWindow(keys, [-F.col("cutoff")])
    return window.with_columns(
        counts,
        {
            "tp": window.sum("positives"),
            "fp": window.sum("negatives"),
            "all_positives": window.overall(F.sum("positives")),
            "all_negatives": window.overall(F.sum("negatives")),
        },
    )


def evaluate(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Compute class counts, confusion counts and metrics, and `auc_roc` (null with only one class) per group."""
    return summarize_cutoff_counts(compute_cutoff_counts(df, keys, score_col), keys)


def summarize_cutoff_counts(cutoff_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same metrics as `evaluate` from the output of `compute_cutoff_counts`."""
    aggregates = {
        **_class_totals(),
        **confusion_counts("cutoff", "positives", "negatives"),
        "auc_roc": _roc_area(),
    }
    return (
        cutoff_counts.groupBy(*keys)
        .agg(*alias_columns(aggregates))
        .withColumns(confusion_metrics())
    )


def add_precision_recall(cutoff_counts: DataFrame) -> DataFrame:
    """Add precision and recall to the output of `compute_cutoff_counts`."""
    tp = F.col("tp")
    return cutoff_counts.withColumns(
        {
            "precision": tp / (tp + F.col("fp")),
            "recall": F.try_divide(tp, "all_positives"),
        }
    )


def select_best_f2_cutoff(cutoff_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the cutoff that maximizes F2 per group from the output of `compute_cutoff_counts`.

    Ties resolve to the lowest cutoff. Groups without positives are omitted.
    """
    tp = F.col("tp")
    denominator = tp + 4 * F.col("all_positives") + F.col("fp")
    candidate = F.struct(
        F.col("cutoff").alias("optimal_threshold"),
        "precision",
        "recall",
        (5 * tp / denominator).alias("f2_score"),
    )
    # Lowering the cutoff to include only more negatives reduces F2, so only scores with a positive can be optimal.
    return (
        add_precision_recall(cutoff_counts.filter(F.col("positives") > 0))
        .groupBy(*keys)
        .agg(
            F.max_by(
                candidate, F.struct(*_decimal_digits(tp, denominator), -F.col("cutoff"))
            ).alias("best")
        )
        .select(*keys, "best.*")
    )


def compute_cutoff_counts_near_best_f2(
    df: DataFrame, probability_col: str
) -> DataFrame:
    """Compute cutoff counts, collapsing each probability bucket that cannot contain the best F2 into one cutoff.

    This does not change the result of `select_best_f2_cutoff`. A bucket's upper bound on F2 assumes a cutoff that
    includes all of its positives and none of its negatives. Scans `df` twice.
    """
    bucket_start = (
        F.floor(F.col(probability_col) * _PROBABILITY_RANGES) / _PROBABILITY_RANGES
    )
    buckets = (
        df.filter(F.isnotnull(probability_col))
        .groupBy(bucket_start)
        .agg(fraud_count(), normal_count())
        .collect()
    )
    all_positives, tp, fp, best_score, upper_bounds = (
        sum(positives for _, positives, _ in buckets),
        0,
        0,
        0,
        {},
    )
    for start, positives, negatives in sorted(buckets, reverse=True):
        tp, fp = tp + positives, fp + negatives
        if positives:
            denominator = tp + 4 * all_positives + fp
            best_score, upper_bounds[start] = max(
                best_score, Fraction(tp, denominator)
            ), Fraction(tp, denominator - negatives)
    is_candidate = bucket_start.isin(
        [start for start, bound in upper_bounds.items() if bound >= best_score]
    )
    collapsed_df = df.withColumn(
        probability_col,
        F.when(is_candidate, F.col(probability_col)).otherwise(bucket_start),
    )
    return compute_cutoff_counts(collapsed_df, [], probability_col)


def approx_auc(df: DataFrame, key: str, score_col: str, max_error: float) -> DataFrame:
    """Compute class counts and `approx_auc` per group from a fixed grid of about 11,000 probability bins.

    Only pairs within the same bin have an unknown order, which bounds the error. A group whose bound exceeds
    `max_error` falls back to exact evaluation.
    """
    probability = F.least(
        F.greatest(F.col(score_col), F.lit(_LEAST_PROBABILITY)),
        F.lit(1 - _LEAST_PROBABILITY),
    )
    bin_index = F.floor(F.log(probability / (1 - probability)) * _BINS_PER_LOG_ODDS)
    ambiguous_pairs = F.when(
        F.col("has_several_scores"),
        F.col("positives").cast("double") * F.col("negatives"),
    )
    estimates = checkpoint(
        df.dropna(subset=[score_col, "is_fraud"])
        .groupBy(key, bin_index.alias("bin"))
        .agg(
            fraud_count().alias("positives"),
            normal_count().alias("negatives"),
            (F.min(score_col) < F.max(score_col)).alias("has_several_scores"),
        )
        .withColumn(
            "tp",
            F.sum("positives").over(Window.partitionBy(key).orderBy(F.desc("bin"))),
        )
        .groupBy(key)
        .agg(
            *alias_columns(_class_totals()),
            _roc_area().alias("approx_auc"),
            (total(ambiguous_pairs) / 2 > max_error * _pair_count()).alias(
                "too_coarse"
            ),
        )
    )
    columns = [key, *_class_totals(), "approx_auc"]
    fallback_groups = estimates.filter("too_coarse")
    if fallback_groups.isEmpty():
        return estimates.select(*columns)
    exact_df = evaluate(
        df.join(fallback_groups, key, "left_semi"), [key], score_col
    ).withColumnRenamed("auc_roc", "approx_auc")
    return (
        estimates.filter("not too_coarse")
        .select(*columns)
        .unionByName(exact_df.select(*columns))
    )


def _class_totals() -> dict[str, Column]:
    return {"fraud_count": total("positives"), "normal_count": total("negatives")}


def _pair_count() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _roc_area() -> Column:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return F.try_divide(
        F.sum(F.col("negatives") * (F.col("tp") - F.col("positives") / 2)),
        _pair_count(),
    )


def _decimal_digits(numerator: Column, denominator: Column) -> list[Column]:
    """Return the first 36 decimal digits of a proper fraction, for ordering beyond double precision."""
    scale = F.lit(10**18).cast("decimal(19,0)")
    scaled = numerator.cast("decimal(18,0)") * scale
    return [
        floor_div(scaled, denominator),
        floor_div((scaled % denominator).cast("decimal(18,0)") * scale, denominator),
    ]
