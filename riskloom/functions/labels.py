"""Aggregations over the `is_fraud` label, and metrics derived from a confusion matrix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, as_column
from riskloom.functions.numbers import ratio_or_zero, total

# Monitoring counts a score strictly above this as a fraud prediction, regardless of the model's own threshold.
MONITORING_THRESHOLD = 0.5
CONFUSION_CELLS = ("tp", "fp", "tn", "fn")


def fraud_count() -> Column:
    return F.count_if(F.col("is_fraud") == 1)


def normal_count() -> Column:
    return F.count_if(F.col("is_fraud") == 0)


def labelled_count() -> Column:
    return F.count("is_fraud")


def fraud_rate() -> Column:
    return F.avg("is_fraud")


def confusion_counts(
    score: ColumnLike, num_fraud: ColumnLike, num_normal: ColumnLike
) -> dict[str, Column]:
    """Return the tp, fp, tn and fn aggregations, weighting each row by its fraud and normal payment counts."""
    flagged = as_column(score) > MONITORING_THRESHOLD
    num_fraud = as_column(num_fraud).cast("long")
    num_normal = as_column(num_normal).cast("long")
    return {
        "tp": total(F.when(flagged, num_fraud)),
        "fp": total(F.when(flagged, num_normal)),
        "tn": total(F.when(~flagged, num_normal)),
        "fn": total(F.when(~flagged, num_fraud)),
    }


def confusion_metrics() -> dict[str, Column]:
    """Compute classification metrics from the tp, fp, tn and fn columns. A zero denominator yields 0."""
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "false_positive_rate": ratio_or_zero(fp, fp + tn),
    }
