"""Performance metrics for deployed models and degradation alerts against their baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import to_date
from riskloom.functions.columns import alias_columns
from riskloom.functions.labels import confusion_counts
from riskloom.functions.risk import ENSEMBLE_WEIGHTS
from riskloom.monitoring.outcomes import get_labelled_predictions
from riskloom.operators.curves import evaluate
from riskloom.operators.skew import KeySample, broadcast_if_small, lookup

METRICS = ("accuracy", "precision", "recall", "f1_score", "auc_roc")
# A metric is degraded when its relative drop from the baseline exceeds this fraction.
DEGRADATION_TOLERANCE = 0.05
# Baselines are saved metric records, so they include an evaluation timestamp that must be filtered out.
NON_METRIC_KEY = "timestamp"
RECENT_DAYS = 7


def compute_confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute confusion matrix counts per group of labelled predictions."""
    label = F.col("is_fraud")
    return predictions.groupBy(*keys).agg(
        *alias_columns(confusion_counts("risk_score", label == 1, label == 0))
    )


def labelled_member_scores(
    member_scores: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join member scores to each transaction's `is_fraud` label, dropping unmatched and unlabelled rows."""
    labels = (
        transactions.select("transaction_id", "is_fraud")
        .dropna()
        .dropDuplicates(["transaction_id"])
    )
    sample = KeySample.of(member_scores.select("transaction_id"))
    return lookup(
        member_scores, labels, "transaction_id", sample, salt_by="score_id", how="inner"
    )


def compute_member_aucs(member_scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the exact AUC per model version and ensemble member, using the labels in `transactions`."""
    labelled = labelled_member_scores(member_scores, transactions)
    scores = labelled.unpivot(
        ["model_version", "is_fraud"], list(ENSEMBLE_WEIGHTS), "member_name", "score"
    )
    keys = ["model_version", "member_name"]
    return evaluate(scores, keys, "score").select(
        *keys, "fraud_count", "normal_count", "auc_roc"
    )


def compute_daily_metrics(predictions: DataFrame) -> DataFrame:
    """Compute `METRICS` per model and date from labelled predictions."""
    keys = ["model_version", "log_date"]
    row_count = (F.col("fraud_count") + F.col("normal_count")).alias("row_count")
    return evaluate(predictions, keys, "risk_score").select(*keys, row_count, *METRICS)


def compute_daily_alerts(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per model, date and degraded metric in the output of `compute_daily_metrics`."""
    alerts = _compare_to_baseline(metrics.join(baselines, "model_version")).filter(
        "alert"
    )
    return alerts.select(
        "model_version",
        "log_date",
        "metric",
        "baseline_value",
        "current_value",
        "degradation",
    )


def with_degraded_metrics(metrics: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the sorted names of the metrics that raised an alert to the output of `compute_daily_metrics`."""
    keys = ["model_version", "log_date"]
    degraded_names = alerts.groupBy(*keys).agg(
        F.sort_array(F.collect_set("metric")).alias("degraded_metrics")
    )
    return metrics.join(degraded_names, keys, "left").withColumn(
        "degraded_metrics", F.coalesce("degraded_metrics", F.array())
    )


def compute_recent_degradation(
    log: DataFrame, verdicts: DataFrame, baselines: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Compare each baseline with the model's metric over the `days` days ending on its last logged date."""
    last_dates = log.groupBy("model_version").agg(
        F.max(to_date("logged_at")).alias("last_date")
    )
    recent_log = log.join(broadcast_if_small(last_dates), "model_version").filter(
        F.datediff("last_date", to_date("logged_at")) < days
    )
    metrics = evaluate(
        get_labelled_predictions(recent_log, verdicts), ["model_version"], "risk_score"
    )
    comparison = _compare_to_baseline(baselines.join(metrics, "model_version", "left"))
    return comparison.select(
        "model_version",
        "metric",
        "baseline_value",
        "current_value",
        "degradation",
        "alert",
    )


def _compare_to_baseline(df: DataFrame) -> DataFrame:
    """Add `current_value`, `degradation` and `alert` to rows containing a baseline and the `METRICS` columns."""
    baseline = F.col("baseline_value")
    return (
        df.filter(F.col("metric") != NON_METRIC_KEY)
        .withColumn("current_value", _current_value())
        .withColumn(
            "degradation", F.try_divide(baseline - F.col("current_value"), baseline)
        )
        .withColumn(
            "alert",
            F.coalesce(F.col("degradation") > DEGRADATION_TOLERANCE, F.lit(False)),
        )
    )


def _current_value() -> Column:
    """Look up the row's metric value. Unknown metrics and models without traffic default to 0 to trigger an alert."""
    metric_values = F.map_from_arrays(F.lit(list(METRICS)), F.array(*METRICS))
    is_measured = F.col("metric").isin(*METRICS) & F.col("accuracy").isNotNull()
    return F.when(is_measured, metric_values[F.col("metric")]).otherwise(0.0)
