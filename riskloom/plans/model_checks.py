"""Scheduled monitoring of deployed models, with persisted history and alerts. Reruns add no duplicates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.scaling import SCALED_COLUMN_NAMES, build_scaler_inputs
from riskloom.features.timeline import is_before
from riskloom.functions.clock import to_date, week_start
from riskloom.monitoring.drift import DriftBaseline, baseline_path
from riskloom.monitoring.outcomes import get_labelled_predictions
from riskloom.monitoring.performance import (
    compute_daily_alerts,
    compute_daily_metrics,
    with_degraded_metrics,
)
from riskloom.session import checkpoint
from riskloom.sources.sinks import append_new, replace_table, upsert
from riskloom.sources.tables import (
    BASELINE_METRICS,
    PREDICTION_LOG,
    TRANSACTIONS,
    VERDICTS,
)


def check_performance(
    spark: SparkSession,
    log: str,
    verdicts: str,
    baselines: str,
    output: str,
    since: datetime | None = None,
) -> DataFrame:
    """Compute daily metrics per model, starting at the date of `since`, or over the whole log if it is omitted.

    Rows are upserted into `performance_history`, so late verdicts update earlier days. An alert is
    appended to `performance_alerts` once, when a metric is first found degraded for that day.
    """
    prediction_log = PREDICTION_LOG.read(spark, log)
    if since:
        prediction_log = prediction_log.filter(to_date("logged_at") >= since.date())
    metrics = checkpoint(
        compute_daily_metrics(
            get_labelled_predictions(prediction_log, VERDICTS.read(spark, verdicts))
        )
    )
    alerts = compute_daily_alerts(metrics, BASELINE_METRICS.read(spark, baselines))
    report = with_degraded_metrics(metrics, alerts)
    metadata_columns = {
        "evaluated_at": F.current_timestamp(),
        "log_month": F.trunc("log_date", "month"),
    }
    merge_keys = ["model_version", "log_date"]
    upsert(
        report.withColumns(metadata_columns),
        f"{output}/performance_history",
        merge_keys,
        "log_month",
    )
    append_new(
        alerts.withColumns(metadata_columns),
        f"{output}/performance_alerts",
        [*merge_keys, "metric"],
        "log_month",
    )
    return report


def check_feature_drift(
    spark: SparkSession, transactions: str, output: str, training_end: datetime
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of the main features against the training period.

    The baseline is saved for later checks, and `drift_alerts` lists each feature and week with drift.
    Features with no values in the training period are omitted.
    """
    features = list(SCALED_COLUMN_NAMES)
    is_baseline = is_before(training_end)
    inputs = checkpoint(
        build_scaler_inputs(TRANSACTIONS.read(spark, transactions)).drop(
            "transaction_id"
        )
    )
    baseline = DriftBaseline.fit(inputs.filter(is_baseline), features)
    baseline.save(spark, baseline_path(output))
    current_inputs = inputs.filter(~is_baseline).withColumn(
        "week_start", week_start("tx_time")
    )
    weekly_psi = baseline.stability(current_inputs, features, "week_start").filter(
        F.col("psi").isNotNull()
    )
    report = replace_table(weekly_psi, f"{output}/weekly_stability")
    replace_table(report.filter("drift_detected"), f"{output}/drift_alerts")
    return report
