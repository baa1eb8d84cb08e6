"""Throughput, error and latency metrics for the scoring service, computed from its prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import to_date, day_start, hour_start, month_start
from riskloom.functions.risk import DEFAULT_THRESHOLD
from riskloom.models.importance import (
    MODEL_CARD_TOP_FEATURES,
    combine_member_importances,
)
from riskloom.operators.quantiles import approx_percentiles, exact_percentiles

LATENCY_PERCENTS = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
LATENCY_TARGET_MS = 100


def compute_hourly_counters(log: DataFrame) -> DataFrame:
    """Count predictions and errors per model and hour, with running totals per model."""
    predictions = F.col("prediction_count")
    errors = F.col("error_count")
    cumulative_window = Window.partitionBy("model_version").orderBy("hour_start")
    return (
        log.select(
            "log_id",
            "model_version",
            "logged_at",
            F.col("error_message").isNotNull().alias("failed"),
        )
        .distinct()
        .groupBy("model_version", hour_start("logged_at").alias("hour_start"))
        .agg(
            F.count_if(~F.col("failed")).alias("prediction_count"),
            F.count_if("failed").alias("error_count"),
        )
        .withColumns(
            {
                "error_rate": errors / (predictions + errors),
                "predictions_total": F.sum(predictions).over(cumulative_window),
                "errors_total": F.sum(errors).over(cumulative_window),
            }
        )
    )


def build_model_cards(
    registry: DataFrame, importances: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each registered model with its decision threshold, top features and serving traffic."""
    top_feature = F.when(
        F.col("feature_rank") <= MODEL_CARD_TOP_FEATURES,
        F.struct("feature_rank", "feature"),
    )
    features = (
        combine_member_importances(importances)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_features"),
            F.sort_array(F.collect_list(top_feature))["feature"].alias("top_features"),
        )
    )
    traffic = (
        compute_hourly_counters(log)
        .groupBy("model_version")
        .agg(
            F.sum("prediction_count").alias("predictions_served"),
            F.sum("error_count").alias("errors"),
            F.max("hour_start").alias("last_active_hour"),
        )
    )
    cards = registry.join(features, "model_version", "left").join(
        traffic, "model_version", "left"
    )
    return cards.fillna(
        {"decision_threshold": DEFAULT_THRESHOLD, "predictions_served": 0, "errors": 0}
    )


def compute_daily_latency(log: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and the fraction of requests under the target, per model and date."""
    timings = _get_timed_attempts(log, "model_version").withColumn(
        "log_date", to_date("logged_at")
    )
    under_target_count = F.sum(
        F.when(
            F.col("inference_time_ms") < LATENCY_TARGET_MS, F.col("copies")
        ).otherwise(0)
    )
    extra_aggs = {"share_under_100ms": under_target_count / F.sum("copies")}
    report = exact_percentiles(
        timings,
        ["model_version", "log_date"],
        "inference_time_ms",
        LATENCY_PERCENTS,
        extra_aggs,
    )
    return report.withColumnRenamed("value_count", "prediction_count")


def compute_latency_rollup(log: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles across all models by hour, day and month."""
    grains = {"hour": hour_start, "day": day_start, "month": month_start}
    period_starts = [
        truncate("logged_at").alias(grain) for grain, truncate in grains.items()
    ]
    return (
        _get_timed_attempts(log)
        .unpivot("inference_time_ms", period_starts, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("prediction_count"),
            *approx_percentiles("inference_time_ms", LATENCY_PERCENTS),
        )
    )


def _get_timed_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated successful attempts that have a recorded inference time."""
    timed = log.filter(
        F.isnull("error_message") & F.col("inference_time_ms").isNotNull()
    )
    return timed.select("log_id", "logged_at", "inference_time_ms", *columns).distinct()
