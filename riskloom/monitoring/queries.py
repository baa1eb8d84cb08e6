"""Named monitoring queries, each reading its input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.scaling import SCALED_COLUMN_NAMES, build_scaler_inputs
from riskloom.features.timeline import is_before
from riskloom.functions.labels import confusion_metrics
from riskloom.monitoring import (
    blend_search,
    outcomes,
    performance,
    service,
    serving_skew,
)
from riskloom.operators import curves
from riskloom.periods import TRAINING_END
from riskloom.sources.tables import (
    BASELINE_METRICS,
    MEMBER_IMPORTANCES,
    MEMBER_SCORES,
    MODEL_REGISTRY,
    PREDICTION_LOG,
    TRANSACTIONS,
    VERDICTS,
)

MAX_AUC_ERROR = 0.002


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and derived metrics over its full prediction log."""
    return performance.compute_confusion_counts(
        _load_labelled_predictions(spark, data_dir), "model_version"
    ).withColumns(confusion_metrics())


def member_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each ensemble member on held-out transactions."""
    return performance.compute_member_aucs(
        MEMBER_SCORES.load(spark, data_dir), TRANSACTIONS.load(spark, data_dir)
    )


def tune_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search ensemble weights in steps of 0.1, reporting held-out AUC and the gain over the default weights."""
    return blend_search.compare_blends(
        MEMBER_SCORES.load(spark, data_dir), TRANSACTIONS.load(spark, data_dir)
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 without sorting its scores."""
    return curves.approx_auc(
        _load_labelled_predictions(spark, data_dir),
        "model_version",
        "risk_score",
        MAX_AUC_ERROR,
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    cutoff_counts = curves.compute_cutoff_counts(
        _load_labelled_predictions(spark, data_dir), ["model_version"], "risk_score"
    )
    return curves.add_precision_recall(cutoff_counts).select(
        "model_version", "cutoff", "tp", "fp", "precision", "recall"
    )


def optimal_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best threshold by F2, which weights false negatives four times as much as false positives."""
    cutoff_counts = curves.compute_cutoff_counts(
        _load_labelled_predictions(spark, data_dir), ["model_version"], "risk_score"
    )
    return curves.select_best_f2_cutoff(cutoff_counts, ["model_version"])


def degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's degradation from its baseline metrics over its most recent week."""
    log = PREDICTION_LOG.load(spark, data_dir)
    verdicts = VERDICTS.load(spark, data_dir)
    return performance.compute_recent_degradation(
        log, verdicts, BASELINE_METRICS.load(spark, data_dir)
    )


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fraudulent and legitimate spending that each model blocked or allowed, by risk tier."""
    log = PREDICTION_LOG.load(spark, data_dir)
    verdicts = VERDICTS.load(spark, data_dir)
    return outcomes.summarize_tier_outcomes(
        log, verdicts, TRANSACTIONS.load(spark, data_dir)
    )


def service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and cumulative prediction and error counts per model."""
    return service.compute_hourly_counters(PREDICTION_LOG.load(spark, data_dir))


def registered_model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model card with metadata and serving traffic for each registered model."""
    registry = MODEL_REGISTRY.load(spark, data_dir)
    importances = MEMBER_IMPORTANCES.load(spark, data_dir)
    return service.build_model_cards(
        registry, importances, PREDICTION_LOG.load(spark, data_dir)
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and the fraction of requests under the 100 ms target, per model and day."""
    return service.compute_daily_latency(PREDICTION_LOG.load(spark, data_dir))


def approx_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles by hour, day and month."""
    return service.compute_latency_rollup(PREDICTION_LOG.load(spark, data_dir))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew caused by late-arriving data, per day and feature."""
    return serving_skew.compute_daily_skew(TRANSACTIONS.load(spark, data_dir))


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.get_labelled_predictions(
        PREDICTION_LOG.load(spark, data_dir), VERDICTS.load(spark, data_dir)
    )
