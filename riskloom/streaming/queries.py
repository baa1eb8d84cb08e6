"""Named streaming jobs. Each processes all available data in an input directory and returns its final table.

Output and checkpoints go to a new scratch directory. To resume a job or run it continuously, call the
underlying job with an output directory, or use the command line.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.periods import SERVING_START, TRAINING_END
from riskloom.session import run_concurrently, scratch_folder
from riskloom.sources.tables import (
    PREDICTION_LOG,
    SCORE_REQUESTS,
    TRANSACTIONS,
    VERDICTS,
)
from riskloom.streaming import (
    deliveries,
    live_history,
    performance,
    requests,
    scoring,
    totals,
    travel,
    velocity,
)


def stream_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's trailing window features as of its arrival time."""
    return velocity.stream_velocity(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "stream-velocity")
    )


def stream_enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid request with the profile snapshot from the start of serving."""
    output = scratch_folder(spark, "enrichment")
    profiles_dir = requests.publish_profiles(
        spark, TRANSACTIONS.path(data_dir), output, SERVING_START
    )
    return requests.enrich_requests(
        spark, SCORE_REQUESTS.path(data_dir), profiles_dir, output
    )


def stream_dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid requests by dropping retries within five minutes."""
    return requests.drop_retries(
        spark, SCORE_REQUESTS.path(data_dir), scratch_folder(spark, "retries")
    )


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of request amounts against the training baseline."""
    output = scratch_folder(spark, "amount-drift")
    baseline_file = requests.publish_amount_baseline(
        spark, TRANSACTIONS.path(data_dir), output, TRAINING_END
    )
    return requests.watch_amounts(
        spark, SCORE_REQUESTS.path(data_dir), baseline_file, output
    )


def stream_sliding_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and fraud rate over one-hour windows that slide every 30 minutes."""
    return totals.track_fraud_rate(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "fraud-rate")
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly payment totals, split into on-time and late arrivals."""
    return totals.close_hours(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "hours")
    )


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and merchant profiles after all payments have been processed."""
    return totals.maintain_profiles(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "profiles")
    )


def stream_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose customer would have had to travel at over 1000 km/h."""
    return travel.watch_travel(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "travel")
    )


def stream_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every successful scoring attempt, stored exactly once."""
    return deliveries.store_prediction_log(
        spark, PREDICTION_LOG.path(data_dir), scratch_folder(spark, "log")
    )


def stream_performance_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily precision, recall and F1 using the latest verdicts."""
    input_paths = PREDICTION_LOG.path(data_dir), VERDICTS.path(data_dir)
    return performance.track_performance(
        spark, *input_paths, scratch_folder(spark, "live-performance")
    )
