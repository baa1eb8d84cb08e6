"""Named queries for the batch jobs. Each reads a folder of input tables and writes to a new scratch folder.

To persist a job's tables, call the job directly with an output folder, or use the command line.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import periods
from riskloom.functions.clock import timestamp_literal
from riskloom.periods import TRAINING_END
from riskloom.plans import (
    exploration,
    labelling,
    model_checks,
    velocity_refresh,
)
from riskloom.session import scratch_folder
from riskloom.sources.tables import (
    BASELINE_METRICS,
    BATCH_REQUESTS,
    PREDICTION_LOG,
    RISK_THRESHOLDS,
    SCORE_REQUESTS,
    TRANSACTIONS,
    VERDICTS,
)


def merge_fraud_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transactions, then update their labels from the verdicts."""
    output = scratch_folder(spark, "labels")
    labelling.store_transactions(spark, TRANSACTIONS.path(data_dir), output)
    return labelling.merge_verdicts(spark, VERDICTS.path(data_dir), output)


def explore_and_save_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory reports; return the table summary with the saved thresholds."""
    return exploration.explore(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "exploration")
    )


def balanced_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraudulent transactions and an equally sized random sample of legitimate ones."""
    return exploration.undersample(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "sample")
    )


def refresh_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the velocity table up to its last refresh, then upsert the transactions ingested since."""
    transactions = TRANSACTIONS.load(spark, data_dir)
    output = scratch_folder(spark, "velocity")
    is_new = F.col("ingested_at") >= timestamp_literal(periods.LAST_VELOCITY_REFRESH)
    velocity_refresh.upsert_velocity_features(
        transactions.filter(~is_new), output, "backfill"
    )
    return velocity_refresh.upsert_velocity_features(
        transactions.filter(is_new), output, "latest"
    )


def monitor_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per model, flagging those more than 5% below their baseline."""
    input_paths = (
        PREDICTION_LOG.path(data_dir),
        VERDICTS.path(data_dir),
        BASELINE_METRICS.path(data_dir),
    )
    return model_checks.check_performance(
        spark, *input_paths, scratch_folder(spark, "performance")
    )


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index of the main features for each week since training."""
    return _run_on_history(model_checks.check_feature_drift, spark, data_dir)


def _run_on_history(job, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `job` with the transactions path, a scratch output folder and the training cutoff."""
    return job(
        spark, TRANSACTIONS.path(data_dir), scratch_folder(spark, "job"), TRAINING_END
    )
