"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import shutil
import time
from collections import namedtuple
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from riskloom.periods import SERVING_START, TRAINING_END
from riskloom.sources.tables import (
    PREDICTION_LOG,
    SCORE_REQUESTS,
    TRANSACTIONS,
    VERDICTS,
)
from riskloom.streaming import (
    deliveries,
    performance,
    requests,
    sql,
    totals,
    travel,
    velocity,
)
from riskloom.streaming.runner import Pacing
from tests.helpers import assert_same_rows, records, run_sql
from tests.replay import replay_with_restart

REFERENCE_SQL = {
    "velocity": sql.STREAM_VELOCITY_FEATURES,
    "travel": sql.STREAM_IMPOSSIBLE_TRAVEL,
    "retries": sql.STREAM_DEDUPE_REQUESTS,
    "fraud rate": sql.STREAM_SLIDING_FRAUD_RATE,
    "hours": sql.STREAM_LATE_ROWS,
    "profiles": sql.STREAM_PROFILE_UPSERT,
    "log": sql.STREAM_PREDICTION_LOG,
    "performance": sql.STREAM_PERFORMANCE_TRACKING,
    "enrichment": sql.STREAM_ENRICH_REQUESTS,
    "drift": sql.STREAM_DRIFT_ALERTS,
}
Replayed = namedtuple("Replayed", "rows output")


@pytest.fixture(scope="module")
def replayed(spark, awkward_dir, tmp_path_factory):
    """Replay all jobs concurrently and return a function that looks up a result by job name."""
    history_path = TRANSACTIONS.path(awkward_dir)
    base_dir = tmp_path_factory.mktemp("replays")
    profiles = requests.publish_profiles(
        spark, history_path, str(base_dir), SERVING_START
    )
    baseline = requests.publish_amount_baseline(
        spark, history_path, str(base_dir), TRAINING_END
    )
    ordered_jobs = {
        "velocity": (velocity.stream_velocity, TRANSACTIONS),
        "travel": (travel.watch_travel, TRANSACTIONS),
        "retries": (requests.drop_retries, SCORE_REQUESTS),
    }
    unordered_jobs = {
        "fraud rate": (totals.track_fraud_rate, TRANSACTIONS),
        "hours": (totals.close_hours, TRANSACTIONS),
        "profiles": (totals.maintain_profiles, TRANSACTIONS),
        "log": (deliveries.store_prediction_log, PREDICTION_LOG),
        "performance": (performance.track_performance, PREDICTION_LOG, VERDICTS),
        "enrichment": (
            partial(requests.enrich_requests, profiles=profiles),
            SCORE_REQUESTS,
        ),
        "drift": (partial(requests.watch_amounts, baseline=baseline), SCORE_REQUESTS),
    }

    def replay_job(name, job, *tables):
        landing_dir = base_dir / f"{name} input"
        output_dir = str(base_dir / f"{name} output")
        result_df = replay_with_restart(
            spark,
            job,
            tables,
            awkward_dir,
            landing_dir,
            output_dir,
            in_order=name in ordered_jobs,
        )
        return Replayed(records(result_df), output_dir)

    with ThreadPoolExecutor(len(REFERENCE_SQL)) as pool:
        futures = {
            name: pool.submit(replay_job, name, *case)
            for name, case in (ordered_jobs | unordered_jobs).items()
        }
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_stream_matches_batch_result_after_crash_recovery(replayed, awkward_dir, name):
    assert_same_rows(replayed(name).rows, run_sql(REFERENCE_SQL[name], awkward_dir))


def test_failed_predictions_are_written_to_error_table_exactly_once(
    spark, replayed, awkward_dir
):
    failures = run_sql(
        "SELECT DISTINCT log_id FROM prediction_log WHERE error_message IS NOT NULL",
        awkward_dir,
    )
    assert_same_rows(
        spark.read.parquet(f"{replayed('log').output}/errors").select("log_id"),
        failures,
    )


def test_late_payments_are_written_to_side_output_exactly_once(spark, replayed):
    hourly_rows, output_dir = replayed("hours")
    late_ids = [
        row["transaction_id"]
        for row in records(spark.read.parquet(f"{output_dir}/late_payments"))
    ]
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(row["late_count"] for row in hourly_rows)
    )


def test_deduplication_state_expires_after_five_minutes(spark, replayed):
    for state_dir in Path(replayed("retries").output, "recently_passed").iterdir():
        timestamps = [
            row["received_at"] for row in records(spark.read.parquet(str(state_dir)))
        ]
        assert max(timestamps) - min(timestamps) < timedelta(seconds=300)


def test_no_drift_detected_with_empty_baseline(spark, awkward_dir, output):
    baseline = requests.publish_amount_baseline(
        spark, TRANSACTIONS.path(awkward_dir), output, datetime(2000, 1, 1)
    )
    daily_rows = records(
        requests.watch_amounts(
            spark, SCORE_REQUESTS.path(awkward_dir), baseline, output
        )
    )
    assert [(row["psi"], row["drift_detected"]) for row in daily_rows] == [
        (None, False)
    ] * 2


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, awkward_dir, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.maintain_profiles,
            spark,
            str(landing_dir),
            output,
            Pacing(interval="1 second"),
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.2)
        Path(shutil.copy(TRANSACTIONS.path(awkward_dir), tmp_path)).rename(
            landing_dir / "payments.parquet"
        )
        for query in spark.streams.active * 2:
            query.processAllAvailable()
        spark.streams.active[0].stop()
        assert_same_rows(
            future.result(), run_sql(sql.STREAM_PROFILE_UPSERT, awkward_dir)
        )
    assert not spark.streams.active
