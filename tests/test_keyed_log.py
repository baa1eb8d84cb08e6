"""Tests that a micro-batch reads and rewrites only a small part of the existing state."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.periods import SERVING_START
from riskloom.sources.keyed_log import KeyedLog
from riskloom.sources.tables import (
    PREDICTION_LOG,
    SCORE_REQUESTS,
    TRANSACTIONS,
    VERDICTS,
)
from riskloom.streaming import performance, requests, totals, travel
from tests.helpers import list_data_files, read_rows, write_rows

LATER = datetime(2025, 8, 1)
NEW_PAYMENT = {
    **{
        "transaction_id": "new",
        "customer_id": "company",
        "merchant_id": "m",
        "amount": 1.0,
    },
    **{"tx_time": LATER, "ingested_at": LATER, "latitude": 1.0, "longitude": 2.0},
}


def test_segments_are_compacted_and_batch_replay_is_idempotent(spark, output):
    def get_latest_records(df):
        return df.groupBy("id").agg(F.max("batch").alias("batch"))

    log = KeyedLog(spark, output, "id bigint, batch int", "id", get_latest_records)
    for batch_id in [*range(6), 5]:
        log.append(
            spark.range(3 * batch_id, 3 * batch_id + 4).withColumn(
                "batch", F.lit(batch_id)
            ),
            batch_id,
        )
    assert dict(log.rows().collect()) == {key: min(key // 3, 5) for key in range(19)}
    assert dict(log.lookup(spark.range(14, 17), before_batch=5).collect()) == {
        14: 4,
        15: 4,
    }
    assert len(log.rows().inputFiles()) <= 2


@pytest.mark.parametrize(
    "name", ["profiles", "last_positions", "predictions", "enrichment"]
)
def test_small_batch_reads_few_state_files_and_rewrites_none(
    spark, awkward_dir, tmp_path, output, files_looked_up, name
):
    job, tables, state_path = {
        "profiles": (totals.maintain_profiles, [TRANSACTIONS], f"{output}/profiles"),
        "last_positions": (
            travel.watch_travel,
            [TRANSACTIONS],
            f"{output}/last_positions",
        ),
        "predictions": (
            performance.track_performance,
            [PREDICTION_LOG, VERDICTS],
            f"{output}/predictions",
        ),
        "enrichment": (
            requests.enrich_requests,
            [SCORE_REQUESTS],
            f"{output}/profiles",
        ),
    }[name]
    input_paths = [str(tmp_path / table.name) for table in tables]
    if name == "enrichment":
        input_paths.append(
            requests.publish_profiles(
                spark, TRANSACTIONS.path(awkward_dir), output, SERVING_START
            )
        )
    for table in tables:
        write_rows(
            tmp_path / table.name / "large.parquet",
            table,
            read_rows(table, awkward_dir)[:250],
        )
    job(spark, *input_paths, output)

    files_before = list_data_files(state_path)
    small_batch = (
        [NEW_PAYMENT]
        if tables == [TRANSACTIONS]
        else read_rows(tables[0], awkward_dir)[-1:]
    )
    write_rows(tmp_path / tables[0].name / "small.parquet", tables[0], small_batch)
    files_looked_up.clear()
    job(spark, *input_paths, output)
    assert files_before <= list_data_files(state_path)
    assert (
        4 * sum(state_path in file for file in files_looked_up) <= len(files_before) > 4
    )
