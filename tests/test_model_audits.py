"""Hand-computed test cases for the training-serving skew audit and the blend weight search."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.monitoring.blend_search import compare_blends
from riskloom.monitoring.serving_skew import compute_daily_skew
from riskloom.sources.tables import MEMBER_SCORES, TRANSACTIONS
from tests.helpers import write_rows

NOON = datetime(2025, 5, 5, 12)


def write_and_read_table(spark, data_dir, table, rows):
    return table.read(spark, write_rows(table.path(str(data_dir)), table, rows))


def make_payment(
    transaction_id, event_minute, ingest_minute, amount=None, is_fraud=None
):
    timestamps = {
        "tx_time": NOON + timedelta(minutes=event_minute),
        "ingested_at": NOON + timedelta(minutes=ingest_minute),
    }
    entity_ids = {"customer_id": "c", "merchant_id": "m"}
    return {
        "transaction_id": transaction_id,
        **entity_ids,
        **timestamps,
        "amount": amount,
        "is_fraud": is_fraud,
    }


def test_late_payment_skews_features_until_ingested(spark, tmp_path):
    # "b" is ingested exactly at the event time of "c", so it is visible to "d" but not to "c".
    # The ingestion time of "c" precedes its own event time.
    rows = [
        make_payment("a", 0, 0, 9.0, 0),
        make_payment("b", 10, 60, 29.0, 1),
        make_payment("c", 60, 5, 40.0),
        make_payment("d", 70, 70),
    ]
    report = compute_daily_skew(
        write_and_read_table(spark, tmp_path, TRANSACTIONS, [*rows, rows[1]])
    ).collect()
    assert {row.feature: row[2:] for row in report} == {
        "seconds_since_last_transaction": (4, 1, 150.0, 600.0),
        "tx_count_1h": (4, 1, 0.25, 1.0),
        "tx_count_24h": (4, 1, 0.25, 1.0),
        "amount_vs_personal_avg": (4, 1, 1.0, 2.0),
        "merchant_fraud_rate": (4, 1, pytest.approx(0.5 / 3), 0.5),
    }


def test_no_skew_without_ingestion_delay(spark, awkward_dir, tiny_slices):
    on_time_df = TRANSACTIONS.load(spark, awkward_dir).withColumn(
        "ingested_at", F.col("tx_time")
    )
    assert {row.skewed_count for row in compute_daily_skew(on_time_df).collect()} == {0}


def test_best_blend_downweights_inaccurate_ensemble_member(spark, tmp_path):
    payments = [
        make_payment("fraud", 0, 0, is_fraud=1),
        make_payment("honest", 1, 1, is_fraud=0),
        make_payment("open", 2, 2),
    ]
    scores = [
        ("fraud", "both", 0.1, 0.6, None),
        ("honest", "both", 0.9, 0.4, float("nan")),
        ("fraud", "one class", 0.5, 0.5, 0.5),
        ("open", "unlabelled", 0.5, 0.5, 0.5),
    ]
    columns = (
        "score_id",
        "transaction_id",
        "model_version",
        "weighted_trees",
        "balanced_trees",
        "neural_net",
    )
    scores = [
        dict(zip(columns, (score_id, *row))) for score_id, row in enumerate(scores)
    ]
    input_dfs = write_and_read_table(
        spark, tmp_path, MEMBER_SCORES, scores
    ), write_and_read_table(spark, tmp_path, TRANSACTIONS, payments * 2)
    report = {row[:4]: row[4:] for row in compare_blends(*input_dfs).collect()}
    assert len(report) == 2 * 66
    assert [blend for blend, (*_, is_best) in report.items() if is_best] == [
        ("both", 1, 9, 0)
    ]
    assert report["both", 1, 9, 0] == (2, 1.0, 1.0, True)
    assert report["both", 2, 8, 0] == (2, 0.5, 0.5, False)
    assert report["both", 0, 0, 10] == (0, None, None, False)
    assert report["one class", 4, 4, 2] == (1, None, None, False)
