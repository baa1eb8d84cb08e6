"""Tests that trailing sums depend only on payments within the window and strictly respect arrival order."""

import math
import random
from datetime import datetime, timedelta

import pytest
from riskloom.features.velocity import WINDOW_HOURS
from riskloom.operators import windows
from riskloom.operators.skew import MIN_SLICE_ROWS_SETTING
from riskloom.session import session_setting
from riskloom.sources.tables import TRANSACTIONS
from riskloom.streaming.arrival_windows import add_window_features_at_arrival
from tests.helpers import records, write_rows

START = datetime(2025, 5, 20)
EXTREME_AMOUNTS = {
    "large": 1e18,
    "huge": 1e300,
    "infinite": math.inf,
    "refund": -math.inf,
    "neighbour": 2.0,
}


def make_payment(
    transaction_id, customer_id, tx_time, amount, merchant_id="m", ingested_at=None
):
    ids = {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "merchant_id": merchant_id,
    }
    return ids | {
        "tx_time": tx_time,
        "amount": amount,
        "ingested_at": ingested_at or tx_time,
    }


def generate_out_of_order_payments(num_rows, days):
    """Generate skewed payments, a third of which belong to one customer.

    Includes tied timestamps, timestamps exactly one window apart, and payments that arrive days late.
    """
    rng = random.Random(0)
    for i in range(num_rows):
        tx_time = START + timedelta(hours=rng.randrange(24 * days))
        delay = timedelta(
            hours=rng.choice([0, 0, 0, 0, -2, 1, 7, 25, 100, 170, 187, 191.5, 192, 193])
        )
        customer_id = "company" if i % 3 == 0 else f"c{rng.randrange(12)}"
        amount = rng.choice([None, -2.5, 0.25, 1e15, 7.0])
        merchant_id = rng.choice([*"aaabbcdefg", None])
        yield make_payment(
            f"t{i}", customer_id, tx_time, amount, merchant_id, tx_time + delay
        )


def assert_windows_match_brute_force(spark, tmp_path, rows, is_new):
    def write_and_read(name, subset):
        return TRANSACTIONS.read(
            spark, write_rows(tmp_path / name, TRANSACTIONS, subset)
        ).select(*rows[0])

    new_rows = [row for row in rows if is_new(row)]
    actual = records(
        add_window_features_at_arrival(
            write_and_read("new", new_rows),
            write_and_read("old", [row for row in rows if not is_new(row)]),
        )
    )
    assert len(actual) == len(new_rows)
    for row in actual:
        visible_rows = [
            other
            for other in rows
            if other["customer_id"] == row["customer_id"]
            and (other["ingested_at"], other["transaction_id"])
            < (row["ingested_at"], row["transaction_id"])
            and row["ingested_at"] - timedelta(days=8)
            <= other["tx_time"]
            < row["tx_time"]
        ]
        for hours in WINDOW_HOURS:
            window_rows = [
                other
                for other in visible_rows
                if other["tx_time"] >= row["tx_time"] - timedelta(hours=hours)
            ]
            assert row[f"tx_count_{hours}h"] == len(window_rows)
            assert row[f"tx_amount_sum_{hours}h"] == pytest.approx(
                sum(other["amount"] or 0 for other in window_rows)
            )
            assert row[f"unique_merchants_{hours}h"] == len(
                {other["merchant_id"] for other in window_rows} - {None}
            )


def test_arrival_windows_match_brute_force(spark, tmp_path):
    rows = list(generate_out_of_order_payments(1500, days=40))
    assert_windows_match_brute_force(
        spark,
        tmp_path,
        rows,
        lambda row: row["ingested_at"] > START + timedelta(days=12),
    )


def test_hot_key_within_one_week_is_split_into_small_slices(
    spark, tmp_path, monkeypatch
):
    max_slice_fractions = []
    original_checkpoint = windows.checkpoint

    def checkpoint_spy(df):
        df = original_checkpoint(df)
        if {"_slice", "transaction_id"} <= set(df.columns):
            sizes = [row["count"] for row in df.groupBy("_slice").count().collect()]
            max_slice_fractions.append(max(sizes) / sum(sizes))
        return df

    monkeypatch.setattr(windows, "checkpoint", checkpoint_spy)
    with session_setting(spark, MIN_SLICE_ROWS_SETTING, "32"):
        assert_windows_match_brute_force(
            spark,
            tmp_path,
            list(generate_out_of_order_payments(1200, days=7)),
            lambda _: True,
        )
    assert len(max_slice_fractions) >= 2 and max(max_slice_fractions) < 0.35
