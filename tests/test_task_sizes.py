"""Tests that the rows sorted per window task stay bounded regardless of table size and shuffle partition count."""

import pytest
from pyspark.sql import functions as F
from riskloom.features.store import compute_point_in_time_features
from riskloom.features.velocity import add_velocity_features
from riskloom.monitoring import serving_skew
from riskloom.operators import skew
from riskloom.operators.windows import SplitWindow
from riskloom.plans import velocity_refresh
from riskloom.session import checkpoint, session_setting
from riskloom.streaming.arrival_windows import add_window_features_at_arrival


def payments(spark, num_rows):
    """Generate synthetic payments, two per customer."""
    df = spark.range(num_rows).selectExpr(
        "string(id) AS transaction_id",
        "string(id div 2) AS customer_id",
        "string(id div 3) AS merchant_id",
        "timestampadd(MINUTE, id, timestamp_ntz '2025-01-01') AS tx_time",
        "double(id) AS amount",
        "int(id % 2) AS is_fraud",
        "'grocery' AS merchant_category",
    )
    return checkpoint(df.withColumn("ingested_at", F.col("tx_time")))


def get_partition_sizes(df):
    return [
        size
        for _, size in checkpoint(df).groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    with session_setting(spark, skew.MIN_SLICE_ROWS_SETTING, "100"):
        yield


@pytest.mark.parametrize("build", [add_velocity_features])
def test_window_partition_count_scales_with_table_size(spark, small_tasks, build):
    sizes = get_partition_sizes(build(payments(spark, 2400)))
    assert sum(sizes) == 2400 and max(sizes) < 200


def test_arrival_window_partitioning_accounts_for_intermediate_rows(spark, small_tasks):
    df = payments(spark, 600)
    sizes = get_partition_sizes(add_window_features_at_arrival(df, df.limit(0)))
    assert sum(sizes) == 600 and max(sizes) < 60


def test_split_key_produces_few_empty_partitions(spark, small_tasks):
    df = spark.range(2000).selectExpr("0 AS key", "id")
    window = SplitWindow(["key"], ["id"])
    with session_setting(spark, "spark.sql.shuffle.partitions", "200"):
        ranked_df = checkpoint(window.with_columns(df, {"rank": window.count()}))
    assert ranked_df.filter("rank = id + 1").count() == 2000
    assert ranked_df.rdd.getNumPartitions() <= len(get_partition_sizes(ranked_df)) + 2


def test_skew_audit_partitioning_accounts_for_two_events_per_payment(
    spark, small_tasks, monkeypatch
):
    captured_dfs = []
    original_events = serving_skew._events
    monkeypatch.setattr(
        serving_skew,
        "_events",
        lambda df: captured_dfs.append(df) or original_events(df),
    )
    serving_skew.compute_daily_skew(payments(spark, 1200))
    sizes = [
        size for df in captured_dfs for size in get_partition_sizes(original_events(df))
    ]
    assert sum(sizes) == 4800 and max(sizes) < 200


def test_lookup_partition_count_scales_with_requests_and_history(spark, small_tasks):
    history = payments(spark, 1200)
    requests = history.withColumn("request_id", F.col("transaction_id").cast("long"))
    sizes = get_partition_sizes(compute_point_in_time_features(requests, history))
    assert sum(sizes) == 1200 and max(sizes) < 100


def test_moderately_skewed_merchant_does_not_overload_partition(spark, small_tasks):
    skewed_merchant_id = F.when(F.col("amount") < 160, "market").otherwise(
        F.col("merchant_id")
    )
    history = payments(spark, 1200).withColumn("merchant_id", skewed_merchant_id)
    requests = history.withColumn("request_id", F.col("transaction_id").cast("long"))
    sizes = get_partition_sizes(compute_point_in_time_features(requests, history))
    assert sum(sizes) == 1200 and max(sizes) < 100


def test_deduplication_against_existing_ids_uses_bounded_partitions(
    spark, small_tasks, output, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        velocity_refresh,
        "checkpoint",
        lambda df: captured_dfs.append(checkpoint(df)) or captured_dfs[-1],
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for load_id, num_rows in (("first", 1200), ("second", 2400)):
            assert (
                velocity_refresh.upsert_velocity_features(
                    payments(spark, num_rows), output, load_id
                ).count()
                == num_rows
            )
            sizes = get_partition_sizes(captured_dfs[-1])
            assert sum(sizes) == 1200 and max(sizes) < 140
