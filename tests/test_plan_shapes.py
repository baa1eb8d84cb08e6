"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from riskloom.analysis import queries as analysis
from riskloom.monitoring.outcomes import get_labelled_predictions
from riskloom.session import session_setting
from riskloom.sources.tables import (
    PREDICTION_LOG,
    SCORE_REQUESTS,
    TRANSACTIONS,
    VERDICTS,
)
from riskloom.streaming.arrival_windows import add_window_features_at_arrival


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_and_verdict_join_shuffle_each_table_once(spark, small_dir):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_executed_plan(
            get_labelled_predictions(
                PREDICTION_LOG.load(spark, small_dir), VERDICTS.load(spark, small_dir)
            )
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_executed_plan(analysis.hourly_fraud_stats(spark, small_dir))
    assert (
        "ReadSchema: struct<tx_time:timestamp_ntz,amount:double,is_fraud:int>" in plan
    )
    assert "partial_avg" in plan


def test_top_n_query_pushes_down_filters_and_avoids_full_sort(spark, small_dir):
    plan = get_executed_plan(analysis.top_fraud_merchants(spark, small_dir))
    assert "PushedFilters: [IsNotNull(is_fraud), IsNotNull(merchant_id)]" in plan
    assert "TakeOrderedAndProject(limit=10" in plan


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture each DataFrame's physical plan before checkpointing truncates its lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    return plans


def test_arrival_windows_use_one_shuffle_and_no_python_udfs(spark, small_dir):
    payments = TRANSACTIONS.load(spark, small_dir)
    plan = get_executed_plan(
        add_window_features_at_arrival(payments, payments.limit(0))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_sampling_shuffles_only_hashes_of_unsampled_rows(
    spark, small_dir, checkpointed_plans
):
    fetch_plan = get_executed_plan(analysis.sample_transactions(spark, small_dir))
    assert re.findall(
        r"Exchange hashpartitioning\(([a-z_]+)#\d+L?, \d+\)", checkpointed_plans[0]
    ) == ["_row"]
    assert fetch_plan.count("Exchange hashpartitioning") == 1
    assert fetch_plan.index("Exchange hashpartitioning") < fetch_plan.index(
        "BroadcastHashJoin"
    )
