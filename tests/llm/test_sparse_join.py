from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.llm import execution, sparse_join
from riskloom.llm.execution import materialize
from riskloom.llm.sparse_join import join_sparse
from riskloom.session import session_setting
from tests.llm.samples import to_multiset, create_test_df

JOIN_STRATEGY_THRESHOLDS = {
    "broadcast": (1 << 20, 1),
    "filtered": (0, 1),
    "shuffled": (0, 0),
}


@pytest.mark.parametrize("way", JOIN_STRATEGY_THRESHOLDS)
def test_each_join_strategy_matches_standard_join(
    spark, monkeypatch, no_broadcasts, way
):
    monkeypatch.setattr(
        execution, "MAX_BROADCAST_BYTES", JOIN_STRATEGY_THRESHOLDS[way][0]
    )
    monkeypatch.setattr(
        sparse_join, "MAX_FILTER_BLOCKS", JOIN_STRATEGY_THRESHOLDS[way][1]
    )
    join_keys = [*range(-300, 300), 6, 6, None]
    left_df = create_test_df(
        spark,
        [("a", key, "b") for key in join_keys],
        "block string, key int, bitmap string",
    )
    # This many keys overload the single-block Bloom filter, so about a third of the unmatched rows are false positives.
    right_df = materialize(
        spark.range(-150, 36_000, 3).selectExpr(
            "nullif(id, 9) as key", "string(id) as found"
        )
    )
    for join_type in ("left", "left_semi", "left_anti"):
        joined_df = join_sparse(left_df, right_df, ["key"], join_type)
        assert joined_df.columns == left_df.columns + ["found"] * (join_type == "left")
        assert to_multiset(joined_df) == to_multiset(
            left_df.join(right_df, "key", join_type).select(joined_df.columns)
        )


def test_unmatched_rows_bypass_shuffle(spark, no_broadcasts):
    left_df = spark.range(100_000)
    right_df = materialize(spark.range(0, 200_000, 40).toDF("double"))
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        unmatched_count_df = join_sparse(
            left_df, right_df, {"double": 2 * left_df["id"]}, "left_anti"
        ).agg(F.count("*"))
        assert unmatched_count_df.collect()[0][0] == 95_000
    assert (
        10_000
        <= count_shuffled_rows(unmatched_count_df._jdf.queryExecution().executedPlan())
        < 11_000
    )


def count_shuffled_rows(plan) -> int:
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
