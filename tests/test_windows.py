"""Tests for `SplitWindow` and the skew helpers against brute-force results, with and without key splitting."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import skew
from riskloom.operators.skew import KeySample, broadcast_if_small, lookup, prefilter
from riskloom.operators.slices import SliceBoundaries
from riskloom.operators.windows import SplitWindow, with_global_rank
from riskloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, records

SCHEMA = "key string, at bigint, id int, value bigint"


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    if request.param == "split keys":
        request.getfixturevalue("tiny_slices")


def create_random_df(spark, num_rows=400):
    rng = random.Random(5)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmno")
    rows = [
        (rng.choice(keys), rng.randrange(60), row_id, rng.choice([None, *range(-3, 9)]))
        for row_id in range(num_rows)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def brute_force_window_aggregates(row, rows):
    partition_rows = sorted(
        (other for other in rows if other["key"] == row["key"]),
        key=lambda r: (r["at"], r["id"]),
    )
    index = partition_rows.index(row)

    def get_non_null_values(frame_rows):
        return [other["value"] for other in frame_rows if other["value"] is not None]

    def get_delayed_values(delay):
        return get_non_null_values(
            other for other in partition_rows if other["at"] <= row["at"] - delay
        )

    preceding = get_non_null_values(partition_rows[:index])
    following = get_non_null_values(partition_rows[index + 1 :])
    return row | {
        "position": index + 1,
        "running": sum(get_non_null_values(partition_rows[: index + 1])),
        "earlier": sum(get_delayed_values(1)),
        "old": sum(get_delayed_values(17)),
        "old_max": max(get_delayed_values(5), default=None),
        "record": max(preceding, default=None),
        "previous": preceding[-1] if preceding else None,
        "following": following[0] if following else None,
        "size": len(partition_rows),
    }


def test_every_window_function_matches_brute_force(spark, either_way):
    df = create_random_df(spark)
    window = SplitWindow(["key"], ["at", "id"])
    columns = {
        "position": window.count(),
        "running": window.sum("value"),
        "earlier": window.sum("value", delay=1),
        "old": window.sum("value", delay=17),
        "old_max": window.max("value", delay=5),
        "record": window.max_before("value"),
        "previous": window.previous("value"),
        "following": window.following("value"),
        "size": window.overall(F.count("*")),
    }
    input_rows = records(df)
    assert_same_rows(
        window.with_columns(df, columns),
        [brute_force_window_aggregates(row, input_rows) for row in input_rows],
    )


def test_unrepresentative_sample_does_not_affect_results(spark, tiny_slices):
    df = create_random_df(spark)
    window = SplitWindow(["key"], ["at", "id"])
    unrepresentative_df = create_small_dataframe(
        spark,
        [(key, at, 0, 0) for key in ("a", "absent") for at in range(20, 90)],
        SCHEMA,
    )
    result_df = window.with_columns(
        df, {"old": window.sum("value", delay=17)}, KeySample.of(unrepresentative_df)
    )
    input_rows = records(df)
    assert_same_rows(
        result_df,
        [
            row | {"old": brute_force_window_aggregates(row, input_rows)["old"]}
            for row in input_rows
        ],
    )


def test_ranks_are_consecutive(spark, either_way):
    ranked_rows = records(
        with_global_rank(create_random_df(spark), "rank", ["at", "id"])
    )
    assert [
        row["rank"] for row in sorted(ranked_rows, key=lambda r: (r["at"], r["id"]))
    ] == list(range(1, 401))


@pytest.mark.parametrize(
    ("at", "name"),
    [("id", "id"), ("7L", "id"), ("7L", "1L")],
    ids=["spread in time", "one instant", "exact copies"],
)
def test_hot_key_is_distributed_across_partitions(spark, tiny_slices, at, name):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", f"{at} AS at", f"{name} AS name"
    )
    window = SplitWindow(["key"], ["at", "name"])
    result_df = window.with_columns(
        df, {"position": window.count(), "earlier": window.count(delay=1)}
    )
    hot_key_pdf = (
        result_df.withColumn("task", F.spark_partition_id())
        .where("key = -1")
        .toPandas()
    )
    assert hot_key_pdf.task.value_counts().max() < len(hot_key_pdf) / 3
    assert sorted(hot_key_pdf.position) == list(range(1, 30_001))
    assert (
        hot_key_pdf.earlier == (hot_key_pdf.position - 1 if at == "id" else 0)
    ).all()


def test_timestamp_skew_is_detected_across_distinct_rows(spark, tiny_slices):
    sample = KeySample.of(spark.range(1000))
    for time_col, is_skewed in ((F.lit(7), True), (F.col("id"), False)):
        assert (
            SliceBoundaries.choose(
                sample, sample.heavy([]), [time_col, F.col("id")], delays=[1]
            ).splits_ties
            == is_skewed
        )


def test_small_tables_are_not_sampled(spark):
    assert KeySample.of(create_random_df(spark)).rows is None


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark, tiny_slices, how):
    df = create_random_df(spark)
    lookup_df = (
        df.where("key is distinct from 'a'")
        .groupBy("key")
        .agg(F.sum("value").alias("total"))
    )
    assert_same_rows(
        lookup(df, lookup_df, "key", KeySample.of(df), "id", how),
        df.join(lookup_df, "key", how),
    )


def test_prefilter_applies_only_within_broadcast_key_limit(spark, monkeypatch):
    df = create_random_df(spark)
    keys_df = create_small_dataframe(spark, [["a"], ["b"], ["b"]], "key string")
    assert_same_rows(prefilter(df, keys_df, "key"), df.where("key in ('a', 'b')"))
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 2)
    assert prefilter(df, keys_df, "key") is df


def test_broadcast_hint_is_skipped_above_row_limit(spark, monkeypatch):
    def has_broadcast_hint():
        return (
            "broadcast"
            in broadcast_if_small(spark.range(10))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 9)
    assert not has_broadcast_hint()
