"""Tests for table readers, idempotent writers and the shared checkpoint directory."""

import json
import shutil
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.functions.columns import make_names_unique
from riskloom.session import scratch_folder, session_setting, shared_folder
from riskloom.sources import sinks
from riskloom.sources.files import read_json, load_or_run_stage, write_json
from riskloom.sources.sinks import append_new, read_table, replace_table, upsert
from riskloom.sources.tables import (
    TRANSACTIONS,
    MissingColumnsError,
    create_small_dataframe,
)
from tests.helpers import list_data_files, records

SCHEMA = "id int, value string, part int"
NOON = datetime(2025, 6, 1, 12)
PAYMENT = {
    "transaction_id": "t",
    "customer_id": "c",
    "merchant_id": "m",
    "amount": float("nan"),
    "is_fraud": 1,
}


def read_sorted_rows(spark, path):
    return sorted(
        tuple(row.values()) for row in records(read_table(spark, path, SCHEMA))
    )


@pytest.mark.parametrize(
    "time",
    [
        {"tx_time": NOON},
        {"timestamp": NOON},
        {"tx_time": "2025-06-01T09:00:00-03:00"},
        {"tx_time": NOON.replace(tzinfo=UTC)},
    ],
    ids=["plain", "other name", "text", "with zone"],
)
def test_minimal_table_is_read_with_declared_schema(spark, tmp_path, time):
    pq.write_table(pa.Table.from_pylist([PAYMENT | time]), tmp_path / "in.parquet")
    with session_setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        df = TRANSACTIONS.read(spark, str(tmp_path / "in.parquet"))
        row = df.first()
    assert dict(df.dtypes) == TRANSACTIONS.columns
    assert (row.tx_time, row.ingested_at, row.amount, row.merchant_category) == (
        NOON,
        NOON,
        None,
        None,
    )


@pytest.mark.parametrize(
    "read", [TRANSACTIONS.read, TRANSACTIONS.stream], ids=["table", "stream"]
)
def test_missing_required_columns_raise_error(spark, tmp_path, read):
    pq.write_table(
        pa.table({"transaction_id": ["t"], "tx_time": [NOON], "amount": [1.0]}),
        tmp_path / "in.parquet",
    )
    with pytest.raises(MissingColumnsError, match="customer_id, merchant_id, is_fraud"):
        read(spark, str(tmp_path / "in.parquet"))


def test_read_merges_optional_columns_across_files(spark, tmp_path):
    for name, extra_columns in {
        "a": {},
        "b": {"merchant_category": "crypto"},
        "c": {},
    }.items():
        pq.write_table(
            pa.Table.from_pylist([PAYMENT | {"tx_time": NOON} | extra_columns]),
            tmp_path / f"{name}.parquet",
        )
    assert (
        TRANSACTIONS.read(spark, str(tmp_path))
        .filter("merchant_category = 'crypto'")
        .count()
        == 1
    )


def test_empty_directory_is_read_as_empty_table(spark, tmp_path):
    assert TRANSACTIONS.read(spark, str(tmp_path)).isEmpty()


def test_replace_table_removes_stale_partitions(spark, output):
    replace_table(
        create_small_dataframe(spark, [(1, "a", 1), (2, "b", 2)], SCHEMA),
        output,
        "part",
    )
    replace_table(create_small_dataframe(spark, [(3, "c", 2)], SCHEMA), output, "part")
    assert read_sorted_rows(spark, output) == [(3, "c", 2)]


def test_append_skips_existing_keys(spark, output):
    append_new(
        create_small_dataframe(spark, [(1, "a", 1)], SCHEMA), output, ["id"], "part"
    )
    append_new(
        create_small_dataframe(spark, [(1, "again", 1), (2, "b", 1)], SCHEMA),
        output,
        ["id"],
        "part",
    )
    assert read_sorted_rows(spark, output) == [(1, "a", 1), (2, "b", 1)]


def test_append_ignores_uncommitted_files_from_failed_run(spark, output, tmp_path):
    df = create_small_dataframe(spark, [(1, "a", 1)], SCHEMA)
    replace_table(df, str(tmp_path / "crashed"), "part")
    shutil.copytree(
        tmp_path / "crashed" / "part=1",
        Path(output, "_temporary/0/task_1_0000_m_000000/part=1"),
    )
    append_new(df, output, ["id"], "part")
    assert read_sorted_rows(spark, output) == [(1, "a", 1)]


def test_upsert_rewrites_only_affected_partitions(spark, output):
    upsert(
        create_small_dataframe(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 2)], SCHEMA),
        output,
        ["id"],
        "part",
    )
    unaffected_files = {
        name for name in list_data_files(output) if name.startswith("part=1")
    }
    for _ in range(2):
        upsert(
            create_small_dataframe(spark, [(2, "new", 2), (4, "d", 3)], SCHEMA),
            output,
            ["id"],
            "part",
        )
    assert read_sorted_rows(spark, output) == [
        (1, "a", 1),
        (2, "new", 2),
        (3, "c", 2),
        (4, "d", 3),
    ]
    assert unaffected_files < list_data_files(output)


def test_upsert_recovers_from_partial_overwrite_without_data_loss(
    spark, output, monkeypatch
):
    upsert(
        create_small_dataframe(spark, [(1, "a", 1), (2, "b", 1)], SCHEMA),
        output,
        ["id"],
        "part",
    )
    updates_df = create_small_dataframe(spark, [(2, "new", 1)], SCHEMA)
    original_replace = sinks.replace_partitions

    def fail_after_partial_overwrite(df, path, partition_by):
        original_replace(df.filter("id = 2"), path, partition_by)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks, "replace_partitions", fail_after_partial_overwrite)
        upsert(updates_df, output, ["id"], "part")
    upsert(updates_df, output, ["id"], "part")
    assert read_sorted_rows(spark, output) == [(1, "a", 1), (2, "new", 1)]


def test_json_files_are_overwritten_and_stage_results_are_cached(spark, output):
    for record in ({"long": "x" * 100}, {"short": 1}):
        write_json(spark, f"{output}/record.json", record)
        assert read_json(spark, f"{output}/record.json") == record
    assert [
        load_or_run_stage(spark, f"{output}/stage.json", lambda value=value: value)
        for value in (1, 2)
    ] == [1, 1]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_duplicate_column_names_get_unique_suffixes():
    assert make_names_unique(["a", "b", "a", "A", "b_1", "b"]) == [
        "a",
        "b",
        "a_1",
        "A_2",
        "b_1",
        "b_2",
    ]
