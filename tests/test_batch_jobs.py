"""Tests for batch job outputs, incremental loads, idempotency and late-arriving data."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.cli import COMMANDS, build_parser, main
from riskloom.periods import TRAINING_END
from riskloom.plans import exploration, labelling, model_checks, sql
from riskloom.plans.velocity_refresh import refresh_velocity
from riskloom.sources.tables import (
    BASELINE_METRICS,
    BATCH_REQUESTS,
    PREDICTION_LOG,
    SCORE_REQUESTS,
    TRANSACTIONS,
    VERDICTS,
)
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    read_rows,
    records,
    run_sql,
    write_rows,
)


def drop_column(rows, column):
    return [
        {name: value for name, value in row.items() if name != column}
        for row in records(rows)
    ]


def test_writes_chart_data_and_balanced_sample(spark, awkward_dir, output):
    exploration.write_chart_data(spark, TRANSACTIONS.path(awkward_dir), output)
    assert all(
        spark.read.parquet(f"{output}/{name}").count() for name in exploration.CHARTS
    )
    sample_df = exploration.undersample(spark, TRANSACTIONS.path(awkward_dir), output)
    bins = records(spark.read.parquet(f"{output}/balanced_sample_histogram"))
    assert (len(bins), len({(row["bin_low"], row["bin_high"]) for row in bins})) == (
        60,
        30,
    )
    assert sum(row["tx_count"] for row in bins) == sample_df.dropna().count()


def test_merges_out_of_order_and_early_arriving_verdicts(
    spark, awkward_dir, tmp_path, output
):
    transactions = read_rows(TRANSACTIONS, awkward_dir)
    verdicts = read_rows(VERDICTS, awkward_dir)
    labelling.store_transactions(
        spark,
        write_rows(tmp_path / "early.parquet", TRANSACTIONS, transactions[:300]),
        output,
    )
    labelling.merge_verdicts(
        spark, write_rows(tmp_path / "first.parquet", VERDICTS, verdicts[:600]), output
    )
    labelling.store_transactions(spark, TRANSACTIONS.path(awkward_dir), output)
    second_batch_path = write_rows(
        tmp_path / "second.parquet", VERDICTS, verdicts[600:]
    )
    assert_same_rows(
        labelling.merge_verdicts(spark, second_batch_path, output),
        run_sql(sql.MERGE_FRAUD_VERDICTS, awkward_dir),
    )

    files_before = list_data_files(f"{output}/labelled_transactions")
    labelling.merge_verdicts(spark, second_batch_path, output)
    assert list_data_files(f"{output}/labelled_transactions") == files_before
    transaction_ids = {row["transaction_id"] for row in transactions}
    unmatched_verdict_ids = [
        row["verdict_id"]
        for row in records(spark.read.parquet(f"{output}/unmatched_verdicts"))
    ]
    assert len(unmatched_verdict_ids) == len(set(unmatched_verdict_ids))
    assert {
        row["verdict_id"]
        for row in verdicts
        if row["transaction_id"] not in transaction_ids
    } == set(unmatched_verdict_ids)


def test_verdict_merge_fully_reads_and_rewrites_only_affected_partition(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    labelling.store_transactions(spark, TRANSACTIONS.path(awkward_dir), output)
    transaction = read_rows(TRANSACTIONS, awkward_dir)[0]
    files_before = list_data_files(f"{output}/labelled_transactions")
    verdict = {
        "verdict_id": 1,
        "transaction_id": transaction["transaction_id"],
        "decided_at": TRAINING_END,
        "is_fraud": 1,
    }
    input_files = []
    original_rewrite = labelling.rewrite
    monkeypatch.setattr(
        labelling,
        "rewrite",
        lambda df, *args: input_files.extend(df.inputFiles())
        or original_rewrite(df, *args),
    )
    labelling.merge_verdicts(
        spark, write_rows(tmp_path / "one.parquet", VERDICTS, [verdict]), output
    )
    rewritten_files = files_before ^ list_data_files(f"{output}/labelled_transactions")
    for files in (input_files, rewritten_files):
        assert {path.split("/")[-2] for path in files} == {
            f"tx_date={transaction['tx_time']:%F}"
        }


def test_late_transaction_rewrites_only_partitions_within_following_week(
    spark, awkward_dir, tmp_path, output
):
    rows = read_rows(TRANSACTIONS, awkward_dir)
    tx_time = datetime(2025, 6, 5, 3)
    late_transaction = {
        "transaction_id": "late",
        "customer_id": "company",
        "merchant_id": "new",
        "tx_time": tx_time,
        "amount": 1.5,
    }
    refresh_velocity(spark, TRANSACTIONS.path(awkward_dir), output, "monday")
    files_before = list_data_files(f"{output}/velocity")
    late_batch_path = write_rows(
        tmp_path / "late.parquet", TRANSACTIONS, [late_transaction, rows[0]]
    )
    merged_rows = records(refresh_velocity(spark, late_batch_path, output, "tuesday"))

    write_rows(
        TRANSACTIONS.path(str(tmp_path)), TRANSACTIONS, [*rows, late_transaction]
    )
    full_refresh_rows = run_sql(sql.REFRESH_VELOCITY_FEATURES, str(tmp_path))
    assert_same_rows(
        drop_column(merged_rows, "merge_action"),
        drop_column(full_refresh_rows, "merge_action"),
    )
    assert [
        row["transaction_id"]
        for row in merged_rows
        if row["merge_action"] == "inserted"
    ] == ["late"]
    files_after = list_data_files(f"{output}/velocity")
    affected_partitions = {
        f"tx_date={tx_time + timedelta(days):%F}" for days in range(8)
    }
    assert {
        path.split("/")[0] for path in files_before ^ files_after
    } <= affected_partitions

    assert_same_rows(
        refresh_velocity(spark, late_batch_path, output, "tuesday"), merged_rows
    )
    assert list_data_files(f"{output}/velocity") == files_after


def test_drift_report_is_empty_without_baseline(spark, awkward_dir, output):
    report_df = model_checks.check_feature_drift(
        spark, TRANSACTIONS.path(awkward_dir), output, datetime(2000, 1, 1)
    )
    assert report_df.isEmpty()


def test_performance_check_rerun_does_not_duplicate_history_or_alerts(
    spark, awkward_dir, output
):
    input_paths = [
        table.path(awkward_dir)
        for table in (PREDICTION_LOG, VERDICTS, BASELINE_METRICS)
    ]
    report_rows = records(model_checks.check_performance(spark, *input_paths, output))
    recent_df = model_checks.check_performance(
        spark, *input_paths, output, since=datetime(2025, 5, 27, 9)
    )
    assert_same_rows(
        recent_df, [row for row in report_rows if row["log_date"].day >= 27]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/performance_history").select(*recent_df.columns),
        report_rows,
    )
    alerts_df = spark.read.parquet(f"{output}/performance_alerts")
    assert (
        alerts_df.count()
        == sum(len(row["degraded_metrics"]) for row in report_rows)
        > 0
    )


def test_cli_runs_jobs_and_queries(spark, awkward_dir, output, capsys):
    main(["query", "late_night_vs_daytime", "--data", awkward_dir, "--output", output])
    assert spark.read.parquet(f"{output}/late_night_vs_daytime").count() == 2
    common_args = ["--transactions", TRANSACTIONS.path(awkward_dir), "--output", output]
    main(["standardize", *common_args, "--training-end", "2025-06-01"])
    main(["stream-fraud-rate", *common_args, "--files-per-batch", "1"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in ("late_night", "amount_scaled", "window_start")
    )
    assert all(command in build_parser().format_help() for command in COMMANDS)
