"""Deduplicate at-least-once streams into tables that store each record exactly once.

A duplicate can arrive arbitrarily late, so no watermark could safely evict its id from Spark's state.
Instead, each micro-batch is deduplicated against the stored rows in the matching date partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.clock import to_date
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.files import make_folder
from riskloom.sources.sinks import append_new, read_table
from riskloom.sources.tables import PREDICTION_LOG, TRANSACTIONS
from riskloom.streaming.runner import CATCH_UP, Pacing, run_queries

LOG_SCHEMA = (
    "log_id bigint, log_date date, logged_at timestamp_ntz, transaction_id string, model_version string, "
    "risk_score double, inference_time_ms double"
)


def store_prediction_log(
    spark: SparkSession, log: str, output: str, pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Append each scoring attempt exactly once: successes to `predictions`, failures to `errors`."""

    def write_attempts(batch: DataFrame, _: int) -> None:
        attempts = checkpoint(
            batch.distinct().withColumn("log_date", to_date("logged_at"))
        )
        has_error = F.col("error_message").isNotNull()
        tables = {
            "predictions": attempts.filter(~has_error).drop("error_message"),
            "errors": attempts.filter(has_error),
        }
        append = partial(append_new, key=["log_id"], partition_by="log_date")
        run_concurrently(
            spark,
            {
                name: partial(append, df, f"{output}/{name}")
                for name, df in tables.items()
            },
        )

    log_stream = PREDICTION_LOG.stream(spark, log, pacing.files_per_batch)
    run_queries(
        {"predictions": log_stream.writeStream.foreachBatch(write_attempts)},
        output,
        pacing,
    )
    return read_table(spark, f"{output}/predictions", LOG_SCHEMA)


def deduplicate_payment_stream(
    spark: SparkSession, transactions_path: str, output: str, pacing: Pacing
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a writer that appends deduplicated payments to `payments`, and a stream that reads that table."""
    path = f"{output}/payments"

    def write_payments(batch: DataFrame, _: int) -> None:
        append_new(
            batch.distinct().withColumn("tx_date", to_date("tx_time")),
            path,
            ["transaction_id"],
            "tx_date",
        )

    make_folder(spark, path)
    transaction_stream = TRANSACTIONS.stream(
        spark, transactions_path, pacing.files_per_batch
    )
    return transaction_stream.writeStream.foreachBatch(
        write_payments
    ), TRANSACTIONS.stream(spark, path)
