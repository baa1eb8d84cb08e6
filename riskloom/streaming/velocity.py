"""Streaming velocity features, computed for each payment from previously ingested payments.

Recent partitions of the feature table serve as the state. Each micro-batch reads only the dates within
`RETENTION` of its ingestion times, filtered to its own customers. Older activity is ignored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.timeline import PAYMENT_COLUMNS, deduplicate_payments
from riskloom.features.velocity import WINDOW_FEATURE_TYPES, WINDOW_HOURS, WINDOW_SCHEMA
from riskloom.functions.clock import MINUTE, to_date, to_epoch_micros
from riskloom.operators.skew import prefilter
from riskloom.session import checkpoint
from riskloom.sources.sinks import (
    append_new,
    distinct_values,
    read_partitions,
    read_table,
)
from riskloom.sources.tables import TRANSACTIONS
from riskloom.streaming.arrival_windows import RETENTION, add_window_features_at_arrival
from riskloom.streaming.runner import CATCH_UP, Pacing, run_queries

LATENESS_THRESHOLD = 5 * MINUTE

_ACTIVITY_COLUMNS = (*PAYMENT_COLUMNS, "ingested_at")
_SCHEMA = (
    "transaction_id string, customer_id string, merchant_id string, tx_time timestamp_ntz, amount double, "
    f"ingested_at timestamp_ntz, is_late boolean, {WINDOW_SCHEMA}, tx_date date"
)


def stream_velocity(
    spark: SparkSession, transactions: str, output: str, pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Append each payment's features to `velocity` exactly once.

    Late payments count toward the features of payments ingested after them, but existing rows are not updated.
    """
    path = f"{output}/velocity"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = checkpoint(deduplicate_payments(batch_df, *_ACTIVITY_COLUMNS))
        recent_df = read_partitions(
            spark, path, _SCHEMA, "tx_date", _get_lookback_dates(incoming_df)
        )
        history_df = prefilter(recent_df, incoming_df, "customer_id").select(
            *_ACTIVITY_COLUMNS
        )
        features_df = add_window_features_at_arrival(
            incoming_df,
            checkpoint(history_df.join(incoming_df, "transaction_id", "left_anti")),
        )
        derived_columns = {
            "is_late": to_epoch_micros("ingested_at") - to_epoch_micros("tx_time")
            > LATENESS_THRESHOLD,
            "tx_date": to_date("tx_time"),
        }
        append_new(
            features_df.withColumns(derived_columns),
            path,
            ["transaction_id"],
            "tx_date",
        )

    payments_df = TRANSACTIONS.stream(spark, transactions, pacing.files_per_batch)
    run_queries(
        {"velocity": payments_df.writeStream.foreachBatch(process_batch)},
        output,
        pacing,
    )
    velocity_df = read_table(spark, path, _SCHEMA)
    return velocity_df.select(
        "transaction_id", "customer_id", "tx_time", "is_late", *WINDOW_FEATURE_TYPES
    )


def _get_lookback_dates(incoming_df: DataFrame) -> list[date]:
    """Return the dates within both the retention period and the longest window of any incoming payment."""
    lookback_start = F.greatest(
        F.col("ingested_at") - RETENTION,
        F.col("tx_time") - timedelta(hours=max(WINDOW_HOURS)),
    )
    ranges_df = incoming_df.select(
        to_date(lookback_start).alias("first"), to_date("tx_time").alias("last")
    ).distinct()
    dates_df = ranges_df.filter("first <= last").select(
        F.explode(F.sequence("first", "last")).alias("date")
    )
    return distinct_values(dates_df, "date")
