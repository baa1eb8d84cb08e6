"""Incrementally refresh the velocity table so it matches a full rebuild, rewriting only affected partitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.timeline import PAYMENT_COLUMNS, deduplicate_payments
from riskloom.features.velocity import (
    WINDOW_FEATURE_TYPES,
    WINDOW_HOURS,
    WINDOW_SCHEMA,
    add_velocity_features,
)
from riskloom.functions.clock import to_date
from riskloom.operators.skew import KeySample, prefilter
from riskloom.session import checkpoint
from riskloom.sources.sinks import (
    distinct_values,
    finish_upsert,
    read_partitions,
    read_table,
    upsert,
)
from riskloom.sources.tables import TRANSACTIONS

VELOCITY_SCHEMA = (
    "transaction_id string, customer_id string, merchant_id string, tx_time timestamp_ntz, amount double, "
    f"{WINDOW_SCHEMA}, velocity_acceleration double, inserted_by string, updated_by string, tx_date date"
)
_WIDEST_COUNT = f"tx_count_{max(WINDOW_HOURS)}h"
_REACH_DAYS = max(WINDOW_HOURS) // 24


def refresh_velocity(
    spark: SparkSession, transactions: str, output: str, load_id: str
) -> DataFrame:
    """Merge a load of transactions into the `velocity` table. Idempotent for a given `load_id`."""
    return upsert_velocity_features(
        TRANSACTIONS.read(spark, transactions), output, load_id
    )


def upsert_velocity_features(
    incoming_df: DataFrame, output: str, load_id: str
) -> DataFrame:
    """Upsert new payments and the existing payments whose windows include them, then return the full table.

    A payment affects the following week and depends on the preceding week, so only those date
    partitions are read. `merge_action` shows whether this load inserted, updated or left each row unchanged.
    """
    spark = incoming_df.sparkSession
    path = f"{output}/velocity"
    finish_upsert(spark, path, VELOCITY_SCHEMA, "tx_date")
    incoming_df = incoming_df.withColumn("tx_date", to_date("tx_time"))
    date_offsets = [timedelta(days) for days in range(-_REACH_DAYS, _REACH_DAYS + 1)]
    dates = sorted(
        {
            date + offset
            for date in distinct_values(incoming_df, "tx_date")
            for offset in date_offsets
        }
    )
    existing_df = read_partitions(spark, path, VELOCITY_SCHEMA, "tx_date", dates)

    # Drop duplicates and already stored payments by ID, with partitions sized for both inputs combined.
    key = "transaction_id"
    key_sample = KeySample.of(incoming_df.select(key).union(existing_df.select(key)))
    unmatched_df = key_sample.spread(incoming_df, key).join(
        key_sample.spread(existing_df, key), key, "left_anti"
    )
    new_df = deduplicate_payments(unmatched_df, *PAYMENT_COLUMNS, "tx_date")
    new_df = checkpoint(new_df.withColumn("inserted_by", F.lit(load_id)))
    history_df = prefilter(existing_df, new_df, "customer_id").select(
        *new_df.columns, F.col(_WIDEST_COUNT).alias("stored_count")
    )
    # Rows at the start of the date range have truncated windows here, so their count cannot have increased.
    changed_df = (
        add_velocity_features(
            new_df.withColumn("is_new", F.lit(True)).unionByName(
                history_df, allowMissingColumns=True
            )
        )
        .filter(F.col("is_new") | (F.col(_WIDEST_COUNT) > F.col("stored_count")))
        .withColumn("updated_by", F.lit(load_id))
    )
    upsert(changed_df.select(*existing_df.columns), path, ["transaction_id"], "tx_date")

    merge_action = F.when(F.col("inserted_by") == load_id, "inserted").when(
        F.col("updated_by") == load_id, "updated"
    )
    return read_table(spark, path, VELOCITY_SCHEMA).select(
        "transaction_id",
        "customer_id",
        "tx_time",
        *WINDOW_FEATURE_TYPES,
        "velocity_acceleration",
        merge_action.otherwise("unchanged").alias("merge_action"),
    )
