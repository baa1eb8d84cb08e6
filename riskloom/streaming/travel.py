"""Impossible-travel alerts for payments made too far from the customer's last known position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.timeline import deduplicate_payments
from riskloom.functions.clock import HOUR, to_epoch_micros
from riskloom.functions.risk import MAX_POSSIBLE_SPEED_KMH, distance_km
from riskloom.operators.skew import KeySample
from riskloom.operators.windows import SplitWindow
from riskloom.session import checkpoint
from riskloom.sources.keyed_log import KeyedLog
from riskloom.sources.sinks import read_table
from riskloom.sources.tables import TRANSACTIONS
from riskloom.streaming.runner import CATCH_UP, Pacing, run_queries, write_batch

# Column order matters: positions are compared as structs to find the latest one.
_POSITION_COLUMNS = ("tx_time", "transaction_id", "latitude", "longitude")
_POSITION_SCHEMA = "customer_id string, tx_time timestamp_ntz, transaction_id string, latitude double, longitude double"
_ALERT_SCHEMA = "transaction_id string, customer_id string, previous_transaction_id string, distance_km double, speed_kmh double"


def watch_travel(
    spark: SparkSession,
    transactions: str,
    output: str,
    pacing: Pacing = CATCH_UP,
    max_speed_kmh: float = MAX_POSSIBLE_SPEED_KMH,
) -> DataFrame:
    """Append alerts to `travel_alerts` and track each customer's latest position in `last_positions`."""
    alerts_path = f"{output}/travel_alerts"
    position_log = KeyedLog(
        spark,
        f"{output}/last_positions",
        _POSITION_SCHEMA,
        "customer_id",
        _latest_positions,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            deduplicate_payments(
                batch_df, "customer_id", "ingested_at", *_POSITION_COLUMNS
            ).dropna()
        )
        positions_df = incoming_df.unionByName(
            position_log.lookup(incoming_df, batch_id), allowMissingColumns=True
        )
        write_batch(
            detect_impossible_travel(
                positions_df, KeySample.of(incoming_df), max_speed_kmh
            ),
            alerts_path,
            batch_id,
        )
        position_log.append(_latest_positions(incoming_df), batch_id)

    payments_df = TRANSACTIONS.stream(spark, transactions, pacing.files_per_batch)
    run_queries(
        {"travel": payments_df.writeStream.foreachBatch(process_batch)}, output, pacing
    )
    return read_table(spark, alerts_path, _ALERT_SCHEMA)


def detect_impossible_travel(
    sightings: DataFrame, sample: KeySample, max_speed_kmh: float
) -> DataFrame:
    """Return payments that imply a travel speed above `max_speed_kmh`.

    Each payment is compared with the customer's latest payment, by event time, among those ingested before it.
    Stored positions have a null `ingested_at`, so they sort before all incoming rows.
    """
    ingestion_window = SplitWindow(
        ["customer_id"], [to_epoch_micros("ingested_at"), "transaction_id"]
    )
    current = F.struct(*_POSITION_COLUMNS)
    previous = ingestion_window.max_before(current)
    elapsed_hours = (
        to_epoch_micros("tx_time") - to_epoch_micros(previous["tx_time"])
    ) / HOUR
    travel_columns = {
        "previous_transaction_id": previous["transaction_id"],
        "distance_km": distance_km(previous, current),
        "speed_kmh": F.when(
            elapsed_hours > 0, distance_km(previous, current) / elapsed_hours
        ),
    }
    travel_df = ingestion_window.with_columns(sightings, travel_columns, sample)
    return travel_df.filter(F.col("speed_kmh") > max_speed_kmh).select(
        "transaction_id", "customer_id", *travel_columns
    )


def _latest_positions(sightings: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_POSITION_COLUMNS)).alias("latest")
    return (
        sightings.groupBy("customer_id").agg(latest).select("customer_id", "latest.*")
    )
