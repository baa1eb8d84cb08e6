"""Running totals over the transaction stream, kept in Spark's state store and upserted into tables.

Late rows must be counted no matter how late they arrive, so these aggregates have no watermark.
Time window state grows only with the date range covered, by a few dozen rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.store import build_current_profiles
from riskloom.functions.clock import HOUR, MINUTE, to_date, hour_start, to_epoch_micros
from riskloom.functions.labels import fraud_count, fraud_rate, labelled_count
from riskloom.functions.numbers import total
from riskloom.sources.keyed_log import KeyedLog
from riskloom.sources.sinks import read_table
from riskloom.sources.tables import TRANSACTIONS
from riskloom.streaming.deliveries import deduplicate_payment_stream
from riskloom.streaming.runner import (
    BATCH,
    CATCH_UP,
    Pacing,
    build_append_writer,
    run_queries,
    build_update_writer,
    build_upsert_writer,
)

# Grace period between the end of an hourly window and when it closes.
WINDOW_CLOSE_DELAY = 5 * MINUTE


def track_fraud_rate(
    spark: SparkSession,
    transactions: str,
    output: str,
    pacing: Pacing = CATCH_UP,
    length: str = "1 hour",
    slide: str = "30 minutes",
) -> DataFrame:
    """Maintain volume, fraud rate and mean amount per sliding window in `window_metrics`, without deduplication."""
    metrics = (
        TRANSACTIONS.stream(spark, transactions, pacing.files_per_batch)
        .groupBy(F.window("tx_time", length, slide))
        .agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.count("*").alias("row_count"),
            labelled_count().alias("labelled_count"),
            fraud_count().alias("fraud_count"),
            fraud_rate().alias("fraud_rate"),
            F.avg("amount").alias("avg_amount"),
        )
        .drop("window")
        .withColumn("month", F.trunc(to_date("window_start"), "month"))
    )
    path = f"{output}/window_metrics"
    run_queries(
        {
            "window_metrics": build_upsert_writer(
                metrics, path, ["window_start"], "month"
            )
        },
        output,
        pacing,
    )
    return read_table(spark, path, metrics.schema).drop("month")


def close_hours(
    spark: SparkSession, transactions: str, output: str, pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Maintain `hourly_totals`, and route payments that arrive after their window closes to `late_payments`.

    Lateness is based on each payment's ingestion time, so it doesn't depend on micro-batch boundaries,
    and the on-time totals of a closed window never change.
    """
    payments_writer, payments = deduplicate_payment_stream(
        spark, transactions, output, pacing
    )
    is_late = (
        to_epoch_micros("ingested_at") - to_epoch_micros(hour_start("tx_time"))
        > HOUR + WINDOW_CLOSE_DELAY
    )
    totals = (
        payments.withColumn("is_late", is_late)
        .groupBy(hour_start("tx_time").alias("hour_start"))
        .agg(
            F.count_if(~F.col("is_late")).alias("on_time_count"),
            total(F.when(~F.col("is_late"), F.col("amount"))).alias("on_time_amount"),
            F.count_if("is_late").alias("late_count"),
            total(F.when(F.col("is_late"), F.col("amount"))).alias("late_amount"),
        )
        .withColumn("month", F.trunc(to_date("hour_start"), "month"))
    )
    writers = {
        "payments": payments_writer,
        "late_payments": build_append_writer(
            payments.filter(is_late), f"{output}/late_payments"
        ),
        "hourly_totals": build_upsert_writer(
            totals, f"{output}/hourly_totals", ["hour_start"], "month"
        ),
    }
    run_queries(writers, output, pacing)
    return read_table(spark, f"{output}/hourly_totals", totals.schema).drop("month")


def maintain_profiles(
    spark: SparkSession, transactions: str, output: str, pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Maintain the `profiles` table for every customer and merchant from deduplicated payments."""
    payments_writer, payments = deduplicate_payment_stream(
        spark, transactions, output, pacing
    )
    updates = build_current_profiles(payments)
    schema = f"{updates.schema.toNullable().toDDL()}, {BATCH} bigint"
    profiles = KeyedLog(
        spark, f"{output}/profiles", schema, "entity_id", _latest_profiles
    )

    def write_profiles(batch: DataFrame, batch_id: int) -> None:
        profiles.append(
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id
        )

    run_queries(
        {
            "payments": payments_writer,
            "profiles": build_update_writer(updates, write_profiles),
        },
        output,
        pacing,
    )
    return profiles.rows().drop(BATCH)


def _latest_profiles(versions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*versions.columns), BATCH).alias("latest")
    return versions.groupBy("entity_type", "entity_id").agg(latest).select("latest.*")
