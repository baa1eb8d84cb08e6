"""Standalone stages of the request stream: retry deduplication, profile enrichment and drift monitoring."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.store import join_profiles, compute_customer_stats
from riskloom.features.timeline import deduplicate_payments, is_before
from riskloom.features.wide import merchant_statistics
from riskloom.functions.clock import to_date, timestamp_literal
from riskloom.functions.columns import to_ddl
from riskloom.monitoring.drift import DriftBaseline, baseline_path
from riskloom.serving.cache import add_cache_hits, get_unexpired_cache_entries
from riskloom.serving.requests import valid_requests
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.keyed_log import KeyedLog
from riskloom.sources.sinks import read_table
from riskloom.sources.tables import SCORE_REQUESTS, TRANSACTIONS
from riskloom.streaming.runner import (
    CATCH_UP,
    MicroBatchState,
    Pacing,
    run_queries,
    build_upsert_writer,
    write_batch,
)

_DEDUPLICATED_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, transaction_id string, amount double"
)
_ENRICHED_COLUMN_TYPES = {
    "request_id": "bigint",
    "transaction_id": "string",
    "customer_tx_count": "bigint",
    "customer_amount_mean": "double",
    "amount_vs_personal_avg": "double",
    "amount_zscore": "double",
    "merchant_tx_count": "bigint",
    "merchant_fraud_rate": "double",
    "is_new_merchant": "int",
}


def drop_retries(
    spark: SparkSession, requests: str, output: str, pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Append each valid request to `passed_requests` unless its transaction was emitted in the last five minutes.

    `dropDuplicatesWithinWatermark` only evicts ids between micro-batches, so its result
    would depend on the micro-batch boundaries.
    """
    path = f"{output}/passed_requests"
    state = MicroBatchState(spark, f"{output}/recently_passed", _DEDUPLICATED_SCHEMA)

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        cached = state.before(batch_id)
        incoming = batch.select(*cached.columns).withColumn("is_new", F.lit(True))
        flagged = checkpoint(
            add_cache_hits(incoming.unionByName(cached, allowMissingColumns=True))
        )
        write_batch(
            flagged.filter("is_new and not cache_hit").select(*cached.columns),
            path,
            batch_id,
        )
        state.leave(
            get_unexpired_cache_entries(flagged).select(*cached.columns), batch_id
        )

    valid_stream = valid_requests(
        SCORE_REQUESTS.stream(spark, requests, pacing.files_per_batch)
    )
    run_queries(
        {"passed_requests": valid_stream.writeStream.foreachBatch(deduplicate_batch)},
        output,
        pacing,
    )
    return read_table(spark, path, _DEDUPLICATED_SCHEMA)


def publish_profiles(
    spark: SparkSession, transactions: str, output: str, as_of: datetime
) -> str:
    """Write statistics for the payments ingested before `as_of` and return the directory for `enrich_requests`."""
    ingested = TRANSACTIONS.read(spark, transactions).filter(
        F.col("ingested_at") < timestamp_literal(as_of)
    )
    payments = checkpoint(
        deduplicate_payments(
            ingested, "customer_id", "merchant_id", "amount", "is_fraud"
        )
    )
    stats_by_key = {
        "customer_id": compute_customer_stats(payments),
        "merchant_id": merchant_statistics(payments),
    }
    profiles_dir = f"{output}/profiles"
    writes = {
        key: partial(KeyedLog.publish, df, f"{profiles_dir}/by_{key}", key)
        for key, df in stats_by_key.items()
    }
    run_concurrently(spark, writes)
    return profiles_dir


def enrich_requests(
    spark: SparkSession,
    requests: str,
    profiles: str,
    output: str,
    pacing: Pacing = CATCH_UP,
) -> DataFrame:
    """Append each valid request, with its customer's and merchant's statistics, to `enriched_requests`."""
    profile_tables = [
        KeyedLog.open(spark, f"{profiles}/by_{key}")
        for key in ("customer_id", "merchant_id")
    ]
    path = f"{output}/enriched_requests"

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(batch)
        enriched = join_profiles(
            incoming, *(table.lookup(incoming) for table in profile_tables)
        )
        write_batch(enriched.select(*_ENRICHED_COLUMN_TYPES), path, batch_id)

    valid_stream = valid_requests(
        SCORE_REQUESTS.stream(spark, requests, pacing.files_per_batch)
    )
    run_queries(
        {"enriched_requests": valid_stream.writeStream.foreachBatch(enrich_batch)},
        output,
        pacing,
    )
    return read_table(spark, path, to_ddl(_ENRICHED_COLUMN_TYPES))


def publish_amount_baseline(
    spark: SparkSession, transactions: str, output: str, training_end: datetime
) -> str:
    """Save the distribution of positive amounts in the training period and return its path for `watch_amounts`."""
    history = TRANSACTIONS.read(spark, transactions).filter(
        is_before(training_end) & (F.col("amount") > 0)
    )
    DriftBaseline.fit(deduplicate_payments(history, "amount"), ["amount"]).save(
        spark, baseline_path(output)
    )
    return baseline_path(output)


def watch_amounts(
    spark: SparkSession,
    requests: str,
    baseline: str,
    output: str,
    pacing: Pacing = CATCH_UP,
) -> DataFrame:
    """Upsert the daily population stability index (PSI) of request amounts and its alert flag into `amount_drift`."""
    valid_stream = valid_requests(
        SCORE_REQUESTS.stream(spark, requests, pacing.files_per_batch)
    )
    daily_drift = (
        DriftBaseline.load(spark, baseline)
        .stability(
            valid_stream.withColumn("request_date", to_date("received_at")),
            ["amount"],
            "request_date",
        )
        .select(
            "request_date",
            F.col("current_count").alias("request_count"),
            "psi",
            "drift_detected",
        )
        .withColumn("month", F.trunc("request_date", "month"))
    )
    path = f"{output}/amount_drift"
    run_queries(
        {
            "amount_drift": build_upsert_writer(
                daily_drift, path, ["request_date"], "month"
            )
        },
        output,
        pacing,
    )
    return read_table(spark, path, daily_drift.schema).drop("month")
