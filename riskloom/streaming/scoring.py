"""Streaming scoring service: validate requests, serve retries from the cache, score, decide and log."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import to_date, hour_start, timestamp_literal
from riskloom.models.ensemble import FraudEnsemble
from riskloom.monitoring.drift import BIN_COUNTS, DriftBaseline, baseline_path
from riskloom.serving.cache import add_cache_hits, get_unexpired_cache_entries
from riskloom.serving.requests import (
    accepted_requests,
    check_requests,
    rejected_requests,
)
from riskloom.serving.scoring import ANSWER_COLUMNS, ANSWER_SCHEMA, score_requests
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.sinks import read_table, replace_table
from riskloom.sources.tables import SCORE_REQUESTS
from riskloom.streaming.live_history import LiveHistory
from riskloom.streaming.runner import (
    CATCH_UP,
    MicroBatchState,
    Pacing,
    run_queries,
    write_batch,
)

_RESPONSE_SCHEMA = (
    f"request_id bigint, transaction_id string, cache_hit boolean, {ANSWER_SCHEMA}"
)
_CACHE_SCHEMA = f"request_id bigint, transaction_id string, received_at timestamp_ntz, {ANSWER_SCHEMA}"


def score_stream(
    spark: SparkSession,
    requests: str,
    history: str,
    model: str,
    output: str,
    pacing: Pacing = CATCH_UP,
) -> DataFrame:
    """Score valid requests using a published history and a saved ensemble, and write the results to `responses`.

    An unseen transaction is added to the history on its first request, so later requests see a burst
    regardless of micro-batch boundaries. Every micro-batch also appends to `errors`, `prediction_log`,
    `served_features` and `counters`, and updates the daily stability index in `feature_drift`.
    """
    service = _ScoringService(
        spark,
        output,
        history,
        FraudEnsemble.load(spark, model),
        DriftBaseline.load(spark, baseline_path(model)),
        MicroBatchState(spark, f"{output}/answer_cache", _CACHE_SCHEMA),
    )
    checked_requests = check_requests(
        SCORE_REQUESTS.stream(spark, requests, pacing.files_per_batch)
    )
    run_queries(
        {"scoring": checked_requests.writeStream.foreachBatch(service.answer)},
        output,
        pacing,
    )
    return read_table(spark, f"{output}/responses", _RESPONSE_SCHEMA)


@dataclass(frozen=True)
class _ScoringService:
    spark: SparkSession
    output: str
    published_history: str
    model: FraudEnsemble
    baseline: DriftBaseline
    cache: MicroBatchState

    def answer(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        checked_requests = checkpoint(batch)
        cached = self.cache.before(batch_id)
        incoming = accepted_requests(checked_requests).withColumn("is_new", F.lit(True))
        requests = incoming.unionByName(
            cached.drop(*ANSWER_COLUMNS), allowMissingColumns=True
        )
        requests = checkpoint(add_cache_hits(requests))
        history = LiveHistory(
            self.spark, self.published_history, f"{self.output}/live_history", batch_id
        )
        cache_misses = checkpoint(
            history.mark_new_payments(requests.filter("is_new and not cache_hit"))
        )
        scored = checkpoint(
            score_requests(cache_misses, history.of(cache_misses), self.model)
        )

        results = scored.select(*cached.columns).unionByName(cached)
        results = results.select(
            F.col("request_id").alias("answered_by"), *ANSWER_COLUMNS
        )
        responses = requests.join(results, "answered_by")
        errors = rejected_requests(checked_requests)
        tables = {
            "responses": responses.filter("is_new").select(
                "request_id", "transaction_id", "cache_hit", *ANSWER_COLUMNS
            ),
            "errors": errors,
            "prediction_log": _build_log_entries(scored, time.monotonic() - start_time),
            "counters": _compute_batch_counters(requests.filter("is_new"), errors),
            "served_features": scored.select("request_id", *self.model.features),
        }
        writes = {
            name: partial(write_batch, df, f"{self.output}/{name}", batch_id)
            for name, df in tables.items()
        }
        writes["cache"] = partial(
            self.cache.leave,
            get_unexpired_cache_entries(responses).select(*cached.columns),
            batch_id,
        )
        writes["history"] = partial(history.remember, cache_misses)
        writes["drift"] = partial(self.update_drift, scored, batch_id)
        run_concurrently(self.spark, writes)

    def update_drift(self, scored: DataFrame, batch_id: int) -> None:
        """Recompute drift from each day's cumulative bin counts. State grows only with the number of days."""
        served = scored.withColumn("request_date", to_date("received_at"))
        batch_counts = self.baseline.bin_counts(
            served, self.model.features, "request_date"
        )
        counts_state = MicroBatchState(
            self.spark,
            f"{self.output}/drift_counts",
            batch_counts.schema.toNullable().toDDL(),
        )
        sums = [F.sum(name).alias(name) for name in ("current_count", *BIN_COUNTS)]
        counts_state.leave(
            batch_counts.union(counts_state.before(batch_id))
            .groupBy("feature", "request_date")
            .agg(*sums),
            batch_id,
        )
        replace_table(
            self.baseline.stability_of(counts_state.before(batch_id + 1)),
            f"{self.output}/feature_drift",
        )


def _build_log_entries(scored: DataFrame, elapsed_seconds: float) -> DataFrame:
    """Build prediction log rows for the monitoring jobs. Each request's latency is that of its whole micro-batch."""
    return scored.select(
        F.col("request_id").alias("log_id"),
        timestamp_literal(datetime.now(UTC).replace(tzinfo=None)).alias("logged_at"),
        "transaction_id",
        "model_version",
        F.col("probability").alias("risk_score"),
        F.lit(1000 * elapsed_seconds).alias("inference_time_ms"),
        F.lit(None).cast("string").alias("error_message"),
    )


def _compute_batch_counters(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Count this micro-batch's predictions, cache hits and errors per hour of arrival."""
    cache_hit = F.col("cache_hit")
    return (
        requests.unionByName(errors, allowMissingColumns=True)
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            F.count_if(~cache_hit).alias("prediction_count"),
            F.count_if(cache_hit).alias("cache_hit_count"),
            F.count_if(cache_hit.isNull()).alias("error_count"),
        )
    )
