"""Track live precision and recall from predictions and verdicts that arrive in any order.

A verdict can arrive weeks after its prediction and be overturned even later, which rules out a
watermarked stream-stream join. Both sides are persisted instead. For the transactions in each
micro-batch, the previous confusion counts are retracted and the updated counts are added.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.labels import CONFUSION_CELLS, confusion_metrics
from riskloom.monitoring.outcomes import (
    get_labelled_predictions,
    latest_verdicts,
    scored_attempts,
)
from riskloom.monitoring.performance import compute_confusion_counts
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.keyed_log import KeyedLog
from riskloom.sources.sinks import read_table, upsert
from riskloom.sources.tables import PREDICTION_LOG, VERDICTS
from riskloom.streaming.runner import CATCH_UP, MicroBatchState, Pacing, run_queries

_DAILY_KEYS = ["model_version", "log_date"]
_RATES = ("precision", "recall", "f1_score")
_COUNTS_SCHEMA = (
    "model_version string, log_date date, tp bigint, fp bigint, tn bigint, fn bigint"
)
_METRICS_SCHEMA = f"{_COUNTS_SCHEMA}, precision double, recall double, f1_score double"


def track_performance(
    spark: SparkSession, log: str, verdicts: str, output: str, pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Maintain confusion counts, precision, recall and F1 per model and day in `daily_performance`."""
    attempts = PREDICTION_LOG.stream(spark, log, pacing.files_per_batch).drop(
        "error_message"
    )
    events = attempts.unionByName(
        VERDICTS.stream(spark, verdicts, pacing.files_per_batch),
        allowMissingColumns=True,
    )
    run_queries(
        {
            "performance": events.writeStream.foreachBatch(
                partial(_apply_events, output)
            )
        },
        output,
        pacing,
    )
    return read_table(spark, f"{output}/daily_performance", _METRICS_SCHEMA)


def _apply_events(output: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    events = checkpoint(batch)
    incoming = {
        "predictions": scored_attempts(events).distinct(),
        "verdicts": latest_verdicts(events.filter(F.col("verdict_id").isNotNull())),
    }
    logs = {
        name: KeyedLog(
            spark, f"{output}/{name}", df.schema.toNullable().toDDL(), "transaction_id"
        )
        for name, df in incoming.items()
    }
    previous = {
        name: checkpoint(log.lookup(events, batch_id)) for name, log in logs.items()
    }
    updated = {name: previous[name].unionByName(incoming[name]) for name in incoming}
    added, retracted = (
        compute_confusion_counts(
            get_labelled_predictions(*tables.values()), *_DAILY_KEYS
        )
        for tables in (updated, previous)
    )
    deltas = checkpoint(
        added.unionByName(
            retracted.withColumns({cell: -F.col(cell) for cell in CONFUSION_CELLS})
        )
    )
    counts_state = MicroBatchState(spark, f"{output}/counts", _COUNTS_SCHEMA)
    totals = _sum_confusion_counts(deltas.unionByName(counts_state.before(batch_id)))
    writes = {
        name: partial(log.append, incoming[name], batch_id)
        for name, log in logs.items()
    }
    run_concurrently(
        spark, {**writes, "counts": partial(counts_state.leave, totals, batch_id)}
    )

    affected_totals = totals.join(
        checkpoint(deltas.select(*_DAILY_KEYS)), _DAILY_KEYS, "left_semi"
    )
    rates = {name: rate for name, rate in confusion_metrics().items() if name in _RATES}
    metrics = affected_totals.withColumns(
        {**rates, "month": F.trunc("log_date", "month")}
    )
    upsert(metrics, f"{output}/daily_performance", _DAILY_KEYS, "month")


def _sum_confusion_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAILY_KEYS).agg(
        *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
    )
