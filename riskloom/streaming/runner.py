"""Helpers for running streaming queries and persisting small amounts of state between micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import session_setting
from riskloom.sources.sinks import read_table, replace_partitions, replace_table, upsert

BATCH = "micro_batch"


@dataclass(frozen=True)
class Pacing:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes all available files and stops, which suits scheduled runs.
    With an `interval`, such as "30 seconds", it keeps running. Jobs that depend on arrival
    order sort within each micro-batch, and expect later files to contain later arrivals.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP = Pacing()


def run_queries(
    writers: Mapping[str, DataStreamWriter], output: str, pacing: Pacing
) -> None:
    """Run named queries, each checkpointed under `output`. A query may read the output of earlier ones."""
    trigger = (
        {"processingTime": pacing.interval}
        if pacing.interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{output}/checkpoints/{name}"
                )
            )
            if not pacing.interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def build_append_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Build an append writer using Spark's file sink, whose metadata log hides files from failed micro-batches."""
    return rows.writeStream.format("parquet").option("path", path)


def build_update_writer(
    updates: DataFrame, write_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes the updated rows of a streaming aggregate to `write_fn`."""

    def write_with_aqe(rows: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful queries, but the writer needs it to size its files.
        with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "true"):
            write_fn(rows, batch_id)

    return updates.writeStream.outputMode("update").foreachBatch(write_with_aqe)


def build_upsert_writer(
    updates: DataFrame, path: str, key: list[str], partition_by: str
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into a table. Rows are totals, so replays are idempotent."""
    return build_update_writer(
        updates, lambda rows, _: upsert(rows, path, key, partition_by)
    )


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten on replay."""
    replace_partitions(rows.withColumn(BATCH, F.lit(batch_id)), path, BATCH)


@dataclass(frozen=True)
class MicroBatchState:
    """Short-lived state, stored as a table so that batch operators can spread a hot key across partitions.

    Even and odd micro-batches write to separate directories, so a replayed micro-batch can still
    read the state written by the previous one.
    """

    spark: SparkSession
    path: str
    schema: str

    def before(self, batch_id: int) -> DataFrame:
        return read_table(self.spark, f"{self.path}/{(batch_id - 1) % 2}", self.schema)

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        replace_table(rows, f"{self.path}/{batch_id % 2}")
