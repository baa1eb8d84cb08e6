"""How the corpus operators run: Arrow functions over bounded slices, stored intermediates, checked broadcasts."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    byte_lengths,
    columns_to_numpy,
    run_offsets,
    slice_by_budget,
)
from riskloom.session import scratch_folder, session_setting
from riskloom.sources.files import locate, write_bytes

# Functions see about this much text at a time, which keeps their working arrays in the processor's cache.
SLICE_BYTES = 1 << 19
# Spark's default batch is far larger, and the JVM and the worker each hold on to buffers of several times that size.
ARROW_BATCH_BYTES = 2 << 20
MAX_BROADCAST_BYTES = 32 << 20
# Two numbers that name a row by its id and content, also where ids are null or repeat.
ROW_KEY = ["row_id", "row_hash"]

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_prepared_app_ids: set[str] = set()


def row_key(row_id: Column, *content: Column) -> list[Column]:
    return [
        F.coalesce(row_id.cast("long"), F.lit(0)).alias("row_id"),
        F.xxhash64(row_id, *content).alias("row_hash"),
    ]


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder inside the shared one, which goes when the application ends."""
    folder = scratch_folder(spark, purpose)
    file_system, location = locate(spark, folder)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return folder


@contextmanager
def table_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """A Parquet writer whose shuffle files are released as soon as it has written, as nothing needs them."""
    with session_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        yield rows.write.format("parquet").option(
            "parquet.block.size", 16 << 20
        ).option("compression", "zstd")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    with table_writer(rows) as writer:
        writer.save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into the shared folder. Unlike a checkpoint, the result is compressed and columnar."""
    return write_table(rows, f"{create_temp_dir(rows.sparkSession, 'corpus')}/rows")


def fits_broadcast(rows: DataFrame, row_bytes: Column | int) -> bool:
    return (rows.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Measure stored rows and mark them for a broadcast if they fit; otherwise their join shuffles."""
    return F.broadcast(rows) if fits_broadcast(rows, row_bytes) else rows


def bounded_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """At most `size` rows, chosen by the hash of a key, without sorting more than a few times as many."""
    ticket = F.pmod(F.xxhash64(key), F.lit(1 << 62))
    return (
        rows.filter(ticket <= 2 * size / max(rows.count(), 1) * (1 << 62))
        .orderBy(ticket)
        .limit(size)
    )


def prepare_workers(spark: SparkSession) -> None:
    """Send the workers this library, and from now on small Arrow batches, unless the session has chosen a size."""
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def _ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors. A zipped one came by `--py-files` and already is."""
    context = spark.sparkContext
    if context.applicationId in _prepared_app_ids or not _PACKAGE.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    path = f"{create_temp_dir(spark, 'code')}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, content.getvalue())
    context.addPyFile(path)
    _prepared_app_ids.add(context.applicationId)


def sliced_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """An Arrow UDF that calls `function` on slices of rows, cut by the size of its first argument."""
    prepare_workers(spark)

    def over_slices(*columns):
        first = columns[0]
        is_list = pa.types.is_list(first.type)
        sizes = (
            pc.list_value_length(first).fill_null(0).to_numpy()
            if is_list
            else byte_lengths(first)
        )
        slices = slice_by_budget(sizes, SLICE_BYTES)
        return pa.concat_arrays(
            [
                function(*(column[start:end] for column in columns))
                for start, end in slices
            ]
        )

    over_slices.__name__ = _get_function_name(function)
    return F.arrow_udf(over_slices, returns)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` with this library on the executors."""
    prepare_workers(rows.sparkSession)

    def over_batches(batches):
        yield from function(batches)

    over_batches.__name__ = _get_function_name(function)
    return rows.mapInArrow(over_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `function(batch, offsets)` on batches of whole groups, which the caller must have bounded in size.

    Unlike `applyInArrow`, this costs nothing per group. The keys are integers without nulls.
    """

    def over_groups(batches):
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            offsets = run_offsets(*columns_to_numpy(batch, *keys))[:-1]
            if offsets[-1]:
                yield from function(batch.slice(0, offsets[-1]), offsets)
            unfinished = [batch.slice(offsets[-1])]
        for batch in unfinished:
            yield from function(batch, np.array([0, len(batch)]))

    over_groups.__name__ = _get_function_name(function)
    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), over_groups, schema
    )


def _get_function_name(function: Callable) -> str:
    """What query plans call a function or a `partial` of it."""
    return getattr(function, "func", function).__name__.lstrip("_")
