"""Idempotent Parquet writers that are safe to rerun after a failure.

Each table is assumed to have one writer at a time. Partition columns are dates or bucket IDs, so
the list of partitions affected by a write is small.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.skew import broadcast_if_small, prefilter
from riskloom.session import checkpoint
from riskloom.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's output table with the given schema, or return an empty DataFrame if it doesn't exist yet."""
    return read_folders(spark, [path], schema)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: str,
    values: Iterable,
) -> DataFrame:
    """Read the given partitions by path. Unlike a filter, this avoids listing files in the other partitions."""
    partition_paths = [
        f"{path}/{partition_by}={_NULL_PARTITION if value is None else value}"
        for value in values
    ]
    return read_folders(spark, partition_paths, schema, basePath=path)


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read the given Parquet directories, skipping any that don't exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    folders = [folder for folder in folders if files.exists(spark, folder)]
    if not folders:
        return (
            spark.range(1)
            .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type])
            .limit(0)
        )
    df = spark.read.schema(struct_type).options(**options).parquet(*folders)
    return df.select(*[f"`{name}`" for name in struct_type.names])


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite the table and return a DataFrame that reads it back.

    With `rebalance=False`, each task writes its rows without a shuffle, which suits tables with few partitions.
    """
    _build_writer(rows, partition_by, rebalance).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    _build_writer(rows, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def append_new(
    rows: DataFrame, path: str, key: Sequence[str], partition_by: str | None = None
) -> None:
    """Append rows whose key is not already in the table. A key must always map to the same partition."""
    if files.exists(rows.sparkSession, path):
        rows = checkpoint(rows)
        rows = rows.join(
            prefilter(
                _read_affected_partitions(rows, path, partition_by), rows, key[0]
            ),
            list(key),
            "left_anti",
        )
    _append(rows, path, partition_by)


def upsert(rows: DataFrame, path: str, key: Sequence[str], partition_by: str) -> None:
    """Insert or update rows by key, rewriting only the affected partitions."""
    spark = rows.sparkSession
    finish_upsert(spark, path, rows.schema, partition_by)
    if not files.exists(spark, path):
        _append(rows, path, partition_by)
        return
    rows = checkpoint(rows)
    if not rows.isEmpty():
        changed_keys_df = broadcast_if_small(rows.select(*key))
        unchanged_df = _read_affected_partitions(rows, path, partition_by).join(
            changed_keys_df, list(key), "left_anti"
        )
        rewrite(unchanged_df.unionByName(rows), path, partition_by)


def rewrite(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a table, or its affected partitions, with `rows`, which may be derived from that same table.

    The overwrite is not atomic, so the new data is first written in full to a staging directory.
    `finish_upsert` can then retry an interrupted overwrite.
    """
    rows.write.mode("overwrite").parquet(f"{path}.upsert/rows")
    files.write_json(rows.sparkSession, f"{path}.upsert/status.json", {"pending": True})
    finish_upsert(rows.sparkSession, path, rows.schema, partition_by)


def finish_upsert(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: str | None = None,
) -> None:
    """Complete any pending upsert or rewrite. Call this before reading a table that the job upserts or rewrites."""
    status_path = f"{path}.upsert/status.json"
    if (
        files.exists(spark, status_path)
        and files.read_json(spark, status_path)["pending"]
    ):
        overwrite = replace_partitions if partition_by else replace_table
        overwrite(read_table(spark, f"{path}.upsert/rows", schema), path, partition_by)
        files.write_json(spark, status_path, {"pending": False})


def distinct_values(rows: DataFrame, partition_column: str) -> list:
    return [value for (value,) in rows.select(partition_column).distinct().collect()]


def _read_affected_partitions(
    rows: DataFrame, path: str, partition_by: str | None
) -> DataFrame:
    if partition_by is None:
        return read_table(rows.sparkSession, path, rows.schema)
    return read_partitions(
        rows.sparkSession,
        path,
        rows.schema,
        partition_by,
        distinct_values(rows, partition_by),
    )


def _append(rows: DataFrame, path: str, partition_by: str | None) -> None:
    # Use a random attempt ID so the commit cannot pick up files left behind by a crashed run.
    writer = _build_writer(rows, partition_by).option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").parquet(path)


def _build_writer(
    rows: DataFrame, partition_by: str | None, rebalance: bool = True
) -> DataFrameWriter:
    """Build a writer for `rows`. Rebalancing avoids small files while still splitting large partitions across tasks."""
    if not partition_by:
        return rows.write
    return (
        rows.hint("rebalance", partition_by) if rebalance else rows
    ).write.partitionBy(partition_by)
