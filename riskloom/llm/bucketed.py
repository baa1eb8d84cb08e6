"""Parquet tables bucketed by key, so joins on that key do not shuffle them and point lookups read one file.

Spark reads bucketing metadata only from its catalog. These tables are temporarily registered as external tables
under unique names, so they need no persistent metastore and can be reopened from the directory alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.execution import table_writer
from riskloom.session import session_setting
from riskloom.sources.files import locate, read_bytes, write_bytes

_BUCKET_COUNT_FILE = "_buckets"


def write_deduplicated(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Deduplicate by `key` and write to a new directory, with a single shuffle and one file per bucket."""
    spark = df.sparkSession
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", str(num_buckets)),
        _temporary_table(spark) as table_name,
        table_writer(df.dropDuplicates([key])) as writer,
    ):
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, path=_qualify_path(spark, path)
        )
    write_bytes(spark, f"{path}/{_BUCKET_COUNT_FILE}", str(num_buckets).encode())


def read_bucketed(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    num_buckets = int(read_bytes(spark, f"{path}/{_BUCKET_COUNT_FILE}"))
    with _temporary_table(spark) as table_name:
        ddl = f"create table {table_name} ({schema}) using parquet clustered by ({key}) into {num_buckets} buckets"
        spark.sql(ddl + " location {path}", path=_qualify_path(spark, path))
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its files.
        spark.sql(f"drop table if exists {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    file_system, location = locate(spark, path)
    return file_system.makeQualified(location).toString()
