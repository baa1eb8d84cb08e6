"""Read and write small files, such as configs and markers, through the Hadoop FileSystem API."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write a JSON document to a temporary file, then rename it so readers never see a partial write."""
    write_bytes(spark, f"{path}.draft", json.dumps(record, indent=2).encode())
    file_system, hadoop_path = locate(spark, path)
    _, temp_path = locate(spark, f"{path}.draft")
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def load_or_run_stage(
    spark: SparkSession, path: str, run_stage: Callable[[], Any]
) -> Any:
    """Return the stage result saved at `path`, running the stage and saving its result first if none exists."""
    if not exists(spark, path):
        write_json(spark, path, run_stage())
    return read_json(spark, path)
