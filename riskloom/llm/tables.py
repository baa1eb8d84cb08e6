"""Reader for the corpus tables, listed below with their columns.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic
benchmark      item_id, text
pages          page_id, url, html
embeddings     vec_id, embedding, label
conversations  conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
