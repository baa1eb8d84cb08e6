"""Helpers for small reports: top-N rankings and fixed sets of summary rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, alias_columns


def rank_top_n(
    df: DataFrame, n: int, order_by: Sequence[ColumnLike], rank_col: str
) -> DataFrame:
    """Return the top `n` rows, ranked from 1. The limit is applied first to keep the unpartitioned window small."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one output row per mapping of aggregates in a single pass, even if `df` is empty."""
    return df.agg(
        F.array(*[F.struct(*alias_columns(spec)) for spec in row_specs]).alias("lines")
    ).select(F.inline("lines"))
