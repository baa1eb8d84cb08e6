"""Partition each bucket's pairwise comparisons into tiles, so no task holds more than two of its blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import columns_to_numpy

# A tile compares the rows in block `low` with the rows in block `high` of the same bucket.
TILE_KEYS = ["bucket", "low", "high"]


def block_count(row_count: Column, rows_per_block: int) -> Column:
    return F.ceil(row_count / rows_per_block).cast("int")


def assign_block(key: Column | str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks).cast("int")


def replicate_to_tiles(
    df: DataFrame, block: Column, opposite_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile that pairs its block with one of the first `opposite_blocks` blocks."""
    return (
        df.select(
            "*",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), opposite_blocks - 1)).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
    )


def iter_tile_blocks(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield both blocks' row indices for each tile with at least one pair. Diagonal tiles yield one array twice."""
    block, low, high = columns_to_numpy(batch, "block", "low", "high")
    for start, end in pairwise(offsets.tolist()):
        if end - start < 2:
            continue
        rows = np.arange(start, end)
        if low[start] == high[start]:
            yield rows, rows
        elif 0 < (is_low := block[start:end] == low[start]).sum() < len(rows):
            yield rows[is_low], rows[~is_low]
