"""Join a corpus to a materialized lookup table that matches only some of its rows, avoiding a shuffle of the rest.

A small lookup table is broadcast. For a larger one, a size-bounded Bloom filter selects the rows that go through
the shuffle join. If the filter would be saturated, all rows are shuffled. Every strategy gives the same result.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.execution import fits_broadcast, materialize

# 32 MB, giving a false positive rate of 1% at 20 million keys and 50% at 134 million.
MAX_FILTER_BLOCKS = 1 << 13
# Each block is one Spark bitmap, which holds 2 ** 15 bits.
_PLACE_BITS = 15
_PLACES_PER_KEY = 3
_WANTED_BITS_PER_KEY, _USEFUL_BITS_PER_KEY = 16, 2


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: Literal["left", "left_semi", "left_anti"],
    lookup_row_bytes: Column | int = 32,
) -> DataFrame:
    """Join `rows` to `lookup`, preserving column order. A left join appends the non-key columns of `lookup`.

    `on` names the integer join keys in `lookup`. As a mapping, it also gives the expression for each key on `rows`.
    """
    keys = on if isinstance(on, Mapping) else {name: rows[name] for name in on}
    lookup = lookup if how == "left" else lookup.select(*keys)
    value_fields = [field for field in lookup.schema if field.name not in keys]

    def join_on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.join(
            right, [key_expr == lookup[name] for name, key_expr in keys.items()], how
        )
        return (
            joined.drop(*(lookup[name] for name in keys)) if how == "left" else joined
        )

    if fits_broadcast(lookup, lookup_row_bytes):
        return join_on_keys(rows, F.broadcast(lookup))
    num_keys = lookup.count()
    num_blocks = min(
        math.ceil(num_keys * _WANTED_BITS_PER_KEY / (1 << _PLACE_BITS)),
        MAX_FILTER_BLOCKS,
    )
    if num_keys * _USEFUL_BITS_PER_KEY > num_blocks << _PLACE_BITS:
        return join_on_keys(rows, lookup)

    bloom = _build_bloom_filter(lookup.select(*keys), num_blocks)
    block, positions = _bloom_positions(keys.values(), num_blocks)
    might_match = reduce(
        operator.and_,
        (_is_bit_set(bloom["bitmap"], position) for position in positions),
        block == bloom["block"],
    )
    joined_candidates = join_on_keys(
        rows.join(F.broadcast(bloom), might_match, "left_semi"), lookup
    )
    if how == "left_semi":
        return joined_candidates
    null_columns = (F.lit(None).cast(field.dataType) for field in value_fields)
    return joined_candidates.union(
        rows.join(F.broadcast(bloom), might_match, "left_anti").select(
            "*", *null_columns
        )
    )


def _bloom_positions(
    keys: Iterable[Column], num_blocks: int
) -> tuple[Column, list[Column]]:
    """Derive a key's block index and its bit positions within that block from a single hash."""
    key_hash = F.xxhash64(*(key.cast("long") for key in keys))
    *positions, block_bits = (
        F.shiftrightunsigned(key_hash, i * _PLACE_BITS)
        for i in range(_PLACES_PER_KEY + 1)
    )
    return block_bits % num_blocks, [
        position.bitwiseAND((1 << _PLACE_BITS) - 1) for position in positions
    ]


def _build_bloom_filter(keys: DataFrame, num_blocks: int) -> DataFrame:
    block, positions = _bloom_positions(map(F.col, keys.columns), num_blocks)
    set_bits = keys.select(
        block.alias("block"), F.explode(F.array(*positions)).alias("place")
    )
    return materialize(
        set_bits.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bitmap"))
    )


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1
