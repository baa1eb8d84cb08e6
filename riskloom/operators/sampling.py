"""Deterministic exact-size sampling. Results depend on the seed and the data, never on row order."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import uniform_hash
from riskloom.operators.skew import broadcast_if_small
from riskloom.operators.windows import with_global_rank

DEFAULT_SEED = 42


def sample_unique(
    df: DataFrame, key: str, size: int, population: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` rows, or all rows if there are fewer.

    `key` must be unique in `df`, and `population` is the approximate row count.
    """
    return _take_lowest_random_keys(
        lambda _: df.withColumn("_ticket", uniform_hash(seed, key)),
        key,
        size,
        population,
    )


def sample_with_duplicates(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` rows, treating each duplicate as a separate candidate.

    Duplicates are counted rather than numbered. Of a row's m random keys, only the lowest `size` can be selected,
    and those are generated directly in ascending order: the i-th spacing between sorted exponential draws is
    itself exponential with rate m - i (Renyi, 1953). Only row hashes are shuffled, only those whose first random
    key is low enough are sorted, and the selected hashes are then joined back to the full rows.
    """
    duplicate_count = F.col("_copies")
    duplicate_index = F.col("_copy")
    hashed_df = df.withColumn("_row", F.xxhash64(*df.columns))
    cumulative_window = (
        Window.partitionBy("_row")
        .orderBy(duplicate_index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def draw_spacing(index: Column) -> Column:
        return -F.log(uniform_hash(seed, "_row", index)) / (duplicate_count - index)

    def generate_random_keys(threshold: float) -> DataFrame:
        return (
            hashed_df.groupBy("_row")
            .agg(F.count("*").alias("_copies"))
            .filter(-F.expm1(-draw_spacing(F.lit(0))) <= threshold)
            .withColumn(
                "_copy",
                F.explode(
                    F.sequence(
                        F.lit(0), F.least(duplicate_count - 1, F.lit(size)).cast("int")
                    )
                ),
            )
            .select(
                "_row",
                (
                    -F.expm1(
                        -F.sum(draw_spacing(duplicate_index)).over(cumulative_window)
                    )
                ).alias("_ticket"),
            )
        )

    selected_counts = (
        _take_lowest_random_keys(generate_random_keys, "_row", size, df.count())
        .groupBy("_row")
        .agg(F.count("*").alias("_wins"))
    )
    selected_df = hashed_df.join(
        broadcast_if_small(selected_counts), "_row"
    ).dropDuplicates(["_row"])
    return selected_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_wins"))
    ).select(*df.columns)


def _take_lowest_random_keys(
    generate_random_keys: Callable[[float], DataFrame],
    key: str,
    size: int,
    population: int,
) -> DataFrame:
    """Return the `size` rows with the lowest random keys (`_ticket`).

    Random keys are uniform, so only those up to a threshold need ranking. The threshold doubles if too few qualify.
    """
    threshold = (size + 6 * math.sqrt(size) + 10) / max(population, 1)
    while True:
        candidates = with_global_rank(
            generate_random_keys(threshold).filter(F.col("_ticket") <= threshold),
            "_rank",
            ["_ticket", key],
        )
        if threshold >= 1 or candidates.count() >= size:
            return candidates.filter(F.col("_rank") <= size).drop("_ticket", "_rank")
        threshold *= 2
