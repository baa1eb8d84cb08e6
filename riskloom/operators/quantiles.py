"""Exact quantiles from cumulative counts. Spark's built-in `percentile` holds a whole group in memory."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import alias_columns
from riskloom.functions.numbers import floor_div
from riskloom.operators.windows import SplitWindow

# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Buckets in `rank_values_near_quantiles` are about 3% wide, so fewer than 100,000 cover all doubles.
_RANGES_PER_LOG = 32
# Upper bound on abs(log(x)) for any finite, positive double.
_LOG_LIMIT = 750


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one ranked row per group and distinct non-null value.

    `copies` is the value's frequency, `last_rank` is the number of values less than or equal to it, and
    `value_count` is the number of values in the group.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    window = SplitWindow(keys, [value_col])
    return window.with_columns(
        counts,
        {
            "last_rank": window.sum("copies"),
            "value_count": window.overall(F.sum("copies")),
        },
    )


def rank_values_near_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, num_quantiles: int
) -> DataFrame:
    """Return the `rank_distinct_values` rows near the ranks that split each group into `num_quantiles` equal parts.

    Bucket counts identify the buckets containing those ranks, and only their values are ranked. Assumes a small
    number of groups. Scans `df` twice.
    """
    bucketed_df = df.filter(F.col(value_col).isNotNull()).withColumn(
        "_range", _range_bucket(F.col(value_col))
    )
    window = Window.partitionBy(*keys)
    group_size = F.col("_size")
    cumulative_count = F.col("_reached")
    quantile_buckets = (
        bucketed_df.groupBy(*keys, "_range")
        .count()
        .withColumns(
            {
                "_reached": F.sum("count").over(window.orderBy("_range")),
                "_size": F.sum("count").over(window),
            }
        )
        .filter(
            floor_div(cumulative_count * num_quantiles, group_size)
            > floor_div((cumulative_count - F.col("count")) * num_quantiles, group_size)
        )
    )
    candidates = bucketed_df.join(F.broadcast(quantile_buckets), [*keys, "_range"])
    last_rank = cumulative_count - F.col("value_count") + F.col("last_rank")
    return rank_distinct_values(
        candidates, [*keys, "_reached", "_size"], value_col
    ).select(
        *keys,
        value_col,
        "copies",
        last_rank.alias("last_rank"),
        group_size.alias("value_count"),
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    extra_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `value_count` and exact percentiles per group, using linear interpolation.

    `extra_aggregates` are evaluated over the output of `rank_distinct_values`.
    """

    def interpolate_percentile(percent: int) -> Column:
        lower_index = floor_div((F.col("value_count") - 1) * percent, 100)
        lower, upper = (
            F.min(F.when(F.col("last_rank") > lower_index + offset, F.col(value_col)))
            for offset in (0, 1)
        )
        fraction = (F.sum("copies") - 1) * percent % 100 / 100
        return F.when(fraction == 0, lower).otherwise(
            lower + fraction * (upper - lower)
        )

    aggregates = {
        "value_count": F.sum("copies"),
        **{
            name: interpolate_percentile(percent)
            for name, percent in percentiles.items()
        },
    }
    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(*alias_columns({**aggregates, **(extra_aggregates or {})}))
    )


def approx_percentiles(value_col: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Return aggregates that estimate the percentiles from a single mergeable sketch."""
    sketch = F.percentile_approx(
        value_col, [percent / 100 for percent in percentiles.values()], SKETCH_ACCURACY
    )
    return [sketch[index].alias(name) for index, name in enumerate(percentiles)]


def _range_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`. NaN sorts last, so it maps to infinity."""
    number = F.nanvl(value, F.lit(math.inf))
    magnitude = F.least(F.log(F.abs(number)), F.lit(_LOG_LIMIT)) + _LOG_LIMIT
    return F.floor(F.signum(number) * magnitude * _RANGES_PER_LOG)
