"""Histograms and density curves for a small number of named series, given as (series, value) rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, alias_columns
from riskloom.functions.numbers import total
from riskloom.operators.skew import broadcast_if_small

# The KDE bin width and kernel truncation radius, both in units of bandwidth.
# Their combined approximation error is below 0.01% of the peak density.
_KDE_BINNING_RESOLUTION = 0.002
_KERNEL_RADIUS = 10


def bin_range(value: ColumnLike) -> dict[str, Column]:
    """Return the min and max as aggregates `lo` and `hi`, each padded by 0.5 if they are equal."""
    min_value, max_value = F.min(value), F.max(value)
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    return {"lo": min_value - margin, "hi": max_value + margin}


def equal_width_bin(value: Column, lo: Column, hi: Column, num_bins: int) -> Column:
    """Return the value's zero-based bin index. The last bin includes `hi`."""
    return F.least(
        F.floor(num_bins * (value - lo) / (hi - lo)), F.lit(num_bins - 1)
    ).cast("int")


def histograms(values: DataFrame, num_bins: int, count_col: str) -> DataFrame:
    """Compute an equal-width histogram over each series' own range, including empty bins."""
    values = values.filter(F.col("value").isNotNull())
    return _count_bins(
        values, _aggregate_per_series(values, bin_range("value")), num_bins, count_col
    )


def shared_histograms(
    df: DataFrame, series_col: str, value_col: str, num_bins: int, count_col: str
) -> DataFrame:
    """Like `histograms`, but with the same bin edges for all series."""
    values = df.select(
        F.col(series_col).alias("series"), F.col(value_col).alias("value")
    ).dropna()
    edges = values.agg(*alias_columns(bin_range("value"))).first().asDict()
    ranges = _aggregate_per_series(
        values, {name: F.lit(edge).cast("double") for name, edge in edges.items()}
    )
    return _count_bins(values, ranges, num_bins, count_col).withColumnRenamed(
        "series", series_col
    )


def density_curves(values: DataFrame, num_points: int) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points over each series' range.

    Series with fewer than two distinct values are omitted.
    """
    value, lo, hi, bandwidth, index = map(
        F.col, ("value", "lo", "hi", "bandwidth", "point_index")
    )
    values = values.filter(value.isNotNull())
    scott_bandwidth = F.stddev_samp(value) * F.pow(F.count("*"), -1 / 5)
    series_stats = _aggregate_per_series(
        values,
        {
            "lo": F.min(value),
            "hi": F.max(value),
            "size": F.count("*"),
            "bandwidth": scott_bandwidth,
        },
    )
    series_stats = series_stats.filter(lo < hi)
    binned_values = (
        values.join(series_stats, "series")
        .groupBy(
            "series", F.floor((value - lo) / (bandwidth * _KDE_BINNING_RESOLUTION))
        )
        .agg(F.avg(value).alias("value"), F.count("*").alias("weight"))
        .join(series_stats, "series")
    )
    step = (hi - lo) / (num_points - 1)
    first_index = F.greatest(
        F.floor((value - _KERNEL_RADIUS * bandwidth - lo) / step), F.lit(0)
    )
    last_index = F.least(
        F.ceil((value + _KERNEL_RADIUS * bandwidth - lo) / step), F.lit(num_points - 1)
    )
    position = _grid_point(lo, hi, index, num_points - 1)
    kernel = F.exp(-0.5 * F.pow((position - value) / bandwidth, 2)) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    densities = (
        binned_values.withColumn(
            "point_index",
            F.explode(F.sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy("series", "point_index")
        .agg(total(kernel * F.col("weight") / F.col("size")).alias("density"))
    )
    return (
        series_stats.withColumn(
            "point_index", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .join(densities, ["series", "point_index"], "left")
        .select(
            "series",
            "point_index",
            position.alias("value"),
            F.zeroifnull("density").alias("density"),
        )
    )


def _count_bins(
    values: DataFrame, ranges: DataFrame, num_bins: int, count_col: str
) -> DataFrame:
    lo = F.col("lo")
    hi = F.col("hi")
    index = F.col("bin_index")
    counts = (
        values.join(ranges, "series")
        .groupBy(
            "series",
            equal_width_bin(F.col("value"), lo, hi, num_bins).alias("bin_index"),
        )
        .count()
    )
    return (
        ranges.withColumn(
            "bin_index", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
        )
        .join(counts, ["series", "bin_index"], "left")
        .select(
            "series",
            "bin_index",
            _grid_point(lo, hi, index, num_bins).alias("bin_low"),
            _grid_point(lo, hi, index + 1, num_bins).alias("bin_high"),
            F.zeroifnull("count").alias(count_col),
        )
    )


def _aggregate_per_series(
    values: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    return broadcast_if_small(values.groupBy("series").agg(*alias_columns(aggregates)))


def _grid_point(lo: Column, hi: Column, index: Column, num_steps: int) -> Column:
    return F.when(index == num_steps, hi).otherwise(lo + index * (hi - lo) / num_steps)
