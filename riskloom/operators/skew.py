"""Detect heavy (skewed) keys and distribute their rows across tasks.

A company account or a marketplace can make up a third of a table. A bounded sample identifies
the heavy keys and their slice boundaries. The sample only affects partitioning: results are
the same for any sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint, shuffle_partitions

# A slice is the portion of a single key's rows that one task should process.
MIN_SLICE_ROWS_SETTING = "spark.riskloom.minSliceRows"
MIN_SLICE_ROWS = 100_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 10_000
SAMPLED_ROWS_PER_SLICE = 32
# Target rows per task for non-skewed keys. Each sort buffers them, regardless of how well they compress in a shuffle.
TASK_ROWS = 250_000

# Key hashes take 8 bytes each, so a broadcast of this many stays within tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 100_000


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, including nulls, to a long. A collision only splits a non-skewed key too."""
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class HeavyKeys:
    """Heavy key hashes (fewer than `MAX_SLICES`), each mapped to its slice count."""

    keys: Sequence[str]
    slices: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def match(self) -> Column:
        return key_hash(self.keys).isin(list(self.slices))

    @property
    def slice_count(self) -> Column:
        counts = F.map_from_arrays(
            F.lit(list(self.slices)), F.lit(list(self.slices.values()))
        )
        return F.when(self.match, counts[key_hash(self.keys)]).otherwise(1)


@dataclass(frozen=True)
class KeySample:
    """A sample of about `rows_per_slice` rows per slice; `rows` is None if no key can be heavy.

    `tasks` is the target partition count. Small tables leave it to adaptive query execution (AQE).
    """

    rows: DataFrame | None = None
    rows_per_slice: int = SAMPLED_ROWS_PER_SLICE
    tasks: int | None = None
    _found: dict[tuple[str, ...], HeavyKeys] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame, fan_out: int = 1) -> KeySample:
        """Sample `rows`. The input is read twice, so pass a narrow scan or a checkpoint.

        If each input row expands to about `fan_out` rows, tasks and slices shrink by that factor.
        """
        spark, row_count = rows.sparkSession, rows.count()
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(row_count * fan_out / TASK_ROWS),
        )
        slice_size = max(
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS // fan_out))),
            math.ceil(
                row_count
                / min(
                    max(num_tasks, shuffle_partitions(spark)) * SLICES_PER_PARTITION,
                    MAX_SLICES,
                )
            ),
        )
        if row_count <= SLICES_PER_PARTITION * slice_size:
            return cls()
        samples_per_slice = min(SAMPLED_ROWS_PER_SLICE, slice_size)
        return cls(
            checkpoint(
                rows.sample(samples_per_slice / slice_size, seed=1).hint("rebalance")
            ),
            samples_per_slice,
            num_tasks,
        )

    def spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by `keys`, using enough partitions that their size doesn't grow with the table."""
        return (
            rows.repartition(self.tasks, *keys)
            if self.tasks
            else rows.repartition(*keys)
        )

    def heavy(self, keys: Sequence[str]) -> HeavyKeys:
        """Return the keys larger than one slice. Unsplit, they would overload tasks already filled by other keys."""
        keys = tuple(keys)
        if self.rows is None:
            return HeavyKeys(keys, {})
        if keys not in self._found:
            slice_count = F.ceil(F.count("*") / self.rows_per_slice).alias("slices")
            key_sizes = self.rows.groupBy(key_hash(keys).alias("key")).agg(slice_count)
            self._found[keys] = HeavyKeys(
                keys, dict(key_sizes.filter(F.col("slices") > 1).collect())
            )
        return self._found[keys]


def apply_with_skew_isolation(
    rows: DataFrame,
    key: str,
    sample: KeySample,
    transform: Callable[[DataFrame, KeySample], DataFrame],
) -> DataFrame:
    """Apply a series of per-key steps, such as windows, separately to heavy and non-skewed keys.

    Heavy keys are sliced again for each step. Isolating them lets all other rows go through every
    step with a single shuffle.
    """
    heavy_keys = sample.heavy([key])
    if not heavy_keys:
        return transform(sample.spread(rows, key), KeySample())
    non_skewed_result = transform(
        sample.spread(rows.filter(~heavy_keys.match), key), KeySample()
    )
    return non_skewed_result.unionByName(
        transform(rows.filter(heavy_keys.match), sample)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    sample: KeySample,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `table`, which has one row per key, salting the heavy keys of `rows` by the column `salt_by`.

    AQE can't split a skewed join whose direct input is an aggregate, as most lookup tables here
    are. The salted join shuffles both sides, so rows with the same salt can also be split.
    """
    rows, table, join_keys = _salt_join_inputs(rows, table, key, sample, salt_by)
    return rows.join(table, join_keys, how).drop("_salt")


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, sample: KeySample, salt_by: str
) -> DataFrame:
    """Like `lookup`, for a narrow aggregate: broadcast it if small, else sort-merge join in bounded partitions."""
    summary = checkpoint(summary)
    if summary.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(summary), key, "left")
    rows, summary, join_keys = _salt_join_inputs(rows, summary, key, sample, salt_by)
    return (
        sample.spread(rows, *join_keys)
        .join(summary.hint("merge"), join_keys, "left")
        .drop("_salt")
    )


def _salt_join_inputs(
    rows: DataFrame, table: DataFrame, key: str, sample: KeySample, salt_by: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    heavy_keys = sample.heavy([key])
    if not heavy_keys:
        return rows, table, [key]
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(salt_by), heavy_keys.slice_count)
    )
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), heavy_keys.slice_count - 1))
    )
    return salted_rows, replicated_table, [key, "_salt"]


def prefilter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in `filter_keys`, without a shuffle. False positives may remain.

    If `filter_keys` is too large to broadcast, return all rows: filtering them would require the
    shuffle that this function is meant to avoid.
    """
    if filter_keys.count() > MAX_BROADCAST_KEYS:
        return rows
    hashes = filter_keys.select(key_hash([key]).alias("_wanted"))
    return rows.join(
        F.broadcast(hashes), key_hash([key]) == F.col("_wanted"), "left_semi"
    )


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate and add a broadcast hint if it is small enough.

    Spark can't predict the size of an aggregate and would first shuffle the other side of the join.
    """
    summary = checkpoint(summary)
    return F.broadcast(summary) if summary.count() <= MAX_BROADCAST_ROWS else summary


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with few partitions before expensive per-row work. No-op for large tables and streams."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > cores
        else rows.repartition(cores)
    )
