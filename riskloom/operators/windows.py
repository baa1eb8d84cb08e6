"""Window functions that run in linear time and split heavy (skewed) keys across tasks.

Plain windows fail on large tables for two reasons: a sliding frame is recomputed for every row,
and all rows of a key go to one task. `SplitWindow` therefore supports only expanding frames (a
sliding frame is the difference of two) and splits a heavy key into consecutive slices. Each slice
is evaluated independently, then merged with the partial aggregates of the others. There is one
partial aggregate per slice and the slice count is capped, so they are safe to broadcast.

    history = SplitWindow(["customer_id"], [micros("tx_time")])
    last_hour = history.count(delay=TICK) - history.count(delay=HOUR + TICK)
    history.with_columns(transactions, {"tx_count_1h": last_hour}, sample)
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, as_column, alias_columns
from riskloom.operators.skew import KeySample, apply_with_skew_isolation
from riskloom.operators.slices import SliceBoundaries
from riskloom.session import checkpoint

_SLICE = "_slice"
_START = Window.unboundedPreceding
_WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class _WindowMeasure:
    """A window function over `value`, with the three steps that combine its per-slice results."""

    value: Column
    over_rows: _WindowFunction
    slice_total: Callable[[str], Column]
    over_slices: _WindowFunction
    merge: Callable[[Column, Column], Column]
    delay: int | None = None


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _nearest_non_null(offset_function: str) -> _WindowFunction:
    return lambda name, window: F.expr(f"{offset_function}({name}) IGNORE NULLS").over(
        window
    )


class SplitWindow:
    """A skew-aware window partitioned by `keys` and sorted by `order` ascending, nulls first.

    The window methods return placeholders for use in the columns passed to `with_columns`.
    Without a `delay`, a running aggregate covers the key's rows up to and including the current
    row. With one, it covers rows whose first order value, an integer, is at least `delay` lower.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[ColumnLike]):
        self._keys = list(keys)
        self._order = {
            f"_order_{index}": as_column(column) for index, column in enumerate(order)
        }
        self._measures: dict[str, _WindowMeasure] = {}
        self._overall: dict[str, Column] = {}

    def sum(self, value: ColumnLike, delay: int | None = None) -> Column:
        """Return the running sum, or 0 if the frame has no non-null values."""
        return F.coalesce(self._running(F.sum, _null_safe_add, value, delay), F.lit(0))

    def count(self, where: Column | None = None, delay: int | None = None) -> Column:
        """Return the running row count, optionally limited to rows matching `where`."""
        return self.sum(F.lit(1) if where is None else where.cast("int"), delay)

    def max(self, value: ColumnLike, delay: int | None = None) -> Column:
        return self._running(F.max, F.greatest, value, delay)

    def max_before(self, value: ColumnLike) -> Column:
        """Return the maximum value in the preceding rows."""
        return self._running(F.max, F.greatest, value, delay=None, last_row=-1)

    def previous(self, value: ColumnLike) -> Column:
        """Return the nearest non-null value in the preceding rows."""
        return self._neighbour("lag", F.max_by, value)

    def following(self, value: ColumnLike) -> Column:
        """Return the nearest non-null value in the following rows."""
        return self._neighbour("lead", F.min_by, value)

    def overall(self, aggregate: Column) -> Column:
        """Return `aggregate` evaluated over all rows of the key."""
        name = f"_overall_{len(self._overall)}"
        self._overall[name] = aggregate
        return F.col(name)

    def with_columns(
        self,
        rows: DataFrame,
        columns: Mapping[str, Column],
        sample: KeySample | None = None,
    ) -> DataFrame:
        """Add `columns` to `rows`.

        `sample` may come from any cheaper table with similar keys and order values, such as the source
        scan of `rows`. If it is omitted, `rows` is checkpointed and sampled. If there are heavy keys,
        `rows` is read once for those and once for the remaining keys.
        """
        if sample is None:
            rows = checkpoint(rows)
            sample = KeySample.of(rows)

        def project_output(evaluated: DataFrame) -> DataFrame:
            return evaluated.withColumns(dict(columns)).drop(
                *self._order, *self._measures, *self._overall
            )

        rows = rows.withColumns(self._order)
        heavy_keys = sample.heavy(self._keys)
        non_skewed_rows = rows.filter(~heavy_keys.match) if heavy_keys else rows
        non_skewed_result = project_output(
            self._evaluate(
                non_skewed_rows.withColumns(self._inputs), self._keys, self._overall
            )
        )
        if not heavy_keys:
            return non_skewed_result
        boundaries = SliceBoundaries.choose(
            sample,
            heavy_keys,
            [*self._order.values()],
            {m.delay for m in self._delayed.values()},
        )
        return non_skewed_result.unionByName(
            project_output(
                self._evaluate_in_slices(rows.filter(heavy_keys.match), boundaries)
            )
        )

    def over_distinct(
        self, rows: DataFrame, columns: Mapping[str, Column], sample: KeySample
    ) -> DataFrame:
        """Deduplicate `rows`, then apply `with_columns`. Deduplication adds no shuffle for non-skewed keys."""

        def deduplicate_and_evaluate(
            subset: DataFrame, subset_sample: KeySample
        ) -> DataFrame:
            return self.with_columns(subset.distinct(), columns, subset_sample)

        return apply_with_skew_isolation(
            rows, self._keys[0], sample, deduplicate_and_evaluate
        )

    @property
    def _inputs(self) -> dict[str, Column]:
        return {name: measure.value for name, measure in self._measures.items()}

    @property
    def _delayed(self) -> dict[str, _WindowMeasure]:
        return {
            name: measure
            for name, measure in self._measures.items()
            if measure.delay is not None
        }

    def _register(self, measure: _WindowMeasure) -> Column:
        name = f"_measure_{len(self._measures)}"
        self._measures[name] = measure
        return F.col(name)

    def _running(
        self, aggregate, merge, value: ColumnLike, delay: int | None, last_row: int = 0
    ) -> Column:
        def over_rows(name: str, window: WindowSpec) -> Column:
            frame = (
                window.rowsBetween(_START, last_row)
                if delay is None
                else window.rangeBetween(_START, -delay)
            )
            return aggregate(name).over(frame)

        def over_slices(name: str, window: WindowSpec) -> Column:
            return aggregate(name).over(window.rowsBetween(_START, -1))

        return self._register(
            _WindowMeasure(
                as_column(value), over_rows, aggregate, over_slices, merge, delay
            )
        )

    def _neighbour(
        self, offset_function: str, boundary_aggregate, value: ColumnLike
    ) -> Column:
        def get_boundary_value(name: str) -> Column:
            return boundary_aggregate(
                name, F.when(F.col(name).isNotNull(), F.struct(*self._order))
            )

        window_function = _nearest_non_null(offset_function)
        return self._register(
            _WindowMeasure(
                as_column(value),
                window_function,
                get_boundary_value,
                window_function,
                F.coalesce,
            )
        )

    def _evaluate(
        self,
        rows: DataFrame,
        partition_keys: Sequence[str],
        overall: Mapping[str, Column],
    ) -> DataFrame:
        """Replace each measure's input column with its window result, partitioned by `partition_keys`."""
        row_window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        range_window = Window.partitionBy(*partition_keys).orderBy("_order_0")
        unbounded_window = row_window.rowsBetween(_START, Window.unboundedFollowing)
        # Spark plans windows in the order they are listed, so the range window reuses the row window's sort.
        results = {
            name: aggregate.over(unbounded_window)
            for name, aggregate in overall.items()
        }
        results |= {
            name: m.over_rows(name, row_window)
            for name, m in self._measures.items()
            if m.delay is None
        }
        results |= {
            name: m.over_rows(name, range_window) for name, m in self._delayed.items()
        }
        passthrough_columns = [
            f"`{name}`" for name in rows.columns if name not in results
        ]
        return rows.select(*passthrough_columns, *alias_columns(results))

    def _evaluate_in_slices(
        self, rows: DataFrame, boundaries: SliceBoundaries
    ) -> DataFrame:
        """Evaluate per slice, routing each delayed input to the (possibly later) slice where it enters the frame."""
        order = [F.col(name) for name in self._order]
        target_slices = {
            _due_column_name(measure): boundaries.first_slice_at(
                [order[0] + measure.delay]
            )
            for measure in self._delayed.values()
        }
        sliced_rows = checkpoint(
            rows.withColumns({_SLICE: boundaries.slice_of(order), **target_slices})
        )
        same_slice_inputs = {
            name: F.when(F.col(_due_column_name(m)) == F.col(_SLICE), m.value)
            for name, m in self._delayed.items()
        }
        inputs = self._inputs | same_slice_inputs
        entries = sliced_rows.withColumns({**inputs, "_is_row": F.lit(True)}).drop(
            *target_slices
        )
        if target_slices:
            other_slices = F.array_except(F.array(*target_slices), F.array(_SLICE))
            forwarded = sliced_rows.withColumn(
                _SLICE, F.explode(other_slices)
            ).withColumns(inputs)
            entries = entries.unionByName(
                self._only_delayed(forwarded, boundaries.splits_ties),
                allowMissingColumns=True,
            )

        # One partition per slice avoids hash collisions and stops slices that compress well from being coalesced.
        # Avoid extra partitions: a join converted to a broadcast distributes partitions by count, not by size.
        repartitioned = entries.repartitionById(boundaries.size + 1, _SLICE)
        carry_over = F.col("_carried")
        results = {
            name: measure.merge(F.col(name), carry_over[name])
            for name, measure in self._measures.items()
        }
        return (
            self._evaluate(repartitioned, [_SLICE, *self._keys], overall={})
            .filter("_is_row")
            .withColumn("_key", self._key)
            .join(
                F.broadcast(checkpoint(self._carried(entries, sliced_rows))),
                ["_key", _SLICE],
                "left",
            )
            .withColumns(
                {**results, **{name: carry_over[name] for name in self._overall}}
            )
            .drop("_key", _SLICE, "_is_row", "_carried")
        )

    def _only_delayed(self, forwarded: DataFrame, has_many_ties: bool) -> DataFrame:
        """Select the delayed inputs. Ties all go to the same slice, so pre-aggregate them if there are many."""
        group_keys = [*self._keys, "_order_0", _SLICE]
        if not has_many_ties:
            return forwarded.select(*group_keys, *self._delayed)
        return forwarded.groupBy(*group_keys).agg(
            *[m.slice_total(name).alias(name) for name, m in self._delayed.items()]
        )

    def _carried(self, entries: DataFrame, rows: DataFrame) -> DataFrame:
        """For each slice of a heavy key, compute the aggregates carried over from the key's other slices."""
        partial_aggs = {
            name: measure.slice_total(name) for name, measure in self._measures.items()
        }
        slice_totals = (
            entries.groupBy(_SLICE, *self._keys)
            .agg(F.count("*"), *alias_columns(partial_aggs))
            .withColumn("_key", self._key)
        )
        if self._overall:
            key_totals = rows.groupBy(*self._keys).agg(*alias_columns(self._overall))
            slice_totals = slice_totals.join(
                key_totals.select(self._key.alias("_key"), *self._overall), "_key"
            )
        slice_window = Window.partitionBy("_key").orderBy(_SLICE)
        carry_over = {
            name: measure.over_slices(name, slice_window)
            for name, measure in self._measures.items()
        }
        return slice_totals.select(
            "_key",
            _SLICE,
            F.struct(*alias_columns(carry_over), *self._overall).alias("_carried"),
        )

    @property
    def _key(self) -> Column:
        """The key columns as a single struct, for use as a null-safe join key."""
        return F.struct(F.lit(0).alias("_any"), *self._keys)


def _due_column_name(measure: _WindowMeasure) -> str:
    return f"_due_after_{measure.delay}"


def with_global_rank(
    rows: DataFrame, name: str, order: Sequence[ColumnLike]
) -> DataFrame:
    """Add a 1-based row number in ascending `order`, without moving a large table into a single partition."""
    window = SplitWindow([], order)
    return window.with_columns(rows, {name: window.count()})
