"""Column expressions over arrays of spans. Each operates on a single row in time near-linear in the row's size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def span_of(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def slice_by_span(text: Column, span: Column) -> Column:
    """Slice a string or binary column by a span. Spans are zero-based and end-exclusive."""
    return F.substring(text, span["start"] + 1, span["end"] - span["start"])


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of `values` with `combine`, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def stride_exponents(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return bind_once(
        values, lambda array: F.aggregate(stride_exponents(array), array, scan_step)
    )


def merge_overlaps(spans: Column, join_touching: bool = False) -> Column:
    """Merge sorted (start, end, ...) structs that overlap. Other fields come from the first span in each group."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return F.coalesce(
                sorted_spans[i]["start"] >= F.get(max_ends, i - 1) + int(join_touching),
                F.lit(True),
            )

        def merge_groups(group_starts: Column) -> Column:
            def last_span_index(group_idx: Column) -> Column:
                return (
                    F.coalesce(F.get(group_starts, group_idx + 1), F.size(sorted_spans))
                    - 1
                )

            return F.transform(
                group_starts,
                lambda i, group_idx: sorted_spans[i].withField(
                    "end", max_ends[last_span_index(group_idx)]
                ),
            )

        return bind_once(
            F.filter(F.transform(sorted_spans, lambda _, i: i), is_group_start),
            merge_groups,
        )

    return with_running_max_end(spans, merge_sorted)


def with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return `func(spans, max_ends)`, where `max_ends` is the running maximum of the span ends."""
    return bind_once(
        spans,
        lambda sorted_spans: bind_once(
            running(sorted_spans["end"], F.greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        ),
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the (start, end) gap before each span and after the last. Spans must be sorted and non-overlapping."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts, ends, span_of)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
