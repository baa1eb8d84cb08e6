"""Reconstruct the response cache (five-minute TTL) from a request log.

A request is a cache miss unless its transaction had a miss less than five minutes earlier. Hits do
not extend the TTL, so each miss depends on the previous one. However, a gap of at least five minutes
always starts a new burst with a miss, whose response serves the burst's first five minutes. This
resolves typical retries with window functions alone. The rest of a longer burst is scanned as an array
or, if too large, resolved with joins so that no single task has to hold an entire retry storm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import SECOND, to_epoch_micros
from riskloom.operators.skew import KeySample
from riskloom.operators.windows import SplitWindow
from riskloom.session import checkpoint

CACHE_TTL = 300 * SECOND
MAX_SCAN_TIMESTAMPS = 20_000
_ARRIVAL_KEYS = ["transaction_id", "_at"]


def add_cache_hits(requests_df: DataFrame) -> DataFrame:
    """Add `cache_hit` and `answered_by`, the ID of the cache-miss request that produced the response."""
    arrivals_df = checkpoint(
        requests_df.withColumn("_at", to_epoch_micros("received_at"))
    )
    key_sample = KeySample.of(arrivals_df.select(*_ARRIVAL_KEYS, "request_id"))
    window = _arrival_window()
    df = window.with_columns(
        arrivals_df, {"_pause": F.col("_at") - window.previous("_at")}, key_sample
    )
    window = _arrival_window()
    is_burst_start = F.isnull("_pause") | (F.col("_pause") >= CACHE_TTL)
    burst_start = window.max(F.when(is_burst_start, F.struct("_at", "request_id")))
    answered_by = F.when(
        F.zeroifnull(F.col("_at") - burst_start["_at"]) < CACHE_TTL,
        burst_start["request_id"],
    )
    df = checkpoint(
        window.with_columns(df, {"answered_by": answered_by}, key_sample).drop("_pause")
    )

    resolved_df = df.filter(F.isnotnull("answered_by"))
    unresolved_df = df.filter(F.isnull("answered_by")).drop("answered_by")
    if not unresolved_df.isEmpty():
        resolved_df = resolved_df.unionByName(
            _resolve_long_bursts(unresolved_df, key_sample)
        )
    cache_hit = (F.col("answered_by") != F.col("request_id")).alias("cache_hit")
    return resolved_df.select(*requests_df.columns, cache_hit, "answered_by")


def get_unexpired_cache_entries(resolved_df: DataFrame) -> DataFrame:
    """Filter the output of `add_cache_hits` to the misses still within their TTL as of the latest request."""
    latest_time = resolved_df.agg(F.max(to_epoch_micros("received_at"))).scalar()
    return resolved_df.filter(
        ~F.col("cache_hit") & (latest_time - to_epoch_micros("received_at") < CACHE_TTL)
    )


def _arrival_window() -> SplitWindow:
    return SplitWindow(["transaction_id"], ["_at", "request_id"])


def _resolve_long_bursts(arrivals_df: DataFrame, key_sample: KeySample) -> DataFrame:
    """Forward-fill `answered_by` from a marker row inserted for each cache miss.

    Markers have a null request ID, so they sort before requests with the same timestamp.
    """
    window = _arrival_window()
    latest_miss = window.max(
        F.when(F.isnull("request_id"), F.struct("_at", "_fresh_id"))
    )
    timestamps_df = checkpoint(
        arrivals_df.groupBy(*_ARRIVAL_KEYS).agg(F.min("request_id").alias("_fresh_id"))
    )
    [max_timestamp_count] = (
        timestamps_df.groupBy("transaction_id").count().agg(F.max("count")).first()
    )
    has_hot_key = max_timestamp_count > MAX_SCAN_TIMESTAMPS or key_sample.heavy(
        ["transaction_id"]
    )
    misses_df = (
        _find_misses_by_pointer_doubling(timestamps_df, key_sample)
        if has_hot_key
        else _find_misses_by_scan(timestamps_df)
    )
    with_markers_df = arrivals_df.unionByName(misses_df, allowMissingColumns=True)
    resolved_df = window.with_columns(
        with_markers_df, {"answered_by": latest_miss["_fresh_id"]}, key_sample
    )
    return resolved_df.filter(F.col("request_id").isNotNull()).drop("_fresh_id")


def _find_misses_by_scan(timestamps_df: DataFrame) -> DataFrame:
    def append_if_miss(misses: Column, arrival: Column) -> Column:
        has_expired = arrival["_at"] - F.element_at(misses, -1)["_at"] >= CACHE_TTL
        return F.when(has_expired, F.array_append(misses, arrival)).otherwise(misses)

    sorted_arrivals = F.sort_array(F.collect_list(F.struct("_at", "_fresh_id"))).alias(
        "instants"
    )
    cache_misses = F.aggregate("instants", F.slice("instants", 1, 1), append_if_miss)
    return (
        timestamps_df.groupBy("transaction_id")
        .agg(sorted_arrivals)
        .select("transaction_id", F.inline(cache_misses))
    )


def _find_misses_by_pointer_doubling(
    timestamps_df: DataFrame, key_sample: KeySample
) -> DataFrame:
    """Find cache misses by pointing each timestamp to the first one at least a TTL later, then 2 hops ahead, 4, ...

    Each iteration doubles the known chain of misses, so a month of retries takes 14 iterations.
    """
    descending_window = SplitWindow(["transaction_id"], [-F.col("_at")])
    successor = {"_to": -descending_window.max(-F.col("_at"), delay=CACHE_TTL)}
    pointers_df = descending_window.with_columns(
        timestamps_df.select(*_ARRIVAL_KEYS), successor, key_sample
    ).dropna()
    misses_df = timestamps_df.groupBy("transaction_id").agg(F.min("_at").alias("_at"))
    target_time = F.col("_to").alias("_at")
    while True:
        pointers_df = checkpoint(pointers_df)
        new_misses_df = checkpoint(
            misses_df.join(pointers_df, _ARRIVAL_KEYS).select(
                "transaction_id", target_time
            )
        )
        if new_misses_df.isEmpty():
            return timestamps_df.join(misses_df, _ARRIVAL_KEYS)
        misses_df = misses_df.unionByName(new_misses_df)
        first_hop_df = pointers_df.select(
            "transaction_id", F.col("_at").alias("_from"), target_time
        )
        pointers_df = first_hop_df.join(pointers_df, _ARRIVAL_KEYS).select(
            "transaction_id", F.col("_from").alias("_at"), "_to"
        )
