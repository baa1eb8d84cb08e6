"""Trailing window features over the payments that were available when each payment arrived.

Each payment produces two events: an arrival, and an expiry once it is older than the retention period.
Each event is a delta to the customer's count, spend and visit sessions (see `features.velocity.window_features`),
and each arrival sums the preceding deltas using `operators.arrivals`. All steps use split windows, so a skewed
customer is partitioned by row count, while all other customers share a single shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features.spend import outlier_times, spend_of, spend_parts
from riskloom.features.velocity import WINDOW_FEATURE_TYPES, WINDOW_HOURS
from riskloom.functions.clock import HOUR, MICROSECOND, to_epoch_micros
from riskloom.functions.columns import alias_columns, null_if_key_missing
from riskloom.operators.arrivals import (
    ASKS,
    GIVES,
    ROUND,
    contributed_value,
    replicate_to_rounds,
    sample_for_rounds,
)
from riskloom.operators.skew import KeySample, apply_with_skew_isolation
from riskloom.operators.windows import SplitWindow

RETENTION = timedelta(days=8)

_RETENTION_MICROS = RETENTION // timedelta(microseconds=1)
_MAX_WINDOW_MICROS = max(WINDOW_HOURS) * HOUR
_ARRIVAL_ORDER = ["arrival", "is_forgotten", "transaction_id"]
# Allowance for the rows each payment expands into: its events, their rounds and their session boundary deltas.
_FAN_OUT = 4


def add_window_features_at_arrival(
    arrivals: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the `WINDOW_FEATURE_TYPES` columns to deduplicated arrivals, using `history` for lookback only."""
    is_eligible = F.isnotnull("customer_id") & (
        to_epoch_micros("ingested_at") - to_epoch_micros("tx_time") <= _RETENTION_MICROS
    ).eqNullSafe(True)
    all_payments = arrivals.withColumn("is_new", F.lit(True)).unionByName(
        history.withColumn("is_new", F.lit(False))
    )

    def compute_features(payments: DataFrame, sample: KeySample) -> DataFrame:
        sample = sample_for_rounds(sample, "customer_id")
        return _aggregate_window_features(
            _with_adjacent_visit_times(_events(payments, sample), sample),
            arrivals.columns,
            sample,
        )

    customer_sample = KeySample.of(all_payments.select("customer_id"), _FAN_OUT)
    with_features = apply_with_skew_isolation(
        all_payments.filter(is_eligible),
        "customer_id",
        customer_sample,
        compute_features,
    )
    default_features = null_if_key_missing(
        "customer_id",
        {name: F.lit(0).cast(dtype) for name, dtype in WINDOW_FEATURE_TYPES.items()},
    )
    return with_features.unionByName(
        arrivals.filter(~is_eligible).withColumns(default_features)
    )


def _window_exceeds_retention() -> Column:
    return F.col("is_new") & (
        F.col("time") - _MAX_WINDOW_MICROS < F.col("arrival") - _RETENTION_MICROS
    )


def _events(payments: DataFrame, sample: KeySample | None) -> DataFrame:
    """Expand payments into arrival and expiry events.

    An expiry event is kept only if a very late payment follows whose window could still include the expired one.
    """
    event_time = F.col("time")
    arrival_window = SplitWindow(["customer_id"], _ARRIVAL_ORDER)
    events = (
        payments.withColumn("time", to_epoch_micros("tx_time"))
        .withColumn("is_forgotten", F.explode(F.lit([False, True])))
        .withColumn(
            "arrival",
            F.when(F.col("is_forgotten"), event_time + _RETENTION_MICROS).otherwise(
                to_epoch_micros("ingested_at")
            ),
        )
        .withColumn("is_new", F.col("is_new") & ~F.col("is_forgotten"))
    )
    is_expiry_needed = (
        arrival_window.following(F.when(_window_exceeds_retention(), F.col("arrival")))
        <= F.col("arrival") + _MAX_WINDOW_MICROS
    )
    is_out_of_order = event_time < arrival_window.max_before(
        F.when(F.col("is_new"), event_time)
    )
    flags = {
        "is_overtaken": ~F.col("is_forgotten") & is_out_of_order.eqNullSafe(True),
        "is_needed": ~F.col("is_forgotten") | is_expiry_needed,
    }
    return (
        arrival_window.with_columns(events, flags, sample)
        .filter("is_needed")
        .drop("is_needed")
    )


def _with_adjacent_visit_times(
    events: DataFrame, sample: KeySample | None
) -> DataFrame:
    """Add `before` and `after`: the previous and next visit times at the same merchant, as known at each event."""
    partition_keys = ["customer_id", "merchant_id"]
    is_visit = F.isnotnull("merchant_id") & ~F.col("is_forgotten")
    replicated = replicate_to_rounds(
        events,
        partition_keys,
        _ARRIVAL_ORDER,
        sample,
        is_mark=is_visit,
        is_held=is_visit,
        asks=F.lit(True),
    )
    time_window = SplitWindow(
        [*partition_keys, ROUND], ["time", "transaction_id", "is_forgotten"]
    )
    visit_time = F.when(is_visit, contributed_value("time"))
    neighbour_exprs = {
        "before": time_window.previous(visit_time),
        "after": time_window.following(visit_time),
    }
    candidates = time_window.with_columns(replicated, neighbour_exprs, sample)
    unexpired_previous = F.when(
        ~F.col("is_forgotten")
        & (F.col("before") >= F.col("arrival") - _RETENTION_MICROS),
        F.col("before"),
    )
    neighbour_aggs = {"before": F.max(unexpired_previous), "after": F.min("after")}
    return (
        candidates.filter(ASKS)
        .groupBy(*events.columns)
        .agg(*alias_columns(neighbour_aggs))
    )


def _run_boundary_deltas() -> Column:
    """Return the per-window changes in session starts and ends at a visit's own time and its neighbours' times."""

    def gap_flags(earlier_col: str, later_col: str) -> list[Column]:
        gap = F.col(later_col) - F.col(earlier_col)
        return [
            (gap.isNull() | (gap > hours * HOUR)).cast("int") for hours in WINDOW_HOURS
        ]

    def build_delta(
        time_col: str, start_deltas: list[Column], end_deltas: list[Column]
    ) -> Column:
        fields = {
            "at": F.col(time_col),
            "is_own": F.lit(time_col == "time"),
            "begins": F.array(*start_deltas),
            "ends": F.array(*end_deltas),
        }
        return F.struct(*alias_columns(fields))

    gaps_before = gap_flags("before", "time")
    gaps_after = gap_flags("time", "after")
    zeros = [F.lit(0)] * len(WINDOW_HOURS)
    end_deltas, start_deltas = (
        [new - old for new, old in zip(flags, gap_flags("before", "after"))]
        for flags in (gaps_before, gaps_after)
    )
    within_max_window = {
        "before": F.col("time") - F.col("before") <= _MAX_WINDOW_MICROS,
        "after": F.col("after") - F.col("time") <= _MAX_WINDOW_MICROS,
    }
    return F.array(
        build_delta("time", gaps_before, gaps_after),
        F.when(
            F.col(GIVES) & within_max_window["before"],
            build_delta("before", zeros, end_deltas),
        ),
        F.when(
            F.col(GIVES) & within_max_window["after"],
            build_delta("after", start_deltas, zeros),
        ),
    )


def _aggregate_window_features(
    events: DataFrame, columns: list[str], sample: KeySample | None
) -> DataFrame:
    is_mark = F.col("is_overtaken") | _window_exceeds_retention()
    is_held = F.col("is_overtaken") | F.col("is_forgotten")
    deltas = (
        replicate_to_rounds(
            events,
            ["customer_id"],
            _ARRIVAL_ORDER,
            sample,
            is_mark,
            is_held,
            asks=F.col("is_new"),
        )
        .select("*", F.inline(_run_boundary_deltas()))
        .filter("at is not null")
    )
    sign = contributed_value(F.when(F.col("is_forgotten"), -1).otherwise(1))
    payment_sign = F.when(F.col("is_own"), sign)
    visit_sign = F.when(F.isnotnull("merchant_id"), sign)
    additive_cols = {
        "count": payment_sign,
        **{name: payment_sign * part for name, part in spend_parts().items()},
    }
    outlier_cols = {
        name: F.when(payment_sign == 1, time) for name, time in outlier_times().items()
    }

    time_window, window_sums = SplitWindow(["customer_id", ROUND], ["at"]), {}
    cumulative_sums = {
        name: time_window.sum(name, MICROSECOND) for name in additive_cols
    }
    for index, hours in enumerate(WINDOW_HOURS):
        expiry_lag = hours * HOUR + MICROSECOND
        session_starts, session_ends = (
            visit_sign * F.col(name)[index] for name in ("begins", "ends")
        )
        window_sums[f"runs_{hours}"] = time_window.sum(
            session_starts, MICROSECOND
        ) - time_window.sum(session_ends, expiry_lag)
        window_sums |= {
            f"{name}_{hours}": cumulative_sums[name] - time_window.sum(name, expiry_lag)
            for name in additive_cols
        }
    latest_outliers = {
        f"latest_{name}": time_window.max(name, MICROSECOND) for name in outlier_cols
    }
    totals = (
        time_window.with_columns(
            deltas.withColumns(additive_cols | outlier_cols),
            window_sums | latest_outliers,
            sample,
        )
        .filter(F.col(ASKS) & F.col("is_own"))
        .groupBy(*columns)
        .agg(
            *(F.sum(name).alias(name) for name in window_sums),
            *(F.max(name).alias(name) for name in latest_outliers),
        )
    )

    features = {}
    for hours in WINDOW_HOURS:
        count = F.col(f"count_{hours}")
        window_start = F.greatest(
            to_epoch_micros("tx_time") - hours * HOUR,
            to_epoch_micros("ingested_at") - _RETENTION_MICROS,
        )
        parts = {name: F.col(f"{name}_{hours}") for name in spend_parts()}
        spend = spend_of(
            parts,
            {name: F.col(f"latest_{name}") for name in outlier_cols},
            window_start,
        )
        features[f"tx_count_{hours}h"] = count
        features[f"tx_amount_sum_{hours}h"] = F.when(count > 0, spend).otherwise(0.0)
        features[f"unique_merchants_{hours}h"] = F.col(f"runs_{hours}")
    return totals.select(*columns, *alias_columns(features))
