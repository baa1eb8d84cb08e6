"""Point-in-time windows over out-of-order data, which include only the rows that had already arrived.

A window frame cannot filter on both event time and arrival order. Instead, rows are replicated into a few
rounds, arranged like the nodes of a Fenwick tree over arrival order. In each round some rows contribute values
and some query them, and a row queries exactly one of the rounds that an earlier row contributes to. Summing
ordinary event-time windows across a row's rounds therefore counts every earlier arrival exactly once.

Only rows whose arrival position matters are indexed, as markers. A key with m markers has its rows replicated
about log2(m) times; a key without markers needs no replication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, as_column
from riskloom.operators.skew import KeySample
from riskloom.operators.windows import SplitWindow

ROUND, GIVES, ASKS = "_round", "_gives", "_asks"
_POWERS_OF_TWO = "transform(sequence(0, 48), power -> shiftleft(1L, power))"


def replicate_to_rounds(
    df: DataFrame,
    keys: Sequence[str],
    arrival_order: Sequence[ColumnLike],
    sample: KeySample | None,
    is_mark: Column,
    is_held: Column,
    asks: Column,
) -> DataFrame:
    """Replicate rows into rounds, adding `ROUND` and the `GIVES` (contributes) and `ASKS` (queries) flags.

    `is_mark`, `is_held` and `asks` must not be null. A row matching `is_held` becomes visible from the first marker
    at or after it. Any other row is visible to all, which is correct if its event time is later than that of every
    querying row that arrived before it.
    """
    arrival_window = SplitWindow(keys, arrival_order)
    counts = {
        "_marks": arrival_window.count(is_mark),
        "_all_marks": arrival_window.overall(F.count_if(is_mark)),
    }
    marker_index, total_markers = map(F.col, counts)
    visible_from = marker_index + (~is_mark).cast("int")
    powers = F.slice(
        F.expr(_POWERS_OF_TWO), 1, F.log2(2 * total_markers + 1).cast("int") + 2
    )
    update_nodes = F.transform(
        powers, lambda power: visible_from + F.pmod(-visible_from, power)
    )
    base_round = F.array(F.lit(0).cast("long"))
    rounds_by_role = {
        GIVES: F.when(
            is_held, F.filter(update_nodes, lambda node: node <= total_markers)
        ).otherwise(base_round),
        ASKS: F.when(
            asks, F.transform(powers, lambda power: marker_index - marker_index % power)
        ).otherwise(F.array()),
    }
    return (
        arrival_window.with_columns(df, counts, sample)
        .withColumns(rounds_by_role)
        .withColumn(ROUND, F.explode(F.array_union(GIVES, ASKS)))
        .withColumns(
            {role: F.array_contains(role, F.col(ROUND)) for role in rounds_by_role}
        )
        .drop(*counts)
    )


def contributed_value(value: ColumnLike) -> Column:
    """Return `value` in the rounds that the row contributes to, and null otherwise."""
    return F.when(F.col(GIVES), as_column(value))


def sample_for_rounds(sample: KeySample, key: str) -> KeySample | None:
    """Return None if `key` is skewed, so that each window resamples, and an empty sample otherwise.

    The table's sample cannot be reused because it does not account for rounds.
    """
    return None if sample.heavy([key]) else KeySample()
