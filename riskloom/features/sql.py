"""Feature definitions as DuckDB SQL fragments, shared by the reference queries used in tests."""

from riskloom.features.velocity import WINDOW_HOURS
from riskloom.sources.sql import TRANSACTIONS

CUSTOMER_WINDOW = "(PARTITION BY customer_id ORDER BY tx_time, transaction_id)"
SECONDS_SINCE_LAST = f"coalesce((epoch_us(tx_time) - lag(epoch_us(tx_time)) OVER {CUSTOMER_WINDOW}) / 1e6, 0)"


def trailing_window(hours: int) -> str:
    """Return a window spec covering a customer's rows in [t - hours, t)."""
    frame = f"RANGE BETWEEN {hours * 3_600_000_000} PRECEDING AND 1 PRECEDING"
    return f"(PARTITION BY customer_id ORDER BY epoch_us(tx_time) {frame})"


def earlier(keys: str) -> str:
    """Return a window spec covering rows with strictly earlier timestamps, partitioned by `keys`."""
    return f"(PARTITION BY {keys} ORDER BY epoch_us(tx_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def null_if_no_customer(expression: str) -> str:
    return f"CASE WHEN customer_id IS NOT NULL THEN {expression} END"


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def above_mean(window: str) -> str:
    """Return a predicate that checks whether the amount exceeds the window mean, using exact decimal arithmetic."""
    decimal_amount = "amount::DECIMAL(24, 6)"
    return f"{decimal_amount} * count(amount) OVER {window} > sum({decimal_amount}) OVER {window}"


WINDOW_COLUMNS = ",\n".join(
    f"""{null_if_no_customer(f"count(*) OVER {trailing_window(hours)}")} AS tx_count_{hours}h,
        {null_if_no_customer(f"coalesce(sum(amount) OVER {trailing_window(hours)}, 0)")} AS tx_amount_sum_{hours}h,
        {null_if_no_customer(f"count(DISTINCT merchant_id) OVER {trailing_window(hours)}")} AS unique_merchants_{hours}h"""
    for hours in WINDOW_HOURS
)

# The `numbered` CTE adds a per-customer row number and a count of preceding rows at most 24 hours older.
NUMBERED_TRANSACTIONS = f"""{TRANSACTIONS},
placed AS MATERIALIZED (SELECT *, row_number() OVER {CUSTOMER_WINDOW} AS place FROM tx),
numbered AS (
    SELECT *, (SELECT count(*) FROM placed b
               WHERE b.customer_id = a.customer_id AND b.place < a.place
                 AND b.tx_time >= a.tx_time - INTERVAL 24 HOUR) AS preceding_in_day
    FROM placed a)"""

# The `activity` CTE adds trailing 24-hour features to each row with a non-null customer ID.
TRAILING_DAY = f"""{NUMBERED_TRANSACTIONS},
activity AS (
    SELECT a.*, hour(a.tx_time) AS hour, day.*,
           (epoch_us(tx_time) - lag(epoch_us(tx_time)) OVER (PARTITION BY customer_id ORDER BY place)) / 3.6e9
               AS hours_since_last
    FROM placed a, LATERAL (
        SELECT count(*) AS tx_count_24h, sum(b.amount) AS amount_sum_24h FROM placed b
        WHERE b.customer_id = a.customer_id AND b.place <= a.place AND b.tx_time > a.tx_time - INTERVAL 24 HOUR) day
    WHERE a.customer_id IS NOT NULL)"""

# The `inputs` CTE holds each payment's four scaler inputs; `input_values` unpivots them to one row per non-null value.
SCALER_INPUTS = f"""{TRANSACTIONS},
inputs AS (
    SELECT transaction_id, tx_time, tx_time < '2025-06-01' AS is_training, amount,
           hour(tx_time)::DOUBLE AS transaction_hour,
           {null_if_no_customer(SECONDS_SINCE_LAST)} AS seconds_since_last_transaction,
           {null_if_no_customer(f"count(*) OVER {trailing_window(24)}")}::DOUBLE AS tx_count_24h
    FROM payments),
input_values AS (
    UNPIVOT inputs ON amount, transaction_hour, seconds_since_last_transaction, tx_count_24h
    INTO NAME feature VALUE x)"""
