"""Common table expressions for the DuckDB reference SQL that the tests check queries against.

The reference queries live in each package's `sql` module. They favor readability over
scalability and run against views named after the input tables.
"""


def nan_to_null_sql(expression: str) -> str:
    """Wrap a SQL expression so that NaN becomes null."""
    return f"if(isnan({expression}), NULL, {expression})"


# `tx` holds all transaction rows with NaN replaced by null; `payments` deduplicates them.
TRANSACTIONS = f"""
tx AS (
    SELECT * REPLACE ({nan_to_null_sql("amount")} AS amount, {nan_to_null_sql("latitude")} AS latitude,
                      {nan_to_null_sql("longitude")} AS longitude)
    FROM card_transactions),
payments AS (SELECT DISTINCT * FROM tx)"""

# `log` holds the deduplicated scoring attempts, with NaN replaced by null.
LOG = f"""
log AS (
    SELECT DISTINCT * REPLACE ({nan_to_null_sql("risk_score")} AS risk_score,
                               {nan_to_null_sql("inference_time_ms")} AS inference_time_ms),
           logged_at::DATE AS log_date
    FROM prediction_log)"""

# `rulings` holds the latest verdict for each transaction.
LATEST_VERDICTS = """
rulings AS (
    SELECT * FROM fraud_verdicts
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, verdict_id DESC) = 1)"""

LATEST_THRESHOLDS = """
limits AS (SELECT * FROM risk_thresholds ORDER BY saved_at DESC LIMIT 1)"""
