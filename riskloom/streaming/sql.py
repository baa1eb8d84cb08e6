"""DuckDB reference queries for the streaming jobs' final tables, used by the tests to verify the Spark results."""

from riskloom.features.sql import null_if_no_customer
from riskloom.features.velocity import WINDOW_HOURS
from riskloom.monitoring.sql import PREDICTIONS, POPULATION_STABILITY, metrics_sql
from riskloom.plans.sql import ENTITIES
from riskloom.serving.sql import ANSWERED, REQUESTS
from riskloom.sources.sql import LOG, TRANSACTIONS


def _arrival_windows_sql(hours: int) -> str:
    window_filter = f"FILTER (other_time >= tx_time - INTERVAL {hours} HOUR)"
    return f"""{null_if_no_customer(f"count(*) {window_filter}")} AS tx_count_{hours}h,
        {null_if_no_customer(f"coalesce(sum(other_amount) {window_filter}, 0)")} AS tx_amount_sum_{hours}h,
        {null_if_no_customer(f"count(DISTINCT other_merchant) {window_filter}")} AS unique_merchants_{hours}h"""


STREAM_VELOCITY_FEATURES = f"""
WITH {TRANSACTIONS},
on_hand AS (
    SELECT a.*, b.tx_time AS other_time, b.amount AS other_amount, b.merchant_id AS other_merchant
    FROM payments a LEFT JOIN payments b
      ON b.customer_id = a.customer_id AND (b.ingested_at, b.transaction_id) < (a.ingested_at, a.transaction_id)
     AND b.tx_time >= a.ingested_at - INTERVAL 8 DAY AND b.tx_time < a.tx_time)
SELECT transaction_id, customer_id, tx_time, ingested_at > tx_time + INTERVAL 5 MINUTE AS is_late,
       {", ".join(map(_arrival_windows_sql, WINDOW_HOURS))}
FROM on_hand GROUP BY transaction_id, customer_id, tx_time, ingested_at"""

STREAM_ENRICH_REQUESTS = f"""
WITH {REQUESTS}, {TRANSACTIONS}, known AS (SELECT * FROM payments WHERE ingested_at < '2025-06-17'),
customers AS (SELECT customer_id, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS std FROM known GROUP BY 1),
merchants AS (SELECT merchant_id, count(*) AS n, avg(is_fraud) AS rate FROM known GROUP BY 1)
SELECT request_id, transaction_id, coalesce(c.n, 0) AS customer_tx_count, mean AS customer_amount_mean,
       amount / nullif(mean + 1, 0) AS amount_vs_personal_avg, (amount - mean) / (std + 1) AS amount_zscore,
       coalesce(m.n, 0) AS merchant_tx_count, rate AS merchant_fraud_rate,
       (merchant_tx_count < 100)::INT AS is_new_merchant
FROM requests LEFT JOIN customers c USING (customer_id) LEFT JOIN merchants m USING (merchant_id)"""

STREAM_DEDUPE_REQUESTS = f"""
WITH RECURSIVE {ANSWERED}
SELECT request_id, received_at, transaction_id, amount FROM answered WHERE answered_by = request_id"""

STREAM_DRIFT_ALERTS = f"""
WITH {REQUESTS}, {TRANSACTIONS},
baseline AS (SELECT 'amount' AS feature, amount AS x FROM payments WHERE amount > 0 AND tx_time < '2025-06-01'),
recent AS (SELECT 'amount' AS feature, received_at::DATE AS period, amount AS x FROM requests),
{POPULATION_STABILITY}
SELECT period AS request_date, count(*) AS request_count, psi, coalesce(psi > 0.2, false) AS drift_detected
FROM recent LEFT JOIN stability USING (feature, period) GROUP BY period, psi"""

STREAM_SLIDING_FRAUD_RATE = f"""
WITH {TRANSACTIONS},
windows AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, tx_time) - to_minutes(unnest([0, 30])) AS window_start FROM tx)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
       count(is_fraud) AS labelled_count, count(*) FILTER (is_fraud = 1) AS fraud_count, avg(is_fraud) AS fraud_rate,
       avg(amount) AS avg_amount
FROM windows GROUP BY window_start"""

STREAM_LATE_ROWS = f"""
WITH {TRANSACTIONS},
hours AS (
    SELECT date_trunc('hour', tx_time) AS hour_start, ingested_at > hour_start + INTERVAL 65 MINUTE AS late, amount
    FROM payments)
SELECT hour_start, count(*) FILTER (NOT late) AS on_time_count,
       coalesce(sum(amount) FILTER (NOT late), 0) AS on_time_amount, count(*) FILTER (late) AS late_count,
       coalesce(sum(amount) FILTER (late), 0) AS late_amount
FROM hours GROUP BY hour_start"""

STREAM_PROFILE_UPSERT = f"""
WITH {ENTITIES}
SELECT entity_type, entity_id, count(*) AS tx_count, coalesce(sum(amount), 0) AS total_amount,
       avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount, max(amount) AS max_amount,
       avg(is_fraud) AS fraud_rate, min(tx_time) AS first_tx, max(tx_time) AS last_tx
FROM entities GROUP BY entity_type, entity_id"""

STREAM_IMPOSSIBLE_TRAVEL = f"""
WITH {TRANSACTIONS},
located AS (SELECT * FROM payments WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
moves AS (
    SELECT a.transaction_id, a.customer_id, b.transaction_id AS previous_transaction_id,
           111 * sqrt((a.latitude - b.latitude) ^ 2 + (a.longitude - b.longitude) ^ 2) AS distance_km,
           (epoch_us(a.tx_time) - epoch_us(b.tx_time)) / 3.6e9 AS hours_between
    FROM located a JOIN located b
      ON b.customer_id = a.customer_id AND (b.ingested_at, b.transaction_id) < (a.ingested_at, a.transaction_id)
    QUALIFY row_number() OVER (PARTITION BY a.transaction_id ORDER BY b.tx_time DESC, b.transaction_id DESC) = 1)
SELECT * EXCLUDE hours_between, distance_km / nullif(hours_between, 0) AS speed_kmh FROM moves WHERE speed_kmh > 1000"""

STREAM_PREDICTION_LOG = f"""
WITH {LOG}
SELECT log_id, log_date, logged_at, transaction_id, model_version, risk_score, inference_time_ms
FROM log WHERE error_message IS NULL"""

STREAM_PERFORMANCE_TRACKING = f"""
WITH {PREDICTIONS}
SELECT model_version, log_date, tp, fp, tn, fn, "precision", recall, f1_score
FROM ({metrics_sql("predictions", "model_version, log_date")})"""
