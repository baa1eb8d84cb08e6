"""DuckDB reference SQL for the batch jobs. The tests compare its results with those of the Spark queries."""

from riskloom.features.sql import (
    SCALER_INPUTS,
    NUMBERED_TRANSACTIONS,
    SECONDS_SINCE_LAST,
    WINDOW_COLUMNS,
    above_mean,
    earlier,
    flag,
    trailing_window,
    null_if_no_customer,
)
from riskloom.features.wide import FEATURES
from riskloom.monitoring.sql import (
    BASELINE_COMPARISON,
    PREDICTIONS,
    POPULATION_STABILITY,
    metrics_sql,
)
from riskloom.serving.sql import REQUEST_COLUMNS, REQUESTS, checked
from riskloom.sources.sql import LATEST_THRESHOLDS, LATEST_VERDICTS, TRANSACTIONS

_TRANSACTION_COLUMNS = (
    "transaction_id, customer_id, merchant_id, tx_time, amount, is_fraud, merchant_category, latitude, longitude, "
    "ingested_at"
)
_IS_HIGH_RISK = flag("merchant_category IN ('gambling', 'crypto', 'cash_advance')")

INGEST_TRANSACTIONS = f"""
WITH {TRANSACTIONS},
judged AS (
    SELECT *, coalesce(customer_id IS NOT NULL AND merchant_id IS NOT NULL AND amount > 0, false) AS is_valid,
           row_number() OVER (PARTITION BY transaction_id) > 1 AS is_copy
    FROM tx)
SELECT tx_time::DATE AS tx_date, count(*) AS raw_rows, count(*) FILTER (is_copy) AS duplicate_rows,
       count(*) FILTER (NOT is_copy AND NOT is_valid) AS rejected_rows,
       count(*) FILTER (NOT is_copy AND is_valid) AS accepted_rows,
       coalesce(sum(amount) FILTER (NOT is_copy AND is_valid), 0) AS accepted_amount
FROM judged GROUP BY 1"""

MERGE_FRAUD_VERDICTS = f"""
WITH {TRANSACTIONS}, {LATEST_VERDICTS}
SELECT transaction_id, tx_time, coalesce(r.is_fraud, p.is_fraud) AS is_fraud, verdict_id, decided_at,
       coalesce(r.is_fraud, p.is_fraud) IS DISTINCT FROM p.is_fraud AS label_changed
FROM payments p LEFT JOIN rulings r USING (transaction_id)"""

INGEST_SCORE_REQUESTS = f"WITH {REQUESTS} SELECT * FROM requests"

QUARANTINE_SCORE_REQUESTS = f"""
WITH {REQUESTS} SELECT request_id, received_at, bad_fields, body FROM calls WHERE bad_fields <> []"""

UNPACK_BATCH_REQUESTS = f"""
WITH lists AS (
    SELECT batch_id, json_extract(try_cast(body AS JSON), '$.transactions[*]') AS items FROM batch_requests),
entries AS (SELECT batch_id, unnest(range(len(items)))::INT AS item_index, unnest(items) AS sent FROM lists)
SELECT batch_id, item_index, {REQUEST_COLUMNS} FROM ({checked("entries")})
QUALIFY bool_and(bad_fields = []) OVER (PARTITION BY batch_id)"""

EXPLORE_AND_SAVE_INSIGHTS = """
SELECT count(*) AS row_count, min(tx_time) AS first_tx, max(tx_time) AS last_tx,
       count(*) FILTER (is_fraud = 1) AS fraud_count, avg(is_fraud) AS fraud_base_rate,
       [0, 1, 2, 3, 4, 5, 6] AS high_risk_hours, 10 AS velocity_threshold, [500, 2000] AS high_risk_amount_range,
       100 AS new_merchant_threshold
FROM card_transactions"""

BUILD_FEATURE_TABLE = f"""
WITH {TRANSACTIONS},
customers AS (
    SELECT customer_id, avg(amount) AS customer_amount_mean, stddev_samp(amount) AS customer_amount_std,
           min(amount) AS customer_amount_min, max(amount) AS customer_amount_max,
           median(amount) AS customer_amount_median, coalesce(sum(amount), 0) AS customer_total_amount,
           count(*) AS customer_tx_count,
           ((epoch_us(max(tx_time)) - epoch_us(min(tx_time))) // 86400000000)::INT AS customer_age_days
    FROM tx GROUP BY customer_id),
merchants AS (
    SELECT merchant_id, avg(amount) AS merchant_avg_amount, stddev_samp(amount) AS merchant_std_amount,
           count(*) AS merchant_tx_count, avg(is_fraud) AS merchant_fraud_rate
    FROM tx GROUP BY merchant_id),
pairs AS (SELECT customer_id, merchant_id, count(*) AS customer_merchant_frequency FROM tx GROUP BY ALL),
windowed AS (
    SELECT *, {null_if_no_customer(SECONDS_SINCE_LAST)} AS seconds_since_last_transaction, {WINDOW_COLUMNS},
           {null_if_no_customer(above_mean("(PARTITION BY customer_id)"))} AS is_high
    FROM tx),
features AS (
    SELECT *, hour(tx_time)::INT AS transaction_hour, (isodow(tx_time) - 1)::INT AS transaction_day_of_week,
           day(tx_time)::INT AS transaction_day_of_month, {flag("hour(tx_time) <= 6")} AS is_late_night,
           {flag("isodow(tx_time) >= 6")} AS is_weekend,
           sin(2 * pi() * hour(tx_time) / 24) AS hour_sin, cos(2 * pi() * hour(tx_time) / 24) AS hour_cos,
           tx_count_1h / (tx_count_6h + 1) AS velocity_acceleration,
           amount / nullif(customer_amount_mean + 1, 0) AS amount_vs_personal_avg,
           (amount - customer_amount_mean) / (customer_amount_std + 1) AS amount_zscore,
           {_IS_HIGH_RISK} AS is_high_risk_merchant, {flag("merchant_tx_count < 100")} AS is_new_merchant,
           customer_age_days / (customer_tx_count + 1) AS avg_days_between_tx,
           {flag("is_high AND hour(tx_time) <= 6")} AS late_night_high_amount,
           {flag("is_high AND tx_count_1h > 3")} AS high_velocity_high_amount,
           {flag("customer_merchant_frequency = 1")} AS is_first_merchant_transaction
    FROM windowed LEFT JOIN customers USING (customer_id) LEFT JOIN merchants USING (merchant_id)
    LEFT JOIN pairs USING (customer_id, merchant_id))
SELECT {_TRANSACTION_COLUMNS}, {", ".join(FEATURES)} FROM features"""

BUILD_FRAUD_FLAG_TABLE = f"""
WITH {NUMBERED_TRANSACTIONS}, {LATEST_THRESHOLDS},
customers AS (
    SELECT customer_id, avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount, max(amount) AS max_amount,
           count(DISTINCT amount) AS amounts
    FROM tx GROUP BY customer_id),
moves AS (
    SELECT *, {null_if_no_customer("if(amounts < 2, 0, (amount - avg_amount) / std_amount)")} AS amount_zscore,
           latitude - lag(latitude) OVER in_order AS north, longitude - lag(longitude) OVER in_order AS east,
           {null_if_no_customer("if(place = 1, 0, 111 * sqrt(north * north + east * east))")} AS distance_from_prev,
           {null_if_no_customer("coalesce(epoch_us(tx_time) - lag(epoch_us(tx_time)) OVER in_order, 0) / 1e6")}
               AS time_since_prev,
           if(time_since_prev = 0, 0, distance_from_prev / (time_since_prev / 3600)) AS speed
    FROM numbered LEFT JOIN customers USING (customer_id) WINDOW in_order AS (PARTITION BY customer_id ORDER BY place))
SELECT {_TRANSACTION_COLUMNS}, hour(tx_time)::INT AS hour_of_day, (isodow(tx_time) - 1)::INT AS day_of_week,
       {flag("isodow(tx_time) >= 6")} AS is_weekend, {null_if_no_customer("preceding_in_day")} AS txn_count_24h,
       {flag("txn_count_24h > (SELECT velocity_threshold FROM limits)")} AS high_velocity,
       avg_amount, std_amount, max_amount, amount_zscore,
       {flag("abs(amount_zscore) > (SELECT coalesce(amount_zscore_threshold, 3) FROM limits)")} AS is_amount_anomaly,
       distance_from_prev, time_since_prev, speed,
       {flag("speed > (SELECT coalesce(max_possible_speed, 1000) FROM limits)")} AS impossible_travel
FROM moves"""

POINT_IN_TIME_TRAINING_SET = f"""
WITH {TRANSACTIONS},
history AS (
    SELECT *, {WINDOW_COLUMNS},
           {null_if_no_customer("coalesce(epoch_us(tx_time) - max(epoch_us(tx_time)) OVER own, 0) / 1e6")} AS seconds,
           {null_if_no_customer("avg(amount) OVER own")} AS mean, {null_if_no_customer("stddev_samp(amount) OVER own")} AS std,
           {null_if_no_customer(above_mean("own"))} AS is_high,
           if(merchant_id IS NULL, NULL, avg(is_fraud) OVER {earlier("merchant_id")}) AS merchant_fraud_rate,
           if(customer_id IS NULL OR merchant_id IS NULL, NULL, count(*) OVER {earlier("customer_id, merchant_id")})
               AS customer_merchant_frequency
    FROM payments WINDOW own AS {earlier("customer_id")})
SELECT transaction_id, if(tx_time < '2025-06-01', 'train', 'validation') AS data_split, is_fraud,
       hour(tx_time)::INT AS transaction_hour, {flag("hour(tx_time) <= 6")} AS is_late_night,
       seconds AS seconds_since_last_transaction, tx_count_1h, tx_count_24h,
       amount / nullif(mean + 1, 0) AS amount_vs_personal_avg, (amount - mean) / (std + 1) AS amount_zscore,
       tx_count_1h / (tx_count_6h + 1) AS velocity_acceleration, merchant_fraud_rate,
       {_IS_HIGH_RISK} AS is_high_risk_merchant, customer_merchant_frequency,
       {flag("customer_merchant_frequency = 0")} AS is_first_merchant_transaction,
       {flag("is_high AND hour(tx_time) <= 6")} AS late_night_high_amount,
       {flag("is_high AND tx_count_1h > 3")} AS high_velocity_high_amount
FROM history WHERE is_fraud IS NOT NULL"""

# The `entities` CTE lists each transaction once for its customer and once for its merchant.
ENTITIES = f"""{TRANSACTIONS},
entities AS (
    SELECT 'customer' AS entity_type, customer_id AS entity_id, * FROM payments WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'merchant', merchant_id, * FROM payments WHERE merchant_id IS NOT NULL)"""

FEATURE_STORE_SNAPSHOTS = f"""
WITH {ENTITIES},
versions AS (SELECT DISTINCT entity_type, entity_id, tx_time::DATE + 1 AS valid_from FROM entities)
SELECT entity_type, entity_id, valid_from,
       lead(valid_from) OVER (PARTITION BY entity_type, entity_id ORDER BY valid_from) AS valid_to,
       count(*) AS tx_count, coalesce(sum(amount), 0) AS total_amount, avg(amount) AS avg_amount,
       stddev_samp(amount) AS std_amount, avg(is_fraud) AS fraud_rate
FROM versions JOIN entities USING (entity_type, entity_id) WHERE tx_time < valid_from
GROUP BY entity_type, entity_id, valid_from"""


def _standardize_sql(name: str) -> str:
    mean, stddev = (
        f"{statistic}({name}) FILTER (is_training) OVER ()"
        for statistic in ("avg", "stddev_pop")
    )
    return f"({name} - {mean}) / coalesce(nullif({stddev}, 0), 1)"


STANDARDIZE_FEATURES = f"""
WITH {SCALER_INPUTS}
SELECT transaction_id, {_standardize_sql("amount")} AS amount_scaled, {_standardize_sql("transaction_hour")} AS hour_scaled,
       {_standardize_sql("seconds_since_last_transaction")} AS seconds_since_last_scaled,
       {_standardize_sql("tx_count_24h")} AS tx_count_24h_scaled
FROM inputs"""

REFRESH_VELOCITY_FEATURES = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, customer_id, tx_time, {WINDOW_COLUMNS}, tx_count_1h / (tx_count_6h + 1) AS velocity_acceleration,
       CASE WHEN ingested_at >= '2025-06-24' THEN 'inserted'
            WHEN customer_id IS NOT NULL AND max(ingested_at) OVER {trailing_window(168)} >= '2025-06-24' THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM payments"""

MONITOR_MODEL_PERFORMANCE = f"""
WITH {PREDICTIONS}, days AS ({metrics_sql("predictions", "model_version, log_date")}),
alerts AS (
    SELECT model_version, log_date, list(metric ORDER BY metric) AS names
    FROM (SELECT *, {BASELINE_COMPARISON} FROM days JOIN baseline_metrics USING (model_version))
    WHERE metric <> 'timestamp' AND degradation > 0.05 GROUP BY model_version, log_date)
SELECT model_version, log_date, row_count, accuracy, "precision", recall, f1_score, auc_roc,
       coalesce(names, []) AS degraded_metrics
FROM days LEFT JOIN alerts USING (model_version, log_date)"""

FEATURE_DRIFT_PSI = f"""
WITH {SCALER_INPUTS},
baseline AS (SELECT feature, x FROM input_values WHERE is_training),
recent AS (SELECT feature, date_trunc('week', tx_time)::DATE AS period, x FROM input_values WHERE NOT is_training),
{POPULATION_STABILITY}
SELECT feature, period AS week_start, n AS current_count, psi, psi > 0.2 AS drift_detected FROM stability"""
