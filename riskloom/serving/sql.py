"""DuckDB reference SQL for the serving reports, used by the tests to verify the Spark queries."""

from riskloom.features.sql import trailing_window, null_if_no_customer
from riskloom.sources.sql import LOG, TRANSACTIONS, nan_to_null_sql


def _string(field: str) -> str:
    return f"CASE WHEN json_type(sent, '$.{field}') = 'VARCHAR' THEN sent ->> '$.{field}' END"


def _number(field: str) -> str:
    value = f"try_cast(sent ->> '$.{field}' AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _is_given(field: str) -> str:
    return f"json_type(sent, '$.{field}') <> 'NULL'"


REQUEST_COLUMNS = (
    "transaction_id, customer_id, merchant_id, amount, tx_time, merchant_category, device_id, ip_address, "
    "latitude, longitude"
)


def checked(source: str) -> str:
    """Build SQL that parses the JSON request column `sent` of `source`, listing invalid fields in `bad_fields`."""
    return rf"""
    SELECT *, CASE WHEN json_type(sent) IS DISTINCT FROM 'OBJECT' THEN ['body'] ELSE list_filter([
        if(amount IS NULL OR amount <= 0, 'amount', NULL),
        if(customer_id IS NULL, 'customer_id', NULL),
        if(device_id IS NULL AND {_is_given("device_id")}, 'device_id', NULL),
        if(ip_address IS NULL AND {_is_given("ip_address")}, 'ip_address', NULL),
        if(latitude IS NULL AND {_is_given("location_lat")}, 'location_lat', NULL),
        if(longitude IS NULL AND {_is_given("location_lon")}, 'location_lon', NULL),
        if(merchant_category IS NULL AND {_is_given("merchant_category")}, 'merchant_category', NULL),
        if(merchant_id IS NULL, 'merchant_id', NULL),
        if(tx_time IS NULL, 'timestamp', NULL),
        if(transaction_id IS NULL, 'transaction_id', NULL)], lambda name: name IS NOT NULL) END AS bad_fields
    FROM (
        SELECT *, {_string("transaction_id")} AS transaction_id, {_string("customer_id")} AS customer_id,
               {_string("merchant_id")} AS merchant_id, {_number("amount")} AS amount,
               CASE WHEN regexp_matches(stamp, '^\d{{4}}-\d\d-\d\d[T ][\d:.]{{8,}}$') THEN try_cast(stamp AS TIMESTAMP)
                    WHEN regexp_matches(stamp, '^\d{{4}}-\d\d-\d\d[T ][\d:.]{{8,}}(Z|[+-][\d:]+)$')
                    THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ))) END AS tx_time,
               {_string("merchant_category")} AS merchant_category, {_string("device_id")} AS device_id,
               {_string("ip_address")} AS ip_address, {_number("location_lat")} AS latitude,
               {_number("location_lon")} AS longitude
        FROM (SELECT *, {_string("timestamp")} AS stamp FROM {source}))"""


# `calls` holds every non-batch request with its validation errors; `requests` holds only the valid ones.
REQUESTS = f"""
calls AS ({checked("(SELECT *, try_cast(body AS JSON) AS sent FROM score_requests)")}),
requests AS MATERIALIZED (SELECT request_id, received_at, {REQUEST_COLUMNS} FROM calls WHERE bad_fields = [])"""

# `answered` is a recursive CTE that scans each transaction's requests in order, tracking the latest cache miss.
ANSWERED = f"""{REQUESTS},
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, request_id) AS place FROM requests),
answered AS (
    SELECT *, request_id AS answered_by, received_at AS cached_at FROM queued WHERE place = 1
    UNION ALL
    SELECT q.*, if(q.received_at < a.cached_at + INTERVAL 300 SECOND, a.answered_by, q.request_id),
           if(q.received_at < a.cached_at + INTERVAL 300 SECOND, a.cached_at, q.received_at)
    FROM answered a JOIN queued q ON q.transaction_id = a.transaction_id AND q.place = a.place + 1)"""

RISK_TIER = "CASE WHEN risk_score < 0.3 THEN 'low' WHEN risk_score < 0.7 THEN 'medium' ELSE 'high' END"

REQUEST_CACHE_HITS = f"""
WITH RECURSIVE {ANSWERED}
SELECT request_id, transaction_id, answered_by <> request_id AS cache_hit, answered_by FROM answered"""

FEATURE_STORE_LOOKUP = f"""
WITH {REQUESTS}, {TRANSACTIONS}
SELECT r.request_id, r.transaction_id, hour(r.tx_time)::INT AS transaction_hour_of_day,
       (epoch_us(r.tx_time) - epoch_us(max(p.tx_time))) / 864e8 AS days_since_last_transaction,
       (SELECT avg(is_fraud) FROM payments m
        WHERE m.merchant_id = r.merchant_id AND m.tx_time < r.tx_time AND m.ingested_at < r.tx_time)
           AS merchant_risk_score,
       count(*) FILTER (p.tx_time >= r.tx_time - INTERVAL 24 HOUR) AS velocity_24h,
       r.amount / nullif(avg(p.amount) + 1, 0) AS amount_vs_historical_avg
FROM requests r
LEFT JOIN payments p ON p.customer_id = r.customer_id AND p.tx_time < r.tx_time AND p.ingested_at < r.tx_time
GROUP BY r.request_id, r.transaction_id, r.merchant_id, r.tx_time, r.amount"""

BLEND_MEMBER_SCORES = f"""
WITH scores AS (
    SELECT *, {nan_to_null_sql("weighted_trees")} AS a, {nan_to_null_sql("balanced_trees")} AS b, {nan_to_null_sql("neural_net")} AS c
    FROM member_scores),
blended AS (
    SELECT score_id, transaction_id, model_version,
           (coalesce(0.4 * a, 0) + coalesce(0.4 * b, 0) + coalesce(0.2 * c, 0))
               / nullif(if(a IS NULL, 0, 0.4) + if(b IS NULL, 0, 0.4) + if(c IS NULL, 0, 0.2), 0) AS probability,
           coalesce({nan_to_null_sql("decision_threshold")}, 0.5) AS decision_threshold
    FROM scores LEFT JOIN model_registry USING (model_version))
SELECT *, (decision_threshold - probability < 1e-12)::INT AS predicted_fraud FROM blended"""

RISK_TIER_DECISIONS = f"""
WITH {LOG}, tiers AS (SELECT *, {RISK_TIER} AS tier FROM log WHERE risk_score IS NOT NULL)
SELECT log_id, transaction_id, model_version, round_even(risk_score, 4) AS risk_score, tier AS risk_category,
       tier = 'high' AS should_block
FROM tiers"""

ENSEMBLE_FEATURE_IMPORTANCE = """
WITH totals AS (
    SELECT model_version, member_name, sum(importance) AS total, count(*) OVER (PARTITION BY model_version) AS members
    FROM member_importances WHERE member_name IN ('weighted_trees', 'balanced_trees')
    GROUP BY model_version, member_name HAVING total <> 0),
shares AS (
    SELECT model_version, feature, sum(importance / total) / members AS importance
    FROM member_importances JOIN totals USING (model_version, member_name) GROUP BY model_version, feature, members)
SELECT *, row_number() OVER ranking::INT AS feature_rank, sum(importance) OVER ranking AS cumulative_importance
FROM shares WINDOW ranking AS (PARTITION BY model_version ORDER BY importance DESC, feature)"""

TOP_RISK_FACTORS = f"""
WITH {TRANSACTIONS},
factors AS (
    SELECT feature_rank AS factor_rank, feature AS factor, importance FROM ({ENSEMBLE_FEATURE_IMPORTANCE})
    WHERE feature_rank <= 3 AND model_version = (
        SELECT model_version FROM model_registry WHERE stage = 'champion'
        ORDER BY trained_at DESC, model_version DESC LIMIT 1)),
features AS (
    SELECT transaction_id, MAP {{
        'transaction_hour': hour(tx_time), 'is_late_night': (hour(tx_time) <= 6)::INT,
        'tx_count_1h': {null_if_no_customer(f"count(*) OVER {trailing_window(1)}")},
        'tx_count_24h': {null_if_no_customer(f"count(*) OVER {trailing_window(24)}")},
        'amount_vs_personal_avg': {null_if_no_customer("amount / nullif(avg(amount) OVER customer + 1, 0)")},
        'merchant_fraud_rate': if(merchant_id IS NULL, NULL, avg(is_fraud) OVER (PARTITION BY merchant_id))
    }} AS value_of
    FROM payments WINDOW customer AS (PARTITION BY customer_id))
SELECT transaction_id, factor_rank, factor, round_even(importance * value_of[factor], 4) AS contribution
FROM (SELECT *, unnest((SELECT list(factors) FROM factors), recursive := true) FROM features)"""
