"""DuckDB reference SQL for the monitoring reports, used by the tests to verify the Spark queries."""

from riskloom.features.sql import SCALER_INPUTS
from riskloom.serving.sql import ENSEMBLE_FEATURE_IMPORTANCE, RISK_TIER
from riskloom.sources.sql import LOG, LATEST_VERDICTS, TRANSACTIONS, nan_to_null_sql

# The `predictions` CTE contains the scored attempts whose transaction has a verdict.
PREDICTIONS = f"""{LOG}, {LATEST_VERDICTS},
predictions AS (SELECT log.*, is_fraud FROM log JOIN rulings USING (transaction_id) WHERE risk_score IS NOT NULL)"""


def metrics_sql(source: str, keys: str) -> str:
    """Build SQL for per-group classification metrics from `risk_score` and `is_fraud`. AUC uses the rank-sum formula."""
    return f"""
    SELECT {keys}, count(*) AS row_count,
           count(*) FILTER (risk_score > 0.5 AND is_fraud = 1) AS tp,
           count(*) FILTER (risk_score > 0.5 AND is_fraud = 0) AS fp,
           count(*) FILTER (risk_score <= 0.5 AND is_fraud = 0) AS tn,
           count(*) FILTER (risk_score <= 0.5 AND is_fraud = 1) AS fn,
           (tp + tn) / row_count AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
           coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
           (sum(mean_rank * is_fraud) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc_roc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
          FROM {source} WINDOW by_score AS (PARTITION BY {keys} ORDER BY risk_score))
    GROUP BY {keys}"""


# Select expressions that expect a baseline value and the output columns of `metrics_sql`.
BASELINE_COMPARISON = f"""
    {nan_to_null_sql("baseline_value")} AS baseline,
    CASE WHEN row_count IS NULL THEN 0 WHEN metric = 'accuracy' THEN accuracy WHEN metric = 'precision' THEN "precision"
         WHEN metric = 'recall' THEN recall WHEN metric = 'f1_score' THEN f1_score WHEN metric = 'auc_roc' THEN auc_roc
         ELSE 0 END AS current_value,
    (baseline - current_value) / nullif(baseline, 0) AS degradation"""

# The `stability` CTE computes the PSI of each period in `recent(feature, period, x)` against `baseline(feature, x)`.
POPULATION_STABILITY = """
sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM baseline GROUP BY feature),
edges AS (
    SELECT feature, list_distinct(list_transform(range(1, 10), lambda k: xs[(k * len(xs) + 9) // 10])) AS edge_list
    FROM sorted),
expected AS (
    SELECT feature, len(list_filter(edge_list, lambda edge: edge < x)) AS bin,
           count(*) / sum(count(*)) OVER (PARTITION BY feature) AS b
    FROM baseline JOIN edges USING (feature) GROUP BY feature, bin),
seen AS (
    SELECT feature, period, len(list_filter(edge_list, lambda edge: edge < x)) AS bin, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY feature, period) AS c
    FROM recent JOIN edges USING (feature) GROUP BY feature, period, bin),
stability AS (
    SELECT feature, period, sum(n)::BIGINT AS n,
           sum((greatest(c, 1e-4) - greatest(b, 1e-4)) * ln(greatest(c, 1e-4) / greatest(b, 1e-4))) AS psi
    FROM (SELECT DISTINCT feature, period, unnest(range(10)) AS bin FROM seen)
    LEFT JOIN expected USING (feature, bin) LEFT JOIN seen USING (feature, period, bin)
    GROUP BY feature, period)"""

CLASSIFICATION_METRICS = f"""
WITH {PREDICTIONS} SELECT * EXCLUDE (row_count, auc_roc) FROM ({metrics_sql("predictions", "model_version")})"""

MEMBER_AUC = f"""
WITH {TRANSACTIONS},
scores AS (
    SELECT model_version, member_name, risk_score, is_fraud
    FROM (UNPIVOT member_scores ON weighted_trees, balanced_trees, neural_net INTO NAME member_name VALUE risk_score)
    JOIN payments USING (transaction_id) WHERE is_fraud IS NOT NULL AND NOT isnan(risk_score))
SELECT model_version, member_name, tp + fn AS fraud_count, fp + tn AS normal_count, auc_roc
FROM ({metrics_sql("scores", "model_version, member_name")})"""

_CUTOFFS = f"""{PREDICTIONS},
cutoffs AS (
    SELECT DISTINCT model_version, risk_score AS cutoff, sum(is_fraud) OVER at_or_above::BIGINT AS tp,
           sum(1 - is_fraud) OVER at_or_above::BIGINT AS fp,
           sum(is_fraud) OVER (PARTITION BY model_version) - tp AS fn,
           tp / (tp + fp) AS "precision", tp / nullif(tp + fn, 0) AS recall
    FROM predictions WINDOW at_or_above AS (PARTITION BY model_version ORDER BY risk_score DESC))"""

PRECISION_RECALL_POINTS = f"WITH {_CUTOFFS} SELECT * EXCLUDE fn FROM cutoffs"

OPTIMAL_F2_THRESHOLD = f"""
WITH {_CUTOFFS}
SELECT model_version, cutoff AS optimal_threshold, "precision", recall, 5 * tp / (5 * tp + 4 * fn + fp) AS f2_score
FROM cutoffs WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f2_score DESC, cutoff) = 1"""

DEGRADATION_ALERTS = f"""
WITH {PREDICTIONS},
last_week AS (
    SELECT * FROM predictions p
    WHERE log_date > (SELECT max(log_date) - 7 FROM log WHERE model_version = p.model_version)),
compared AS (
    SELECT model_version, metric, {BASELINE_COMPARISON}
    FROM baseline_metrics LEFT JOIN ({metrics_sql("last_week", "model_version")}) USING (model_version))
SELECT model_version, metric, baseline AS baseline_value, current_value, degradation,
       coalesce(degradation > 0.05, false) AS alert
FROM compared WHERE metric <> 'timestamp'"""

RISK_TIER_OUTCOMES = f"""
WITH {LOG}, {LATEST_VERDICTS}, {TRANSACTIONS},
first_scores AS (
    SELECT * FROM log WHERE risk_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_version, transaction_id ORDER BY logged_at, log_id) = 1),
outcomes AS (
    SELECT model_version, {RISK_TIER} AS risk_category, coalesce(r.is_fraud, p.is_fraud) AS outcome, amount
    FROM first_scores LEFT JOIN rulings r USING (transaction_id) LEFT JOIN payments p USING (transaction_id))
SELECT model_version, risk_category, count(*) AS tx_count, count(*) FILTER (outcome = 1) AS fraud_count,
       count(*) FILTER (outcome = 0) AS normal_count, count(*) FILTER (outcome IS NULL) AS unknown_count,
       coalesce(sum(amount) FILTER (outcome = 1), 0) AS fraud_amount,
       coalesce(sum(amount) FILTER (outcome = 0), 0) AS normal_amount
FROM outcomes GROUP BY model_version, risk_category"""

CHAMPION_CHALLENGER_DECISION = f"""
WITH {PREDICTIONS},
periods AS (SELECT model_version AS trial, min(logged_at) AS began, max(logged_at) AS ended FROM log GROUP BY 1),
in_trial AS (SELECT * FROM predictions JOIN periods ON logged_at BETWEEN began AND ended),
results AS ({metrics_sql("in_trial", "trial, model_version")}),
pairs AS (
    SELECT unnest((SELECT list(model_version) FROM model_registry WHERE stage = 'champion')) AS champion_version,
           model_version AS challenger_version
    FROM model_registry WHERE stage = 'challenger')
SELECT pairs.*, coalesce(a.row_count, 0) AS champion_rows, coalesce(b.row_count, 0) AS challenger_rows,
       a.auc_roc AS champion_auc, b.auc_roc AS challenger_auc, coalesce(a.f1_score, 0) AS champion_f1,
       coalesce(b.f1_score, 0) AS challenger_f1, coalesce(b.auc_roc >= a.auc_roc, false) AS promote
FROM pairs
LEFT JOIN results a ON a.trial = challenger_version AND a.model_version = champion_version
LEFT JOIN results b ON b.trial = challenger_version AND b.model_version = challenger_version"""

SERVICE_COUNTERS = f"""
WITH {LOG},
hours AS (
    SELECT model_version, date_trunc('hour', logged_at) AS hour_start,
           count(*) - count(error_message) AS prediction_count, count(error_message) AS error_count,
           count(error_message) / count(*) AS error_rate
    FROM log GROUP BY 1, 2)
SELECT *, sum(prediction_count) OVER so_far::BIGINT AS predictions_total,
       sum(error_count) OVER so_far::BIGINT AS errors_total
FROM hours WINDOW so_far AS (PARTITION BY model_version ORDER BY hour_start)"""

REGISTERED_MODEL_CARDS = f"""
WITH features AS (
    SELECT model_version, count(*) AS n_features, list(feature ORDER BY feature_rank)[:10] AS top_features
    FROM ({ENSEMBLE_FEATURE_IMPORTANCE}) GROUP BY model_version),
traffic AS (SELECT DISTINCT ON (model_version) * FROM ({SERVICE_COUNTERS}) ORDER BY hour_start DESC)
SELECT model_version, stage, trained_at, coalesce({nan_to_null_sql("decision_threshold")}, 0.5) AS decision_threshold,
       n_features, top_features, coalesce(predictions_total, 0) AS predictions_served,
       coalesce(errors_total, 0) AS errors, hour_start AS last_active_hour
FROM model_registry LEFT JOIN features USING (model_version) LEFT JOIN traffic USING (model_version)"""

LATENCY_QUANTILES = f"""
WITH {LOG}
SELECT model_version, log_date, count(*) AS prediction_count, quantile_cont(inference_time_ms, 0.5) AS p50_ms,
       quantile_cont(inference_time_ms, 0.95) AS p95_ms, quantile_cont(inference_time_ms, 0.99) AS p99_ms,
       avg((inference_time_ms < 100)::INT) AS share_under_100ms
FROM log WHERE error_message IS NULL AND inference_time_ms IS NOT NULL GROUP BY model_version, log_date"""

FEATURE_DRIFT_KS = f"""
WITH {SCALER_INPUTS},
shares AS (
    SELECT feature, is_training,
           count(*) FILTER (is_training) OVER up_to / nullif(count(*) FILTER (is_training) OVER whole, 0)
           - count(*) FILTER (NOT is_training) OVER up_to / nullif(count(*) FILTER (NOT is_training) OVER whole, 0)
               AS gap
    FROM input_values WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, count(*) FILTER (is_training) AS baseline_count, count(*) FILTER (NOT is_training) AS current_count,
       max(abs(gap)) AS ks_distance
FROM (SELECT unnest(['amount', 'transaction_hour', 'seconds_since_last_transaction', 'tx_count_24h']) AS feature)
LEFT JOIN shares USING (feature) GROUP BY feature"""

_BLEND_KEYS = (
    "model_version, weighted_trees_tenths, balanced_trees_tenths, neural_net_tenths"
)

TUNE_BLEND_WEIGHTS = f"""
WITH {TRANSACTIONS},
shares AS (SELECT w, unnest(range(11 - w)) AS b FROM range(11) AS first_share(w)),
mixed AS (
    SELECT model_version, is_fraud, w::INT AS weighted_trees_tenths, b::INT AS balanced_trees_tenths,
           (10 - w - b)::INT AS neural_net_tenths,
           {nan_to_null_sql("weighted_trees")} AS x, {nan_to_null_sql("balanced_trees")} AS y, {nan_to_null_sql("neural_net")} AS z,
           round((coalesce(x * w, 0) + coalesce(y * b, 0) + coalesce(z * neural_net_tenths, 0))
                 / nullif(if(x IS NULL, 0, w) + if(y IS NULL, 0, b) + if(z IS NULL, 0, neural_net_tenths), 0), 9)
               AS risk_score
    FROM member_scores JOIN payments USING (transaction_id), shares WHERE is_fraud IS NOT NULL),
blended AS (SELECT * FROM mixed WHERE risk_score IS NOT NULL)
SELECT {_BLEND_KEYS}, coalesce(row_count, 0) AS row_count, auc_roc,
       auc_roc - max(auc_roc) FILTER (weighted_trees_tenths = 4 AND balanced_trees_tenths = 4)
                     OVER (PARTITION BY model_version) AS auc_gain,
       auc_roc IS NOT NULL AND row_number() OVER best_first = 1 AS is_best
FROM (SELECT DISTINCT {_BLEND_KEYS} FROM mixed) LEFT JOIN ({metrics_sql("blended", _BLEND_KEYS)}) USING ({_BLEND_KEYS})
WINDOW best_first AS (
    PARTITION BY model_version ORDER BY auc_roc DESC, weighted_trees_tenths DESC, balanced_trees_tenths DESC)"""

TRAINING_SERVING_SKEW = f"""
WITH {TRANSACTIONS},
asked AS (SELECT *, unnest([false, true]) AS is_served FROM payments),
of_customer AS (
    SELECT a.transaction_id, a.is_served,
           coalesce((epoch_us(a.tx_time) - epoch_us(max(h.tx_time))) / 1e6, 0) AS seconds_since_last_transaction,
           count(*) FILTER (h.tx_time >= a.tx_time - INTERVAL 1 HOUR)::DOUBLE AS tx_count_1h,
           count(*) FILTER (h.tx_time >= a.tx_time - INTERVAL 24 HOUR)::DOUBLE AS tx_count_24h,
           {nan_to_null_sql("a.amount / nullif(avg(h.amount) + 1, 0)")} AS amount_vs_personal_avg
    FROM asked a LEFT JOIN payments h
      ON h.customer_id = a.customer_id AND h.tx_time < a.tx_time AND (NOT a.is_served OR h.ingested_at < a.tx_time)
    WHERE a.customer_id IS NOT NULL GROUP BY a.transaction_id, a.is_served, a.tx_time, a.amount),
of_merchant AS (
    SELECT a.transaction_id, a.is_served, avg(h.is_fraud) AS merchant_fraud_rate
    FROM asked a JOIN payments h
      ON h.merchant_id = a.merchant_id AND h.tx_time < a.tx_time AND (NOT a.is_served OR h.ingested_at < a.tx_time)
    GROUP BY ALL),
features AS (
    SELECT * FROM asked LEFT JOIN of_customer USING (transaction_id, is_served)
                        LEFT JOIN of_merchant USING (transaction_id, is_served)),
compared AS (
    SELECT feature, tx_time::DATE AS tx_date, max(x) FILTER (NOT is_served) AS trained,
           max(x) FILTER (is_served) AS served, if(trained = served, 0, abs(trained - served)) AS difference
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (
        seconds_since_last_transaction, tx_count_1h, tx_count_24h, amount_vs_personal_avg, merchant_fraud_rate))
    GROUP BY feature, transaction_id, tx_time)
SELECT feature, tx_date, count(*) AS tx_count,
       count(*) FILTER ((trained IS NULL) != (served IS NULL) OR difference > 1e-6) AS skewed_count,
       avg(difference) AS mean_abs_difference, max(difference) AS max_abs_difference
FROM compared GROUP BY ALL"""
