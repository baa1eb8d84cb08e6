"""DuckDB SQL versions of the exploratory reports, used in tests to validate the Spark queries."""

from riskloom.features.sql import NUMBERED_TRANSACTIONS, TRAILING_DAY
from riskloom.sources.sql import LATEST_THRESHOLDS, TRANSACTIONS, nan_to_null_sql

_FRAUDS = "count(*) FILTER (is_fraud = 1)"


def _rounded_fraud_rate(decimals: int) -> str:
    return f"round_even({10**decimals} * {_FRAUDS} / nullif(count(is_fraud), 0), 0) / {10**decimals}"


def _rounded(expression: str, decimals: int) -> str:
    return f"round_even(round({expression} * {10**decimals}, 5), 0) / {10**decimals}"


def _histogram_of_series(count_alias: str) -> str:
    """Return SQL that builds a 50-bin histogram for each series in `series_values(series, x)`."""
    return f""",
ranges AS (
    SELECT series, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM series_values WHERE x IS NOT NULL GROUP BY series),
counts AS (
    SELECT series, least(floor(50 * (x - lo) / (hi - lo)), 49) AS bin_index, count(*) AS n
    FROM series_values JOIN ranges USING (series) WHERE x IS NOT NULL GROUP BY ALL),
bins AS (SELECT *, unnest(range(50))::INT AS bin_index FROM ranges)
SELECT series, bins.bin_index, lo + bins.bin_index * (hi - lo) / 50 AS bin_low,
       lo + (bins.bin_index + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS {count_alias}
FROM bins LEFT JOIN counts USING (series, bin_index)"""


MISSING_VALUES_BY_COLUMN = f"""
WITH {TRANSACTIONS}, filled AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM tx)
SELECT column_name, row_count, row_count - n AS missing_count,
       100 * (row_count - n) / nullif(row_count, 0) AS missing_percent
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE n)"""

DESCRIBE_NUMERIC_COLUMNS = f"WITH {TRANSACTIONS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM tx)"""
    for name in ("amount", "is_fraud", "latitude", "longitude")
)

FRAUD_LABEL_DISTRIBUTION = """
SELECT is_fraud, count(*) AS tx_count, 100 * count(*) / (SELECT count(*) FROM card_transactions) AS percent_of_rows
FROM card_transactions WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

AMOUNT_HISTOGRAMS = f"""
WITH {TRANSACTIONS},
series_values AS (
    SELECT 'all' AS series, amount AS x FROM tx
    UNION ALL SELECT 'below_p95', amount FROM tx WHERE amount < (SELECT quantile_cont(amount, 0.95) FROM tx))
{_histogram_of_series("tx_count")}"""

AMOUNT_BOXPLOT_BY_LABEL = f"""
WITH {TRANSACTIONS},
boxes AS (
    SELECT is_fraud, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
           quantile_cont(amount, 0.75) AS q3
    FROM tx GROUP BY is_fraud),
fenced AS (
    SELECT *, amount BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM tx JOIN boxes USING (is_fraud) WHERE amount IS NOT NULL)
SELECT is_fraud, count(*) AS tx_count, q1, median, q3, min(amount) FILTER (inside) AS whisker_low,
       max(amount) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL"""

FRAUD_BY_AMOUNT_RANGE = f"""
WITH {TRANSACTIONS},
ranges(amount_range, range_order, above, up_to) AS (
    VALUES ('0-100', 1, 0, 100), ('100-500', 2, 100, 500), ('500-1K', 3, 500, 1000), ('1K-5K', 4, 1000, 5000),
           ('5K-10K', 5, 5000, 10000), ('10K+', 6, 10000, 'Infinity'::DOUBLE))
SELECT amount_range, range_order, count(is_fraud) AS labelled_count, avg(is_fraud) AS fraud_rate
FROM ranges LEFT JOIN tx ON amount > above AND amount <= up_to GROUP BY ALL"""

HOURLY_FRAUD_STATS = f"""
WITH {TRANSACTIONS}
SELECT hour(tx_time)::INT AS hour_of_day, {_FRAUDS} AS fraud_count, count(is_fraud) AS total_count,
       {_rounded_fraud_rate(4)} AS fraud_rate, {_rounded("avg(amount)", 4)} AS avg_amount
FROM tx GROUP BY 1"""

DAILY_FRAUD_TREND = f"""
SELECT tx_time::DATE AS tx_date, {_FRAUDS} AS fraud_count, count(is_fraud) AS total_count, avg(is_fraud) AS fraud_rate
FROM card_transactions GROUP BY 1"""

LATE_NIGHT_VS_DAYTIME = f"""
SELECT if(hour(tx_time) <= 6, 'late_night', 'daytime') AS period, {_FRAUDS} AS fraud_count,
       count(is_fraud) AS total_count, avg(is_fraud) AS fraud_rate
FROM card_transactions GROUP BY 1"""

LABEL_COUNTS_BY_HOUR_AND_WEEKDAY = f"""
SELECT dimension, slot::INT AS slot, count(*) FILTER (is_fraud = 0) AS normal_count, {_FRAUDS} AS fraud_count,
       count(*) AS row_count
FROM (SELECT 'hour' AS dimension, hour(tx_time) AS slot, is_fraud FROM card_transactions
      UNION ALL SELECT 'day_of_week', isodow(tx_time) - 1, is_fraud FROM card_transactions)
GROUP BY 1, 2"""

TRAILING_DAY_ACTIVITY = f"""
WITH {TRAILING_DAY}
SELECT transaction_id, customer_id, tx_time, tx_count_24h, amount_sum_24h, hours_since_last FROM activity"""

FRAUD_BY_VELOCITY = f"""
WITH {TRAILING_DAY}
SELECT tx_count_24h, count(*) AS row_count, avg(is_fraud) AS fraud_rate FROM activity GROUP BY 1 ORDER BY 1 LIMIT 20"""

TRANSACTION_GAPS_BY_LABEL = f"""
WITH {TRAILING_DAY},
gaps AS (
    SELECT is_fraud, hours_since_last AS gap, min(gap) FILTER (gap < 48) OVER () AS least_gap,
           max(gap) FILTER (gap < 48) OVER () AS greatest_gap
    FROM activity WHERE is_fraud IS NOT NULL AND hours_since_last IS NOT NULL),
binned AS (
    SELECT *, if(least_gap = greatest_gap, 0.5, 0) AS margin, least_gap - margin AS lo, greatest_gap + margin AS hi,
           if(gap < 48, least(floor(48 * (gap - lo) / (hi - lo)), 47), NULL) AS bin
    FROM gaps)
SELECT is_fraud, count(*) AS gap_count, avg(gap) AS mean_gap_hours, lo AS lo_hours, hi AS hi_hours,
       [{", ".join(f"count(*) FILTER (bin = {index})" for index in range(48))}] AS bin_counts
FROM binned GROUP BY is_fraud, lo, hi"""

_CORRELATION_COLUMNS = (
    "amount",
    "hour",
    "tx_count_24h",
    "amount_sum_24h",
    "hours_since_last",
    "is_fraud",
)

FEATURE_CORRELATION_MATRIX = f"""
WITH {TRAILING_DAY},
complete AS MATERIALIZED (SELECT * FROM (SELECT {", ".join(_CORRELATION_COLUMNS)} FROM activity) WHERE COLUMNS(*) IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT '{col_a}' AS feature_a, '{col_b}' AS feature_b, {nan_to_null_sql(f"corr({col_a}, {col_b})")} AS correlation,
               count(*) AS row_count FROM complete"""
    for index, col_a in enumerate(_CORRELATION_COLUMNS)
    for col_b in _CORRELATION_COLUMNS[:index]
)

RANK_FEATURES_BY_CORRELATION = f"""
SELECT feature_b AS feature, abs(correlation) AS abs_correlation,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature_b)::INT AS feature_rank
FROM ({FEATURE_CORRELATION_MATRIX}) WHERE feature_a = 'is_fraud'"""

RISK_RULE_LIFT = f"""
WITH {NUMBERED_TRANSACTIONS}, {LATEST_THRESHOLDS},
judged AS (
    SELECT is_fraud, hour(tx_time) <= 6 AS late_night,
           list_contains((SELECT high_risk_hours FROM limits), hour(tx_time)) AS high_risk_hour,
           amount IS NOT NULL AND amount BETWEEN (SELECT high_risk_amount_low FROM limits)
                                             AND (SELECT high_risk_amount_high FROM limits) AS high_risk_amount,
           customer_id IS NOT NULL AND preceding_in_day > (SELECT velocity_threshold FROM limits) AS high_velocity,
           merchant_id IS NOT NULL
               AND count(*) OVER (PARTITION BY merchant_id) < (SELECT new_merchant_threshold FROM limits)
               AS new_merchant,
           customer_id IS NOT NULL AND merchant_id IS NOT NULL
               AND count(*) OVER (PARTITION BY customer_id, merchant_id) = 1 AS only_merchant_visit
    FROM numbered)
SELECT rule_name, count(is_fraud) FILTER (hit) AS flagged_count, avg(is_fraud) FILTER (hit) AS flagged_rate,
       count(is_fraud) FILTER (NOT hit) AS other_count, avg(is_fraud) FILTER (NOT hit) AS other_rate,
       flagged_rate / nullif(other_rate, 0) AS lift
FROM (SELECT unnest(['late_night', 'high_risk_hour', 'high_risk_amount', 'high_velocity', 'new_merchant',
                     'only_merchant_visit']) AS rule_name)
LEFT JOIN (UNPIVOT judged ON COLUMNS(* EXCLUDE is_fraud) INTO NAME rule_name VALUE hit) USING (rule_name)
GROUP BY rule_name"""

CUSTOMER_PROFILES = f"""
WITH {TRANSACTIONS}
SELECT customer_id, count(*) AS tx_count, {_rounded("avg(amount)", 2)} AS avg_amount,
       {_rounded("stddev_samp(amount)", 2)} AS std_amount, {_rounded("coalesce(sum(amount), 0)", 2)} AS total_amount,
       {_rounded_fraud_rate(2)} AS fraud_rate, min(tx_time) AS first_tx, max(tx_time) AS last_tx,
       ((epoch_us(last_tx) - epoch_us(first_tx)) // 86400000000)::INT AS lifetime_days
FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id"""

HIGH_RISK_CUSTOMERS = f"""
SELECT customer_id, count(*) AS tx_count, {_FRAUDS} AS fraud_count, {_rounded_fraud_rate(2)} AS fraud_rate
FROM card_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING fraud_rate > 0.1"""

CUSTOMER_ACTIVITY_RANKING = """
SELECT customer_id, count(*) AS tx_count, row_number() OVER (ORDER BY count(*) DESC, customer_id) AS activity_rank
FROM card_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id"""

REPEAT_CUSTOMER_SHARE = f"""
SELECT count(*) AS customer_count, count(*) FILTER (tx_count > 1) AS repeat_customer_count,
       100 * repeat_customer_count / nullif(customer_count, 0) AS repeat_percent
FROM ({CUSTOMER_ACTIVITY_RANKING})"""

CUSTOMER_SPENDING_RANGES = f"""
WITH {TRANSACTIONS}
SELECT customer_id, count(*) AS value_count, min(amount) AS customer_amount_min,
       median(amount) AS customer_amount_median, max(amount) AS customer_amount_max
FROM tx WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id"""

_RISK_CLASSES = """
classes(risk_category, category_order, above, up_to) AS (
    VALUES ('Very Low', 1, 0, 0.01), ('Low', 2, 0.01, 0.02), ('Medium', 3, 0.02, 0.05), ('High', 4, 0.05, 0.1),
           ('Very High', 5, 0.1, 1))"""

MERCHANT_PROFILES = f"""
WITH {TRANSACTIONS}, {_RISK_CLASSES},
merchants AS (
    SELECT merchant_id, count(*) AS tx_count, {_rounded("avg(amount)", 4)} AS avg_amount,
           {_rounded("coalesce(sum(amount), 0)", 4)} AS total_volume, {_FRAUDS} AS fraud_count,
           {_rounded_fraud_rate(4)} AS fraud_rate, count(DISTINCT customer_id) AS unique_customers
    FROM tx WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT merchants.*, risk_category FROM merchants LEFT JOIN classes ON fraud_rate > above AND fraud_rate <= up_to"""

TOP_FRAUD_MERCHANTS = """
SELECT merchant_id, row_number() OVER (ORDER BY avg(is_fraud) DESC, merchant_id)::INT AS merchant_rank,
       count(*) AS labelled_count, 100 * avg(is_fraud) AS fraud_percent
FROM card_transactions WHERE merchant_id IS NOT NULL AND is_fraud IS NOT NULL
GROUP BY merchant_id QUALIFY merchant_rank <= 10"""

HIGH_RISK_MERCHANTS = f"""
SELECT merchant_id, row_number() OVER (ORDER BY fraud_rate DESC, merchant_id) AS merchant_rank, tx_count, fraud_count,
       fraud_rate, merchant_rank <= 10 AS in_top_ten
FROM ({MERCHANT_PROFILES}) WHERE fraud_rate > 0.05 AND tx_count > 100"""

MERCHANT_RISK_DISTRIBUTION = f"""
WITH {_RISK_CLASSES}
SELECT risk_category, category_order, count(merchant_id) AS merchant_count,
       100 * count(merchant_id) / nullif(sum(count(merchant_id)) OVER (), 0) AS merchant_percent
FROM classes LEFT JOIN ({MERCHANT_PROFILES}) USING (risk_category) GROUP BY risk_category, category_order"""

RISKIEST_MERCHANT_CATEGORIES = """
SELECT merchant_category, row_number() OVER (ORDER BY avg(is_fraud) DESC, merchant_category)::INT AS category_rank,
       count(is_fraud) AS labelled_count, avg(is_fraud) AS fraud_rate
FROM card_transactions WHERE merchant_category IS NOT NULL
GROUP BY merchant_category HAVING labelled_count > 100 QUALIFY category_rank <= 15"""

MERCHANT_FRAUD_CONCENTRATION = f"""
WITH merchants AS (
    SELECT {_FRAUDS} AS frauds, row_number() OVER (ORDER BY {_FRAUDS} DESC) AS place
    FROM card_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
tops AS (
    SELECT range::INT AS top_percent, (range * (SELECT count(*) FROM merchants) + 99) // 100 AS merchant_count
    FROM range(1, 101))
SELECT top_percent, merchant_count, coalesce(sum(frauds), 0)::BIGINT AS fraud_count,
       sum(frauds) / (SELECT nullif(sum(frauds), 0) FROM merchants) AS fraud_share
FROM tops LEFT JOIN merchants ON place <= merchant_count GROUP BY top_percent, merchant_count"""

PROFILE_HISTOGRAMS = f"""
WITH {TRANSACTIONS},
series_values AS (
    SELECT 'customer_tx_count' AS series, count(*)::DOUBLE AS x
    FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL SELECT 'customer_avg_amount', avg(amount) FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL SELECT 'merchant_total_volume', coalesce(sum(amount), 0)
    FROM tx WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
{_histogram_of_series("entity_count")}"""
