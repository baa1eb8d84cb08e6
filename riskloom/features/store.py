"""Feature store: customer and merchant profiles, their version history, and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.features.amounts import amount_deviation_features
from riskloom.features.timeline import PAYMENT_COLUMNS, deduplicate_payments
from riskloom.functions.clock import DAY, MICROSECOND, to_date, to_epoch_micros
from riskloom.functions.columns import flag
from riskloom.functions.labels import fraud_count, fraud_rate, labelled_count
from riskloom.functions.numbers import total
from riskloom.functions.risk import NEW_MERCHANT_PAYMENTS
from riskloom.operators.skew import KeySample, prefilter
from riskloom.operators.windows import SplitWindow
from riskloom.session import checkpoint

CORE_FEATURES = (
    "transaction_hour_of_day",
    "days_since_last_transaction",
    "merchant_risk_score",
    "velocity_24h",
    "amount_vs_historical_avg",
)


def explode_by_entity(payments: DataFrame) -> DataFrame:
    """Unpivot each payment into a customer row and a merchant row (`entity_type`, `entity_id`), dropping null IDs."""
    id_columns = [
        F.col("customer_id").alias("customer"),
        F.col("merchant_id").alias("merchant"),
    ]
    unpivoted_df = payments.unpivot(
        ["tx_time", "amount", "is_fraud"], id_columns, "entity_type", "entity_id"
    )
    return unpivoted_df.filter(F.col("entity_id").isNotNull())


def build_current_profiles(payments: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame of deduplicated payments into customer and merchant profiles."""
    return (
        explode_by_entity(payments)
        .groupBy("entity_type", "entity_id")
        .agg(
            F.count("*").alias("tx_count"),
            total("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            F.stddev_samp("amount").alias("std_amount"),
            F.max("amount").alias("max_amount"),
            fraud_rate().alias("fraud_rate"),
            F.min("tx_time").alias("first_tx"),
            F.max("tx_time").alias("last_tx"),
        )
    )


def build_profile_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of cumulative entity profiles, with a new version the day after each active date.

    Payments are pre-aggregated to one row per entity and date, so even the busiest merchant's
    window partition has at most one row per day.
    """
    daily_df = (
        explode_by_entity(
            deduplicate_payments(transactions, *PAYMENT_COLUMNS, "is_fraud")
        )
        .groupBy(
            "entity_type",
            "entity_id",
            F.date_add(to_date("tx_time"), 1).alias("valid_from"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count("amount").alias("amounts"),
            total("amount").alias("spend"),
            F.avg("amount").alias("mean"),
            F.var_pop("amount").alias("variance"),
            fraud_count().alias("frauds"),
            labelled_count().alias("labels"),
        )
    )
    window = Window.partitionBy("entity_type", "entity_id").orderBy("valid_from")

    def cumsum(column: Column | str) -> Column:
        return F.sum(column).over(window)

    # Shift daily means by the entity's first daily mean to keep the sum of squares numerically stable.
    daily_df = daily_df.withColumn(
        "offset", F.col("mean") - F.first("mean", ignorenulls=True).over(window)
    )
    weight = F.col("amounts")
    offset = F.col("offset")
    amount_count = cumsum("amounts")
    sum_sq = (
        cumsum(weight * (F.col("variance") + offset * offset))
        - F.pow(cumsum(weight * offset), 2) / amount_count
    )
    return daily_df.select(
        "entity_type",
        "entity_id",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        cumsum("payments").alias("tx_count"),
        cumsum("spend").alias("total_amount"),
        F.try_divide(cumsum("spend"), amount_count).alias("avg_amount"),
        F.when(
            amount_count > 1,
            F.sqrt(F.greatest(sum_sq, F.lit(0.0)) / (amount_count - 1)),
        ).alias("std_amount"),
        F.try_divide(cumsum("frauds"), cumsum("labels")).alias("fraud_rate"),
    )


def compute_customer_stats(payments: DataFrame) -> DataFrame:
    """Compute the transaction count and the mean and standard deviation of amounts for each customer."""
    return (
        payments.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("customer_tx_count"),
            F.avg("amount").alias("customer_amount_mean"),
            F.stddev_samp("amount").alias("customer_amount_std"),
        )
    )


def join_profiles(
    requests: DataFrame, customer_profiles: DataFrame, merchant_profiles: DataFrame
) -> DataFrame:
    """Join stored customer and merchant statistics to a batch or streaming DataFrame of requests.

    There is no broadcast hint because the profile tables keep growing. For batch inputs,
    adaptive query execution splits skewed customer or merchant partitions.
    """
    merchant_tx_count = F.zeroifnull("merchant_tx_count")
    return (
        requests.join(customer_profiles, "customer_id", "left")
        .join(merchant_profiles, "merchant_id", "left")
        .withColumns(
            {
                **amount_deviation_features(
                    F.col("customer_amount_mean"), F.col("customer_amount_std")
                ),
                "customer_tx_count": F.zeroifnull("customer_tx_count"),
                "merchant_tx_count": merchant_tx_count,
                "is_new_merchant": flag(merchant_tx_count < NEW_MERCHANT_PAYMENTS),
            }
        )
    )


def compute_point_in_time_features(
    requests: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute `CORE_FEATURES` for each request, using only payments made and ingested before the request time.

    Requests are unioned with history events and ordered by time per customer, then per merchant.
    Each request reads the running aggregates as of its timestamp, avoiding a request-to-payment join.
    """
    requests = checkpoint(
        requests.select(
            "request_id", *PAYMENT_COLUMNS, to_epoch_micros("tx_time").alias("at")
        )
    )
    history = transactions.withColumn(
        "at", to_epoch_micros(F.greatest("tx_time", "ingested_at")) + MICROSECOND
    )
    all_events = requests.unionByName(history, allowMissingColumns=True)
    sample = KeySample.of(
        all_events.select(
            "customer_id", "merchant_id", "at", "request_id", "transaction_id"
        )
    )
    # History rows have a null request ID, so they sort before requests with the same timestamp.
    order_by = ["at", "request_id", "transaction_id"]
    is_request = F.col("request_id").isNotNull()

    customer_window = SplitWindow(["customer_id"], order_by)
    mean_amount = F.try_divide(
        customer_window.sum("paid"), customer_window.count(F.col("paid").isNotNull())
    )
    customer_features = {
        "transaction_hour_of_day": F.hour("tx_time"),
        "days_since_last_transaction": (F.col("at") - customer_window.max("paid_at"))
        / DAY,
        "velocity_24h": customer_window.sum("recent"),
        "amount_vs_historical_avg": F.try_divide(F.col("amount"), mean_amount + 1),
    }
    deltas = _build_customer_deltas(
        prefilter(history, requests, "customer_id"),
        requests.agg(F.min("at")).first()[0],
    )
    df = customer_window.over_distinct(
        requests.unionByName(deltas, allowMissingColumns=True),
        customer_features,
        sample,
    )
    df = checkpoint(df.filter(is_request).select(*requests.columns, *customer_features))

    merchant_window = SplitWindow(["merchant_id"], order_by)
    risk_score = F.try_divide(
        merchant_window.sum("is_fraud"),
        merchant_window.count(F.col("is_fraud").isNotNull()),
    )
    labelled_history = prefilter(
        history.filter(F.col("is_fraud").isNotNull()), requests, "merchant_id"
    )
    labels = labelled_history.select("transaction_id", "merchant_id", "at", "is_fraud")
    df = df.unionByName(labels, allowMissingColumns=True)
    df = merchant_window.over_distinct(df, {"merchant_risk_score": risk_score}, sample)
    return df.filter(is_request).select("request_id", "transaction_id", *CORE_FEATURES)


def _build_customer_deltas(
    history: DataFrame, first_request_at: int | None
) -> DataFrame:
    """Emit an arrival event for each payment, plus an expiry event if it can count towards 24-hour velocity."""
    paid_at = to_epoch_micros("tx_time")
    expires_at = paid_at + DAY + MICROSECOND
    is_recent = F.greatest("at", F.lit(first_request_at)) < expires_at
    is_arrival = F.col("arrives")
    return (
        history.withColumn("arrives", F.explode(F.lit([True, False])))
        .filter(is_arrival | is_recent)
        .select(
            "transaction_id",
            "customer_id",
            F.when(is_arrival, F.col("at")).otherwise(expires_at).alias("at"),
            F.when(is_arrival, flag(is_recent)).otherwise(-1).alias("recent"),
            F.when(is_arrival, paid_at).alias("paid_at"),
            F.when(is_arrival, F.col("amount")).alias("paid"),
        )
    )
