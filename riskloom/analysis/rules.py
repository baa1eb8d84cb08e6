"""Backtesting for analyst-defined risk rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features.timeline import sample_payment_keys, build_payment_window
from riskloom.features.velocity import preceding_in_day
from riskloom.functions.labels import fraud_count, labelled_count
from riskloom.functions.numbers import total
from riskloom.functions.risk import is_late_night
from riskloom.operators.reports import aggregate_to_rows
from riskloom.sources.thresholds import Thresholds


def compute_rule_lift(transactions: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute each rule's lift: the ratio of flagged to unflagged fraud rates among labelled rows.

    Merchant and customer-merchant rules are evaluated on aggregates at that grain, which avoids
    joining back to the transactions.
    """
    has_customer = F.col("customer_id").isNotNull()
    has_merchant = F.col("merchant_id").isNotNull()
    window = build_payment_window("customer_id")
    label_indicators = {
        "labels": F.col("is_fraud").isNotNull().cast("long"),
        "frauds": F.col("is_fraud"),
    }
    tx_features = window.with_columns(
        transactions,
        {"preceding": preceding_in_day(window), **label_indicators},
        sample_payment_keys(transactions),
    )
    tx_rules = {
        "late_night": is_late_night("tx_time") == 1,
        "high_risk_hour": F.hour("tx_time").isin(list(thresholds.high_risk_hours)),
        "high_risk_amount": F.col("amount").between(*thresholds.high_risk_amount_range),
        "high_velocity": has_customer
        & (F.col("preceding") > thresholds.velocity_threshold),
    }
    agg_exprs = [
        F.count("*").alias("rows"),
        labelled_count().alias("labels"),
        fraud_count().alias("frauds"),
    ]
    merchant_counts = transactions.groupBy("merchant_id").agg(*agg_exprs)
    merchant_rules = {
        "new_merchant": has_merchant
        & (F.col("rows") < thresholds.new_merchant_threshold)
    }
    pair_counts = transactions.groupBy("customer_id", "merchant_id").agg(*agg_exprs)
    pair_rules = {
        "only_merchant_visit": has_customer & has_merchant & (F.col("rows") == 1)
    }
    return (
        _compare_fraud_rates(tx_features, tx_rules)
        .unionByName(_compare_fraud_rates(merchant_counts, merchant_rules))
        .unionByName(_compare_fraud_rates(pair_counts, pair_rules))
        .withColumn("lift", F.try_divide("flagged_rate", "other_rate"))
    )


def _compare_fraud_rates(counts: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute flagged and unflagged counts and fraud rates per rule from the `labels` and `frauds` columns."""

    def build_row_exprs(name: str, is_flagged: Column) -> dict[str, Column]:
        labels = total(F.when(is_flagged, F.col("labels")))
        frauds = total(F.when(is_flagged, F.col("frauds")))
        return {
            "rule_name": F.lit(name),
            "flagged_count": labels,
            "flagged_rate": F.try_divide(frauds, labels),
            "other_count": total("labels") - labels,
            "other_rate": F.try_divide(
                total("frauds") - frauds, total("labels") - labels
            ),
        }

    return aggregate_to_rows(
        counts,
        (build_row_exprs(name, is_flagged) for name, is_flagged in rules.items()),
    )
