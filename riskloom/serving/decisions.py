"""Derive decisions and explanations from stored scores and registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.timeline import (
    PAYMENT_COLUMNS,
    count_within,
    deduplicate_payments,
    sample_payment_keys,
    build_payment_window,
)
from riskloom.functions import risk
from riskloom.functions.clock import DAY, HOUR
from riskloom.functions.columns import null_if_key_missing
from riskloom.functions.labels import fraud_rate
from riskloom.models.importance import TOP_FACTORS, combine_member_importances
from riskloom.operators.skew import lookup


def blend_members(member_scores_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute each row's ensemble probability and flag whether it meets the model's decision threshold."""
    probability = risk.blend(risk.ENSEMBLE_WEIGHTS)
    threshold = F.coalesce("decision_threshold", F.lit(risk.DEFAULT_THRESHOLD))
    return member_scores_df.join(registry_df, "model_version", "left").select(
        "score_id",
        "transaction_id",
        "model_version",
        probability.alias("probability"),
        threshold.alias("decision_threshold"),
        (threshold - probability < risk.ROUNDING_TOLERANCE)
        .cast("int")
        .alias("predicted_fraud"),
    )


def tier_decisions(log_df: DataFrame) -> DataFrame:
    """Reconstruct the decision returned to the client for each distinct logged score."""
    scored_df = log_df.filter(F.col("risk_score").isNotNull())
    attempts_df = scored_df.select(
        "log_id", "transaction_id", "model_version", "risk_score"
    ).distinct()
    return attempts_df.withColumns(risk.decision_columns("risk_score"))


def get_champion_factors(
    importances_df: DataFrame, registry_df: DataFrame
) -> dict[str, float]:
    """Return the latest champion model's top feature importances in rank order (empty if there is no champion)."""
    champions_df = registry_df.filter(F.col("stage") == "champion").orderBy(
        F.desc("trained_at"), F.desc("model_version")
    )
    ranked_df = combine_member_importances(
        importances_df.join(champions_df.limit(1), "model_version", "left_semi")
    )
    return dict(
        ranked_df.orderBy("feature_rank")
        .select("feature", "importance")
        .take(TOP_FACTORS)
    )


def explain(transactions_df: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Return one row per distinct transaction and factor, with its contribution (importance * feature value).

    Averages are computed over the full history. Spark prunes the features that no factor references.
    """
    key_sample = sample_payment_keys(transactions_df)
    customer_window = build_payment_window("customer_id")
    customer_features = {
        "amount_vs_personal_avg": F.try_divide(
            "amount", customer_window.overall(F.avg("amount")) + 1
        ),
        "tx_count_1h": count_within(customer_window, HOUR),
        "tx_count_24h": count_within(customer_window, DAY),
    }
    labels_df = deduplicate_payments(transactions_df, "merchant_id", "is_fraud")
    merchant_rates_df = labels_df.groupBy("merchant_id").agg(
        fraud_rate().alias("merchant_fraud_rate")
    )
    features_df = customer_window.over_distinct(
        transactions_df.select(*PAYMENT_COLUMNS),
        null_if_key_missing("customer_id", customer_features),
        key_sample,
    )
    features_df = lookup(
        features_df,
        merchant_rates_df,
        "merchant_id",
        key_sample,
        salt_by="transaction_id",
    )
    feature_values = {
        "transaction_hour": F.hour("tx_time"),
        "is_late_night": risk.is_late_night("tx_time"),
        **{name: F.col(name) for name in (*customer_features, "merchant_fraud_rate")},
    }
    contributions_df = features_df.select(
        "transaction_id", F.posexplode(risk.risk_factors(factors, feature_values))
    )
    return contributions_df.select(
        "transaction_id", (F.col("pos") + 1).alias("factor_rank"), "col.*"
    )
