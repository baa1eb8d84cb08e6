"""Business rules for risk flags, amount and merchant bins, risk tiers and ensemble blending."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, as_column, flag
from riskloom.functions.numbers import right_closed_bin

# Hours of the day, weekdays (Monday is 0) and merchant categories that set the corresponding flags.
LATE_NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 6)
WEEKEND_DAYS = (5, 6)
HIGH_RISK_CATEGORIES = ("gambling", "crypto", "cash_advance")

# Payment count below which a merchant is new, and hourly count above which a customer's activity is a burst.
NEW_MERCHANT_PAYMENTS = 100
BURST_TX_PER_HOUR = 3

KM_PER_DEGREE = 111
MAX_POSSIBLE_SPEED_KMH = 1000.0

# Bin labels mapped to their lower edges. Bins are right-closed: (lower, upper].
AMOUNT_RANGES = {
    "0-100": 0,
    "100-500": 100,
    "500-1K": 500,
    "1K-5K": 1000,
    "5K-10K": 5000,
    "10K+": 10000,
}
MERCHANT_RISK_CLASSES = {
    "Very Low": 0.0,
    "Low": 0.01,
    "Medium": 0.02,
    "High": 0.05,
    "Very High": 0.1,
}

# Minimum fraud probabilities for the medium and high risk tiers.
MEDIUM_RISK_MIN_SCORE = 0.3
HIGH_RISK_MIN_SCORE = 0.7
SCORE_DECIMALS = 4

# Voting weights of the ensemble models, and the decision threshold for models without a tuned one.
ENSEMBLE_WEIGHTS = {"weighted_trees": 0.4, "balanced_trees": 0.4, "neural_net": 0.2}
TREE_MODELS = ("weighted_trees", "balanced_trees")
DEFAULT_THRESHOLD = 0.5

# Differences this small come from floating-point rounding and must not flip a decision.
ROUNDING_TOLERANCE = 1e-12


def is_late_night(timestamp: ColumnLike) -> Column:
    return flag(F.hour(timestamp).isin(*LATE_NIGHT_HOURS))


def is_weekend(timestamp: ColumnLike) -> Column:
    return flag(F.weekday(timestamp).isin(*WEEKEND_DAYS))


def is_high_risk_category(category: ColumnLike) -> Column:
    return flag(as_column(category).isin(*HIGH_RISK_CATEGORIES))


def bin_number(value: ColumnLike, bins: Mapping[str, float]) -> Column:
    """Return the 1-based bin index, or null for values at or below the lowest edge."""
    return F.nullifzero(right_closed_bin(value, list(bins.values())))


def bin_label(bin_index: Column, bins: Mapping[str, float]) -> Column:
    return F.get(F.lit(list(bins)), bin_index - 1)


def distance_km(start: Column, end: Column) -> Column:
    """Return the planar (Euclidean) distance in km between two structs with latitude and longitude fields."""
    delta_lat = end["latitude"] - start["latitude"]
    delta_lon = end["longitude"] - start["longitude"]
    return KM_PER_DEGREE * F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def risk_tier(probability: ColumnLike) -> Column:
    probability = as_column(probability)
    return (
        F.when(probability < MEDIUM_RISK_MIN_SCORE, "low")
        .when(probability < HIGH_RISK_MIN_SCORE, "medium")
        .when(probability.isNotNull(), "high")
    )


def decision_columns(probability: ColumnLike) -> dict[str, Column]:
    """Return the risk score, tier and block decision columns. The tier uses the unrounded probability."""
    tier = risk_tier(probability)
    return {
        "risk_score": F.bround(probability, SCORE_DECIMALS),
        "risk_category": tier,
        "should_block": tier == "high",
    }


def blend(weights: Mapping[str, float | Column]) -> Column:
    """Return the weighted mean of the model score columns, ignoring null scores."""
    weighted_sum = sum(
        F.coalesce(F.col(model) * weight, F.lit(0.0))
        for model, weight in weights.items()
    )
    total_weight = sum(
        flag(F.col(model).isNotNull()) * weight for model, weight in weights.items()
    )
    return F.try_divide(weighted_sum, total_weight)


def risk_factors(
    importances: Mapping[str, float], values: Mapping[str, Column]
) -> Column:
    """Return an array of (factor, importance * value) structs. Unknown factors have a null contribution."""

    def build_factor_struct(factor: str, importance: float) -> Column:
        contribution = importance * values.get(factor, F.lit(None)).cast("double")
        return F.struct(F.lit(factor), F.bround(contribution, SCORE_DECIMALS))

    factors = F.array(
        *[
            build_factor_struct(factor, importance)
            for factor, importance in importances.items()
        ]
    )
    return factors.cast("array<struct<factor:string,contribution:double>>")
