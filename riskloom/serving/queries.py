"""Named report queries on scoring requests and responses. Each reads from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.store import compute_point_in_time_features
from riskloom.models.importance import combine_member_importances
from riskloom.serving import decisions
from riskloom.serving.cache import add_cache_hits
from riskloom.sources.tables import (
    MEMBER_IMPORTANCES,
    MEMBER_SCORES,
    MODEL_REGISTRY,
    PREDICTION_LOG,
    SCORE_REQUESTS,
    TRANSACTIONS,
)


def blend_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the stored ensemble member probabilities and compare the result with the model's threshold."""
    return decisions.blend_members(
        MEMBER_SCORES.load(spark, data_dir), MODEL_REGISTRY.load(spark, data_dir)
    )


def risk_tier_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded score, risk tier and block decision for each logged probability."""
    return decisions.tier_decisions(PREDICTION_LOG.load(spark, data_dir))


def ensemble_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each registered model's features by their combined importance across its tree-based members."""
    return combine_member_importances(MEMBER_IMPORTANCES.load(spark, data_dir))


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributions of the champion model's top three features for each transaction."""
    factors = decisions.get_champion_factors(
        MEMBER_IMPORTANCES.load(spark, data_dir), MODEL_REGISTRY.load(spark, data_dir)
    )
    return decisions.explain(TRANSACTIONS.load(spark, data_dir), factors)
