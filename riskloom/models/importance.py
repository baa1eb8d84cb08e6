"""Feature importance rankings from tree models. These tables have one row per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.risk import TREE_MODELS

# Number of top features shown in score explanations, the model card and the run report, respectively.
TOP_FACTORS = 3
MODEL_CARD_TOP_FEATURES = 10
REPORT_TOP_FEATURES = 20


def rank_features(importances: DataFrame, *keys: str) -> DataFrame:
    """Add `feature_rank` and `cumulative_importance` within each group, breaking ties by feature name."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("importance"), "feature")
    return importances.withColumns(
        {
            "feature_rank": F.row_number().over(rank_window),
            "cumulative_importance": F.sum("importance").over(rank_window),
        }
    )


def combine_member_importances(importances: DataFrame) -> DataFrame:
    """Combine the tree members' raw feature importances into one ranking per model version.

    Members use different scales, so each member's importances are normalized to sum to 1 before averaging.
    Members whose importances sum to 0 are excluded.
    """
    member_total = F.sum("importance").over(
        Window.partitionBy("model_version", "member_name")
    )
    member_count = F.size(
        F.collect_set("member_name").over(Window.partitionBy("model_version"))
    )
    mean_importances = (
        importances.filter(F.col("member_name").isin(*TREE_MODELS))
        .repartition("model_version")
        .withColumn("share", F.try_divide("importance", member_total))
        .filter(F.col("share").isNotNull())
        .withColumn("members", member_count)
        .groupBy("model_version", "feature")
        .agg((F.sum("share") / F.max("members")).alias("importance"))
    )
    return rank_features(mean_importances, "model_version")
