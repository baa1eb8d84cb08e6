"""Grid search over ensemble members and voting weights, evaluated by AUC on held-out transactions."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.risk import ENSEMBLE_WEIGHTS, blend
from riskloom.monitoring.performance import labelled_member_scores
from riskloom.operators.curves import evaluate
from riskloom.session import checkpoint

# Weight column for each ensemble member, in tie-breaking order.
WEIGHT_TENTHS_COLUMNS = {member: f"{member}_tenths" for member in ENSEMBLE_WEIGHTS}
# Round blended scores so that floating-point error cannot break a tie between two transactions.
_BLEND_DECIMALS = 9


def compare_blends(member_scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute `row_count`, `auc_roc`, `auc_gain` and `is_best` per model version and weight combination.

    Weights are integer tenths that sum to 10. A transaction counts towards a combination if a member with nonzero
    weight scored it. `auc_gain` is relative to the default weights, and ties for best favour higher weights on earlier
    members. Labels are joined once, then all combinations are ranked in one pass, with a large version's scores
    split across tasks.
    """
    labelled = labelled_member_scores(member_scores, transactions)
    scores = checkpoint(
        labelled.select("model_version", "is_fraud", *WEIGHT_TENTHS_COLUMNS)
    )
    keys = ["model_version", *WEIGHT_TENTHS_COLUMNS.values()]
    auc = F.col("auc_roc")
    blended_score = F.round(
        blend({member: F.col(name) for member, name in WEIGHT_TENTHS_COLUMNS.items()}),
        _BLEND_DECIMALS,
    )
    metrics = evaluate(
        scores.select("*", _explode_weight_grid()).withColumn("blend", blended_score),
        keys,
        "blend",
    )
    weight_grid = (
        scores.select("model_version").distinct().select("*", _explode_weight_grid())
    )

    version_window = Window.partitionBy("model_version")
    is_default = F.array(*WEIGHT_TENTHS_COLUMNS.values()) == F.lit(
        [round(10 * weight) for weight in ENSEMBLE_WEIGHTS.values()]
    )
    rank = F.row_number().over(
        version_window.orderBy(
            auc.desc_nulls_last(), *map(F.desc, WEIGHT_TENTHS_COLUMNS.values())
        )
    )
    return weight_grid.join(metrics, keys, "left").select(
        *keys,
        F.zeroifnull(F.col("fraud_count") + F.col("normal_count")).alias("row_count"),
        auc,
        (auc - F.max(F.when(is_default, auc)).over(version_window)).alias("auc_gain"),
        (auc.isNotNull() & (rank == 1)).alias("is_best"),
    )


def _explode_weight_grid() -> Column:
    """Explode each row into one row per weight combination, with the weights in `WEIGHT_TENTHS_COLUMNS`."""
    weight_grid = [
        weights
        for weights in product(range(11), repeat=len(WEIGHT_TENTHS_COLUMNS))
        if sum(weights) == 10
    ]
    fields = ",".join(f"{name}:int" for name in WEIGHT_TENTHS_COLUMNS.values())
    return F.inline(
        F.array(*[F.struct(*map(F.lit, weights)) for weights in weight_grid]).cast(
            f"array<struct<{fields}>>"
        )
    )
