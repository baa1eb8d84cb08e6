"""Train the PII detector's gradient-boosted trees on annotated texts and calibrate its thresholds on a holdout set."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.execution import materialize
from riskloom.llm.pii.candidates import LOOSE_GENERATORS, find_candidates
from riskloom.llm.pii.detector import PiiDetector
from riskloom.llm.pii.features import extract_features

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_ROWS_PER_TASK = 500_000


def fit_detector(
    annotated: DataFrame,
    num_trees: int = 12,
    max_depth: int = 7,
    recall_weight: float = 2.0,
) -> PiiDetector:
    """Train a detector on rows of (text, spans), where spans lists all PII as (start, end, kind).

    A candidate is labelled positive if it exactly matches an annotated span. A quarter of the texts are held out
    to select the threshold that maximizes the F-beta score for each PII type, with `recall_weight` as beta.
    """

    def label_candidate(candidate: Column) -> Column:
        def matches_candidate(span: Column) -> Column:
            same_start, same_end, same_kind = (
                span[name] == candidate[name] for name in ("start", "end", "kind")
            )
            return same_start & same_end & same_kind

        label = F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).cast(
            "int"
        )
        return F.struct(
            candidate["kind"].alias("kind"),
            extract_features(candidate).alias("features"),
            label.alias("label"),
        )

    held_out = (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out")
    candidates = materialize(
        annotated.select(
            held_out,
            F.inline(
                F.transform(
                    find_candidates(F.col("text"), LOOSE_GENERATORS), label_candidate
                )
            ),
        )
    )
    train_df = candidates.filter("not held_out").select(
        "label", array_to_vector("features").alias("features")
    )
    if not (num_rows := train_df.count()):
        raise ValueError("The annotated texts hold no candidates to learn from.")
    sorted_df = train_df.coalesce(1 + num_rows // _ROWS_PER_TASK).sortWithinPartitions(
        "features", "label"
    )
    model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=42,
    ).fit(sorted_df)
    # Double the weights because MLlib's margin is half the log odds.
    node_tables = [
        _parse_tree_nodes(tree.toDebugString, 2 * weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    detector = PiiDetector(node_tables, max_depth)
    scored = candidates.filter("held_out").withColumn(
        "score", detector.probability(F.col("features"))
    )
    return replace(detector, thresholds=calibrate_thresholds(scored, recall_weight))


def calibrate_thresholds(scored: DataFrame, recall_weight: float) -> dict[str, float]:
    """Return the best F-beta threshold per PII type in steps of 0.01, breaking ties by proximity to 0.5."""
    threshold_grid = scored.withColumn(
        "percent", F.explode(F.sequence(F.lit(1), F.lit(99)))
    )
    prediction = (100 * F.col("score") >= F.col("percent")).cast("int")
    beta_squared = recall_weight**2
    f_score = F.try_divide(
        (1 + beta_squared) * F.sum(prediction * F.col("label")),
        beta_squared * F.sum("label") + F.sum(prediction),
    )
    best_threshold = (
        F.max(F.struct("f_score", -F.abs(F.col("percent") - 50), "percent"))["percent"]
        / 100
    )
    threshold_scores = threshold_grid.groupBy("kind", "percent").agg(
        F.coalesce(f_score, F.lit(1.0)).alias("f_score")
    )
    return dict(threshold_scores.groupBy("kind").agg(best_threshold).collect())


def _parse_tree_nodes(debug_string: str, weight: float) -> list[dict[str, float]]:
    """Parse a tree's debug string, which lists nodes depth first. PySpark exposes tree structure only as text."""
    nodes: list[dict[str, float]] = []

    def parse_subtree(matches: Iterator[tuple[str, str, str]]) -> int:
        feature, threshold, value = next(matches)
        node_id = len(nodes)
        nodes.append(
            {
                "feature": int(feature or 0),
                "limit": float(threshold or 0),
                "value": weight * float(value or 0),
            }
        )
        nodes[node_id] |= (
            {"left": node_id, "right": node_id}
            if value
            else {"left": parse_subtree(matches), "right": parse_subtree(matches)}
        )
        return node_id

    parse_subtree(iter(_NODE_PATTERN.findall(debug_string)))
    return nodes
