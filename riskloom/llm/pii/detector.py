"""Score PII candidates with boosted trees, resolve overlapping spans and redact them."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.pii.candidates import (
    PII_TYPES,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    PREFILTER_PATTERN,
    find_candidates,
)
from riskloom.llm.pii.features import extract_features
from riskloom.llm.spans import gaps, bind_once, merge_overlaps, with_running_max_end
from riskloom.sources.files import read_json, write_json

_TREES_SCHEMA = "array<array<struct<feature: int, limit: double, left: int, right: int, value: double>>>"
_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree ensemble with a score threshold for each PII type.

    Each tree is a list of nodes with the root first. Leaf nodes point to themselves.
    """

    trees: Sequence[Sequence[Mapping[str, float]]]
    depth: int
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiDetector:
        return cls(**read_json(spark, path))

    def probability(self, features: Column) -> Column:
        def compute_log_odds(feature_values: Column) -> Column:
            def find_leaf(tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    return tree[
                        F.when(
                            feature_values[node["feature"]] <= node["limit"],
                            node["left"],
                        ).otherwise(node["right"])
                    ]

                return F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), tree[0], descend
                )

            trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA)
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + find_leaf(tree)["value"]
            )

        return 1 / (1 + F.exp(-bind_once(features, compute_log_odds)))

    def spans(self, text: Column) -> Column:
        """Return the PII spans in the full text as (start, end, kind, is_strict, score), sorted by start, then kind.

        Offsets are in code points, and the end is exclusive. All strict matches are included. A loose candidate
        is included if its score meets the threshold for its PII type and no other selected span contains it.
        For identical ranges, strict spans take precedence, then higher scores. Null and empty texts have no
        spans. The result depends only on the text, so duplicate rows and other columns do not affect it.
        """
        thresholds = F.create_map(
            *(
                F.lit(item)
                for kind in PII_TYPES
                for item in (kind, self.thresholds.get(kind, 0.5))
            )
        )
        strict_spans = F.transform(
            find_candidates(text, STRICT_GENERATORS),
            lambda candidate: _build_span(candidate, True, F.lit(1.0)),
        )
        loose_spans = F.transform(
            find_candidates(text, LOOSE_GENERATORS),
            lambda candidate: _build_span(
                candidate, False, self.probability(extract_features(candidate))
            ),
        )
        accepted_spans = F.filter(
            loose_spans, lambda span: span["score"] >= thresholds[span["kind"]]
        )

        def drop_contained_spans(
            sorted_spans: Column, running_max_end: Column
        ) -> Column:
            def should_keep(span: Column, idx: Column) -> Column:
                return (
                    span["is_strict"]
                    | (idx == 0)
                    | (span["end"] > F.get(running_max_end, idx - 1))
                )

            return F.filter(sorted_spans, should_keep)

        ranked_spans = _sort_spans(
            F.concat(strict_spans, accepted_spans),
            lambda s: [s["start"], -s["end"], ~s["is_strict"], -s["score"]],
        )
        selected_spans = _sort_spans(
            with_running_max_end(ranked_spans, drop_contained_spans),
            lambda s: [s["start"], F.array_position(F.lit(list(PII_TYPES)), s["kind"])],
        )
        return F.when(text.rlike(PREFILTER_PATTERN), selected_spans).otherwise(
            F.array()
        )

    def redacted(self, text: Column) -> Column:
        """Replace each PII span with a placeholder for its type, such as `[EMAIL]`. Nulls are preserved.

        Overlapping spans are merged and take the type of the first span.
        """

        def replace_spans(spans: Column, utf32_bytes: Column) -> Column:
            # Slicing UTF-32 bytes is O(slice length), whereas slicing a string has to scan from the start.
            def render_segment(gap: Column, idx: Column) -> Column:
                gap_bytes = F.substring(
                    utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
                )
                placeholder = F.concat(
                    F.lit("["), F.upper(F.get(spans, idx)["kind"]), F.lit("]")
                )
                return F.concat_ws(
                    "",
                    F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32"),
                    placeholder,
                )

            return F.array_join(
                F.transform(gaps(spans, F.length(text)), render_segment), ""
            )

        def redact_or_null(spans: Column) -> Column:
            return F.when(
                F.size(spans) > 0,
                bind_once(
                    F.encode(text, "UTF-32"),
                    lambda utf32_bytes: replace_spans(spans, utf32_bytes),
                ),
            )

        return F.coalesce(
            bind_once(merge_overlaps(self.spans(text)), redact_or_null), text
        )


def redact_documents(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact PII in `text` and recompute `n_chars` if present, preserving all rows and columns."""
    redacted_docs = docs.withColumn("text", detector.redacted(F.col("text")))
    return (
        redacted_docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_docs
    )


def _build_span(candidate: Column, is_strict: bool, score: Column) -> Column:
    span_fields = (candidate[name].alias(name) for name in ("start", "end", "kind"))
    return F.struct(
        *span_fields, F.lit(is_strict).alias("is_strict"), score.alias("score")
    )


def _sort_spans(spans: Column, keys: Callable[[Column], list[Column]]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*keys(span), span.alias("span")))
    )["span"]
