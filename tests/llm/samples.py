"""Small synthetic corpora and edge-case rows that every document operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Column names that operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row_id",
    "row_hash",
    "kept",
    "score",
    "spans",
    "root",
    "rows",
    "row",
    "bucket",
    "start",
    "piece_ids",
)

_SYLLABLES = "ka lo mi ten ver us an é ñu sch or ble ti ing ß re pa do qui zen".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "One"),
        (9005, "one"),
        (9006, "É\x00 \U0001f600 naïve text ▁"),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9007, 60)),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9108, 70)),
        (None, generate_text(9009, 60)),
        (None, None),
        (-5, generate_text(9010, 120_000)),
    ]


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with `CONFLICTING_COLUMNS` added."""
    rows = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return rows.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
