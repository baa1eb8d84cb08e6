"""Test helpers for writing small input tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import importlib
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.sources import tables
from riskloom.sources.tables import InputTable

INPUT_TABLES = [
    table for table in vars(tables).values() if isinstance(table, InputTable)
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}


def write_rows(path: Path | str, table: InputTable, rows: Iterable[Mapping]) -> str:
    """Write rows of an input table to a single Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def read_rows(table: InputTable, data_dir: str) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def get_reference_sql(query) -> str | None:
    """Look up a query's reference SQL by its uppercased name in the sibling `sql` module."""
    module = importlib.import_module(query.__module__.replace(".queries", ".sql"))
    return getattr(module, query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            if Path(table.path(data_dir)).exists():
                conn.read_parquet(table.path(data_dir)).create_view(table.name)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(rows: DataFrame | Sequence[Mapping]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def assert_same_rows(
    actual, expected, tolerances: Mapping[str, float] | None = None
) -> None:
    """Assert that the rows are equal, ignoring row order.

    Floats must match to nine digits, or within the column's absolute tolerance in `tolerances`.
    """
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for column in expected_row:
            is_match = _is_close(
                actual_row[column],
                expected_row[column],
                (tolerances or {}).get(column, 0.0),
            )
            assert (
                is_match
            ), f"{column} is {actual_row[column]!r} instead of {expected_row[column]!r} in {actual_row}"


def compute_pairwise_auc(labelled_scores: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC by comparing every fraud score with every non-fraud score."""
    rows = list(labelled_scores)
    positive_scores, negative_scores = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def list_data_files(table_path: str) -> set[str]:
    """Return the Parquet file paths relative to `table_path`. Rewritten files get new names."""
    return {
        str(file.relative_to(table_path))
        for file in Path(table_path).rglob("*.parquet")
    }


def _sort_key(row: Mapping) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 3) for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance + 1e-9)
    return type(actual) is type(expected) and actual == expected
