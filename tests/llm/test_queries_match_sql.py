"""Compare the exact corpus queries with their reference SQL in DuckDB, using sample tables with injected duplicates."""

from __future__ import annotations

import duckdb
import pytest

from riskloom.llm import queries
from tests.helpers import assert_same_rows, get_reference_sql

DUPLICATE_PROJECTIONS = {
    "documents": "doc_id + 10000 AS doc_id, upper(text) || ' end' AS text",
    "pages": "page_id + 10000 AS page_id",
    "embeddings": "vec_id + 10000 AS vec_id, [x + 0.05 FOR x IN embedding] AS embedding",
    "benchmark": "item_id + 10000 AS item_id",
}


@pytest.fixture(scope="module")
def tables(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    with duckdb.connect() as connection:
        for name, projection in DUPLICATE_PROJECTIONS.items():
            source, path = f"'{small_dir}/{name}.parquet'", str(
                data_dir / f"{name}.parquet"
            )
            duplicates_sql = f"SELECT * REPLACE ({projection}) FROM {source} LIMIT 20"
            connection.sql(f"FROM {source} UNION ALL ({duplicates_sql})").to_parquet(
                path
            )
            connection.read_parquet(path).create_view(name)
        yield str(data_dir), connection


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "benchmark_contamination",
        "near_duplicate_documents",
        "near_duplicate_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, tables, name):
    (data_dir, connection), query = tables, getattr(queries, name)
    expected = connection.sql(get_reference_sql(query))
    assert_same_rows(
        query(spark, data_dir),
        [dict(zip(expected.columns, row)) for row in expected.fetchall()],
    )
