"""Compare each query that has an exact result with its SQL or brute-force reference implementation."""

from __future__ import annotations

import inspect
from pathlib import Path

import duckdb
import pytest

from dropmill.queries import sql
from dropmill.sources.snapshot import SCHEMAS
from tests.helpers import QUERIES, assert_rows
from tests.model import archives, texts, zones

STATEMENTS = sql.get_sql_statements()
REFERENCE_MODELS = {
    name: function
    for module in (archives, texts)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__annotations__.get("z") == "Zones"
}


def run_sql(statement: str, snapshot_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{snapshot_dir}/{table}.parquet").create_view(table)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, snapshot, name):
    columns, expected = run_sql(STATEMENTS[name], snapshot)
    result_df = QUERIES[name](spark, snapshot)
    assert expected
    assert result_df.columns == columns
    assert_rows(result_df, expected)


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_query_matches_reference_model(spark, snapshot, name):
    expected = list(REFERENCE_MODELS[name](zones.load(snapshot)))
    assert expected
    assert_rows(QUERIES[name](spark, snapshot), expected)
