"""Compare Spark query results with their reference SQL, run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from dropmill.llm import queries, sql
from dropmill.workspace import create_local_df
from tests.helpers import assert_rows
from tests.llm import corpus
from tests.llm.test_quality import FAILING_TEXTS


@pytest.fixture(scope="module")
def crafted(spark, tmp_path_factory) -> str:
    """Write a snapshot with clustered embeddings and one failing text per quality rule, and return its path."""
    data_dir = tmp_path_factory.mktemp("crafted")
    rng = np.random.default_rng(0)
    corpus.make_documents(spark, [*FAILING_TEXTS.values(), None, ""]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    vectors = (
        rng.normal(size=(12, 8)).repeat(8, axis=0) + rng.normal(size=(96, 8)) * 0.25
    )
    rows = enumerate([*vectors.tolist(), None, [0.0] * 8, [float("nan")] * 8])
    create_local_df(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("source", ["generated", "crafted"])
@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.quality_ledger, sql.QUALITY_LEDGER_SQL, "documents"),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES_SQL, "embeddings"),
    ],
    ids=["quality", "embeddings"],
)
def test_query_matches_reference_sql(spark, request, source, query, statement, table):
    data_dir = request.getfixturevalue(source)
    with duckdb.connect() as conn:
        conn.read_parquet(
            f"{data_dir}/{table}.parquet" + "/*.parquet" * (source == "crafted")
        ).create_view(table)
        expected = conn.sql(statement)
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
