from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd(spark):
    return corpus.with_conflicting_columns(corpus.make_edge_case_documents(spark))


@pytest.fixture(scope="session")
def empty(spark):
    return corpus.make_documents(spark, [])


@pytest.fixture(scope="session")
def generated_table(generated):
    """Return a function that reads a table from the generated snapshot as a list of dicts."""
    return lambda name: pq.read_table(
        os.path.join(generated, f"{name}.parquet")
    ).to_pylist()
