"""Helpers for building test input and comparing results."""

from __future__ import annotations

import io
import json
import math
import warnings
import zipfile
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame

from dropmill import queries

QUERIES = queries.get_queries_by_name()


def make_zip(
    *entries: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.simplefilter("ignore")
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_registry_document(**datasets: str) -> str:
    """Build schema registry JSON from ``keyword="Name:Type, Name"`` arguments. Types default to StringType."""

    def parse_field(declaration: str) -> dict:
        name, _, data_type = declaration.partition(":")
        return {"name": name, "type": data_type or "StringType"}

    return json.dumps(
        {
            f"{keyword}_feed": {
                "keyword": keyword,
                "fields": [parse_field(f) for f in fields.split(", ")],
            }
            for keyword, fields in datasets.items()
        }
    )


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_tree(root: Path | str) -> dict[str, bytes]:
    """Read all files under ``root``, keyed by relative path, excluding ``_reports/``."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    content_by_path = {
        path.relative_to(root).as_posix(): path.read_bytes() for path in files
    }
    return {
        name: content
        for name, content in content_by_path.items()
        if not name.startswith("_reports/")
    }


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other and type(one) is type(other)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has the expected rows, ignoring order. Only doubles are compared with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for one, other in zip(actual, expected):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"{one} != {other}"
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
