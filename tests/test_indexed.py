"""Tests that indexed exports are lossless and that range queries skip files that cannot contain matches."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from dropmill.errors import MissingDirectoryError, LayoutMismatchError
from dropmill.queries.published import RANGE_QUERIES
from dropmill.sinks.indexed import IndexedExport
from dropmill.sources.snapshot import Snapshot
from tests.helpers import QUERIES, assert_rows, write_tree
from tests.model import zones


def check_query(spark, snapshot_dir: str) -> None:
    rows = zones.load(snapshot_dir).table("population_rows")
    results = QUERIES["indexed_export"](spark, snapshot_dir).collect()
    for request, ranges in RANGE_QUERIES.items():
        ((column, (low, high)),) = ranges.items()
        matches = [
            row
            for row in rows
            if getattr(row, column) is not None and low <= getattr(row, column) <= high
        ]
        actual = [row for row in results if row.request == request]
        expected = [
            (request, r.load_id, r.line_no, r.number, r.year, r.series, r.value)
            for r in matches
        ]
        assert sorted(repr(tuple(row[:-1])) for row in actual) == sorted(
            map(repr, expected)
        )
        assert len(rows) < 20_000 or all(
            row.rows_opened <= len(matches) + 0.3 * len(rows) for row in actual
        )


def test_range_queries_return_matching_rows_and_prune_files(spark, generated):
    check_query(spark, generated)


def test_edge_case_values_round_trip_and_are_indexed_verbatim(
    spark, handmade, tmp_path
):
    timestamp = lit("2024-03-10 02:30:00.000001").cast("timestamp_ntz")
    df = (
        Snapshot(spark, handmade)
        .table("documents")
        .withColumnRenamed("text", "a.b")
        .withColumn("at", timestamp)
    )
    root = write_tree(
        tmp_path / "export [1]", {"z_cell=0/part-0.csv": "h\nof an earlier export\n"}
    )
    IndexedExport.write(df, root, ["a.b", "doc_id"], file_rows=2)
    export = IndexedExport.open(spark, root)
    rows = df.collect()
    assert_rows(export.read({}), rows)
    assert_rows(
        export.read({"a.b": (None, "%0A")}),
        [row for row in rows if row[1] is not None and row[1] <= "%0A"],
    )
    assert_rows(export.read({"a.b": ("\\", None), "doc_id": (7, 8)}), rows[7:9])
    assert export.read({"doc_id": (1000, None)}).columns == df.columns
    with pytest.raises(ValueError):
        export.read({"lang": ("a", "b")})


def test_file_pruning_is_effective_with_skewed_values(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 500, id % 1000) AS area", "id % 7 AS year"
    )
    export = IndexedExport.write(df, str(tmp_path / "export"), ["area", "year"])
    for ranges in ({"area": (501, 510)}, {"area": (500, 500)}, {"year": (3, 3)}):
        result_df, scanned_files = export.read(ranges), export.files(ranges).collect()
        assert len(result_df.inputFiles()) == len(scanned_files)
        assert (
            sum(file.n_rows for file in scanned_files)
            <= result_df.count() + 0.27 * 30_000
        )


def test_write_and_open_reject_non_export_directory(spark, tmp_path):
    root = write_tree(tmp_path, {"notes.txt": "keep"})
    with pytest.raises(LayoutMismatchError):
        IndexedExport.write(spark.range(1), root, ["id"])
    with pytest.raises(MissingDirectoryError):
        IndexedExport.open(spark, root)
