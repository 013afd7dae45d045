"""Test the datasets and reports that queries write as side effects."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import length

from dropmill.errors import CountMismatchError
from dropmill.plans import extracted
from dropmill.sinks.reports import REPORTS_FOLDER, read_report
from dropmill.sources.published import read_dataset_lines
from dropmill.sources.snapshot import Snapshot
from tests.helpers import QUERIES, assert_rows, collect_sorted_rows
from tests.model import archives, formats, texts, zones


@pytest.fixture
def run(spark, handmade, tmp_path, monkeypatch):
    """Return a function that runs a query with `tmp_path` as its working folder and returns that path."""
    monkeypatch.setattr(Snapshot, "_work", str(tmp_path))

    def run_query(name: str) -> Path:
        QUERIES[name](spark, handmade).count()
        return tmp_path

    return run_query


@pytest.fixture
def z(handmade):
    return zones.load(handmade)


def read_report_rows(spark, folder: Path) -> list[tuple]:
    (report_path,) = folder.glob(f"**/{REPORTS_FOLDER}/*")
    return collect_sorted_rows(read_report(spark, str(report_path)))


def test_distinct_lines_are_published(spark, run, z):
    published_df = read_dataset_lines(
        spark, str(run("convert_latest_distinct") / "output")
    )
    assert_rows(published_df, set(archives.convert_latest(z)))


def test_files_with_other_delimiters_are_published(spark, run, z):
    period_by_file_id = {file.file_id: file.period for file in z.extracted}
    expected = [
        (period_by_file_id[file_id], keyword, line)
        for file_id, _, keyword, _, line in texts.convert_other_delimiters(z)
    ]
    assert_rows(
        read_dataset_lines(spark, str(run("convert_other_delimiters") / "output")),
        expected,
    )


def test_files_missing_key_columns_are_reported(spark, run, z):
    required_columns = {"number", "year", "series", "value"}
    invalid_files = [
        f
        for f in z.routed("Population")
        if required_columns - set(texts.folded(formats.split(f.header or "")))
    ]
    expected = sorted(f"{file.period}/{file.path}" for file in invalid_files)
    assert (
        expected
        and sorted(
            path for _, path, *_ in read_report_rows(spark, run("csv_by_header"))
        )
        == expected
    )


def test_unrouted_files_are_reported(spark, run, z):
    expected = sorted(
        f"{file.period}/{file.path}" for file in z.extracted if not file.entry
    )
    assert (
        expected
        and sorted(path for _, path, *_ in read_report_rows(spark, run("convert_file")))
        == expected
    )


@pytest.mark.parametrize("name", ["archive_members", "convert_strict"])
def test_unreadable_archives_are_reported(spark, run, z, name):
    report_rows = read_report_rows(spark, run(name))
    reported_paths = {
        path
        for reason, path, entry_no, _ in report_rows
        if entry_no is None and reason != "bad_month"
    }
    assert (
        reported_paths
        == {archive.path for archive in z.archives if archive.state != "ok"}
        != set()
    )
    if name == "convert_strict":
        invalid_members = {
            (member.path, member.no)
            for member in z.members
            if not (member.safe and member.entry)
        }
        assert {
            (path, entry_no)
            for _, path, entry_no, _ in report_rows
            if entry_no is not None
        } == invalid_members


def test_reconciliation_fails_on_missing_lines(run, monkeypatch):
    def read_even_length_lines(*args, **kwargs):
        return read_dataset_lines(*args, **kwargs).where(length("line") % 2 == 0)

    monkeypatch.setattr(extracted, "read_dataset_lines", read_even_length_lines)
    with pytest.raises(CountMismatchError):
        run("line_reconciliation")
