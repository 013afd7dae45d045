"""Tests for archive extraction and recovery. The malicious member names and corrupt archives are synthetic."""

from __future__ import annotations

import zipfile
from pathlib import Path

from dropmill.plans import extract, salvage
from dropmill.plans.intake import Intake
from dropmill.sinks.reports import REPORTS_FOLDER, read_report
from dropmill.sources.landing import list_all_archives
from dropmill.sources.registry import Registry
from tests.helpers import make_zip, read_tree, collect_sorted_rows, write_tree


def read_report_rows(spark, reports_root: Path) -> list[tuple]:
    (report_dir,) = (reports_root / REPORTS_FOLDER).iterdir()
    return collect_sorted_rows(read_report(spark, str(report_dir)))


def test_later_members_overwrite_earlier_members_and_existing_files(spark, tmp_path):
    uploads = {
        "2024-08/a.zip": make_zip(
            ("same.csv", "a"), ("sub/.hidden", b"\xff\r\n"), ("Same.csv", "")
        ),
        "2024-08/b.zip": make_zip(("same.csv", "b, first"), ("./same.csv", "b, last")),
    }
    landing_dir = write_tree(tmp_path / "landing", uploads)
    extraction_dir = write_tree(
        tmp_path / "zone", {"2024-08/same.csv": "stale", "2024-07/kept.csv": "kept"}
    )
    files_df = extract.extract_latest(spark, landing_dir, extraction_dir)
    assert files_df.where("n_sources > 1").select("path", "n_sources").collect() == [
        ("2024-08/same.csv", 3)
    ]
    assert read_tree(extraction_dir) == {
        "2024-07/kept.csv": b"kept",
        "2024-08/Same.csv": b"",
        "2024-08/same.csv": b"b, last",
        "2024-08/sub/.hidden": b"\xff\r\n",
    }
    paths_before_rerun = sorted(Path(extraction_dir).rglob("*"))
    extract.extract_latest(spark, landing_dir, extraction_dir)
    assert sorted(Path(extraction_dir).rglob("*")) == paths_before_rerun
    assert {path.name for path in Path(extraction_dir).iterdir()} == {
        "2024-07",
        "2024-08",
    }


def test_unsafe_and_unwritable_member_names_are_reported(spark, tmp_path):
    names = "../../../../escaped.csv", f"{tmp_path}/absolute.csv", "x" * 300, "fine.csv"
    archive = make_zip(*((name, "text") for name in names))
    landing_dir = write_tree(tmp_path / "in", {"2024-08/a.zip": archive})
    extract.extract_all(spark, landing_dir, f"{tmp_path}/zone", f"{tmp_path}/reports")
    written_paths = {name for name in read_tree(tmp_path) if REPORTS_FOLDER not in name}
    assert written_paths == {"in/2024-08/a.zip", "zone/2024-08/2024-08/a.zip/fine.csv"}
    reasons = [
        (reason, entry_no)
        for reason, _, entry_no, _ in read_report_rows(spark, tmp_path / "reports")
    ]
    assert reasons == [("unsafe_name", 0), ("unsafe_name", 1), ("unwritable_name", 2)]


def test_recovers_intact_members_from_corrupt_archive(spark, tmp_path):
    entries = (
        ("a.csv", "first"),
        ("b.csv", "flip me"),
        ("../c.csv", "unsafe"),
        ("d.csv", "cut off here"),
    )
    intact_zip = make_zip(*entries, method=zipfile.ZIP_STORED)
    corrupt_zip = intact_zip.replace(b"flip me", b"FLIP ME")[
        : intact_zip.index(b"off here")
    ]
    landing_dir = write_tree(
        tmp_path / "in",
        {"2024-08/damaged.zip": corrupt_zip, "2024-08/whole.zip": intact_zip},
    )
    recovered_df = salvage.salvage_archives(
        list_all_archives(spark, landing_dir), f"{tmp_path}/zone"
    )
    assert collect_sorted_rows(recovered_df.select("member", "written")) == [
        ("../c.csv", False),
        ("a.csv", True),
    ]
    assert read_tree(tmp_path / "zone") == {"2024-08/damaged.zip/0/a.csv": b"first"}


def test_members_are_reextracted_only_when_staged_files_are_missing(spark, tmp_path):
    archive_path = tmp_path / "in/2024-08/a.zip"
    staging_dir = tmp_path / "staging"
    content = make_zip(
        ("one", b"1"), ("folder/", b""), ("folder/two", b"2" * 3_000_000)
    )
    landing_dir = write_tree(tmp_path / "in", {"2024-08/a.zip": content})
    expected = {"2024-08/one": b"1", "2024-08/folder/two": b"2" * 3_000_000}
    staging_dir.mkdir()
    manifest = Intake.of_all(spark, landing_dir, Registry(), str(staging_dir)).manifest

    archive_path.write_bytes(b"")
    extract.extract_members(manifest, f"{tmp_path}/first", flat=True)
    assert read_tree(tmp_path / "first") == expected

    archive_path.write_bytes(content)
    extract.extract_members(manifest, f"{tmp_path}/retried", flat=True)
    assert read_tree(tmp_path / "retried") == expected
