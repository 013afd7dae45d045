"""Tests for the landing zone data source: returned rows, filter pushdown and partitioning."""

from __future__ import annotations

import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from dropmill.plans.landing_tables import LandingTables
from dropmill.sources import archive_source, zipped
from dropmill.sources.archive_source import MEMBER_SCHEMA, ArchiveReader
from dropmill.sources.registry import Registry
from tests.helpers import assert_rows, make_zip, make_registry_document, write_tree

REGISTRY = Registry.parse(
    make_registry_document(Housing="Area, Homes:IntegerType", Rain="Period")
)


@pytest.fixture
def landing(tmp_path) -> str:
    # One member of this archive is deliberately corrupted.
    stored_zip = make_zip(
        ("Housing.csv", "h\nd,4\n"),
        ("Rain.csv", "h\nflip me\n"),
        method=zipfile.ZIP_STORED,
    )
    files = {
        "2024-01/a.zip": make_zip(
            ("x/", ""),
            ("Housing.csv", "h\na,1\n\nb,2"),
            ("Rain.csv", "h\nwet"),
            ("notes", ""),
        ),
        "2024-02/b.zip": make_zip(
            ("Housing 2.csv", "h\nc,3\n"), ("../Housing.csv", "h\nunsafe,9\n")
        ),
        "2024-02/c.zip": stored_zip.replace(b"flip me", b"flipped"),
        "2024-02/d.zip": b"not an archive",
        "2024-02/e.ZIP": stored_zip,
        "2024-13/f.zip": stored_zip,
    }
    return write_tree(tmp_path / "landing", files)


@pytest.fixture
def touched(tmp_path, monkeypatch):
    """Return a function that reports the archives opened and entries unpacked by any process since its last call."""
    log_path = str(tmp_path / "log")
    open_source = zipped.open_source
    unpack = zipped.unpack

    def log_access(action: str, name: str) -> None:
        with open(log_path, "a") as log_file:
            log_file.write(f"{action}:{name.rpartition('/')[2]}\n")

    def drain_log() -> dict[str, set[str]]:
        names_by_action = defaultdict(set)
        with open(log_path, "r+") as log_file:
            for action, name in (
                line.strip().split(":") for line in log_file.readlines()
            ):
                names_by_action[action].add(name)
            log_file.truncate(0)
        return names_by_action

    monkeypatch.setattr(
        zipped,
        "open_source",
        lambda source: log_access("opened", source) or open_source(source),
    )
    monkeypatch.setattr(
        zipped,
        "unpack",
        lambda zf, entry: log_access("unpacked", entry.filename) or unpack(zf, entry),
    )
    return drain_log


def test_filter_pushdown_prunes_archives_and_members(spark, landing, touched):
    tables = LandingTables(spark, landing, REGISTRY, verify="member")
    result_df = tables.sql(
        "SELECT area, homes, '{x}' FROM {Housing} WHERE period = :month",
        month="2024-01",
    )
    assert_rows(result_df, [("a", 1, "{x}"), ("b", 2, "{x}")])
    assert touched() == {"opened": {"a.zip"}, "unpacked": {"Housing.csv"}}
    assert_rows(
        tables.records().where("member LIKE '% 2.csv'").select("raw_line"), [("c,3",)]
    )
    assert touched()["unpacked"] == {"Housing 2.csv"}


def test_skips_unreadable_archives_and_does_not_leak_filters_between_queries(
    spark, landing
):
    housing_df = LandingTables(spark, landing, REGISTRY).dataset("Housing")
    assert housing_df.where("period > '2024-01'").count() == 1
    assert_rows(
        housing_df.select("entry_no", "record_no", "area"),
        [(1, 1, "a"), (1, 2, "b"), (0, 1, "c")],
    )


def test_self_union_applies_each_filter_independently(spark, landing):
    query = "WITH m AS (SELECT * FROM {members}) SELECT member FROM m WHERE keyword IS NULL UNION ALL "
    query += "SELECT member FROM m WHERE period = '2024-02'"
    result_df = LandingTables(spark, landing, REGISTRY).sql(query)
    assert_rows(result_df, [("notes",), ("Housing 2.csv",), ("../Housing.csv",)])


def read_members_by_partition(reader: ArchiveReader, *filters) -> list[list[str]]:
    assert list(reader.pushFilters(list(filters))) == list(filters)
    return [
        [name for batch in reader.read(p) for name in batch["member"].to_pylist()]
        for p in reader.partitions()
    ]


def test_pushed_filters_follow_sql_null_semantics(landing):
    reader = ArchiveReader(
        StructType.fromDDL(MEMBER_SCHEMA), landing, '["Housing", "Rain"]'
    )
    keyword = ("keyword",)
    assert read_members_by_partition(
        reader, datasource.Not(datasource.EqualTo(keyword, "Housing"))
    ) == [["Rain.csv"]]
    assert read_members_by_partition(reader, datasource.IsNull(keyword)) == [["notes"]]
    assert read_members_by_partition(
        reader, datasource.In(("dir_name",), ("2024-13", "none"))
    ) == [[]]
    assert (
        len(
            read_members_by_partition(
                reader, datasource.EqualNullSafe(keyword, "Rain")
            )[0]
        )
        == 5
    )


def test_large_archive_is_split_into_multiple_partitions(tmp_path, monkeypatch):
    monkeypatch.setattr(archive_source, "MAX_TASK_BYTES", 10_000)
    names = [f"{n:02}.csv" for n in range(40)]
    archive = make_zip(
        *((name, "x" * 1000) for name in names), method=zipfile.ZIP_STORED
    )
    landing = write_tree(tmp_path, {"2024-01/a.zip": archive})
    partitions = read_members_by_partition(
        ArchiveReader(StructType.fromDDL(MEMBER_SCHEMA), landing, verify="member")
    )
    assert (
        len(partitions) > 4
        and sorted(name for partition in partitions for name in partition) == names
    )
