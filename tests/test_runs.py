"""Tests for conversion metrics, compressed members and load rollback."""

from __future__ import annotations

import bz2
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dropmill import storage
from dropmill.errors import RejectedDeliveryError, ReplacedArchive, CountMismatchError
from dropmill.plans import convert, population
from dropmill.sinks import files
from dropmill.sinks.metrics import METRICS_FILE
from dropmill.sinks.reports import read_report
from dropmill.sources.lines import read_lines
from dropmill.sources.snapshot import Snapshot
from dropmill.workspace import CHECKPOINT_SETTING, create_local_df
from tests.helpers import (
    assert_rows,
    make_zip,
    read_tree,
    make_registry_document,
    write_tree,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that converts a single archive containing the given members."""

    def convert_members(*members: tuple, **options) -> convert.Conversion:
        write_tree(
            tmp_path,
            {
                "schemas.json": make_registry_document(
                    Housing="Area, Homes:IntegerType", Rain="Day"
                )
            },
        )
        landing = write_tree(
            tmp_path / "landing", {"2024-01/a.zip": make_zip(*members)}
        )
        paths = f"{tmp_path}/schemas.json", f"{tmp_path}/extracted", f"{tmp_path}/out"
        return convert.convert_latest(spark, landing, *paths, **options)

    return convert_members


def test_write_metrics_count_records_and_nulls(run):
    conversion = run(("Housing.csv", "h\na,1\nb,many\n\n,\n"), ("Rain.csv", "h\n,x\n"))
    assert conversion.metrics == [
        ("Housing", 3, 3, {"area": 1, "homes": 2}),
        ("Rain", 1, 1, {"day": 1}),
    ]
    assert (
        json.loads(Path(conversion.report, METRICS_FILE).read_text())[0]["n_written"]
        == 3
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_dropped_record_raises_count_mismatch(run, tmp_path, monkeypatch, single_file):
    member_records = convert.member_records
    monkeypatch.setattr(
        convert,
        "member_records",
        lambda *args: member_records(*args).where("record_no = 1"),
    )
    with pytest.raises(CountMismatchError, match="1 records were written, not the 2"):
        run(("Housing.csv", "h\na,1\nb,2\n"), single_file=single_file)
    assert not (tmp_path / "out" / "2024-01").exists()


@pytest.mark.parametrize("single_file", [False, True])
def test_archive_replaced_mid_run_preserves_previous_output(
    run, tmp_path, monkeypatch, single_file
):
    run(("Housing.csv", "h\nearlier,0\n"), single_file=single_file)
    previous_output = read_tree(tmp_path / "out")
    list_datasets = convert.list_datasets
    replacements = [
        make_zip(("Housing.csv", "h\na,1\n")),
        make_zip(("Rain.csv", "h\nas\nmany\n")),
        make_zip(),
    ]

    def replace_archive_and_list(*args):
        storage.write_bytes(f"{tmp_path}/landing/2024-01/a.zip", replacements.pop())
        return list_datasets(*args)

    monkeypatch.setattr(convert, "list_datasets", replace_archive_and_list)
    while replacements:
        with pytest.raises(
            ReplacedArchive, match="entry 0 of .*2024-01/a.zip has changed"
        ):
            run(("Housing.csv", "h\na,1\nb,2\n"), single_file=single_file)
        assert previous_output and read_tree(tmp_path / "out") == previous_output


def test_large_member_is_extracted_only_once(run, tmp_path, monkeypatch):
    list_datasets = convert.list_datasets
    member = "h\n" + "a" * storage.CHUNK_BYTES + ",1\n"

    def truncate_archive_and_list(*args):
        storage.write_bytes(f"{tmp_path}/landing/2024-01/a.zip", b"")
        return list_datasets(*args)

    monkeypatch.setattr(convert, "list_datasets", truncate_archive_and_list)
    assert run(("Housing.csv", member)).metrics[0].n_written == 1
    assert list(read_tree(tmp_path / "extracted").values()) == [member.encode()]


def test_members_are_decompressed_once_based_on_extension(spark, run, tmp_path):
    gzipped = gzip.compress(b"h\na,1\n") + gzip.compress(b"b,2\n")
    valid = [
        ("Housing.csv.gz", gzipped),
        ("Housing.bz2", bz2.compress(b"h\r\nc,3")),
        ("Housing.GZ", "h\nd,4\n"),
    ]
    # These members are deliberately truncated or have the wrong extension.
    invalid = [
        ("Housing cut.gz", gzipped[:-5]),
        ("Housing 1.bz2", gzipped),
        ("Rain.gz", "h\nplain\n"),
    ]
    conversion = run(
        *valid, *invalid, ("notes.gz", "x"), decompress=True, single_file=True
    )
    assert read_tree(tmp_path / "out") == {
        "2024-01/Housing.csv": b"area|homes\na|1\nb|2\nc|3\nd|4\n"
    }
    report_df = read_report(spark, conversion.report).select("reason", "member")
    assert_rows(
        report_df,
        [*(("bad_compression", name) for name, _ in invalid), ("unrouted", "notes.gz")],
    )
    extracted = read_tree(tmp_path / "extracted/2024-01/2024-01/a.zip")
    assert len(extracted) == 7 and extracted["Housing.csv.gz"] == gzipped


def test_size_limit_applies_to_decompressed_size(run):
    with pytest.raises(RejectedDeliveryError, match="oversized"):
        run(
            ("Housing.gz", gzip.compress(bytes(1 << 22))),
            decompress=True,
            max_member_bytes=1 << 20,
        )


def test_rollback_matches_table_built_without_the_loads(spark, handmade, tmp_path):
    rows_df = Snapshot(spark, handmade).table("reviewed_rows")
    loads_df = create_local_df(spark, [(2,), (99,)], "load_id bigint")
    table, expected_table = (
        population.open_current_table(spark, str(tmp_path / name))
        for name in ("table", "without")
    )
    population.upsert(table, rows_df, str(tmp_path / "quarantine"))
    population.upsert(
        expected_table,
        rows_df.where("load_id NOT IN (2, 99)"),
        str(tmp_path / "quarantine"),
    )
    assert {
        row.action
        for row in population.roll_back_loads(table, rows_df, loads_df).collect()
    } > {"restored", "deleted"}
    assert {
        row.action
        for row in population.roll_back_loads(table, rows_df, loads_df).collect()
    } == {"kept"}
    assert_rows(table.read(), expected_table.read().collect())


def test_native_concat_is_used_when_filesystem_supports_it(spark, tmp_path, settings):
    parts = [
        f"{write_tree(tmp_path, {f'parts/{n}': f'{n},'})}/parts/{n}" for n in range(12)
    ]
    assert not files._try_native_concat(spark, f"{tmp_path}/file", parts)
    settings("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    settings("fs.file.impl.disable.cache", True)
    assert files._try_native_concat(spark, f"{tmp_path}/file", parts)
    assert (tmp_path / "file").read_text() == "".join(f"{n}," for n in range(12))


def test_read_lines_after_checkpoint_dir_changes_in_active_session(spark, tmp_path):
    original_dir = spark.conf.get(CHECKPOINT_SETTING)
    input_dir = write_tree(tmp_path / "in", {"a.txt": "x\ny\n"})
    SparkSession.builder.config(
        CHECKPOINT_SETTING, str(tmp_path / "shared")
    ).getOrCreate()
    try:
        assert_rows(read_lines(spark, [input_dir]).drop("file"), [(0, "x"), (1, "y")])
    finally:
        SparkSession.builder.config(CHECKPOINT_SETTING, original_dir).getOrCreate()
    assert read_tree(tmp_path / "shared")
