"""Tests for streaming job failures, restarts and replayed micro-batches."""

from __future__ import annotations

import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.errors import StreamingQueryException

from dropmill.plans.population import open_current_table, upsert
from dropmill.sinks import keyed_table
from dropmill.sources.registry import Registry
from dropmill.sources.snapshot import SCHEMAS
from dropmill.streaming import archives, batches, monitoring, records
from dropmill.workspace import create_local_df
from tests.helpers import (
    QUERIES,
    make_zip,
    get_query_plan,
    read_tree,
    make_registry_document,
    collect_sorted_rows,
    write_tree,
)
from tests.model import zones

REGISTRY = Registry.parse(make_registry_document(Homes="Area, Count:IntegerType"))
NOON = datetime(2024, 8, 1, 12)


@pytest.fixture
def crash_after_next_batch(monkeypatch):
    """Return a function that makes a job fail once, after writing a batch but before committing its checkpoint."""
    pending_errors = []

    def foreach_batch_with_crash(stream, checkpoint, process):
        def process_then_crash(batch_df, batch_id):
            process(batch_df, batch_id)
            if pending_errors:
                raise pending_errors.pop()

        return batches.on_each_batch(stream, checkpoint, process_then_crash)

    for module in (archives, monitoring, records):
        monkeypatch.setattr(module, "on_each_batch", foreach_batch_with_crash)
    return lambda: pending_errors.append(RuntimeError("made-up crash"))


@pytest.fixture
def feed(spark, tmp_path, crash_after_next_batch):
    """Return a function that feeds batches of rows to a job, crashing and restarting it on the last batch."""

    def run(job, schema: str, *input_batches: list[tuple]) -> None:
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")

        def process_available() -> None:
            writer = job(spark.readStream.schema(schema).parquet(input_dir), checkpoint)
            writer.trigger(availableNow=True).start().awaitTermination()

        for rows in input_batches:
            create_local_df(spark, rows, schema).write.mode("append").parquet(input_dir)
            if rows is input_batches[-1]:
                crash_after_next_batch()
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    process_available()
            process_available()

    return run


def test_archives_are_converted_exactly_once_after_crash(
    spark, tmp_path, crash_after_next_batch
):
    def write_archive(path: str, record: str) -> None:
        write_tree(tmp_path / "in", {path: make_zip(("Homes", f"header\n{record}"))})

    def run_conversion() -> None:
        archives.convert_new_archives(
            spark, f"{tmp_path}/in", REGISTRY, output, f"{tmp_path}/state"
        )

    output = f"{tmp_path}/out"
    write_archive("2024-08/_a|b.zip", "first,1")
    run_conversion()
    write_archive("2023-01/late.zip", "late,2")
    write_tree(tmp_path / "in", {"2024-08/empty.zip": b""})
    crash_after_next_batch()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_conversion()
    run_conversion()
    run_conversion()
    assert collect_sorted_rows(archives.read_lines_with_lineage(spark, output)) == [
        ("2023-01", "Homes", "late|2", "2023-01/late.zip"),
        ("2024-08", "Homes", "first|1", "2024-08/_a|b.zip"),
    ]
    parts = [data for name, data in read_tree(output).items() if name.endswith(".csv")]
    assert sorted(parts) == [b"area|count\nfirst|1\n", b"area|count\nlate|2\n"]
    quarantine_df = batches.read_batches(
        spark, f"{tmp_path}/state/quarantine", "reason string, path string"
    )
    assert collect_sorted_rows(quarantine_df) == [("no_bytes", "2024-08/empty.zip", 1)]


def test_batch_writes_few_files_and_preserves_lineage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BUNDLE_BYTES", 600)
    registry = Registry.parse(make_registry_document(Homes="Area, Count", Rain="Day"))
    sizes = {f"2024-08/{n}.zip": 200 if n == 7 else 1 + n % 3 for n in range(40)}
    lines_by_path = {
        path: [f"{path},{n}" for n in range(size)] for path, size in sizes.items()
    }
    texts = {
        path: "\n".join(["header", *lines]) for path, lines in lines_by_path.items()
    }
    landing = {
        path: make_zip(("Homes", text), ("Rain", f"h\n,\n{path}"))
        for path, text in texts.items()
    }
    output = f"{tmp_path}/out"
    archives.convert_new_archives(
        spark,
        write_tree(tmp_path / "in", landing),
        registry,
        output,
        f"{tmp_path}/state",
    )
    expected = [
        ("Homes", line.replace(",", "|"), path)
        for path, lines in lines_by_path.items()
        for line in lines
    ]
    expected += [("Rain", line, path) for path in lines_by_path for line in ("", path)]
    assert sorted(
        collect_sorted_rows(
            archives.read_lines_with_lineage(spark, output).drop("period")
        )
    ) == sorted(expected)
    assert len(list((tmp_path / "out").glob("*/*/*/part-*"))) <= 8


def test_upload_is_emitted_exactly_once_after_crash(spark, tmp_path, feed):
    output = f"{tmp_path}/out"
    ledger = f"{tmp_path}/ledger"
    feed(
        lambda stream, checkpoint: archives.deduplicate_archives(
            stream, output, ledger, checkpoint
        ),
        "archive_path string, period string, modified_at timestamp_ntz, content binary",
        [("a", "2024-08", NOON, b"x"), ("b", "2024-08", NOON, b"x")],
        [
            ("c", "2024-08", NOON, b"x"),
            ("d", "2024-07", NOON, b"x"),
            ("e", "2024-08", NOON, b""),
        ],
    )
    uploads_df = archives.read_uploads(spark, output, ledger).select(
        "passed_path", "n_copies"
    )
    assert collect_sorted_rows(uploads_df) == [("a", 3), ("d", 1), ("e", 1)]


def test_snapshot_uploads_are_deduplicated_by_period_and_content(spark, snapshot):
    def get_dedup_key(archive) -> tuple:
        return archive.period, hashlib.sha256(archive.content).hexdigest()

    uploads = zones.group(zones.load(snapshot).archives, get_dedup_key)
    rows = QUERIES["stream_new_content"](spark, snapshot).collect()
    assert sorted(row[:2] for row in rows) == sorted(uploads)
    for row in rows:
        timestamps = [archive.modified_at for archive in uploads[row[:2]]]
        assert (row.n_copies, row.first_at, row.last_at) == (
            len(timestamps),
            min(timestamps),
            max(timestamps),
        )
        assert row.passed_path in [archive.path for archive in uploads[row[:2]]]


def test_late_file_merges_two_sessions(spark, tmp_path, feed):
    table_path = f"{tmp_path}/slots"
    feed(
        lambda stream, checkpoint: monitoring.track_uploads(
            stream, table_path, checkpoint
        ),
        "uploader string, modified_at timestamp_ntz, size_bytes bigint",
        [
            ("hub", NOON, 1),
            ("hub", NOON.replace(hour=13), 2),
            ("hub", NOON.replace(hour=15), 4),
        ],
        [("hub", NOON.replace(minute=30), 8), (None, NOON, 16)],
    )
    sessions_df = monitoring.read_sessions(spark, table_path).select(
        "n_files", "total_bytes"
    )
    assert collect_sorted_rows(sessions_df) == [(1, 4), (3, 11)]


def test_live_dataset_never_reverts_to_older_period(spark, tmp_path, feed):
    root = f"{tmp_path}/live"
    feed(
        lambda stream, checkpoint: records.maintain_latest_snapshot(
            stream, REGISTRY, root, checkpoint
        ),
        "period string, path string, content binary",
        [("2024-07", "Homes", b"h\nreplaced,1")],
        [("2024-08", "Homes", b"h\nlive,2")],
        [("2024-06", "Homes", b"h\ntoo old,3"), ("2024-08", "Homes", b"h\nlive,4")],
    )
    assert [
        line for *_, line in collect_sorted_rows(records.read_live_lines(spark, root))
    ] == ["live|2", "live|4"]
    csv_df = spark.read.csv(root, sep="|", header=True).select(
        "area", "delivery_period"
    )
    assert collect_sorted_rows(csv_df) == [("live", "2024-08")] * 2


def test_failed_publish_keeps_previous_period_live(spark, tmp_path, feed, monkeypatch):
    root = f"{tmp_path}/live"
    original_publish = records.publish_stored

    def fail_august_publish(*args, expected):
        if any(dataset.period == "2024-08" for dataset in expected):
            raise OSError("made-up crash of the store")
        original_publish(*args, expected=expected)

    monkeypatch.setattr(records, "publish_stored", fail_august_publish)
    with pytest.raises(StreamingQueryException, match="made-up"):
        feed(
            lambda stream, checkpoint: records.maintain_latest_snapshot(
                stream, REGISTRY, root, checkpoint
            ),
            "period string, path string, content binary",
            [("2024-07", "Homes", b"h\nlive,1")],
            [("2024-08", "Homes", b"h\nlost,2")],
        )
    assert collect_sorted_rows(records.read_live_lines(spark, root)) == [
        ("Homes", "2024-07", "live|1")
    ]


def make_delivery_row(
    load_id: int, period: str, number: str | None, value: str | None
) -> tuple:
    return load_id, 0, period, NOON, number, "2020", "Homes", value, None, None


def test_streaming_upsert_updates_table_and_quarantines_null_keys(
    spark, tmp_path, feed
):
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"
    null_key_row = make_delivery_row(5, "2024-08", None, "1")
    feed(
        lambda stream, checkpoint: records.upsert_population(
            stream, table_path, quarantine_path, checkpoint
        ),
        SCHEMAS["population_rows"],
        [
            make_delivery_row(1, "2024-07", "a", "kept"),
            make_delivery_row(2, "2024-07", "b", "replaced"),
        ],
        [
            make_delivery_row(3, "2024-01", "a", "late"),
            make_delivery_row(4, "2024-08", "b", None),
            null_key_row,
        ],
    )
    current_df = (
        open_current_table(spark, table_path)
        .read()
        .select("number", "value", "first_period")
    )
    assert collect_sorted_rows(current_df) == [
        ("a", "kept", "2024-01"),
        ("b", None, "2024-07"),
    ]
    assert collect_sorted_rows(
        batches.read_batches(spark, quarantine_path, "load_id bigint")
    ) == [(5, 1)]


def test_small_upserts_do_not_rewrite_or_shuffle_the_table(
    spark, tmp_path, monkeypatch, capsys
):
    def upsert_and_list_files(rows: list[tuple]) -> set[Path]:
        upsert(
            table,
            create_local_df(spark, rows, SCHEMAS["population_rows"]),
            f"{tmp_path}/quarantine",
        )
        return set((tmp_path / "table").rglob("part-*"))

    table = open_current_table(spark, f"{tmp_path}/table")
    initial_files = upsert_and_list_files(
        [make_delivery_row(n, "2024-07", str(n), "old") for n in range(50_000)]
    )
    updated_files = upsert_and_list_files([make_delivery_row(1, "2024-08", "1", "new")])
    assert initial_files < updated_files and len(updated_files - initial_files) == 1
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 1),
        ("old", 49_999),
    ]
    assert (
        "BroadcastHashJoin" in (plan := get_query_plan(table.read(), capsys))
        and "SortMergeJoin" not in plan
    )

    monkeypatch.setattr(keyed_table, "_MAX_PENDING", 1)
    assert initial_files < upsert_and_list_files(
        [
            make_delivery_row(2, "2024-08", "2", "new"),
            make_delivery_row(3, "2024-01", "1", "late"),
        ]
    )
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 2),
        ("old", 49_998),
    ]
