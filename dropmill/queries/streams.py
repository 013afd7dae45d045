"""Queries that replay a snapshot's rows out of order through the streaming jobs, restarting them between batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from dropmill.operators import observations
from dropmill.operators.published import compute_fingerprints
from dropmill.plans.population import open_current_table
from dropmill.sources.landing import select_archives
from dropmill.sources.registry import make_string_fields
from dropmill.sources.snapshot import Snapshot
from dropmill.streaming import archives, monitoring, records
from dropmill.streaming.batches import read_batches, replay_as_stream


def _replay_as_stream(
    snapshot: Snapshot,
    table: DataFrame,
    key_columns: Sequence[str],
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> None:
    checkpoint = snapshot.location("checkpoint")
    replay_as_stream(
        table,
        key_columns,
        snapshot.location("feed"),
        lambda stream: build_writer(stream, checkpoint),
    )


def stream_convert_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Convert archives as they arrive, and return the count and checksum of each one's published records."""
    snapshot = Snapshot(spark, folder)
    output = snapshot.location("output")
    quarantine = snapshot.location("quarantine")

    def build_writer(files: DataFrame, checkpoint: str) -> DataStreamWriter:
        arrivals = select_archives(files, snapshot.table("landing_dirs"))
        return archives.convert_arrivals(
            arrivals, snapshot.registry, output, quarantine, checkpoint
        )

    _replay_as_stream(snapshot, snapshot.restore_arrivals(), ["path"], build_writer)
    lines = archives.read_lines_with_lineage(spark, output)
    fingerprints = compute_fingerprints(lines, ["archive_path", "keyword", "period"])
    return fingerprints.withColumnRenamed("n_lines", "n_records")


def stream_new_content(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate uploads within each month, and return every upload with its resend count."""
    snapshot = Snapshot(spark, folder)
    output = snapshot.location("passed")
    ledger = snapshot.location("ledger")

    def build_writer(files: DataFrame, checkpoint: str) -> DataStreamWriter:
        arrivals = select_archives(files, snapshot.table("landing_dirs"))
        return archives.deduplicate_archives(arrivals, output, ledger, checkpoint)

    _replay_as_stream(snapshot, snapshot.table("landing_files"), ["path"], build_writer)
    return archives.read_uploads(spark, output, ledger)


def stream_arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count uploads per day and target month, and report their arrival lag relative to that month."""
    snapshot = Snapshot(spark, folder)
    table_path = snapshot.location("arrivals")

    def build_writer(files: DataFrame, checkpoint: str) -> DataStreamWriter:
        arrivals = select_archives(files, snapshot.table("landing_dirs"))
        return monitoring.track_arrivals(arrivals, table_path, checkpoint)

    _replay_as_stream(
        snapshot,
        snapshot.table("landing_files").drop("content"),
        ["path"],
        build_writer,
    )
    return monitoring.read_arrivals(spark, table_path)


def stream_upload_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each uploader's files, so that a conversion can start once a session has ended."""
    snapshot = Snapshot(spark, folder)
    table_path = snapshot.location("slots")

    def build_writer(files: DataFrame, checkpoint: str) -> DataStreamWriter:
        return monitoring.track_uploads(files, table_path, checkpoint)

    _replay_as_stream(
        snapshot,
        snapshot.table("landing_files").drop("content"),
        ["path"],
        build_writer,
    )
    return monitoring.read_sessions(spark, table_path)


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest Population files as they arrive, and return the union of accepted and quarantined rows."""
    snapshot = Snapshot(spark, folder)
    table_path = snapshot.location("table")
    quarantine = snapshot.location("quarantine")
    columns = observations.COLUMNS

    def build_writer(files: DataFrame, checkpoint: str) -> DataStreamWriter:
        population_files = files.where(
            snapshot.registry.route(col("path")) == observations.KEYWORD
        )
        return records.ingest_files(
            population_files,
            make_string_fields(columns),
            table_path,
            quarantine,
            checkpoint,
        )

    def read_rows(location: str, quarantined: bool) -> DataFrame:
        schema = "period string, file_id bigint, " + ", ".join(
            f"{name} string" for name in columns
        )
        rows = read_batches(spark, location, schema).select(
            "period", "file_id", *columns
        )
        return rows.withColumn("quarantined", lit(quarantined))

    _replay_as_stream(
        snapshot, snapshot.table("extracted_files"), ["file_id"], build_writer
    )
    return read_rows(table_path, False).union(read_rows(quarantine, True))


def stream_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live dataset of each keyword's latest month, and return its current lines."""
    snapshot = Snapshot(spark, folder)
    root = snapshot.location("live")

    def build_writer(files: DataFrame, checkpoint: str) -> DataStreamWriter:
        return records.maintain_latest_snapshot(
            files, snapshot.registry, root, checkpoint
        )

    _replay_as_stream(
        snapshot, snapshot.table("extracted_files"), ["file_id"], build_writer
    )
    return records.read_live_lines(spark, root, snapshot.registry.has_blank_lines)


def stream_population_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each observation's current value, handling late and duplicate deliveries."""
    snapshot = Snapshot(spark, folder)
    table_path = snapshot.location("current")
    quarantine = snapshot.location("quarantine")

    def build_writer(rows: DataFrame, checkpoint: str) -> DataStreamWriter:
        return records.upsert_population(rows, table_path, quarantine, checkpoint)

    _replay_as_stream(
        snapshot, snapshot.table("population_rows"), ["load_id"], build_writer
    )
    current = open_current_table(spark, table_path).read()
    return current.select(
        *observations.OBSERVATION_KEYS, "value", "period", "received_at", "first_period"
    )
