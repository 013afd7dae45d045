"""Queries that run the conversion jobs on a restored landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dropmill.functions.text import QUOTE, to_pipe_delimited
from dropmill.operators.dialects import DETECT, Dialect
from dropmill.operators.published import FILE_KEYS, compute_fingerprints
from dropmill.plans import convert, typed_tables
from dropmill.sinks.datasets import DATASET_KEYS, get_value_columns
from dropmill.sources.landing import select_archives
from dropmill.sources.published import (
    read_dataset_lines,
    read_dataset_records,
    read_file_lines,
    scan_file_lines,
)
from dropmill.sources.registry import Registry
from dropmill.sources.snapshot import Snapshot
from dropmill.workspace import collect_bounded, run_concurrently, create_local_df


class _SimulatedCrash(Exception):
    """Raised to abort the first run in the crash recovery simulation."""


def _restore_inputs(snapshot: Snapshot) -> list[str]:
    """Restore the landing zone and the registry, and return their paths."""
    return run_concurrently(
        snapshot.spark, [snapshot.restore_landing, snapshot.restore_registry]
    )


def _read_published_lines(
    spark: SparkSession,
    registry_file: str,
    output: str,
    keys: Sequence[str] = DATASET_KEYS,
) -> DataFrame:
    return read_dataset_lines(
        spark, output, keys, with_blank=Registry.load(registry_file).has_blank_lines
    )


def convert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main conversion job on the latest directory and return the records published per keyword."""
    snapshot = Snapshot(spark, folder)
    (landing_dir, registry_file), output_dir = _restore_inputs(
        snapshot
    ), snapshot.location("output")
    convert.convert_latest(
        spark, landing_dir, registry_file, snapshot.location("extracted"), output_dir
    )
    return _read_published_lines(spark, registry_file, output_dir)


def convert_mixed_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job on members with any encoding, delimiter and column order, writing semicolon-delimited output."""
    snapshot = Snapshot(spark, folder)
    (landing_dir, registry_file), output_dir = _restore_inputs(
        snapshot
    ), snapshot.location("output")
    dialect = Dialect(
        encoding=DETECT, delimiter=DETECT, binding="name", output_delimiter=";"
    )
    convert.convert_latest(
        spark, landing_dir, registry_file, None, output_dir, dialect=dialect
    )
    return _read_published_lines(spark, registry_file, output_dir)


def convert_quoted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job on multiline values with either escape style, escaping output quotes by doubling them."""
    snapshot = Snapshot(spark, folder)
    (landing_dir, registry_file), output_dir = _restore_inputs(
        snapshot
    ), snapshot.location("output")
    dialect = Dialect(escape=DETECT, multi_line=True, output_escape=QUOTE)
    convert.convert_latest(
        spark, landing_dir, registry_file, None, output_dir, dialect=dialect
    )
    return read_dataset_records(spark, output_dir, dialect.output)


def conversion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every month and return the record counts and per-column null counts collected during the write."""
    snapshot = Snapshot(spark, folder)
    conversion = convert.convert_all(
        spark, *_restore_inputs(snapshot), snapshot.location("output")
    )
    rows = [
        (*metrics[:3], *column_nulls)
        for metrics in conversion.metrics
        for column_nulls in metrics.n_nulls.items()
    ]
    schema = "keyword string, n_expected bigint, n_written bigint, column_name string, n_nulls bigint"
    return create_local_df(spark, rows, schema)


def _convert_latest_to_files(snapshot: Snapshot, on_collision: str) -> DataFrame:
    spark = snapshot.spark
    output_dir = snapshot.location("output")
    landing_dir, registry_file = _restore_inputs(snapshot)
    convert.convert_latest(
        spark,
        landing_dir,
        registry_file,
        None,
        output_dir,
        on_collision=on_collision,
        single_file=True,
    )
    return read_file_lines(spark, output_dir)


def convert_latest_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the latest directory to one ordered file per keyword, with a single header."""
    return _convert_latest_to_files(Snapshot(spark, folder), "union")


def convert_latest_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the latest directory to one file per keyword, with each member overwriting the previous one."""
    return _convert_latest_to_files(Snapshot(spark, folder), "last")


def convert_latest_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the latest directory with deduplication and return each line with its occurrence count."""
    snapshot = Snapshot(spark, folder)
    landing_dir, registry_file = _restore_inputs(snapshot)
    output_dirs = snapshot.location("output"), snapshot.location("provenance")
    distinct_df = convert.convert_latest_distinct(
        spark, landing_dir, registry_file, *output_dirs
    )
    line = Registry.load(registry_file).per_keyword(
        lambda entry: to_pipe_delimited(get_value_columns(entry) or [lit("")]), "string"
    )
    return distinct_df.select(
        *FILE_KEYS, line.alias("line"), "n_copies", "first_archive_path"
    )


def publish_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the conversion of the latest directory and return the lines it would add to or remove
    from the published files."""
    snapshot = Snapshot(spark, folder)
    restore_tasks = [
        snapshot.restore_landing,
        snapshot.restore_registry,
        snapshot.restore_output,
    ]
    return convert.preview_latest(spark, *run_concurrently(spark, restore_tasks))


def convert_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every month and return each dataset's member count, with its record count and checksum as read back."""
    snapshot = Snapshot(spark, folder)
    (landing_dir, registry_file), output_dir = _restore_inputs(
        snapshot
    ), snapshot.location("output")
    conversion = convert.convert_all(spark, landing_dir, registry_file, output_dir)
    datasets_df = create_local_df(
        spark, conversion.datasets, "period string, keyword string, n_members bigint"
    )
    fingerprints_df = compute_fingerprints(
        _read_published_lines(spark, registry_file, output_dir)
    ).withColumnRenamed("n_lines", "n_records")
    return datasets_df.join(fingerprints_df, FILE_KEYS, "left").fillna(0)


def convert_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each directory all-or-nothing and return its outcome and the number of records read back."""
    snapshot = Snapshot(spark, folder)
    (landing_dir, registry_file), output_dir = _restore_inputs(
        snapshot
    ), snapshot.location("output")
    outcomes_df = convert.convert_each_strictly(
        spark, landing_dir, registry_file, output_dir
    )
    lines_df = _read_published_lines(
        spark, registry_file, output_dir, convert.STRICT_KEYS
    )
    counts_df = lines_df.groupBy("dir_name").agg(count("*").alias("n_records"))
    return outcomes_df.join(counts_df, "dir_name", "left").fillna(0)


def convert_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery by interrupting the conversion after its first published file and rerunning it.

    The second run executes while the first is paused, so it sees the first run's staging files as it would
    after a crash. Returns every file in the final output zone, which must match that of an uninterrupted run.
    """
    snapshot = Snapshot(spark, folder)
    restore_tasks = [
        snapshot.restore_landing,
        snapshot.restore_registry,
        snapshot.restore_output,
    ]
    landing_dir, registry_file, output_dir = run_concurrently(spark, restore_tasks)
    run_conversion = partial(
        convert.convert_latest,
        spark,
        landing_dir,
        registry_file,
        None,
        output_dir,
        single_file=True,
    )
    published_files = []

    def rerun_and_crash(*_: str) -> None:
        run_conversion(
            on_published=lambda *file_key: published_files.append((*file_key, True))
        )
        raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        run_conversion(on_published=rerun_and_crash)
    replaced_df = create_local_df(
        spark, published_files, "period string, keyword string, replaced boolean"
    )
    files_df = compute_fingerprints(scan_file_lines(spark, output_dir)).join(
        replaced_df, FILE_KEYS, "left"
    )
    return files_df.fillna(False).select(*FILE_KEYS, "replaced", "n_lines", "line_sum")


def convert_stale_months(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess only the months that received archives after being published or were never published."""
    snapshot = Snapshot(spark, folder)
    arrivals_df, output_dir = run_concurrently(
        spark, [snapshot.restore_arrivals, snapshot.restore_output]
    )
    archives_df = select_archives(arrivals_df, snapshot.table("landing_dirs"))
    old_lines_df = snapshot.table("published_lines")
    replaced_df = convert.republish_stale(
        archives_df, old_lines_df, snapshot.registry, output_dir
    )
    file_keys = [
        tuple(row) for row in collect_bounded(replaced_df.select(FILE_KEYS), "datasets")
    ]
    new_counts_df = (
        scan_file_lines(spark, output_dir, file_keys)
        .groupBy(FILE_KEYS)
        .agg((count("*") - 1).alias("n_records"))
    )
    old_counts_df = old_lines_df.groupBy(FILE_KEYS).agg(count("*").alias("old_lines"))
    return (
        replaced_df.join(new_counts_df, FILE_KEYS)
        .join(old_counts_df, FILE_KEYS, "left")
        .fillna(0)
    )


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all archives into typed tables and return each stored column's type and null count."""
    snapshot = Snapshot(spark, folder)
    root_dir = snapshot.location("tables")
    entries = typed_tables.load_tables(spark, *_restore_inputs(snapshot), root_dir)
    return typed_tables.describe_tables(spark, root_dir, entries)
