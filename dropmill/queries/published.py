"""Queries that write, read, audit and repair the output zone."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dropmill import storage
from dropmill.functions.text import line_checksum, strip
from dropmill.operators import encodings, observations, published
from dropmill.operators.published import FILE_KEYS
from dropmill.plans import compaction, output_zone
from dropmill.sinks.datasets import write_delimited
from dropmill.sinks.indexed import IndexedExport, Ranges
from dropmill.sources.published import (
    read_file_lines,
    read_folder_lines,
    scan_file_lines,
)
from dropmill.sources.registry import make_string_fields
from dropmill.sources.snapshot import Snapshot
from dropmill.workspace import run_concurrently, create_local_df

COMPACTION_TARGET_BYTES = 128 << 10
RANGE_QUERIES = {
    "areas": {"number": ("0000010", "0000059")},
    "years": {"year": ("2006", "2007")},
}


def delimited_write(spark: SparkSession, folder: str) -> DataFrame:
    """Export the Population rows as pipe-delimited text partitioned by month, and return the written lines."""
    snapshot = Snapshot(spark, folder)
    export_path = snapshot.location("export")
    columns = observations.COLUMNS
    rows = snapshot.table("population_rows").hint("rebalance", "period")
    table = rows.select(*(strip(col(name)).alias(name) for name in columns), "period")
    write_delimited(table, export_path, ["period"])
    return read_folder_lines(spark, export_path, {"period": "period"}, with_blank=True)


def lossless_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write free text as pipe-delimited files and read it back losslessly."""
    snapshot = Snapshot(spark, folder)
    export_path = snapshot.location("export")
    documents = snapshot.spread_table("documents")
    write_delimited(
        encodings.escape_text(documents), export_path, **encodings.LOSSLESS_OPTIONS
    )
    reader = spark.read.schema(documents.schema).options(**encodings.LOSSLESS_OPTIONS)
    return encodings.unescape_text(reader.csv(storage.literal_glob(export_path)))


def indexed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the Population rows with an index, then run range queries by area and by year with file skipping."""
    snapshot = Snapshot(spark, folder)
    IndexedExport.write(
        snapshot.table("population_rows"),
        snapshot.location("export"),
        ["number", "year"],
    )
    export = IndexedExport.open(spark, snapshot.location("export"))

    def run_query(query_name: str, ranges: Ranges) -> DataFrame:
        rows_scanned = (
            export.files(ranges).agg(F.sum("n_rows")).scalar().alias("rows_opened")
        )
        columns = "load_id", "line_no", "number", "year", "series", "value"
        return export.read(ranges).select(
            lit(query_name).alias("request"), *columns, rows_scanned
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(run_query, *query) for query in RANGE_QUERIES.items()]
        ),
    )


def publish_period(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the latest Population month into an existing output zone, and return all lines in the zone."""
    snapshot = Snapshot(spark, folder)
    output = snapshot.restore_output()
    rows = snapshot.table("population_rows")
    if (period := rows.agg(F.max("period")).first()[0]) is not None:
        period_rows = rows.where(col("period") == period)
        sort_columns = ["load_id", "line_no"]
        output_zone.publish_table(
            period_rows,
            observations.COLUMNS,
            sort_columns,
            output,
            period,
            observations.KEYWORD,
        )
    return read_file_lines(spark, output)


def merge_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each staging directory's part files into one ordered file with a single header."""
    snapshot = Snapshot(spark, folder)
    staging = snapshot.location("staging")
    output = snapshot.location("output")
    output_zone.merge_parts(spark, staging, snapshot.restore_staging(staging), output)
    return read_file_lines(spark, output)


def compact_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Compact each staging directory into 128 KiB files, and return each part's output file, line count and checksum."""
    snapshot = Snapshot(spark, folder)
    staging = snapshot.location("staging")
    output = snapshot.location("compacted")
    snapshot.restore_staging(staging)
    compaction.compact_parts(spark, staging, output, COMPACTION_TARGET_BYTES)
    lines_by_part = compaction.trace_lines(spark, output).groupBy(
        *compaction.PART_KEYS, "out_file", "out_bytes"
    )
    return lines_by_part.agg(
        count("*").alias("n_lines"), F.sum(line_checksum(col("line"))).alias("line_sum")
    )


def resume_staged_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Resume publishing after a crash, and return each file's recovery action, final line count and checksum."""
    snapshot = Snapshot(spark, folder)
    with storage.scratch_folder(snapshot.location("staging")) as staging:
        restore_tasks = [
            snapshot.restore_output,
            lambda: snapshot.restore_staging(staging),
        ]
        output, _ = run_concurrently(spark, restore_tasks)
        actions = output_zone.resume_publishing(spark, staging, output)
    rows = [(*file_key, action) for file_key, action in actions.items()]
    actions_df = create_local_df(
        spark, rows, "period string, keyword string, action string"
    )
    files = actions_df.join(
        published.compute_fingerprints(scan_file_lines(spark, output)),
        FILE_KEYS,
        "full",
    )
    return files.fillna({"action": "untouched", "n_lines": 0, "line_sum": 0})


def published_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all published Population files as one table, as a downstream consumer would."""
    lines = Snapshot(spark, folder).table("published_lines")
    population_lines = lines.where(col("keyword") == observations.KEYWORD)
    return published.read_published(
        population_lines, make_string_fields(observations.COLUMNS)
    )


def published_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every published file for header problems and for truncated or duplicate lines."""
    snapshot = Snapshot(spark, folder)
    return published.audit_files(snapshot.table("published_lines"), snapshot.registry)


def published_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate files with an outdated header, and return their rewritten lines."""
    snapshot = Snapshot(spark, folder)
    output = snapshot.restore_output()
    migrated_files = output_zone.migrate_outdated_files(
        spark, output, snapshot.registry
    )
    return read_file_lines(spark, output, migrated_files)
