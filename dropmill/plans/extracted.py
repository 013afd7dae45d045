"""Jobs that process files already unpacked into the extraction zone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    when,
)

from dropmill import storage
from dropmill.errors import CountMismatchError
from dropmill.functions import paths, text
from dropmill.operators import repairs, routing
from dropmill.operators.groups import keep_last
from dropmill.operators.records import (
    problem_of,
    published_line,
    read_file_records,
    read_records,
)
from dropmill.plans.mixed import (
    publish_stored,
    staged_by_keyword,
    write_partitioned_by_keyword,
)
from dropmill.sinks.datasets import DATASET_KEYS, build_header_lines
from dropmill.sinks.files import publish_files
from dropmill.sinks.reports import build_report_rows, write_report
from dropmill.sources.blocks import read_blocks
from dropmill.sources.folders import list_files
from dropmill.sources.lines import is_hidden
from dropmill.sources.published import read_dataset_lines
from dropmill.sources.registry import Registry
from dropmill.workspace import collect_bounded, run_concurrently, create_local_df, store

_LINE_COUNT_COLUMNS = ("n_blank", "n_headers", "n_published", "n_quarantined")


def list_extracted(
    spark: SparkSession, zone: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """List the files under ``<zone>/<period>/`` with the schema that :func:`convert_files` expects."""
    if periods is None:
        periods = storage.list_visible_subfolders(zone)
    path = col("path")
    return list_files(spark, zone, periods).select(
        path.alias("file_id"),
        paths.top_level_dir(path).alias("period"),
        paths.strip_top_level_dir(path).alias("path"),
        col("modified_at").alias("extracted_at"),
        "location",
        "size_bytes",
    )


def _read_zone_records(files: DataFrame) -> DataFrame:
    """Read the records of ``files``, which has one file per dataset. Only hidden files are read through Python."""
    spark = files.sparkSession
    columns = [*DATASET_KEYS, "record_no", "fields"]
    file_rows = collect_bounded(files.select(*DATASET_KEYS, "location"), "datasets")
    visible = [
        row for row in file_rows if not is_hidden(row.location.rpartition("/")[2])
    ]
    hidden = files.where(~col("location").isin([row.location for row in visible]))
    path_lookup = [
        (row.period, row.keyword, storage.uri_path(row.location)) for row in visible
    ]
    path_lookup = create_local_df(
        spark, path_lookup, "period string, keyword string, uri_path string"
    )
    records = read_file_records(spark, [row.location for row in visible])
    records = records.withColumn("uri_path", paths.uri_path(col("file"))).join(
        broadcast(path_lookup), "uri_path"
    )
    return records.select(columns).union(
        read_records(read_blocks(hidden, DATASET_KEYS)).select(columns)
    )


def convert_files(files: DataFrame, registry: Registry, output: str) -> DataFrame:
    """Publish extracted files to ``<period>/<keyword>.csv`` with last-write-wins semantics.

    ``files`` has a unique ``file_id``, ``period``, ``path`` and ``extracted_at``, and either
    ``content`` or ``location`` and ``size_bytes``. Only the latest file per period and keyword is
    read, as it would overwrite the others. Returns the source ``file_id`` of each published file.
    """
    spark = files.sparkSession
    order = ["extracted_at", "file_id"]
    files = routing.with_routes(files, "path", registry)
    routed = files.where(col("keyword").isNotNull())
    latest = keep_last(routed.select(*DATASET_KEYS, *order), DATASET_KEYS, order).drop(
        "extracted_at"
    )
    latest_rows = collect_bounded(latest, "datasets")
    registry = registry.only({row.keyword for row in latest_rows})
    latest_files = routed.where(
        col("file_id").isin([row.file_id for row in latest_rows])
    )
    records = (
        read_records(latest_files)
        if "content" in files.columns
        else _read_zone_records(latest_files)
    )
    lines = records.select(
        *DATASET_KEYS, "record_no", published_line(registry).alias("line")
    )
    lines = lines.unionByName(
        build_header_lines(spark, registry, latest_rows), allowMissingColumns=True
    )
    prefixed_files = files.withColumn("path", concat_ws("/", "period", "path"))
    unrouted = build_report_rows(
        prefixed_files, when(col("keyword").isNull(), routing.UNROUTED), "path"
    )
    publish = partial(publish_files, lines, "record_no", output)
    run_concurrently(spark, [publish, partial(write_report, unrouted, output)])
    return create_local_df(spark, latest_rows, latest.schema.toDDL())


def _count_input_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        *DATASET_KEYS,
        text.split_lines(text.decode_file_content(col("content"))).alias("lines"),
    )
    n_lines = array_size("lines")
    n_blank = array_size(F.filter("lines", text.is_blank))
    return (
        lines.select(*DATASET_KEYS, n_lines.alias("n_lines"), n_blank.alias("n_blank"))
        .groupBy(*DATASET_KEYS)
        .agg(
            count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_blank").alias("n_blank"),
            count_if(col("n_lines") > col("n_blank")).alias("n_headers"),
        )
    )


def convert_and_reconcile(
    files: DataFrame, registry: Registry, output: str, quarantine_path: str
) -> DataFrame:
    """Publish the well-formed records of routed files, quarantine the rest, and reconcile
    the input and output line counts.

    The input is counted independently of the conversion, and both outputs are read back to be counted.
    Returns the counts per period and keyword, and raises ``CountMismatchError`` on any mismatch.
    """
    spark = files.sparkSession
    input_counts = _count_input_lines(files)
    is_valid = col("problem").isNull()
    expected = collect_bounded(input_counts, "datasets")
    records = read_records(files.select("file_id", "path", *DATASET_KEYS, "content"))
    records = records.withColumn("problem", problem_of(registry))
    payload_columns = {
        "fields": when(is_valid, col("fields")),
        "raw_line": when(~is_valid, col("raw_line")),
    }
    with staged_by_keyword(records.withColumns(payload_columns)) as staged:
        publish = partial(
            publish_stored, staged.where(is_valid), registry, output, expected=expected
        )
        write_quarantine = partial(
            store, staged.where(~is_valid).drop("fields"), quarantine_path
        )
        _, rejected = run_concurrently(spark, [publish, write_quarantine])

    published = read_dataset_lines(spark, output, with_blank=registry.has_blank_lines)
    published = published.groupBy(*DATASET_KEYS).agg(count("*").alias("n_published"))
    quarantined = rejected.groupBy(*DATASET_KEYS).agg(count("*").alias("n_quarantined"))
    counts = create_local_df(spark, expected, input_counts.schema.toDDL())
    counts = (
        counts.join(published, list(DATASET_KEYS), "left")
        .join(quarantined, list(DATASET_KEYS), "left")
        .fillna(0)
    )
    rows = collect_bounded(counts, "datasets")
    if mismatches := [
        row
        for row in rows
        if row.n_lines != sum(row[column] for column in _LINE_COUNT_COLUMNS)
    ]:
        raise CountMismatchError(
            f"lines are unaccounted for in {len(mismatches)} datasets, such as {mismatches[0]}"
        )
    return create_local_df(spark, rows, counts.schema.toDDL())


def repair_and_publish(
    files: DataFrame, registry: Registry, output: str, audit_path: str
) -> DataFrame:
    """Repair the records of routed files and publish those that are well-formed afterwards.

    Overwrites and returns the table at ``audit_path``, which holds each record's raw text, outcome
    and repairs. Its ``unrepaired`` partition is the quarantine: those records aren't published.
    """
    repaired = repairs.repair_records(
        files.select("file_id", *DATASET_KEYS, "content"), registry
    )
    records = write_partitioned_by_keyword(repaired, audit_path, ["outcome"])
    publish_stored(
        records.where(col("outcome") != repairs.UNREPAIRED), registry, output
    )
    return records
