"""Maintenance jobs for a single-file output zone: republishing, merging part files and crash recovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit, monotonically_increasing_id

from dropmill import storage
from dropmill.functions import text
from dropmill.operators.published import find_outdated_files, migrate_lines
from dropmill.sinks.files import (
    CHUNK_KEYS,
    ChunkedOrder,
    repartition_into_chunks,
    publish_files,
)
from dropmill.sinks.layout import SINGLE_FILE_LAYOUT, require_layout
from dropmill.sources.lines import read_concatenated_lines
from dropmill.sources.published import read_file_lines, read_headers
from dropmill.sources.registry import Registry
from dropmill.workspace import create_local_df

PART_PREFIX = "part-"
SUCCESS_MARKER = "_SUCCESS"
RECOVERED_MARKER = "_RECOVERED"
# Each merge task sorts and writes the splits that start within a byte range of this size.
PIECE_BYTES = 64 << 20


def publish_table(
    table: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    output: str,
    period: str,
    keyword: str,
) -> None:
    """Publish ``columns`` of a table as ``<period>/<keyword>.csv``, overwriting only that file."""
    sort_keys = [f"order_{i}" for i in range(len(order))]
    line = text.to_pipe_delimited(
        [text.strip(col(f"`{name}`").cast("string")) for name in columns]
    )
    records = table.select(lit(True), *order, line).toDF(
        "is_record", *sort_keys, "line"
    )
    header_line = text.to_pipe_delimited([lit(name.lower()) for name in columns])
    header = create_local_df(
        table.sparkSession, [(False,)], "is_record boolean"
    ).withColumn("line", header_line)
    lines = records.unionByName(header, allowMissingColumns=True)
    lines = lines.withColumns({"period": lit(period), "keyword": lit(keyword)})
    # Break ties by row ID to avoid skew when many rows share the same sort key.
    publish_files(
        lines, ["is_record", *sort_keys, monotonically_increasing_id()], output
    )


def merge_parts(
    spark: SparkSession,
    staging: str,
    directories: Sequence[tuple[str, str]],
    output: str,
) -> None:
    """Merge the ``part-*`` files of each ``<staging>/<period>/<keyword>/`` into one file.

    Parts are concatenated in name order. Each starts with a header line, and only the header of the
    first non-empty part is kept. All other lines are written unchanged, with LF line endings. Parts are
    read once and shuffled once.
    """
    if not directories:
        return
    lines = read_concatenated_lines(
        spark, staging, list(dict.fromkeys(map(tuple, directories))), PART_PREFIX
    )
    lines = repartition_into_chunks(
        lines.withColumnsRenamed({"parent": "period", "folder": "keyword"}),
        "position",
        PIECE_BYTES,
    )
    order = ["position", "row"]
    previous_position = col("previous")
    lines = lines.withColumn(
        "previous",
        lag("position").over(Window.partitionBy(*CHUNK_KEYS).orderBy(*order)),
    )
    is_part_header = (col("split") == 0) & ~previous_position.eqNullSafe(
        col("position")
    )
    is_file_header = (col("piece") == 0) & previous_position.isNull()
    publish_files(
        lines.where(is_file_header | ~is_part_header),
        ChunkedOrder(order),
        output,
        directories,
    )


def resume_publishing(
    spark: SparkSession, staging: str, output: str
) -> dict[tuple[str, str], str]:
    """Recover from a crash by publishing completed staged writes and skipping incomplete ones.

    Returns ``merged`` or ``discarded`` for each staged period and keyword. The staging area's owner
    is responsible for deleting it. Merged directories get a marker file so that a later recovery
    can't overwrite a newer file with stale data.
    """

    def has_marker(directory: tuple[str, str], marker: str) -> bool:
        return storage.info(storage.join(staging, *directory, marker)).is_file

    directories = [
        (period, keyword)
        for period in storage.list_subfolders(staging)
        for keyword in storage.list_subfolders(storage.join(staging, period))
    ]
    completed = [
        directory for directory in directories if has_marker(directory, SUCCESS_MARKER)
    ]
    pending = [
        directory
        for directory in completed
        if not has_marker(directory, RECOVERED_MARKER)
    ]
    merge_parts(spark, staging, pending, output)
    for directory in pending:
        storage.write_bytes(storage.join(staging, *directory, RECOVERED_MARKER), b"")
    return {d: "merged" if d in completed else "discarded" for d in directories}


def migrate_outdated_files(
    spark: SparkSession, output: str, registry: Registry
) -> list[tuple[str, str]]:
    """Rewrite published files that have an outdated header, and return the period and keyword of each."""
    require_layout(output, SINGLE_FILE_LAYOUT)
    outdated = find_outdated_files(read_headers(spark, output), registry)
    lines = read_file_lines(
        spark, output, [(period, keyword) for period, keyword, *_ in outdated]
    )
    return publish_files(migrate_lines(lines, outdated, registry), "line_no", output)
