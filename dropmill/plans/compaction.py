"""Compact many small part files into a few files of a target size, keeping line-level lineage.

Parts are measured and bin-packed using a metadata table, then streamed by the task that writes their output file.
Only that table is shuffled, never the data lines. A compacted zone has this layout::

    <output>/delivery_period=2024-12/delivery_keyword=Housing/delivery_file=<header>-<number>/part-....txt
    <output>/_parts/
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract,
    replace,
    split_part,
    substr,
    when,
)

from dropmill import storage
from dropmill.errors import CountMismatchError
from dropmill.functions import paths, text
from dropmill.operators.packing import pack_into_bins, range_join_owners
from dropmill.plans.output_zone import PART_PREFIX
from dropmill.sinks.datasets import DATASET_KEYS
from dropmill.sinks.layout import (
    build_partitioned_layout,
    parse_partition_value,
    detect_layout,
    require_safe_overwrite,
)
from dropmill.sources.blocks import read_blocks, stream_blocks
from dropmill.sources.folders import list_files
from dropmill.sources.lines import file_part, read_lines
from dropmill.tasks import repartition_by_size
from dropmill.workspace import materialize, read_table, store

TARGET_BYTES = 128 << 20
INDEX_FOLDER = "_parts"
PART_KEYS = (*DATASET_KEYS, "file_name")
FILE_KEYS = (*DATASET_KEYS, "file")

_INDEX_SCHEMA = (
    "period string, keyword string, file_name string, out_file string, out_bytes bigint,"
    " first_line bigint, n_lines bigint, first_byte bigint, n_bytes bigint"
)


def list_parts(spark: SparkSession, root: str) -> DataFrame:
    """List a zone's part files with ``period``, ``keyword``, ``file_name``, ``location`` and ``size_bytes``.

    ``file_name`` is relative to the keyword directory. In staging directories, ``<period>/<keyword>/``, parts are the
    files starting with ``part-``. In a dataset zone they may be nested deeper, such as in partitions a stream appended.
    """
    path = col("path")
    is_dataset_zone = (detect_layout(root) or ())[:2] == build_partitioned_layout(
        DATASET_KEYS
    )
    files = list_files(spark, root, storage.list_visible_subfolders(root))
    keys = (
        _parse_partition_values(DATASET_KEYS)
        if is_dataset_zone
        else [
            _path_segment(position).alias(key)
            for position, key in enumerate(DATASET_KEYS, 1)
        ]
    )
    file_name = regexp_extract(path, r"(?s)\A[^/]*/[^/]*/(.*)", 1)
    is_part = (
        file_name.rlike(rf"\A(?:[^/_.][^/]*=[^/]*/)*{PART_PREFIX}")
        if is_dataset_zone
        else file_name.startswith(PART_PREFIX)
    )
    return files.where(is_part).select(
        *keys, file_name.alias("file_name"), "location", "size_bytes"
    )


def compact_parts(
    spark: SparkSession, source: str, output: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Pack the parts of ``source`` into files at ``output``, in place of those of an earlier run.

    A part's first line is its header. A file holds one header and then whole parts of one dataset that have exactly
    this header, with LF line ends. Only a file of a single part exceeds ``target_bytes``, and on average a group's
    files are over half full. Parts without data are left out, and ``source`` is not changed.

    Returns the stored index. It gives each part's ``out_file`` and that file's ``out_bytes``, and where its data lies
    there: ``first_line`` and ``n_lines``, ``first_byte`` and ``n_bytes``, counted from 0 at the header.
    """
    require_safe_overwrite(output, build_partitioned_layout(FILE_KEYS), source)
    parts = _assign_output_files(
        materialize(_measure_parts(list_parts(spark, source))), target_bytes
    )
    _write(parts, output)

    written = list_files(spark, output).where(
        paths.base_name(col("path")).startswith(PART_PREFIX)
    )
    written = written.select(
        *_parse_partition_values(FILE_KEYS), "path", "size_bytes"
    ).toDF(*FILE_KEYS, "out_file", "out_bytes")
    expected_sizes = parts.groupBy(*FILE_KEYS).agg(
        F.max(col("first_byte") + col("n_bytes")).alias("planned")
    )
    files = materialize(expected_sizes.join(written, list(FILE_KEYS), "full"))
    if mismatch := files.where(~col("planned").eqNullSafe(col("out_bytes"))).first():
        raise CountMismatchError(
            f"parts of {mismatch.period}/{mismatch.keyword} changed while they were compacted"
        )
    index = parts.join(files, list(FILE_KEYS)).select(
        *(column.split()[0] for column in _INDEX_SCHEMA.split(","))
    )
    return store(index, storage.join(output, INDEX_FOLDER))


def trace_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return every data ``line`` of a compacted zone with its ``out_file``, source part and 1-based ``part_line_no``."""
    out_file = concat_ws("/", *map(file_part, range(-len(FILE_KEYS) - 1, 0)))
    lines = read_lines(spark, [output], f"{PART_PREFIX}*.txt").withColumn(
        "out_file", out_file
    )
    traced = range_join_owners(
        lines,
        read_table(spark, storage.join(output, INDEX_FOLDER), _INDEX_SCHEMA),
        ["out_file"],
    )
    return traced.selectExpr(
        *PART_KEYS,
        "out_file",
        "out_bytes",
        "line_no - first_line + 1 AS part_line_no",
        "line",
    )


def _path_segment(position: int) -> Column:
    return split_part("path", lit("/"), lit(position))


def _parse_partition_values(keys: tuple[str, ...]) -> list[Column]:
    """Parse the partition values from the leading ``name=value`` directories of ``path``."""
    return [
        parse_partition_value(_path_segment(position)).alias(key)
        for position, key in enumerate(keys, 1)
    ]


def _with_header_and_data(blocks: DataFrame) -> DataFrame:
    """Add ``header`` (null except in a part's first block) and ``data``. Every line in both ends with LF."""
    lines, header = col("lines"), col("header")
    terminated_lines = when(lines.endswith("\n"), lines).otherwise(
        concat(lines, lit("\n"))
    )
    return (
        blocks.withColumn(
            "lines", text.normalize_line_endings(text.decode(col("content")))
        )
        .withColumn("lines", terminated_lines)
        .withColumn(
            "header", when(col("block_start") == 0, left(lines, instr(lines, "\n")))
        )
        .withColumn("data", coalesce(substr(lines, length(header) + 1), lines))
    )


def _measure_parts(parts: DataFrame) -> DataFrame:
    """Return the parts that contain data, with their ``header`` hash and size, and their data line and byte counts."""
    n_bytes = octet_length("data")
    blocks = _with_header_and_data(read_blocks(parts, parts.columns))
    part_stats = blocks.groupBy(*parts.columns).agg(
        F.max(md5("header")).alias("header"),
        F.max(octet_length("header")).alias("header_bytes"),
        F.sum(n_bytes - octet_length(replace("data", lit("\n")))).alias("n_lines"),
        F.sum(n_bytes).alias("n_bytes"),
    )
    return part_stats.where("n_lines > 0")


def _assign_output_files(parts: DataFrame, target_bytes: int) -> DataFrame:
    packed = pack_into_bins(
        parts,
        [*DATASET_KEYS, "header"],
        "file_name",
        ["n_bytes", "n_lines"],
        col("header_bytes"),
        target_bytes,
    )
    placement_columns = {
        "file": concat_ws("-", "header", "bin"),
        "first_line": col("n_lines_before") + 1,
        "first_byte": col("n_bytes_before") + col("header_bytes"),
    }
    return materialize(packed.withColumns(placement_columns))


def _write(parts: DataFrame, output: str) -> None:
    repartitioned = repartition_by_size(parts, col("size_bytes"), FILE_KEYS)
    blocks = _with_header_and_data(
        stream_blocks(repartitioned, [*FILE_KEYS, "first_line"])
    )
    content = concat_ws("", when(col("first_line") == 1, col("header")), "data")
    blocks = blocks.select(
        *FILE_KEYS, "first_line", "block_start", content.alias("content")
    ).where("content != ''")
    sorted_blocks = blocks.sortWithinPartitions(*FILE_KEYS, "first_line", "block_start")
    # Strip the trailing line feed, because the text writer appends one to every row.
    rows = sorted_blocks.select(
        *FILE_KEYS, left("content", length("content") - 1)
    ).toDF(*build_partitioned_layout(FILE_KEYS), "lines")
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.partitionBy(*build_partitioned_layout(FILE_KEYS)).text(output)
