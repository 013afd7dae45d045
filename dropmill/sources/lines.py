"""Read plain text files as numbered lines using Spark's splittable text source."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    split_part,
)

from dropmill import storage
from dropmill.functions import paths, text
from dropmill.sources.blocks import read_blocks
from dropmill.sources.folders import list_files
from dropmill.workspace import (
    MAX_COLLECT_ROWS,
    collect_bounded,
    create_local_df,
    materialize,
    propagate_shared_folder,
)

# With more than MANY_FILES files of at most SMALL_FILE_BYTES each, the block reader is faster than the text source.
MANY_FILES, SMALL_FILE_BYTES = 500, 16 << 20

# Split boundaries depend on this setting, whose default varies with the cluster size.
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# By default Spark packs at most 32 files into a task, however small they are. Deliveries have thousands of small files.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 256 << 10
# monotonically_increasing_id() stores the row index within the partition in this many low bits.
_ROW_BITS = 33
_HIDDEN_FILE_PATTERN = r"^[_.]|\._COPYING_$"
# The text source decompresses files with these suffixes.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd)$"


def is_hidden(name: str) -> bool:
    """Check whether Spark's file sources skip a file with this name."""
    return re.search(_HIDDEN_FILE_PATTERN, name) is not None


def file_part(from_end: int) -> Column:
    """Return a decoded path segment of the ``file`` column: -1 is the file name, -2 its folder, and so on."""
    return paths.percent_decode(split_part("file", lit("/"), lit(from_end)))


def scan_lines(
    spark: SparkSession, locations: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read each ``line`` of the given files, and of the files under the given folders that match ``pattern``.

    Each row includes its ``file`` URI and the byte offset of its input ``split``. Lines end at LF,
    CRLF or CR, a leading byte order mark is dropped, and invalid UTF-8 is replaced with U+FFFD.
    """
    if not locations:
        return create_local_df(spark, [], "file string, split bigint, line string")
    scan = _load_files(spark, "text", locations, pattern)
    lines = scan.select(
        "_metadata.file_path", "_metadata.file_block_start", make_valid_utf8("value")
    )
    return lines.toDF("file", "split", "line")


def read_lines(
    spark: SparkSession,
    locations: Sequence[str],
    pattern: str = "*",
    counted: Column | None = None,
) -> DataFrame:
    """Return ``file``, zero-based ``line_no`` and ``line`` for the :func:`scan_lines` rows that pass the ``counted`` filter.

    A window partitioned by file would send each file through a single task. Instead, a first scan counts the
    lines per split, and only those counts are materialized and summed. Both scans run in a session with pinned
    settings, so they use the same split boundaries even if the cluster scales down in between.
    """
    scan = scan_lines(_create_scan_session(spark), locations, pattern)
    scan = scan if counted is None else scan.where(counted)
    lines = scan.withColumn("row", _row_index_in_partition())
    split_stats = lines.groupBy("file", "split").agg(
        count("*").alias("n_lines"), F.min("row").alias("first")
    )
    line_no_offset = (
        F.sum("n_lines").over(Window.partitionBy("file").orderBy("split"))
        - col("n_lines")
        - col("first")
    )
    numbered_lines = lines.join(
        materialize(split_stats.select("file", "split", line_no_offset.alias("shift"))),
        ["file", "split"],
    )
    numbered_lines = numbered_lines.select(
        "file", (col("row") + col("shift")).alias("line_no"), "line"
    )
    return rebind_to_session(spark, numbered_lines)


def scan_raw_lines(
    spark: SparkSession, locations: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Like :func:`scan_lines`, but split only on LF, preserve the raw bytes and add the file size as ``file_bytes``.

    ``row`` is sequential within a split. Split boundaries are the same on every scan; see :func:`read_lines`.
    """
    scan = _load_files(
        _create_scan_session(spark), "text", locations, pattern, lineSep="\n"
    )
    lines = scan.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_size",
        "value",
    )
    return lines.toDF("file", "split", "file_bytes", "line").withColumn(
        "row", _row_index_in_partition()
    )


def rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Bind a DataFrame to the given session. This works because a union takes the session of its left side."""
    return create_local_df(spark, [], frame.schema.toDDL()).union(frame)


def read_concatenated_lines(
    spark: SparkSession, root: str, folders: Sequence[tuple[str, str]], prefix: str
) -> DataFrame:
    """Read the lines of ``<root>/<parent>/<folder>/<prefix>*`` as if each folder's files were concatenated in name order.

    Returns the ``folder`` and ``parent`` names, and each ``line`` with its ``split``. ``position`` is the split's
    byte offset within the concatenated files, and ``row`` orders the lines within the split. Positions are
    computed from the listed file sizes without opening any file, so each file is read only once.

    Spark's text source lists and plans every file on the driver and is slow to open files. When there are many
    small files, tasks therefore read them as blocks, and only the remaining files go through the text source.
    """
    session = _create_scan_session(spark)
    size = col("size_bytes")
    name = col("name")
    listing = list_files(
        session, root, ["/".join(folder) for folder in folders], recursive=False
    )
    path_segments = (split_part("path", lit("/"), lit(index)) for index in (-3, -2, -1))
    files = listing.select(*path_segments, "location", size).toDF(
        "parent", "folder", "name", "location", "size_bytes"
    )
    start_offset = (
        F.sum(size).over(Window.partitionBy("parent", "folder").orderBy(name)) - size
    )
    files = materialize(
        files.where(name.startswith(prefix) & (size > 0)).withColumn(
            "start", start_offset
        )
    )

    is_hidden_file = name.rlike(_HIDDEN_FILE_PATTERN)
    use_blocks = is_hidden_file | (
        (size <= SMALL_FILE_BYTES) & ~name.rlike(_COMPRESSED_FILE_PATTERN)
    )
    n_hidden, n_block_files, n_text_files = files.agg(
        count_if(is_hidden_file), count_if(use_blocks), count_if(~use_blocks)
    ).first()
    if n_block_files <= MANY_FILES or n_text_files > MAX_COLLECT_ROWS:
        lines = _read_lines_from_splits(
            files, root, [storage.join(root, *folder) for folder in folders], prefix
        )
        return (
            lines.union(_read_lines_from_blocks(files.where(is_hidden_file)))
            if n_hidden
            else lines
        )
    lines = _read_lines_from_blocks(files.where(use_blocks))
    text_locations = [
        row.location
        for row in collect_bounded(
            files.where(~use_blocks).select("location"), "large files"
        )
    ]
    return (
        lines.union(_read_lines_from_splits(files, root, text_locations, prefix))
        if text_locations
        else lines
    )


def _read_lines_from_splits(
    files: DataFrame, root: str, locations: Sequence[str], prefix: str
) -> DataFrame:
    """Read ``locations`` with the text source, keeping only lines from the files listed in ``files``."""
    session = files.sparkSession
    pattern = f"{storage.literal_glob(prefix)}*"
    file_uris = _load_files(session, "binaryFile", locations, pattern).select(
        col("_metadata.file_path").alias("file")
    )
    path = concat_ws(
        "/", lit(storage.uri_path(root).rstrip("/")), "parent", "folder", "name"
    )
    file_offsets = file_uris.join(files, paths.uri_path(col("file")) == path).select(
        "file", "parent", "folder", "start"
    )
    lines = scan_lines(session, locations, pattern).withColumn(
        "row", monotonically_increasing_id()
    )
    return _with_line_position(lines.join(materialize(file_offsets), "file"))


def _read_lines_from_blocks(files: DataFrame) -> DataFrame:
    block_start = col("block_start")
    passthrough_columns = ["parent", "folder", "start"]
    lines = text.split_lines(
        text.decode(text.strip_bom(col("content"), block_start == 0))
    )
    blocks = read_blocks(files, passthrough_columns)
    return _with_line_position(
        blocks.select(
            *passthrough_columns,
            block_start.alias("split"),
            posexplode(lines).alias("row", "line"),
        )
    )


def _with_line_position(lines: DataFrame) -> DataFrame:
    position = (col("start") + col("split")).alias("position")
    return lines.select("parent", "folder", "split", position, "row", "line")


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def _load_files(
    spark: SparkSession,
    source: str,
    locations: Sequence[str],
    pattern: str,
    **options: str,
) -> DataFrame:
    reader = spark.read.format(source).options(
        recursiveFileLookup=True, pathGlobFilter=pattern, **options
    )
    return reader.load([storage.literal_glob(location) for location in locations])


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session with the current settings, a pinned minimum partition count and a low default file open cost."""
    session = spark.newSession()
    settings = spark.conf.getAll
    inherited_settings = session.conf.getAll
    for name, value in settings.items():
        if inherited_settings.get(name) != value:
            # A session builder can leave application-level settings in the session conf, which can't be set at runtime.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    propagate_shared_folder(spark, session)
    session.conf.set(
        _MIN_PARTITIONS_SETTING,
        settings.get(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism),
    )
    session.conf.set(
        _OPEN_COST_SETTING, settings.get(_OPEN_COST_SETTING, _OPEN_COST_BYTES)
    )
    return session
