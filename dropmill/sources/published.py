"""Read the output zone back as lines using Spark's splittable file sources."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    regexp_replace,
    split_part,
    substring_index,
    timestamp_micros,
)

from dropmill import storage
from dropmill.functions import paths
from dropmill.functions.quoting import QuoteConfig
from dropmill.functions.text import is_blank
from dropmill.sinks.datasets import DATASET_KEYS
from dropmill.sinks.files import FILE_SUFFIX, get_file_location
from dropmill.sinks.layout import (
    SINGLE_FILE_LAYOUT,
    folder_column,
    parse_partition_value,
    detect_layout,
)
from dropmill.sources.blocks import split_at_line_boundaries
from dropmill.sources.folders import list_files
from dropmill.sources.lines import file_part, read_lines, scan_lines
from dropmill.sources.multiline import scan_records
from dropmill.tasks import flat_map
from dropmill.workspace import create_local_df

# (period, keyword) pairs that identify published files.
FileKeys = Sequence[tuple[str, str]]

# The CSV source skips each file's header in a single pass. With separator and quote characters that
# can't occur in a line, it returns all remaining lines verbatim, except for blank ones.
_WHOLE_LINE_CSV_OPTIONS = {"header": True, "sep": "\r", "quote": "\r", "escape": "\r"}


def _list_published_files(root: str) -> list[tuple[str, int]]:
    """Return the period and modification time, in microseconds, of each published file."""
    return [
        (unquote(folder), entry.mtime_ns // 1000)
        for folder in storage.list_visible_subfolders(root)
        for name, entry in storage.list_folder(storage.join(root, folder))
        if entry.is_file and name.endswith(FILE_SUFFIX)
    ]


def read_publish_times(spark: SparkSession, root: str) -> DataFrame:
    """Return ``period`` and ``published_at`` (UTC) for every file in a zone with the single-file or dataset layout."""
    if not detect_layout(root):
        return create_local_df(
            spark,
            _list_published_files(root),
            "period string, published_at timestamp_ntz",
        )
    part_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(storage.literal_glob(root))
    )
    since_epoch = col("modificationTime") - timestamp_micros(lit(0))
    published_at_utc = (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias(
        "published_at"
    )
    return part_files.select(
        substring_index(split_part("path", lit("/"), lit(-3)), "=", -1).alias("period"),
        published_at_utc,
    )


def _resolve_file_locations(root: str, file_keys: FileKeys | None) -> list[str]:
    if file_keys is None:
        return [root] if detect_layout(root) == SINGLE_FILE_LAYOUT else []
    locations = (get_file_location(root, *file_key) for file_key in file_keys)
    return [location for location in locations if storage.info(location).is_file]


def _parse_period_and_keyword() -> list[Column]:
    """Parse ``period`` and ``keyword`` from the file path, decoding names that were escaped for the file system."""
    folder, name = (paths.percent_decode(file_part(from_end)) for from_end in (-2, -1))
    return [
        folder.alias("period"),
        regexp_replace(name, rf"\{FILE_SUFFIX}\z", "").alias("keyword"),
    ]


def scan_file_lines(
    spark: SparkSession, root: str, file_keys: FileKeys | None = None
) -> DataFrame:
    """Read ``period``, ``keyword`` and ``line`` from every ``<period>/<keyword>.csv``, or only from
    the files in ``file_keys`` if given. Missing files are skipped."""
    return scan_lines(
        spark, _resolve_file_locations(root, file_keys), f"*{FILE_SUFFIX}"
    ).select(*_parse_period_and_keyword(), "line")


def read_file_lines(
    spark: SparkSession, root: str, file_keys: FileKeys | None = None
) -> DataFrame:
    """Like :func:`scan_file_lines`, but add each line's zero-based ``line_no`` within its file."""
    lines = read_lines(
        spark, _resolve_file_locations(root, file_keys), f"*{FILE_SUFFIX}"
    )
    return lines.select(*_parse_period_and_keyword(), "line_no", "line")


def read_headers(spark: SparkSession, root: str) -> DataFrame:
    """Return ``period``, ``keyword`` and the header ``line`` of each file in a single-file zone, reading only its first block."""

    def read_first_line(location: str) -> Iterator[tuple]:
        with storage.open_input(location) as stream:
            for block in islice(split_at_line_boundaries(storage.chunks(stream)), 1):
                yield (block.splitlines()[0].decode("utf-8-sig", "replace"),)

    files = list_files(
        spark, root, storage.list_visible_subfolders(root), recursive=False
    )
    name = paths.percent_decode(paths.base_name(col("path")))
    files = files.where(name.endswith(FILE_SUFFIX)).select(
        paths.percent_decode(paths.top_level_dir(col("path"))).alias("period"),
        left(name, length(name) - len(FILE_SUFFIX)).alias("keyword"),
        "location",
    )
    return flat_map(files, read_first_line, ["location"], "line string", DATASET_KEYS)


def read_folder_lines(
    spark: SparkSession,
    root: str,
    partition_aliases: dict[str, str],
    partition_filter: Column | None = None,
    with_blank: bool = False,
) -> DataFrame:
    """Read the data lines of a partitioned folder of delimited files, skipping each file's header.

    ``partition_aliases`` maps partition columns to their output names. ``partition_filter`` is a predicate
    on the partition columns, used for partition pruning. Blank lines, which only come from multiline values
    or a null in a single-column record, require a second scan and are included only if ``with_blank`` is set.
    """
    has_data = storage.is_folder(root) and any(
        "=" in name for name in storage.list_subfolders(root)
    )
    if not has_data:
        return create_local_df(
            spark,
            [],
            ", ".join(f"{n} string" for n in [*partition_aliases.values(), "line"]),
        )
    schema = ", ".join(f"{name} string" for name in ["line", *partition_aliases])
    folder = storage.literal_glob(root)
    scan = spark.read.schema(schema).options(**_WHOLE_LINE_CSV_OPTIONS).csv(folder)
    if with_blank:
        scan = scan.union(
            spark.read.schema(schema).text(folder).where(is_blank(col("line")))
        )
    scan = scan if partition_filter is None else scan.where(partition_filter)
    return scan.select(
        *(
            coalesce(key, lit("")).alias(name)
            for key, name in partition_aliases.items()
        ),
        "line",
    )


def read_dataset_lines(
    spark: SparkSession,
    root: str,
    partition_keys: Sequence[str] = DATASET_KEYS,
    partition_filter: Column | None = None,
    with_blank: bool = False,
) -> DataFrame:
    """Read the ``partition_keys`` and ``line`` of every record in a zone with the dataset layout."""
    return read_folder_lines(
        spark,
        root,
        {folder_column(key): key for key in partition_keys},
        partition_filter,
        with_blank,
    )


def read_dataset_records(
    spark: SparkSession, root: str, quoting: QuoteConfig
) -> DataFrame:
    """Read ``period``, ``keyword`` and the full text of every ``record`` in a zone with multiline values."""
    records = scan_records(spark, [root], quoting, "part-*").where("record_no > 0")
    partition_columns = (
        parse_partition_value(file_part(index)).alias(key)
        for index, key in enumerate(DATASET_KEYS, -len(DATASET_KEYS) - 1)
    )
    return records.select(*partition_columns, "record")
