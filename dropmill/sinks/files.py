"""Single-file output: one ordered ``<period>/<keyword>.csv``, for consumers that require that layout.

Each file is written by multiple tasks. Its lines are written as sorted part files, the parts are copied in
parallel to their byte ranges in a staged file, and an atomic rename then replaces the published file.
Readers see either the old file or the new one, never a mix of both.
"""

from __future__ import annotations

import re
import shutil
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, left, lit

from dropmill import storage
from dropmill.sinks.layout import (
    DEFAULT_PARTITION_NAME,
    SINGLE_FILE_LAYOUT,
    require_layout,
)
from dropmill.sinks.metrics import MetricsCollector
from dropmill.tasks import for_each, estimate_task_count
from dropmill.workspace import create_local_df

FILE_SUFFIX = ".csv"

# A chunk (the ``piece`` column) is a contiguous range of a file's lines that one task sorts and writes.
CHUNK_KEYS = ("period", "keyword", "piece")
PIECE_LINES = 500_000

_PART_FILE_PATTERN = re.compile(
    r"period=([^/]*)/keyword=([^/]*)/(?:piece=(-?[0-9]+)/)?part-([0-9]+)[^/]*"
)
_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_UNSAFE_NAME_CHARS = re.compile(r"[%/:\x00]|^[._]")


@dataclass(frozen=True)
class ChunkedOrder:
    """Sort order for the output of :func:`repartition_into_chunks`: by chunk, then by the ``within`` columns."""

    within: Sequence[str]


# A ChunkedOrder, the name of a per-file line number column (nulls first), or arbitrary sort columns.
LineOrder = ChunkedOrder | str | Sequence[Column | str]


class StagedFile(NamedTuple):
    """A complete file in a staging directory, ready to be published."""

    period: str
    keyword: str
    location: str


def escape_file_name(name: str) -> str:
    """Percent-encode characters that would make a file or directory hidden or allow path traversal."""
    return _UNSAFE_NAME_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)


def get_file_location(root: str, period: str, keyword: str) -> str:
    return storage.join(
        storage.absolute(root),
        escape_file_name(period),
        escape_file_name(keyword + FILE_SUFFIX),
    )


def _with_non_foldable_keys(lines: DataFrame) -> DataFrame:
    """Prevent constant folding of ``period`` and ``keyword``.

    The optimizer removes constants from a sort. The writer then finds its partition columns missing from
    the ordering and re-sorts by them, discarding the requested order.
    """
    empty_string = left("line", lit(0))
    return lines.withColumns(
        {key: concat_ws("", key, empty_string) for key in ("period", "keyword")}
    )


def repartition_into_chunks(
    lines: DataFrame, number: str, chunk_size: int
) -> DataFrame:
    """Bucket ``number``, which increases within each file, into ``piece`` ranges of ``chunk_size`` and repartition."""
    chunked = _with_non_foldable_keys(lines).withColumn(
        "piece", expr(f"coalesce({number}, 0) DIV {chunk_size}")
    )
    # Shuffle size does not reflect the cost of opening files, so AQE must not coalesce these partitions.
    return chunked.repartition(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *CHUNK_KEYS
    )


def _write_parts(
    lines: DataFrame, order: LineOrder, folder: str, meter: MetricsCollector | None
) -> None:
    """Write sorted part files. Numbered lines are chunked by number; only other orders need range sampling."""
    if isinstance(order, str):
        lines, order = repartition_into_chunks(lines, order, PIECE_LINES), ChunkedOrder(
            [order]
        )
    if isinstance(order, ChunkedOrder):
        partition_by = CHUNK_KEYS
        sort_keys = [*CHUNK_KEYS, *order.within]
    else:
        partition_by = ("period", "keyword")
        sort_keys = [*partition_by, *(f"order_{i}" for i in range(len(order)))]
        keyed = (
            _with_non_foldable_keys(lines)
            .select(*partition_by, *order, "line")
            .toDF(*sort_keys, "line")
        )
        lines = keyed.repartitionByRange(*sort_keys)
    ordered = (
        lines if meter is None else meter.watch_lines(lines)
    ).sortWithinPartitions(sort_keys)
    ordered.select(*partition_by, "line").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy(*partition_by).text(folder)
    if meter is not None:
        meter.require_balance()


def _list_parts(folder: str) -> dict[tuple[str, str], list[tuple[str, int]]]:
    """Return the location and size of each output file's parts, in order."""
    part_files = []
    for path, entry in storage.list_folder(folder, recursive=True):
        if match := _PART_FILE_PATTERN.fullmatch(path):
            key = tuple(
                unquote(name.replace(DEFAULT_PARTITION_NAME, ""))
                for name in match.group(1, 2)
            )
            part_files.append(
                (
                    key,
                    (int(match[3] or 0), int(match[4])),
                    storage.join(folder, path),
                    entry.size,
                )
            )
    parts = defaultdict(list)
    for key, _, location, size in sorted(part_files):
        parts[key].append((location, size))
    return parts


def _try_native_concat(spark: SparkSession, target: str, parts: Sequence[str]) -> bool:
    """Concatenate parts natively if the file system supports it. HDFS relinks blocks without copying data."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(target).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    if not fs.hasPathCapability(hadoop_path(target), _CONCAT_CAPABILITY):
        return False
    # concat requires an existing target file, with the parts in the same directory.
    source_paths = sc._gateway.new_array(hadoop_path, len(parts))
    for i, part in enumerate(parts):
        storage.move(part, f"{target}.{i}")
        source_paths[i] = hadoop_path(f"{target}.{i}")
    storage.write_bytes(target, b"")
    fs.concat(hadoop_path(target), source_paths)
    return True


def _concat_parts(
    spark: SparkSession, files: dict[str, list[tuple[str, int]]], staging: str
) -> None:
    """Concatenate part files. ``files`` maps each staged file's location to its parts."""
    copy_tasks = []
    for target, parts in files.items():
        locations, sizes = zip(*parts)
        if storage.is_mounted(target):
            offsets = accumulate(sizes, initial=0)
            copy_tasks += [
                (target, offset, [part]) for offset, part in zip(offsets, locations)
            ]
        elif not _try_native_concat(spark, target, locations):
            # Object stores don't support random writes, so a single task streams the whole file.
            copy_tasks.append((target, None, list(locations)))
    if not copy_tasks:
        return

    def copy(target: str, offset: int | None, sources: list[str]) -> None:
        whole_file = offset is None
        with (
            storage.replacing(target, staging)
            if whole_file
            else storage.open_output_at_offset(target, offset)
        ) as out:
            for source in sources:
                with storage.open_input(source) as stream:
                    shutil.copyfileobj(stream, out, storage.CHUNK_BYTES)

    n_bytes = sum(size for parts in files.values() for _, size in parts)
    tasks_df = create_local_df(
        spark, copy_tasks, "target string, offset bigint, sources array<string>"
    )
    tasks_df = tasks_df.repartition(
        min(len(copy_tasks), estimate_task_count(spark, n_bytes))
    )
    for_each(tasks_df, copy, ["target", "offset", "sources"])


def stage_files(
    lines: DataFrame,
    order: LineOrder,
    staging: str,
    expected: Iterable[tuple[str, str]] = (),
    meter: MetricsCollector | None = None,
) -> list[StagedFile]:
    """Write the ``line`` values of each ``period`` and ``keyword`` to one staged file, sorted by ``order``.

    Files listed in ``expected`` are created even if they have no lines.
    """
    folder = storage.join(staging, "parts")
    _write_parts(lines, order, folder, meter)
    parts = _list_parts(folder)
    staged, multipart_files = [], {}
    for i, key in enumerate(sorted({*parts, *expected})):
        location = storage.join(staging, f"file-{i}")
        if len(parts[key]) == 1:
            location = parts[key][0][0]
        elif parts[key]:
            multipart_files[location] = parts[key]
        else:
            storage.write_bytes(location, b"")
        staged.append(StagedFile(*key, location))
    if multipart_files:
        _concat_parts(lines.sparkSession, multipart_files, staging)
    return staged


def publish_files(
    lines: DataFrame,
    order: LineOrder,
    root: str,
    expected: Iterable[tuple[str, str]] = (),
    on_published: Callable[[str, str], None] | None = None,
    meter: MetricsCollector | None = None,
) -> list[tuple[str, str]]:
    """Stage files, atomically move each one into place, and return their periods and keywords.

    Nothing is replaced until every file is fully staged, and the staging directory is always removed.
    ``on_published`` is called with each file's period and keyword as soon as it is in place. If ``meter``
    detects missing lines, the job fails before anything is published.
    """
    require_layout(root, SINGLE_FILE_LAYOUT)
    with storage.scratch_folder(root) as staging:
        staged = stage_files(lines, order, staging, expected, meter)
        for period, keyword, location in staged:
            storage.move(location, get_file_location(root, period, keyword))
            if on_published is not None:
                on_published(period, keyword)
    return [(file.period, file.keyword) for file in staged]
