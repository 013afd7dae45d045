"""A Spark data source for the landing zone that uses filter pushdown to avoid opening unneeded files.

Filters on ``period`` or ``dir_name`` prune directories before they are listed, and filters on ``archive_path`` prune
archives before they are opened. Filters on ``member``, ``keyword``, ``entry_no`` or ``size_bytes`` are evaluated
against the archive's central directory, before anything is decompressed.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dropmill import storage
from dropmill.errors import TooLarge
from dropmill.functions.paths import ARCHIVE_SUFFIX, METADATA_PREFIX
from dropmill.functions.periods import PERIOD_PATTERN
from dropmill.sources import zipped
from dropmill.sources.blocks import BLOCK_SCHEMA, line_blocks
from dropmill.tasks import MAX_TASK_BYTES, MIN_TASK_BYTES, OPEN_COST_BYTES

FORMAT = "dropmill_archives"
MEMBER_SCHEMA = (
    "period string, dir_name string, archive_path string, entry_no int, member string, keyword string,"
    " size_bytes bigint, crc32 bigint"
)
VERIFY_MODES = ("archive", "member")
# Archive paths are held in memory during query planning, as they are for Spark's built-in file sources.
MAX_PLANNED_ARCHIVES = 2_000_000

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 256
_FILTER_OPERATORS: dict[type, Callable[[object, object], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


class ArchiveSource(DataSource):
    """Produces one row per member of the archives under ``path``, or one row per block of lines with ``blocks``.

    ``keywords`` is a JSON list in priority order; each member is assigned the first match. With ``verify`` set to
    ``archive`` (the default), an archive containing a matching member is verified in full and yields rows only if it
    is readable, as in a conversion. With ``member``, only matching members are decompressed, those that fail their
    checksum are skipped, and large archives are split across tasks. ``tasks`` is the available parallelism.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return (
            f"{MEMBER_SCHEMA}, {BLOCK_SCHEMA}"
            if self.options.get("blocks") == "true"
            else MEMBER_SCHEMA
        )

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(schema, **self.options)


@dataclass
class ArchivePartition(InputPartition):
    """One task's ``(archive, slice_index, n_slices)`` tuples, selecting ``entry_no % n_slices == slice_index``."""

    archives: list[tuple[dict, int, int]]


class ArchiveReader(DataSourceReader):
    def __init__(
        self,
        schema: StructType,
        path: str,
        keywords: str = "[]",
        verify: str = "archive",
        blocks: str = "false",
        prune: str = "true",
        tasks: str = "1",
    ) -> None:
        if verify not in VERIFY_MODES:
            raise ValueError(f"verify must be one of {VERIFY_MODES}")
        self._schema = to_arrow_schema(schema)
        self._root = path
        self._keywords = json.loads(keywords)
        self._whole = verify == "archive"
        self._with_blocks = blocks == "true"
        self._prunes = prune == "true"
        self._n_tasks = int(tasks)
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Use the filters for pruning only, and return them all so that Spark still applies them after the scan."""
        self._filters = list(filters) if self._prunes else []
        return filters

    def partitions(self) -> list[ArchivePartition]:
        """Pack archives into partitions of roughly equal size, skipping pruned directories and archives."""
        archives = list(islice(self._archives(), MAX_PLANNED_ARCHIVES + 1))
        if len(archives) > MAX_PLANNED_ARCHIVES:
            raise TooLarge(
                f"more than {MAX_PLANNED_ARCHIVES} archives in one scan; ask for fewer periods at a time"
            )
        total_bytes = sum(size for _, size in archives)
        target_bytes = min(
            MAX_TASK_BYTES, max(MIN_TASK_BYTES, total_bytes // self._n_tasks)
        )
        partitions = [ArchivePartition([])]
        current_bytes = 0
        for archive, size in archives:
            n_slices = 1 if self._whole else -(-size // target_bytes)
            for slice_index in range(n_slices):
                if current_bytes and current_bytes + size // n_slices > target_bytes:
                    partitions.append(ArchivePartition([]))
                    current_bytes = 0
                partitions[-1].archives.append((archive, slice_index, n_slices))
                current_bytes += size // n_slices
        return partitions

    def read(self, partition: ArchivePartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (
            row
            for archive_slice in partition.archives
            for row in self._rows(*archive_slice)
        ):
            rows.append(row)
            n_bytes += _ROW_BYTES + len(row.get("content", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _wanted(self, known: dict) -> bool:
        return all(
            _evaluate_filter(condition, known) is not False
            for condition in self._filters
        )

    def _archives(self) -> Iterator[tuple[dict, int]]:
        for dir_name in storage.list_subfolders(self._root):
            period_match = re.search(PERIOD_PATTERN, dir_name)
            if not period_match or not "01" <= period_match[0][-2:] <= "12":
                continue
            if not self._wanted(
                directory := {"period": period_match[0], "dir_name": dir_name}
            ):
                continue
            for file_name, entry in sorted(
                storage.list_folder(storage.join(self._root, dir_name)),
                key=operator.itemgetter(0),
            ):
                archive = {**directory, "archive_path": f"{dir_name}/{file_name}"}
                if (
                    entry.is_file
                    and file_name.endswith(ARCHIVE_SUFFIX)
                    and self._wanted(archive)
                ):
                    yield archive, entry.size + OPEN_COST_BYTES

    def _rows(self, known: dict, slice_index: int, n_slices: int) -> Iterator[dict]:
        with zipped.open_source(
            storage.join(self._root, known["archive_path"])
        ) as stream:
            if (archive := zipped.try_open_archive(stream)) is None:
                return
            slice_members = (
                member
                for member in zipped.members(archive)
                if member[0] % n_slices == slice_index
            )
            candidates = (
                (self._describe(known, *member), member[-1]) for member in slice_members
            )
            matches = [(row, entry) for row, entry in candidates if self._wanted(row)]
            if not matches or (self._whole and not zipped.is_intact(archive)):
                return
            for row, entry in matches:
                if self._whole or zipped.is_intact(archive, [entry]):
                    yield from (
                        _blocks(row, archive, entry) if self._with_blocks else [row]
                    )

    def _describe(
        self, archive: dict, entry_no: int, name: str, entry: ZipInfo
    ) -> dict:
        matching_keywords = (
            keyword
            for keyword in self._keywords
            if keyword in name and not name.startswith(METADATA_PREFIX)
        )
        member_fields = {
            "entry_no": entry_no,
            "member": name,
            "keyword": next(matching_keywords, None),
        }
        return {
            **archive,
            **member_fields,
            "size_bytes": entry.file_size,
            "crc32": entry.CRC,
        }


def _blocks(member: dict, archive: ZipFile, entry: ZipInfo) -> Iterator[dict]:
    for start, lines_before, content in line_blocks(zipped.unpack(archive, entry)):
        yield {
            **member,
            "block_start": start,
            "lines_before": lines_before,
            "content": content,
        }


def _evaluate_filter(condition: Filter, known: dict) -> bool | None:
    """Evaluate a filter against the ``known`` column values. Return None if the result can't be determined."""
    negated = isinstance(condition, datasource.Not)
    predicate = condition.child if negated else condition
    column = getattr(predicate, "attribute", ("",))[0]
    if column not in known:
        return None
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (
            (known[column] is None) == isinstance(predicate, datasource.IsNull)
        ) != negated
    if type(predicate) not in _FILTER_OPERATORS:
        return None
    # A comparison with null is never true, even when negated.
    return (
        known[column] is not None
        and _FILTER_OPERATORS[type(predicate)](known[column], predicate.value)
        != negated
    )
