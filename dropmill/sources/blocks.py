"""Read files as *blocks*: rows that each hold a sequence of complete lines.

Used for input that Spark's text source can't open: archive members and plain files with hidden names.

A block has the columns ``content``, ``block_start`` (its byte offset in the file) and ``lines_before``
(the number of non-blank lines in the file's preceding blocks). Blocks bound the row size regardless of
file size, and allow a single large file to be parsed in parallel.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from dropmill import storage
from dropmill.sources.zipped import NO_CODEC, FileOpener
from dropmill.tasks import flat_map, repartition_by_weight, estimate_task_count, weight
from dropmill.workspace import collect_bounded

# Files above this size are too large to parse in a single task.
LARGE_FILE_BYTES = 16 << 20
BLOCK_SCHEMA = "block_start bigint, lines_before bigint, content binary"

_WHITESPACE_BYTES = bytes(byte for byte in range(0x21) if byte not in b"\r\n")
_LINE_MASK_TABLE = bytes(
    ord("\n") if byte in b"\r\n" else ord("x") for byte in range(256)
)
_MEMBERS_PER_UNIT = 64

# Converts a file's byte chunks into blocks.
BlockSplitter = Callable[..., Iterator[tuple]]


class LineCounter:
    """Incrementally counts the non-blank lines in a stream of byte chunks."""

    def __init__(self) -> None:
        self.count = 0
        self._last = b""

    def update(self, chunk: bytes) -> None:
        if not self._last:
            chunk, self._last = chunk.removeprefix(codecs.BOM_UTF8), b"\n"
        line_mask = self._last + chunk.translate(_LINE_MASK_TABLE, _WHITESPACE_BYTES)
        self.count += line_mask.count(b"\nx")
        self._last = line_mask[-1:]


def split_at_line_boundaries(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup chunks so that no line or CRLF sequence is split across two chunks."""
    buffer: list[bytes] = []
    for chunk in chunks:
        boundary = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1
        if boundary and buffer:
            yield b"".join([*buffer, chunk[:boundary]])
            buffer = [chunk[boundary:]]
        else:
            buffer.append(chunk)
    if remainder := b"".join(buffer):
        yield remainder


def line_blocks(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Yield ``(block_start, lines_before, content)`` for each block of a file."""
    offset = 0
    line_counter = LineCounter()
    previous_block = b""
    for block in split_at_line_boundaries(chunks):
        if previous_block:
            line_counter.update(previous_block)
        yield offset, line_counter.count, block
        offset = offset + len(block)
        previous_block = block


def get_entry_no_column(files_df: DataFrame) -> Column:
    """Return ``entry_no`` for archive members, or null for plain files."""
    return col("entry_no") if "entry_no" in files_df.columns else lit(None).cast("int")


def get_read_unit_keys(files_df: DataFrame) -> list[Column | str]:
    """Return the partitioning keys for a unit of work: a plain file, a large member, or a batch of
    adjacent small members, so that their archive is opened only once."""
    entry_no = get_entry_no_column(files_df)
    batch_start = when(
        col("size_bytes") < storage.CHUNK_BYTES, entry_no - entry_no % _MEMBERS_PER_UNIT
    )
    return ["location", coalesce(batch_start, entry_no)]


def get_opener_args(files_df: DataFrame) -> list[Column | str]:
    """Return the columns to pass to :meth:`FileOpener.open` for each file.

    If ``unpacked`` is set, the member is read from that extracted file. Otherwise it is read from its archive,
    where its checksum must still match ``crc32``.
    """
    unpacked_path = col("unpacked") if "unpacked" in files_df.columns else lit(None)
    codec = "codec" if "codec" in files_df.columns else lit(NO_CODEC)
    crc32 = "crc32" if "crc32" in files_df.columns else lit(None).cast("bigint")
    return [
        coalesce(unpacked_path, "location"),
        when(unpacked_path.isNull(), get_entry_no_column(files_df)),
        codec,
        crc32,
    ]


def stream_blocks(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    splitter: BlockSplitter = line_blocks,
    splitter_cols: Sequence[str] = (),
) -> DataFrame:
    """Read files as blocks without repartitioning. ``splitter_cols`` are passed to ``splitter`` as extra arguments."""
    opener = FileOpener()
    opener_args = get_opener_args(files_df)
    n_opener_args = len(opener_args)

    def read_file_blocks(*args: object) -> Iterator[tuple]:
        with opener.open(*args[:n_opener_args]) as stream:
            yield from splitter(storage.chunks(stream), *args[n_opener_args:])

    return flat_map(
        files_df,
        read_file_blocks,
        [*opener_args, *splitter_cols],
        BLOCK_SCHEMA,
        keep_cols,
    )


def read_blocks(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    group: str | None = None,
    splitter: BlockSplitter = line_blocks,
    splitter_cols: Sequence[str] = (),
) -> DataFrame:
    """Read files as blocks, passing ``keep_cols`` through to each block. Empty files produce no rows.

    ``files_df`` has ``location``, ``size_bytes`` and, for archive members, ``entry_no``; it should
    be checkpointed. Files with the same value in the ``group`` column go to adjacent partitions.
    File content is shuffled only for large members: a compressed stream isn't splittable, so one
    task decompresses it and the resulting blocks are repartitioned.
    """
    size = col("size_bytes")
    group_key = col(group) if group else lit("")
    is_large = size > LARGE_FILE_BYTES
    entry_no = get_entry_no_column(files_df)
    unit_keys = get_read_unit_keys(files_df)
    group_weights = collect_bounded(
        files_df.groupBy(is_large, group_key).agg(weight(size)), "groups of files"
    )
    small_weights = {
        name: n_bytes for large, name, n_bytes in group_weights if not large
    }
    large_weights = {name: n_bytes for large, name, n_bytes in group_weights if large}

    def read_subset(subset_df: DataFrame, weights: dict[str, int]) -> DataFrame:
        partitioned_df = repartition_by_weight(
            subset_df, unit_keys, group_key, weights
        ).sortWithinPartitions("location", entry_no)
        return stream_blocks(partitioned_df, keep_cols, splitter, splitter_cols)

    blocks_df = read_subset(files_df.where(~is_large), small_weights)
    if not large_weights:
        return blocks_df
    n_tasks = estimate_task_count(files_df.sparkSession, sum(large_weights.values()))
    return blocks_df.union(
        read_subset(files_df.where(is_large), large_weights).repartition(
            n_tasks, *keep_cols, "block_start"
        )
    )
