"""Read large files with multiline quoted values in parallel.

Spark's CSV source reads such a file in a single task, because a split can't tell whether it starts inside quotes.
However, there are only two possible start states: outside or inside quotes. A first scan summarizes each split of
Spark's text source for both. A prefix scan over those summaries then resolves each split's actual start state and
the number of records and bytes before it. Each task merges its own lines into records; only the lines that continue
a record from an earlier split are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lag,
    last,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from dropmill.errors import TooLarge
from dropmill.functions import text
from dropmill.functions.quoting import RFC_4180, QuoteConfig
from dropmill.sources.lines import rebind_to_session, scan_raw_lines
from dropmill.workspace import materialize

MAX_RECORD_BYTES = 256 << 20
# Split summaries are broadcast up to this many splits. Above that, lines are shuffled by split.
MAX_BROADCAST_SPLITS = 200_000

_SPLIT_KEYS = ["file", "split"]
_SPLIT_SUMMARY_SCHEMA = (
    "file string, split bigint, file_bytes bigint, first_row bigint, n_bytes bigint, n_head_lines bigint,"
    " head_bytes bigint, ends_inside array<boolean>, n_records array<bigint>"
)


def scan_records(
    spark: SparkSession,
    locations: Sequence[str],
    quoting: QuoteConfig = RFC_4180,
    pattern: str = "*",
) -> DataFrame:
    """Read each raw ``record`` of the given files, and of the files under the given folders that match ``pattern``.

    Each row includes its ``file``, zero-based ``record_no`` and starting ``byte_offset``. A record ends at an unquoted
    LF or at EOF; its bytes are preserved, including a trailing CR. Headers and blank lines count as records. The job
    fails if a record extends more than :data:`MAX_RECORD_BYTES` past its split, for example after an unclosed quote.
    """
    line = col("line")
    lines = scan_raw_lines(spark, locations, pattern).withColumns(
        {
            "unit": xxhash64(*_SPLIT_KEYS),
            "n_bytes": octet_length(line).cast("bigint") + 1,
            "from_outside": quoting.ends_inside(line, starts_inside=False),
            "from_inside": quoting.ends_inside(line, starts_inside=True),
        }
    )
    splits = materialize(
        _with_split_offsets(
            lines.drop("line").mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        )
    )
    continuation_sizes = splits.groupBy("file", "records_before").agg(
        F.sum("head_bytes").alias("n_bytes"), count("*").alias("n")
    )
    longest, n_splits = continuation_sizes.agg(
        F.max(struct("n_bytes", "file")), F.sum("n")
    ).first()
    if longest and longest.n_bytes > MAX_RECORD_BYTES:
        raise TooLarge(
            f"a record of {longest.file} has more than {MAX_RECORD_BYTES} bytes; is a quote never closed?"
        )

    if (n_splits or 0) <= MAX_BROADCAST_SPLITS:
        lines_with_offsets = lines.join(broadcast(splits), _SPLIT_KEYS)
    else:
        lines_with_offsets = (
            lines.join(splits, _SPLIT_KEYS)
            .repartition("unit")
            .sortWithinPartitions("unit", "row")
        )
    is_continuation = col("row") < col("own_row")
    sorted_lines = array_sort(collect_list(struct("split", "row", "line")))["line"]
    continuation_groups = lines_with_offsets.where(is_continuation).groupBy(
        "file", (col("records_before") - 1).alias("record_no")
    )
    continuations = materialize(
        continuation_groups.agg(array_join(sorted_lines, "\n").alias("rest"))
    )

    columns = (
        "file",
        "unit",
        "records_before",
        "own_offset",
        "from_outside",
        "from_inside",
    )
    local_lines = lines_with_offsets.where(~is_continuation).select(
        *columns, line.cast("binary").alias("line")
    )
    records = local_lines.mapInArrow(
        _assemble_records,
        "file string, record_no bigint, byte_offset bigint, start binary",
    )
    full_record = concat_ws("\n", col("start").cast("string"), "rest").alias("record")
    joined_records = records.join(continuations, ["file", "record_no"], "left")
    return rebind_to_session(
        spark, joined_records.select("file", "record_no", "byte_offset", full_record)
    )


def read_quoted_records(
    spark: SparkSession,
    locations: Sequence[str],
    quoting: QuoteConfig = RFC_4180,
    pattern: str = "*",
) -> DataFrame:
    """Parse the records from :func:`scan_records` into ``fields``, skipping each file's header and blank records."""
    records = scan_records(spark, locations, quoting, pattern)
    cleaned_record = regexp_replace(make_valid_utf8("record"), r"\r\z", "")
    data_records = records.where((col("record_no") > 0) & ~text.is_blank(col("record")))
    return data_records.withColumn("fields", quoting.split(cleaned_record))


def _with_split_offsets(summaries: DataFrame) -> DataFrame:
    """Compute each split's preceding record count, and the row and byte offset at which its continuation lines end.

    A split either resets the quote state (ends in the same state regardless of its start), preserves it or flips it.
    The current state is therefore the state after the last reset, inverted once for each flip since then.
    """
    running_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    from_outside = col("ends_inside")[0]
    from_inside = col("ends_inside")[1]
    flips = col("flips")
    last_reset_parity = last(
        when(from_outside == from_inside, from_outside.cast("int") + flips),
        ignorenulls=True,
    )
    states = (
        summaries.withColumn(
            "flips", count_if(from_outside & ~from_inside).over(running_window)
        )
        .withColumn(
            "after",
            (coalesce(last_reset_parity.over(running_window), lit(0)) + flips) % 2,
        )
        .withColumn(
            "inside",
            lag("after", 1, 0)
            .over(Window.partitionBy("file").orderBy("split"))
            .cast("int"),
        )
    )
    starts_inside = col("inside")
    n_bytes = col("n_bytes")
    n_records = col("n_records")[starts_inside]
    # The text source drops a byte order mark, so detect one by comparing the file size with the total line size.
    missing_bytes = col("file_bytes") - F.sum(n_bytes).over(Window.partitionBy("file"))
    bom_bytes = when(missing_bytes > 0, len(text.BYTE_ORDER_MARK.encode())).otherwise(0)
    return states.select(
        *_SPLIT_KEYS,
        (F.sum(n_records).over(running_window) - n_records).alias("records_before"),
        (col("first_row") + starts_inside * col("n_head_lines")).alias("own_row"),
        (
            bom_bytes
            + F.sum(n_bytes).over(running_window)
            - n_bytes
            + starts_inside * col("head_bytes")
        ).alias("own_offset"),
        (starts_inside * col("head_bytes")).alias("head_bytes"),
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive lines by split, returning one iterator of batches per split."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        split_ids = batch["unit"].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1),
            len(batch),
        ]
        return (
            batch[start:stop] for start, stop in pairwise(boundaries) if start < stop
        )

    slices = (batch_slice for batch in batches for batch_slice in slice_by_split(batch))
    return (
        group
        for _, group in groupby(
            slices, key=lambda batch_slice: batch_slice["unit"][0].as_py()
        )
    )


def _states(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether a quote is open before the first line and after each line; see :func:`_with_split_offsets`."""
    from_outside, from_inside = (
        np.append(starts_inside, lines[name].to_numpy(zero_copy_only=False))
        for name in ("from_outside", "from_inside")
    )
    flip_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.arange(len(flip_parity)) * (from_outside == from_inside)
    )
    return (from_outside ^ flip_parity)[last_reset_index] ^ flip_parity


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summarize each split for both start states. Its *head* is the continuation lines if it starts inside quotes."""
    for split_batches in _group_by_split(batches):
        inside_quotes, n_records = [False, True], [0, 0]
        first_row = None
        n_bytes = 0
        n_head_lines = 0
        head_bytes = 0
        for lines in split_batches:
            first_row = (
                first_row
                or lines.select(["file", "split", "file_bytes", "row"])[:1].to_pylist()[
                    0
                ]
            )
            sizes, states_by_start = lines["n_bytes"].to_numpy(), [
                _states(lines, start_state) for start_state in inside_quotes
            ]
            head_mask = np.logical_and.accumulate(states_by_start[1][:-1]) & (
                n_records[1] == 0
            )
            n_bytes += sizes.sum()
            n_head_lines += head_mask.sum()
            head_bytes += sizes[head_mask].sum()
            inside_quotes = [bool(states[-1]) for states in states_by_start]
            n_records = [
                n + int(np.sum(~states[:-1]))
                for n, states in zip(n_records, states_by_start)
            ]
        values = (
            *first_row.values(),
            n_bytes,
            n_head_lines,
            head_bytes,
            inside_quotes,
            n_records,
        )
        yield pa.record_batch(
            [[value] for value in values],
            [column.split()[0] for column in _SPLIT_SUMMARY_SCHEMA.split(",")],
        )


def _assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble the records that start in each split and assign their record numbers and byte offsets."""
    for split_batches in _group_by_split(batches):
        n_records = n_bytes = 0
        for lines, records in _merge_lines_into_records(split_batches):
            sizes = pc.binary_length(records).to_numpy().astype(np.int64) + 1
            record_numbers = (
                lines["records_before"][0].as_py() + n_records + np.arange(len(records))
            )
            offsets = (
                lines["own_offset"][0].as_py() + n_bytes + np.cumsum(sizes) - sizes
            )
            files = pa.repeat(lines["file"][0], len(records))
            yield pa.record_batch(
                [files, record_numbers, offsets, records],
                ["file", "record_no", "byte_offset", "start"],
            )
            n_records = n_records + len(records)
            n_bytes = n_bytes + int(sizes.sum())


def _merge_lines_into_records(
    split_batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield each batch with the records that end in it, then the last batch again with any incomplete record."""
    pending_lines = pa.array([], pa.binary())
    line_feed = pa.scalar(b"\n")
    for lines in split_batches:
        record_ends = (
            np.flatnonzero(~_states(lines, len(pending_lines) > 0)[1:])
            + len(pending_lines)
            + 1
        )
        pending_lines = pa.concat_arrays(
            [pending_lines, lines["line"].cast(pa.binary())]
        )
        boundaries = np.append(0, record_ends)
        yield lines, pc.binary_join(
            pa.ListArray.from_arrays(boundaries, pending_lines), line_feed
        )
        pending_lines = pending_lines[boundaries[-1] :]
    if len(pending_lines):
        yield lines, pc.binary_join(
            pa.ListArray.from_arrays([0, len(pending_lines)], pending_lines), line_feed
        )
