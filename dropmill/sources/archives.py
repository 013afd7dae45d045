"""Build the manifest by verifying every archive and listing its members before any records are parsed.

The manifest is small relative to the data, so routing, deduplication and reporting are ordinary
DataFrame operations on it, and superseded or rejected members are never parsed.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext
from functools import partial
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from dropmill import storage
from dropmill.sources import zipped
from dropmill.sources.blocks import LineCounter
from dropmill.tasks import (
    split_into_byte_ranges,
    flat_map,
    repartition_by_size,
    repartition_by_weight,
    weight,
)
from dropmill.workspace import checkpoint

# Larger archives are split across tasks, each verifying the entries that start in its byte range.
SLICE_BYTES = 64 << 20

_INSPECTION_SCHEMA = (
    "has_signature boolean, fault string, entry_no int, member string, size_bytes bigint,"
    " packed_bytes bigint, crc32 bigint, n_records bigint, sha256 string, draft string"
)
# Creating temp files for the members of even a small archive takes about as long as reading this many bytes.
_TEMP_FILE_COST_BYTES = 32 << 10
_NULL_MEMBER_FIELDS = (None,) * 8


def _verify_entries(
    archive: ZipFile, start: int, end: int | None, digest: bool, staging: str | None
) -> Iterator[tuple]:
    for entry_no, entry in enumerate(archive.infolist()):
        offset = max(entry.header_offset, 0)
        if offset < start or (end is not None and offset >= end):
            continue
        line_counter = LineCounter()
        sha256 = hashlib.sha256()
        temp_path, temp_file = (
            storage.create_temp_file(staging) if staging else (None, nullcontext())
        )
        with temp_file as out:
            for chunk in zipped.unpack(archive, entry):
                line_counter.update(chunk)
                if digest:
                    sha256.update(chunk)
                if staging:
                    out.write(chunk)
        if not (name := zipped.entry_name(entry)).endswith("/"):
            entry_stats = entry.file_size, entry.compress_size, entry.CRC
            n_records = max(line_counter.count - 1, 0)
            yield entry_no, name, *entry_stats, n_records, (
                sha256.hexdigest() if digest else None
            ), temp_path


def _inspect_archive(
    source: str | bytes, start: int, end: int | None, digest: bool, staging: str | None
) -> Iterator[tuple]:
    fault, members = None, []
    with zipped.open_source(source) as stream:
        has_signature = stream.read(len(zipped.ZIP_SIGNATURE)) == zipped.ZIP_SIGNATURE
        if stream.seek(0, io.SEEK_END) == 0:
            fault = "no_bytes"
        elif (archive := zipped.try_open_archive(stream)) is None:
            fault = "no_directory" if has_signature else "not_zip"
        else:
            try:
                members = list(_verify_entries(archive, start, end, digest, staging))
            except zipped.CORRUPT_ARCHIVE_ERRORS:
                fault = "bad_entry"
    yield has_signature, fault, *_NULL_MEMBER_FIELDS
    for member in members:
        yield has_signature, None, *member


def map_archives(
    archives_df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each archive and return one row per yielded tuple, along with ``archive_path``.

    ``func`` receives the archive's ``content`` if that column exists, otherwise its ``location``, then ``arg_cols``.
    """
    if "content" in archives_df.columns:
        return flat_map(
            archives_df, func, ["content", *arg_cols], schema, ["archive_path"]
        )
    partitioned_df = repartition_by_size(archives_df, col("size_bytes"), ["location"])
    return flat_map(
        partitioned_df, func, ["location", *arg_cols], schema, ["archive_path"]
    )


def inspect_archives(
    archives_df: DataFrame, digest: bool = False, staging: str | None = None
) -> DataFrame:
    """Verify archives and list their members. A corrupt archive produces a row instead of raising.

    The input has either ``content``, or ``location`` and ``size_bytes``, in which case the result is
    checkpointed. Every archive gets one row with a null ``entry_no``, whose ``fault`` is null if the archive
    is readable: its central directory parses and every entry decompresses with a valid checksum. Only readable
    archives also get member rows, with ``entry_no``, ``member``, ``size_bytes``, ``packed_bytes``, ``crc32``,
    ``n_records`` (non-blank lines after the header) and, with ``digest``, ``sha256``. The archive's
    other columns are passed through to all of its rows.

    Verification decompresses every entry. With ``staging``, the output is saved to that folder and its path
    is recorded in ``draft``, so that extracting a member needs no second pass.
    """
    inspect_func = partial(_inspect_archive, digest=digest, staging=staging)
    keep_cols = [
        name for name in archives_df.columns if name not in ("content", "size_bytes")
    ]
    if "content" in archives_df.columns:
        full_range_args = ["content", lit(0), lit(None).cast("bigint")]
        return flat_map(
            archives_df, inspect_func, full_range_args, _INSPECTION_SCHEMA, keep_cols
        )

    start = col("start")
    end = when(col("end") < col("size_bytes"), col("end"))
    arg_cols = ["location", start, end]
    is_sliced = col("size_bytes") > SLICE_BYTES
    slices_df = split_into_byte_ranges(archives_df, SLICE_BYTES)
    cost_bytes = col("end") - start + (_TEMP_FILE_COST_BYTES if staging else 0)
    total_weight, any_sliced = slices_df.agg(
        weight(cost_bytes), bool_or(is_sliced)
    ).first()
    slices_df = repartition_by_weight(
        slices_df, ["location", start], lit(""), {"": total_weight or 0}
    )
    manifest_df = flat_map(
        slices_df.withColumn("sliced", is_sliced),
        inspect_func,
        arg_cols,
        _INSPECTION_SCHEMA,
        [*keep_cols, "start", "sliced"],
    )
    manifest_df = checkpoint(manifest_df)
    fault = col("fault")
    # Slices are verified independently, so propagate a fault in any slice to the whole archive.
    corrupt_slices_df = manifest_df.where(col("sliced") & fault.isNotNull()).select(
        "location", fault.alias("found")
    )
    if any_sliced and not corrupt_slices_df.isEmpty():
        faults_df = corrupt_slices_df.groupBy("location").agg(
            F.max("found").alias("found")
        )
        manifest_df = manifest_df.join(faults_df, "location", "left").withColumn(
            "fault", coalesce("found", fault)
        )
    should_keep = when(col("entry_no").isNull(), start == 0).otherwise(fault.isNull())
    return manifest_df.where(should_keep).drop("start", "sliced", "found")


def select_members(manifest: DataFrame) -> DataFrame:
    """Return the member rows of a manifest, excluding the archive-level rows."""
    return manifest.where(col("entry_no").isNotNull())
