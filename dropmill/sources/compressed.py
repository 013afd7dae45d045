"""Members that are themselves compressed, such as ``Population.csv.gz``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from dropmill import storage
from dropmill.sources import zipped
from dropmill.sources.blocks import LineCounter, get_read_unit_keys
from dropmill.tasks import flat_map, repartition_by_size
from dropmill.workspace import checkpoint

BAD_COMPRESSION = "bad_compression"
OVERSIZED = "oversized"
CODEC_BY_SUFFIX = {".gz": "gzip", ".bz2": "bzip2"}


def infer_codec(file_name: Column) -> Column:
    """Infer the compression codec from a file name's suffix (case-sensitive)."""
    suffix_matches = (
        when(file_name.endswith(suffix), codec)
        for suffix, codec in CODEC_BY_SUFFIX.items()
    )
    return coalesce(*suffix_matches, lit(zipped.NO_CODEC))


def with_codecs(
    manifest_df: DataFrame, max_member_bytes: int | None = None
) -> DataFrame:
    """Add a ``codec`` column to a classified manifest and verify the compressed members not already rejected.

    Their ``size_bytes`` and ``n_records`` are recomputed after one level of decompression. A member is rejected
    entirely if it fails to decompress or expands beyond ``max_member_bytes``, at which point reading stops.
    """
    opener = zipped.FileOpener()

    def verify_member(location: str, entry_no: int, codec: str) -> Iterator[tuple]:
        line_counter = LineCounter()
        n_bytes = 0
        reason = None
        try:
            with opener.open(location, entry_no, codec) as stream:
                for chunk in storage.chunks(stream):
                    line_counter.update(chunk)
                    n_bytes += len(chunk)
                    if max_member_bytes is not None and n_bytes > max_member_bytes:
                        reason = OVERSIZED
                        break
        except (OSError, *zipped.CORRUPT_ARCHIVE_ERRORS) as error:
            if not zipped.is_decompression_error(error):
                raise
            reason = BAD_COMPRESSION
        yield n_bytes, max(line_counter.count - 1, 0), reason

    manifest_df = manifest_df.withColumn("codec", infer_codec(col("member")))
    needs_verification = col("reason").isNull() & (col("codec") != zipped.NO_CODEC)
    partitioned_df = repartition_by_size(
        manifest_df.where(needs_verification),
        col("size_bytes"),
        get_read_unit_keys(manifest_df),
    )
    keep_cols = [
        name
        for name in manifest_df.columns
        if name not in ("size_bytes", "n_records", "reason")
    ]
    schema = "size_bytes bigint, n_records bigint, reason string"
    arg_cols = ["location", "entry_no", "codec"]
    verified_df = flat_map(
        partitioned_df.sortWithinPartitions(*arg_cols),
        verify_member,
        arg_cols,
        schema,
        keep_cols,
    )
    return manifest_df.where(~needs_verification).unionByName(checkpoint(verified_df))
