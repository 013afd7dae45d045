"""List folders as DataFrames of file metadata.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and treat
brackets as glob patterns. Uploads include all of these, so this module does its own listing on executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, octet_length, sha2

from dropmill import storage
from dropmill.tasks import flat_map, repartition_by_size
from dropmill.workspace import checkpoint, create_local_df

_LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    recursive: bool = True,
) -> DataFrame:
    """List the files under ``root`` with their relative ``path``, ``size_bytes``, ``modified_at`` (UTC)
    and ``location``.

    ``folders`` restricts the listing to the given subfolders of the root, each of which must exist.
    The result is checkpointed so that a job sees a stable listing while senders keep writing to the zone.
    """
    root = storage.absolute(root)
    for name in folders or ():
        storage.require_folder(storage.join(root, name))
    if folders is None:
        prefix_rows = [
            ("", False),
            *((f"{name}/", recursive) for name in storage.list_subfolders(root)),
        ]
    else:
        prefix_rows = [(f"{name}/", recursive) for name in folders]

    def list_prefix(prefix: str, deep: bool) -> Iterator[tuple]:
        for name, entry in storage.list_folder(storage.join(root, prefix), deep):
            if entry.type == fs.FileType.File:
                yield prefix + name, entry.size, entry.mtime_ns // 1000

    prefixes = create_local_df(spark, prefix_rows, "prefix string, deep boolean")
    files = flat_map(prefixes, list_prefix, ["prefix", "deep"], _LISTING_SCHEMA)
    return checkpoint(files.withColumn("location", concat(lit(f"{root}/"), "path")))


def _hash_file(location: str) -> Iterator[tuple]:
    digest = hashlib.sha256()
    with storage.open_input(location) as stream:
        for chunk in storage.chunks(stream):
            digest.update(chunk)
        yield stream.tell(), digest.hexdigest()


def with_digests(files: DataFrame) -> DataFrame:
    """Add each file's ``sha256`` and set ``size_bytes`` to the number of bytes actually read.

    Uses the ``content`` column if present, and otherwise reads each file from its ``location``.
    """
    if "content" in files.columns:
        size = octet_length("content").cast("bigint")
        return files.withColumns({"size_bytes": size, "sha256": sha2("content", 256)})
    passthrough_columns = [name for name in files.columns if name != "size_bytes"]
    repartitioned_files = repartition_by_size(files, col("size_bytes"), ["location"])
    return flat_map(
        repartitioned_files,
        _hash_file,
        ["location"],
        "size_bytes bigint, sha256 string",
        passthrough_columns,
    )
