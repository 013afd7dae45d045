"""Writers for raw bytes: extract archive members and write binary columns to files."""

from __future__ import annotations

import errno
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from dropmill import storage
from dropmill.functions import paths
from dropmill.sources.blocks import get_read_unit_keys
from dropmill.sources.zipped import FileOpener
from dropmill.tasks import flat_map, for_each, repartition_by_size
from dropmill.workspace import checkpoint

# Errors caused by an invalid name: too long, or used for both a file and a directory.
_INVALID_NAME_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.ENOTEMPTY,
}


def _resolve_under_root(root: str, path: Column) -> Column:
    """Resolve a relative path against the root. Path traversal outside the root fails the job."""
    traversal_error = raise_error(
        concat(lit(f"refusing to write outside {root}: "), path)
    )
    return when(paths.is_safe_path(path), concat(lit(f"{root}/"), path)).otherwise(
        traversal_error
    )


def _try_place_file(target: str, write_fn: Callable[[], None]) -> bool:
    if "\x00" in target:
        return False
    try:
        write_fn()
    except OSError as error:
        if error.errno not in _INVALID_NAME_ERRNOS:
            raise
        return False
    return True


def try_write_file(target: str, staging: str, chunks: Iterable[bytes]) -> bool:
    """Write a file with a sender-supplied name. Return False if the file system rejects the name."""

    def write() -> None:
        with storage.replacing(target, staging) as out:
            out.writelines(chunks)

    return _try_place_file(target, write)


def write_contents(files: DataFrame, path: Column, root: str) -> None:
    """Atomically write each row's ``content`` to its ``path`` under the root."""
    root = storage.absolute(root)
    with storage.scratch_folder(root) as staging:

        def write(target: str, content: bytes) -> None:
            with storage.replacing(target, staging) as out:
                out.write(content)

        for_each(
            files,
            write,
            [_resolve_under_root(root, path), col("content").cast("binary")],
        )


def write_members(members: DataFrame, root: str) -> DataFrame:
    """Atomically write each archive member to its ``path`` under the root.

    A member's temporary file (``draft``) is moved into place. If there is none, e.g. because a failed
    task attempt already moved it, the member is streamed from its archive.

    Paths must be unique, so that no two tasks race to write the same file. Returns the members with
    their ``target`` location and a ``written`` flag.
    """
    root = storage.absolute(root)
    opener = FileOpener()
    with storage.scratch_folder(root) as staging:

        def write(
            location: str, entry_no: int, target: str, temp_path: str | None
        ) -> Iterator[tuple]:
            if temp_path is not None and storage.info(temp_path).is_file:
                yield (
                    _try_place_file(target, lambda: storage.move(temp_path, target)),
                )
                return
            with opener.open(location, entry_no) as stream:
                yield (try_write_file(target, staging, storage.chunks(stream)),)

        repartitioned = repartition_by_size(
            members, col("size_bytes"), get_read_unit_keys(members)
        )
        sorted_members = repartitioned.sortWithinPartitions("location", "entry_no")
        sorted_members = sorted_members.withColumn(
            "target", _resolve_under_root(root, col("path"))
        )
        input_columns = ["location", "entry_no", "target", "draft"]
        return checkpoint(
            flat_map(
                sorted_members,
                write,
                input_columns,
                "written boolean",
                sorted_members.columns,
            )
        )
