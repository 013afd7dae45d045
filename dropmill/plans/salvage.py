"""Recover intact members from archives with a truncated central directory or corrupt data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from dropmill import storage
from dropmill.sinks.contents import try_write_file
from dropmill.sources import damaged, zipped
from dropmill.sources.archives import map_archives
from dropmill.workspace import checkpoint

_RECOVERED_SCHEMA = (
    "entry_no int, member string, size_bytes bigint, sha256 string, written boolean"
)


def salvage_archives(archives_df: DataFrame, output_dir: str) -> DataFrame:
    """Recover the intact members of unreadable archives.

    Members with safe paths are written to ``<archive_path>/<entry_no>/<member>`` under ``output_dir``.
    Returns every recovered member with its ``size_bytes``, ``sha256`` and ``written`` flag.
    """
    output_dir = storage.absolute(output_dir)
    with storage.scratch_folder(output_dir) as staging_dir:

        def recover_members(source: str | bytes, archive_path: str) -> Iterator[tuple]:
            with zipped.open_source(source) as stream:
                if zipped.open_verified_archive(stream) is not None:
                    return
                for entry_no, entry in enumerate(damaged.iter_local_entries(stream)):
                    if entry.name.endswith("/") or not (
                        size_and_digest := damaged.verify(stream, entry)
                    ):
                        continue
                    relative_path = f"{archive_path}/{entry_no}/{entry.name}"
                    is_safe_path = not entry.name.startswith(
                        "/"
                    ) and ".." not in relative_path.split("/")
                    target_path = storage.join(output_dir, relative_path)
                    written = is_safe_path and try_write_file(
                        target_path, staging_dir, damaged.unpack(stream, entry)
                    )
                    yield entry_no, entry.name, *size_and_digest, written

        return checkpoint(
            map_archives(
                archives_df, recover_members, _RECOVERED_SCHEMA, ["archive_path"]
            )
        )
