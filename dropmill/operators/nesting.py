"""Inspection of nested archives, which a conversion treats as regular members."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from dropmill.functions.paths import ARCHIVE_SUFFIX
from dropmill.operators.routing import with_routes
from dropmill.sources import zipped
from dropmill.sources.archives import map_archives
from dropmill.sources.registry import Registry

_NESTED_MEMBER_SCHEMA = (
    "entry_path string, depth int, member string, size_bytes bigint, kind string"
)
# Larger inner archives are streamed from their parent, which is slower but avoids buffering them.
_IN_MEMORY_BYTES = 64 << 20


def _open_inner_archive(
    parent: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> zipfile.ZipFile | None:
    fits_in_memory = entry.file_size <= _IN_MEMORY_BYTES
    return zipped.open_verified_archive(
        io.BytesIO(parent.read(entry)) if fits_in_memory else parent.open(entry)
    )


def _walk_nested_archives(source: str | bytes) -> Iterator[tuple]:
    with zipped.open_source(source) as stream:
        outer = zipped.try_open_archive(stream)
        names = [] if outer is None else [name for _, name, _ in zipped.members(outer)]
        if not any(
            name.endswith(ARCHIVE_SUFFIX) for name in names
        ) or not zipped.is_intact(outer):
            return
        # One frame per open archive, with its remaining members, entry path and ancestor fingerprints.
        stack = [(outer, zipped.members(outer), (), ())]
        while stack:
            archive, remaining, parent_path, ancestors = stack[-1]
            if (member := next(remaining, None)) is None:
                stack.pop()
                continue
            entry_no, name, entry = member
            path, fingerprint, kind = (
                (*parent_path, str(entry_no)),
                (entry.file_size, entry.CRC),
                "file",
            )
            if name.endswith(ARCHIVE_SUFFIX):
                # Guard against infinite recursion: an archive can be crafted to contain itself.
                inner = (
                    None
                    if fingerprint in ancestors
                    else _open_inner_archive(archive, entry)
                )
                kind = "broken" if inner is None else "archive"
                if inner is not None:
                    stack.append(
                        (inner, zipped.members(inner), path, (*ancestors, fingerprint))
                    )
            if parent_path:
                yield "/".join(path), len(parent_path), name, entry.file_size, kind


def list_nested_members(archives: DataFrame, registry: Registry) -> DataFrame:
    """List the members of nested archives at any depth, with the ``keyword`` each file would route to.

    ``entry_path`` joins the entry numbers from outermost to innermost. ``kind`` is ``archive``,
    ``broken`` or ``file``. Archives with no nested archive are not decompressed.
    """
    nested_members = with_routes(
        map_archives(archives, _walk_nested_archives, _NESTED_MEMBER_SCHEMA),
        "member",
        registry,
    )
    return nested_members.withColumn(
        "keyword", when(col("kind") == "file", col("keyword"))
    )
