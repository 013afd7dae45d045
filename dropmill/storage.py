"""File operations that Spark has no API for, on any file system that both Spark and Arrow support.

A *location* is a URI such as ``hdfs://nn/zone`` or ``s3a://bucket/zone``, or a plain path on a
file system mounted on every node.
"""

from __future__ import annotations

import io
import os
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

from dropmill.errors import MissingDirectoryError

CHUNK_BYTES = 1 << 20

_REMOTE_URI_PATTERN = re.compile(
    r"(?!file:)([A-Za-z][\w+.-]*)://([^/]*)(.*)", re.DOTALL
)
_LOCAL_PREFIX = re.compile(r"^file:(//)?")
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def is_mounted(location: str) -> bool:
    """Return whether a location is on a mounted file system, which supports in-place writes."""
    return _REMOTE_URI_PATTERN.match(location) is None


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and path. Paths are never percent-decoded."""
    uri_match = _REMOTE_URI_PATTERN.match(location)
    if uri_match is None:
        return fs.LocalFileSystem(), os.path.abspath(_LOCAL_PREFIX.sub("", location))
    scheme, authority, path = uri_match.groups()
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + path.rstrip("/")


def absolute(location: str) -> str:
    """Return the absolute form of a location, which doesn't depend on a process's working directory."""
    return resolve(location)[1] if is_mounted(location) else location.rstrip("/")


def uri_path(location: str) -> str:
    """Return a location's path, without its scheme and authority."""
    uri_match = _REMOTE_URI_PATTERN.match(location)
    return absolute(location) if uri_match is None else uri_match[3]


def join(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def literal_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", location)


def info(location: str) -> fs.FileInfo:
    """Return the type, size and modification time of the file or folder at a location."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path)


def is_folder(location: str) -> bool:
    return info(location).type == fs.FileType.Directory


def require_folder(location: str) -> None:
    if not is_folder(location):
        raise MissingDirectoryError(f"{location} doesn't exist or isn't a folder")


def list_folder(
    location: str, recursive: bool = False
) -> list[tuple[str, fs.FileInfo]]:
    """List a folder's entries, including hidden and empty ones, with paths relative to the folder."""
    require_folder(location)
    filesystem, path = resolve(location)
    prefix_len = len(path.rstrip("/")) + 1
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
    return [(entry.path[prefix_len:], entry) for entry in entries]


def list_subfolders(location: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    entries = list_folder(location)
    return sorted(
        name for name, entry in entries if entry.type == fs.FileType.Directory
    )


def list_visible_subfolders(location: str) -> list[str]:
    """Like :func:`list_subfolders`, but skip hidden folders, which hold staging files and reports."""
    return [
        name for name in list_subfolders(location) if not name.startswith(("_", "."))
    ]


def make_folder(location: str) -> None:
    filesystem, path = resolve(location)
    if is_mounted(location):
        os.makedirs(path, exist_ok=True)
    else:
        filesystem.create_dir(path, recursive=True)


def open_input(source: str | bytes) -> BinaryIO:
    """Open a seekable input stream from a file's location or its raw bytes."""
    if not isinstance(source, str):
        return io.BytesIO(source)
    filesystem, path = resolve(source)
    return open(path, "rb") if is_mounted(source) else filesystem.open_input_file(path)


def chunks(stream: BinaryIO, n_bytes: int = sys.maxsize) -> Iterator[bytes]:
    """Yield the next ``n_bytes`` of a stream (all remaining bytes by default) in bounded chunks."""
    while chunk := stream.read(min(CHUNK_BYTES, n_bytes)):
        n_bytes -= len(chunk)
        yield chunk


def read_bytes(location: str) -> bytes:
    with open_input(location) as stream:
        return stream.read()


def open_output_at_offset(location: str, offset: int) -> BinaryIO:
    """Open a mounted file for writing at ``offset``, allowing concurrent writes to other byte ranges."""
    stream = open(os.open(resolve(location)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    stream.seek(offset)
    return stream


def move(source: str, target: str) -> None:
    """Move a completed file to ``target``, atomically replacing any existing file."""
    make_folder(target.rpartition("/")[0])
    filesystem, path = resolve(source)
    if is_mounted(source):
        os.replace(path, resolve(target)[1])
    else:
        filesystem.move(path, resolve(target)[1])


def create_temp_file(staging: str) -> tuple[str, BinaryIO]:
    """Create a temporary file in ``staging`` and return its location and output stream.

    Each attempt gets a unique file, so retried and speculative tasks don't collide.
    """
    temp_file = join(staging, uuid.uuid4().hex)
    filesystem, path = resolve(temp_file)
    return temp_file, (
        open(path, "wb")
        if is_mounted(temp_file)
        else filesystem.open_output_stream(path)
    )


@contextmanager
def replacing(target: str, staging: str) -> Iterator[BinaryIO]:
    """Write to a temporary file in ``staging`` and move it to ``target`` on success."""
    temp_file, stream = create_temp_file(staging)
    with stream:
        yield stream
    move(temp_file, target)


def write_bytes(target: str, content: bytes) -> None:
    """Atomically write a small file, replacing any existing one."""
    with scratch_folder(target.rpartition("/")[0]) as staging, replacing(
        target, staging
    ) as out:
        out.write(content)


@contextmanager
def scratch_folder(parent: str) -> Iterator[str]:
    """Create a hidden temporary folder in ``parent`` and delete it on exit, even after a failure.

    Apart from overwriting an output, this is the only place where the library deletes anything.
    """
    folder = join(absolute(parent), f"_staging-{uuid.uuid4().hex}")
    make_folder(folder)
    try:
        yield folder
    finally:
        filesystem, path = resolve(folder)
        filesystem.delete_dir(path)
