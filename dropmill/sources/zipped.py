"""Read a ZIP archive inside a task. Members are streamed, so they can be of any size."""

from __future__ import annotations

import bz2
import gzip
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import BinaryIO

from dropmill import storage
from dropmill.errors import ReplacedArchive

# Exceptions the standard library raises for corrupt data. OSError is excluded because it indicates
# a storage failure rather than a corrupt archive: it must fail the task so that Spark retries it.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    NotImplementedError,
    OverflowError,
    RuntimeError,
    ValueError,
)
ZIP_SIGNATURE = b"PK"
SUPPORTED_COMPRESSION_METHODS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
NO_CODEC = "none"

_DECOMPRESSORS = {NO_CODEC: nullcontext, "gzip": gzip.open, "bzip2": bz2.open}
_UTF8_NAME_FLAG = 0x800
_IN_MEMORY_BYTES = 16 << 20


def open_source(source: str | bytes) -> BinaryIO:
    """Open an archive as a seekable stream. Small archives are loaded into memory in one request."""
    stream = storage.open_input(source)
    if isinstance(source, str) and stream.seek(0, io.SEEK_END) <= _IN_MEMORY_BYTES:
        with stream:
            stream.seek(0)
            return io.BytesIO(stream.read())
    stream.seek(0)
    return stream


def try_open_archive(stream: BinaryIO) -> zipfile.ZipFile | None:
    """Open a stream as a ZIP archive, or return None if its central directory can't be parsed."""
    try:
        return zipfile.ZipFile(stream)
    except CORRUPT_ARCHIVE_ERRORS as error:
        if isinstance(error.__context__, OSError):
            raise error.__context__ from None
        return None


def entry_name(entry: zipfile.ZipInfo) -> str:
    """Return the entry's full name, decoded as UTF-8 whether or not the UTF-8 flag is set."""
    if entry.flag_bits & _UTF8_NAME_FLAG:
        return entry.orig_filename
    return entry.orig_filename.encode("cp437").decode("utf-8", "replace")


def members(archive: zipfile.ZipFile) -> Iterator[tuple[int, str, zipfile.ZipInfo]]:
    """Yield the entry number, name and ``ZipInfo`` of each non-directory entry."""
    for entry_no, entry in enumerate(archive.infolist()):
        if not (name := entry_name(entry)).endswith("/"):
            yield entry_no, name, entry


def unpack(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield an entry's bytes in chunks. Raises one of :data:`CORRUPT_ARCHIVE_ERRORS` on a checksum mismatch."""
    if (
        entry.compress_type not in SUPPORTED_COMPRESSION_METHODS
        or entry.header_offset < 0
    ):
        raise zipfile.BadZipFile(f"can't unpack {entry.filename!r}")
    with archive.open(entry) as stream:
        yield from storage.chunks(stream)


def open_verified_archive(stream: BinaryIO) -> zipfile.ZipFile | None:
    """Open a stream as a ZIP archive, or return None if it can't be parsed or any entry is corrupt."""
    archive = try_open_archive(stream)
    return archive if archive is not None and is_intact(archive) else None


def is_intact(
    archive: zipfile.ZipFile, entries: Sequence[zipfile.ZipInfo] | None = None
) -> bool:
    """Return whether the given entries (all by default) decompress with valid checksums."""
    try:
        for entry in archive.infolist() if entries is None else entries:
            for _ in unpack(archive, entry):
                pass
    except CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def is_decompression_error(error: Exception) -> bool:
    """Return whether an error indicates invalid compressed data. Both gzip and bzip2 may raise OSError for it."""
    return (
        isinstance(error, (gzip.BadGzipFile, *CORRUPT_ARCHIVE_ERRORS))
        or str(error) == "Invalid data stream"
    )


class FileOpener:
    """Opens plain files and archive members for the rows of one task.

    The most recently used archive is kept open, since rows arrive sorted by location.
    """

    def __init__(self) -> None:
        self._location: str | None = None
        self._archive: zipfile.ZipFile | None = None

    @contextmanager
    def open(
        self,
        location: str,
        entry_no: int | None,
        codec: str = NO_CODEC,
        crc32: int | None = None,
    ) -> Iterator[BinaryIO]:
        """Open a file or archive member. Raises if a member no longer has the ``crc32`` recorded at validation."""
        if entry_no is None:
            with storage.open_input(location) as file, _DECOMPRESSORS[codec](
                file
            ) as stream:
                yield stream
            return
        if location != self._location:
            self._archive, self._location = (
                zipfile.ZipFile(open_source(location)),
                location,
            )
        entries = self._archive.infolist()
        if entry_no >= len(entries) or crc32 not in (None, entries[entry_no].CRC):
            raise ReplacedArchive(
                f"entry {entry_no} of {location} has changed since it was tested; run the job again"
            )
        with self._archive.open(entries[entry_no]) as member, _DECOMPRESSORS[codec](
            member
        ) as stream:
            yield stream
