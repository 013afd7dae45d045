"""Read a ZIP file without its central directory by scanning the local file header of each entry."""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from dropmill import storage
from dropmill.sources import zipped

# Local file header: signature, compression method, CRC-32, compressed size, name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s4xH4xII4xHH"
_HEADER_BYTES = struct.calcsize(_LOCAL_HEADER_FORMAT)
_LOCAL_SIGNATURE = b"PK\x03\x04"
# Start of a ZIP64 extra field: the tag and the compressed size, which follows the uncompressed size.
_ZIP64_SIZES_FORMAT = "<H2x8xQ"
_ZIP64_TAG, _SEE_ZIP64 = 1, 0xFFFFFFFF


class LocalEntry(NamedTuple):
    name: str
    method: int
    crc: int
    start: int
    end: int


def iter_local_entries(stream: BinaryIO) -> Iterator[LocalEntry]:
    """Yield entries from the start of the stream, stopping at the first invalid header or truncated entry."""
    file_size, offset = stream.seek(0, io.SEEK_END), 0
    while offset + _HEADER_BYTES <= file_size:
        stream.seek(offset)
        header = stream.read(_HEADER_BYTES)
        signature, method, crc, compressed_size, name_len, extra_len = struct.unpack(
            _LOCAL_HEADER_FORMAT, header
        )
        if signature != _LOCAL_SIGNATURE:
            return
        name = stream.read(name_len)
        extra = stream.read(extra_len)
        if compressed_size == _SEE_ZIP64 and len(extra) >= struct.calcsize(
            _ZIP64_SIZES_FORMAT
        ):
            tag, zip64_size = struct.unpack_from(_ZIP64_SIZES_FORMAT, extra)
            compressed_size = zip64_size if tag == _ZIP64_TAG else compressed_size
        data_start = offset + _HEADER_BYTES + name_len + extra_len
        if (offset := data_start + compressed_size) > file_size:
            return
        yield LocalEntry(
            name.decode("utf-8", "replace"), method, crc, data_start, offset
        )


def unpack(stream: BinaryIO, entry: LocalEntry) -> Iterator[bytes]:
    """Yield an entry's decompressed bytes in chunks. Raise ``zlib.error`` if its data is corrupt."""
    if entry.method not in zipped.SUPPORTED_COMPRESSION_METHODS:
        raise zlib.error("unknown method")
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    stream.seek(entry.start)
    for raw_chunk in storage.chunks(stream, entry.end - entry.start):
        if entry.method == zipfile.ZIP_STORED:
            yield raw_chunk
            continue
        while not decompressor.eof and (
            chunk := decompressor.decompress(raw_chunk, storage.CHUNK_BYTES)
        ):
            yield chunk
            raw_chunk = decompressor.unconsumed_tail
    if entry.method == zipfile.ZIP_DEFLATED and not decompressor.eof:
        raise zlib.error("the data ends early")


def verify(stream: BinaryIO, entry: LocalEntry) -> tuple[int, str] | None:
    """Return an entry's uncompressed size and SHA-256, or None if decompression or the CRC check fails."""
    size, crc, digest = 0, 0, hashlib.sha256()
    try:
        for chunk in unpack(stream, entry):
            size, crc = size + len(chunk), zlib.crc32(chunk, crc)
            digest.update(chunk)
    except zlib.error:
        return None
    return (size, digest.hexdigest()) if crc == entry.crc else None
