"""Shuffle integer records as compressed binary packets, which is much cheaper than shuffling them as rows.

Records are the columns of a uint64 matrix, and each is addressed to a *slice* (logical partition). Regardless of the
number of slices, a sender emits at most ``fan_out`` packets, each covering a contiguous range of slices. Relay stages
split the packets further until each range is a single slice. This keeps packets large, and their count grows only
linearly with the data size.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dropmill.llm.frames import assign_block, map_groups

PACKET_SCHEMA = "slice bigint, parcel binary"
FAN_OUT = 512

_HEADER_FORMAT = "<3q"
_SMALL_INT_BYTES = 3
_LARGE_INT_SENTINEL = np.uint64(256**_SMALL_INT_BYTES - 1)


@dataclass(frozen=True)
class Exchange:
    n_slices: int
    fan_out: int = FAN_OUT

    def send(self, slices: np.ndarray, records: np.ndarray) -> list:
        """Pack records into :data:`PACKET_SCHEMA` columns, preserving record order within each slice."""
        return _build_packets(
            np.vstack([slices.astype(np.uint64), records]), self._first_span()
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Run relay stages until each packet contains only records for the slice in its ``slice`` column."""
        span = self._first_span()
        while span > 1:
            # Spread each range over as many relay groups as it has slices, so each holds about one slice of data.
            salted = packets.withColumn("share", assign_block(col("parcel"), lit(span)))
            span //= self.fan_out

            def split_packets(group: pa.Table, span: int = span) -> list:
                return _build_packets(unpack(group["parcel"]), span)

            packets = map_groups(
                salted, ["slice", "share"], split_packets, PACKET_SCHEMA, self.n_slices
            )
        return packets

    def _first_span(self) -> int:
        span = 1
        while span * self.fan_out < self.n_slices:
            span *= self.fan_out
        return span


def unpack_packets(packets: pa.Table) -> np.ndarray:
    """Return the records in a non-empty table of packets, without their slice ids."""
    return unpack(packets["parcel"])[1:]


def pack_records(records: np.ndarray) -> bytes:
    """Serialize records as zstd-compressed byte planes. Small values take three bytes, and large ones eight more."""
    small = (
        np.minimum(records, _LARGE_INT_SENTINEL)
        .astype("<u4", order="C")
        .view(np.uint8)
        .reshape(*records.shape, 4)
    )
    large = (
        records[records >= _LARGE_INT_SENTINEL]
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    planes = (
        small[:, :, :_SMALL_INT_BYTES].transpose(2, 0, 1).tobytes() + large.T.tobytes()
    )
    return struct.pack(_HEADER_FORMAT, *records.shape, len(planes)) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(payloads: pa.ChunkedArray) -> np.ndarray:
    """Deserialize payloads produced by :func:`pack_records` and concatenate their records column-wise."""
    return np.concatenate(
        [_unpack_records(payload.as_py()) for payload in payloads], axis=1
    )


def _unpack_records(payload: bytes) -> np.ndarray:
    n_fields, n_records, n_bytes = struct.unpack_from(_HEADER_FORMAT, payload)
    planes = np.frombuffer(
        pa.decompress(
            payload[struct.calcsize(_HEADER_FORMAT) :], n_bytes, "zstd", asbytes=True
        ),
        np.uint8,
    )
    small, large = np.split(planes, [_SMALL_INT_BYTES * n_fields * n_records])
    value_bytes = np.zeros((n_fields * n_records, 8), np.uint8)
    for byte_index, plane in enumerate(np.split(small, _SMALL_INT_BYTES)):
        value_bytes[:, byte_index] = plane
    records = value_bytes.view("<u8").reshape(n_fields, n_records)
    records[records == _LARGE_INT_SENTINEL] = np.frombuffer(
        large.reshape(8, -1).T.tobytes(), "<u8"
    )
    return records


def _build_packets(keyed_records: np.ndarray, span: int) -> list:
    """Build one packet per non-empty range of ``span`` slices. The first field of each record is its slice id."""
    keyed_records = keyed_records.take(
        np.argsort(keyed_records[0], kind="stable"), axis=1
    )
    range_starts = keyed_records[0].astype(np.int64) // span * span
    offsets = np.flatnonzero(np.diff(range_starts, prepend=-1))
    return [
        range_starts[offsets],
        [pack_records(part) for part in np.split(keyed_records, offsets, axis=1)[1:]],
    ]
