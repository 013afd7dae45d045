"""A merge-on-read Parquet table with one row per key and batch upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dropmill import storage
from dropmill.workspace import create_local_df

# (segment number, size in bytes)
Segment = tuple[int, int]

_STATE_FILE = "_current.json"
# The table is rewritten once its pending segments exceed this fraction of the base segment's size.
_REWRITE_RATIO = 0.5
# Pending segments are compacted into one when there are more than this many.
_MAX_PENDING = 32


class KeyedTable:
    """Upserts on plain Parquet. Concurrent writers are not supported.

    ``combine`` reduces rows to one per value of ``keys``, which must not be null. Duplicate rows must not
    affect its result, so that merging a batch is idempotent.

    A merge writes only its own batch, as a new segment. Readers combine the pending segments with just the
    base rows that share their keys. Small segments are compacted into one, and the table is rewritten only
    when they are large relative to the base, alternating between two folders (``side``). The cost therefore
    scales with batch size rather than table size. A small state file, replaced last, commits each change,
    so a failure before the commit leaves the table as it was.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._location = storage.absolute(location)
        self._schema = schema
        self._keys = list(keys)
        self._combine = combine

    def read(self) -> DataFrame:
        side, segments = self._state()
        if not segments:
            return create_local_df(self._spark, [], self._schema)
        base_df = self._read(side, segments[:1])
        if len(segments) == 1:
            return base_df
        # Spark broadcasts the pending keys while they are few, which avoids shuffling the base table.
        pending_df = self._read(side, segments[1:])
        matched_df, unmatched_df = (
            base_df.join(pending_df, self._keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(
            self._combine(matched_df.unionByName(pending_df))
        )

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``: insert new keys and update existing ones."""
        side, segments = self._state()
        segments.append(self._write(self._combine(rows), side, segments))
        self._commit(side, segments)
        (_, base_bytes), *pending = segments
        if sum(n_bytes for _, n_bytes in pending) > _REWRITE_RATIO * base_bytes:
            self._rewrite(self.read())
        elif len(pending) > _MAX_PENDING:
            self._commit(
                side,
                [
                    segments[0],
                    self._write(
                        self._combine(self._read(side, pending)), side, segments
                    ),
                ],
            )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``rows``, which must not contain any other keys.

        Unlike a merge, this can restore an older version of a row. The table is rewritten and swapped in atomically.
        """
        unmatched_df = self.read().join(keys, self._keys, "left_anti")
        self._rewrite(unmatched_df.unionByName(self._combine(rows)))

    def _read(self, side: str, segments: Sequence[Segment]) -> DataFrame:
        folders = [
            storage.literal_glob(self._folder(side, segment_no))
            for segment_no, _ in segments
        ]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _write(
        self, rows: DataFrame, side: str, existing_segments: Sequence[Segment]
    ) -> Segment:
        segment_no = existing_segments[-1][0] + 1 if existing_segments else 0
        rows.write.mode("overwrite").parquet(self._folder(side, segment_no))
        return segment_no, _get_folder_size(self._folder(side, segment_no))

    def _rewrite(self, rows: DataFrame) -> None:
        side = "a" if self._state()[0] == "b" else "b"
        writer = rows.withColumn("segment", lit(0)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy("segment")
        writer.parquet(storage.join(self._location, side))
        storage.make_folder(self._folder(side, 0))
        self._commit(side, [(0, _get_folder_size(self._folder(side, 0)))])

    def _folder(self, side: str, segment_no: int) -> str:
        return storage.join(self._location, side, f"segment={segment_no}")

    def _state(self) -> tuple[str, list[Segment]]:
        state_path = storage.join(self._location, _STATE_FILE)
        if not storage.info(state_path).is_file:
            return "a", []
        state = json.loads(storage.read_bytes(state_path))
        return state["side"], state["segments"]

    def _commit(self, side: str, segments: Sequence[Segment]) -> None:
        state = json.dumps({"side": side, "segments": segments})
        storage.write_bytes(storage.join(self._location, _STATE_FILE), state.encode())


def _get_folder_size(folder: str) -> int:
    return sum(
        entry.size or 0 for _, entry in storage.list_folder(folder, recursive=True)
    )
