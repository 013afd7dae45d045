"""Delimited-file export with a per-file min/max index, so that range queries can skip most files.

Rows are Z-ordered by the indexed columns and partitioned into *cells*. With two indexed columns, a cell spans one
eighth of the rows along each. A range filter on either column therefore reads the matching rows plus at most about
a quarter of the rest, and far fewer once a cell has many files. Files use the lossless CSV dialect and include a header::

    <root>/z_cell=17/part-....csv
    <root>/_index/        one row per file: its row count and the min and max of each indexed column
    <root>/_export.json   the schema and indexed columns; written last, so it marks the export as complete
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, shiftright, struct
from pyspark.sql.types import StructType

from dropmill import storage
from dropmill.errors import MissingDirectoryError
from dropmill.functions.columns import named
from dropmill.operators import encodings
from dropmill.operators.clustering import MAX_RANK_BITS, row_hash, compute_z_value
from dropmill.sinks.datasets import write_delimited
from dropmill.sinks.layout import require_safe_overwrite
from dropmill.sources.lines import file_part
from dropmill.workspace import collect_bounded, create_local_df, store

ROWS_PER_FILE = 2_000_000
MAX_INDEXED_COLUMNS = 6
# File paths are collected to the driver, as they are for Spark's built-in file sources.
MAX_OPENED_FILES = 2_000_000

_INDEX_FOLDER = "_index"
_DESCRIPTION = "_export.json"
_CELL, _ORDER = "z_cell", "z_order"
_CELL_BITS = 6
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    **encodings.LOSSLESS_OPTIONS,
    "timestampNTZFormat": _MICROSECOND_TIMESTAMP_FORMAT,
    "timestampFormat": f"{_MICROSECOND_TIMESTAMP_FORMAT}XXXXX",
}

# Maps each column to its inclusive (lower, upper) bounds. None leaves that side unbounded.
Ranges = Mapping[str, tuple[object, object]]


@dataclass(frozen=True)
class IndexedExport:
    spark: SparkSession
    root: str
    schema: StructType
    indexed: tuple[str, ...]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        root: str,
        index_cols: Sequence[str],
        file_rows: int = ROWS_PER_FILE,
    ) -> IndexedExport:
        """Write each row once, at most ``file_rows`` per file, overwriting any previous export. Uses one shuffle."""
        if not 0 < len(index_cols) <= MAX_INDEXED_COLUMNS or {_CELL, _ORDER} & set(
            df.columns
        ):
            raise ValueError(
                f"index 1 to {MAX_INDEXED_COLUMNS} columns of a table without {_CELL} and {_ORDER}"
            )
        require_safe_overwrite(root, (_CELL,))
        export = cls(
            df.sparkSession, storage.absolute(root), df.schema, tuple(index_cols)
        )
        n_rows = df.count()
        n_tasks = max(
            math.ceil(n_rows / file_rows), export.spark.sparkContext.defaultParallelism
        )
        rank_bits = min(
            MAX_RANK_BITS,
            math.ceil(max(_CELL_BITS, math.log2(n_tasks)) / len(index_cols)) + 2,
        )
        z_value_df = df.withColumn(
            _ORDER,
            compute_z_value(
                df, [named(name) for name in index_cols], rank_bits, n_rows
            ),
        )
        cell = shiftright(_ORDER, rank_bits * len(index_cols) - _CELL_BITS)
        partitioned_df = z_value_df.repartitionByRange(
            n_tasks, _ORDER, row_hash(df)
        ).withColumn(_CELL, cell)
        escaped_df = encodings.escape_text(
            partitioned_df.sortWithinPartitions(_CELL, _ORDER).drop(_ORDER)
        )
        write_delimited(
            escaped_df, root, [_CELL], **_CSV_OPTIONS, maxRecordsPerFile=file_rows
        )
        export._write_index()
        metadata = {"schema": df.schema.jsonValue(), "indexed": index_cols}
        storage.write_bytes(
            storage.join(export.root, _DESCRIPTION), json.dumps(metadata).encode()
        )
        return export

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> IndexedExport:
        metadata_path = storage.join(root, _DESCRIPTION)
        if not storage.info(metadata_path).is_file:
            raise MissingDirectoryError(f"{root} holds no finished export")
        metadata = json.loads(storage.read_bytes(metadata_path))
        return cls(
            spark,
            storage.absolute(root),
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["indexed"]),
        )

    def files(self, ranges: Ranges) -> DataFrame:
        """Return ``file`` and ``n_rows`` for each file whose min/max statistics overlap all of ``ranges``."""
        if unindexed_cols := sorted(ranges.keys() - self.indexed):
            raise ValueError(
                f"{unindexed_cols} aren't among the indexed columns {self.indexed}"
            )
        index_df = self.spark.read.parquet(
            storage.literal_glob(storage.join(self.root, _INDEX_FOLDER))
        )
        predicates = (
            _overlaps(col("least")[name], col("greatest")[name], *bounds)
            for name, bounds in ranges.items()
        )
        return index_df.where(reduce(and_, predicates, lit(True))).select(
            "file", "n_rows"
        )

    def read(self, ranges: Ranges) -> DataFrame:
        """Return the rows within all of ``ranges``, scanning only the matching :meth:`files`. Nulls never match."""
        files = collect_bounded(
            self.files(ranges).select("file"), "files to open", MAX_OPENED_FILES
        )
        if not files:
            return create_local_df(self.spark, [], self.schema.toDDL())
        df = encodings.unescape_text(
            self._scan([storage.join(self.root, row.file) for row in files])
        )
        predicates = (
            _overlaps(named(name), named(name), *bounds)
            for name, bounds in ranges.items()
        )
        return df.where(reduce(and_, predicates, lit(True)))

    def _scan(self, locations: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            **_CSV_OPTIONS, recursiveFileLookup=True
        )
        return reader.csv([storage.literal_glob(location) for location in locations])

    def _write_index(self) -> None:
        """Build the index by reading back the written files, so that it always matches what queries read."""
        values_df = self._scan([self.root]).select(
            "_metadata.file_path", *map(named, self.indexed)
        )
        aliases = [f"value_{i}" for i in range(len(self.indexed))]
        # Cast the path to binary so that it is skipped when string columns are unescaped.
        values_df = values_df.toDF("file", *aliases).withColumn(
            "file", col("file").cast("binary")
        )
        values_df = encodings.unescape_text(values_df).withColumn(
            "file", col("file").cast("string")
        )
        min_max_aggs = [
            struct(
                *(
                    agg_func(alias).alias(name)
                    for alias, name in zip(aliases, self.indexed)
                )
            ).alias(stat_name)
            for stat_name, agg_func in (("least", F.min), ("greatest", F.max))
        ]
        index_df = values_df.groupBy("file").agg(
            count("*").alias("n_rows"), *min_max_aggs
        )
        index_df = index_df.withColumn(
            "file", concat_ws("/", file_part(-2), file_part(-1))
        )
        store(index_df, storage.join(self.root, _INDEX_FOLDER))


def _overlaps(min_col: Column, max_col: Column, lower: object, upper: object) -> Column:
    predicate = min_col.isNotNull()
    predicate = predicate if lower is None else predicate & (max_col >= lit(lower))
    return predicate if upper is None else predicate & (min_col <= lit(upper))
