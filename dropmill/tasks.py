"""Distribute file processing across executors. Python handles raw bytes; row processing stays in the JVM."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_TASK_BYTES = 4 << 20
MAX_TASK_BYTES = 256 << 20
# Opening a file takes about as long as reading this many bytes of it.
OPEN_COST_BYTES = 8 << 10

# Keep Arrow batches small: several copies of each exist at once, off-heap and in the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BATCH_BYTES = 8 << 20
_BATCH_BYTES = 2 << 20
_ROWS_PER_CONVERSION = 256
_ROW_BYTES = 256
_HASH_RANGE = 1 << 30


def limit_arrow_batch_size(spark: SparkSession | None = None) -> None:
    """Lower the session's maximum Arrow batch size, unless it has been set explicitly."""
    conf = (spark or SparkSession.active()).conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _INPUT_BATCH_BYTES)


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one slice at a time to limit memory use."""
    for offset in range(0, len(columns[0]), _ROWS_PER_CONVERSION):
        yield from zip(
            *(
                column.slice(offset, _ROWS_PER_CONVERSION).to_pylist()
                for column in columns
            )
        )


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    arg_cols: Sequence[Column | str],
    schema: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` on each row's ``arg_cols`` and emit one row per tuple it yields.

    The result has ``keep_cols`` followed by the columns of ``schema``. Worker input and output are
    transferred in bounded Arrow batches, regardless of how many rows one input row produces.
    """
    limit_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    output_names = [*keep_cols, *added_schema.names]
    n_keep_cols = len(keep_cols)

    def build_output_batch(
        input_batch: pa.RecordBatch, input_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            column.take(input_indices) for column in input_batch.columns[:n_keep_cols]
        ]
        added_arrays = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), arrow_types)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + added_arrays, output_names
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_indices, rows, buffered_bytes = [], [], 0
            for input_index, args in enumerate(_iter_rows(batch.columns[n_keep_cols:])):
                for row in func(*args):
                    input_indices.append(input_index)
                    rows.append(row)
                    buffered_bytes += _ROW_BYTES + sum(
                        len(value) for value in row if type(value) is bytes
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, input_indices, rows)
                        input_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, input_indices, rows)
            # Python workers are reused across tasks and would otherwise hold on to their peak memory.
            pa.default_memory_pool().release_unused()

    input_df = df.select(*keep_cols, *arg_cols)
    input_df = input_df.toDF(
        *keep_cols, *(f"argument_{i}" for i in range(len(arg_cols)))
    )
    return input_df.mapInArrow(
        map_batches,
        StructType(input_df.schema.fields[:n_keep_cols] + added_schema.fields),
    )


def for_each(
    df: DataFrame, action: Callable[..., None], arg_cols: Sequence[Column | str]
) -> None:
    """Run ``action`` on each row's ``arg_cols``. Tasks may be retried, so it must be idempotent."""

    def run_action(*args: object) -> tuple:
        action(*args)
        return ()

    flat_map(df, run_action, arg_cols, "done boolean").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def raising_from_tasks(kind: type[Exception]) -> Iterator[None]:
    """If a job fails because a task raised ``kind``, re-raise that type instead of Spark's wrapper exception."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(rf"\b{kind.__name__}: (.*)", str(error)):
            raise kind(error_match[1]) from error
        raise


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count that uses every core, unless tasks would be too small to justify their startup cost."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(cores, n_bytes // MIN_TASK_BYTES), math.ceil(n_bytes / MAX_TASK_BYTES)
    )


def weight(size: Column) -> Column:
    """Return an aggregate that estimates processing cost in bytes: file sizes plus a per-file open cost."""
    return F.sum(size + OPEN_COST_BYTES)


def repartition_by_weight(
    files: DataFrame,
    unit: Sequence[Column | str],
    group: Column,
    weights: Mapping[str, int],
) -> DataFrame:
    """Repartition file metadata rows by the size of the files they reference.

    Adaptive query execution sees only the small metadata rows and would coalesce them into one task.
    Rows with the same ``unit`` are co-located. Each value of ``group``, such as a month, gets a
    contiguous range of partitions proportional to its weight, so each task writes to few output
    folders and a large month still uses the whole cluster.
    """
    total_weight = sum(weights.values())
    n_tasks = estimate_task_count(files.sparkSession, total_weight)
    if n_tasks == 1:
        return files.coalesce(1)
    group_names = sorted(weights)
    range_widths = [weights[name] * n_tasks / total_weight for name in group_names]
    range_starts = list(accumulate(range_widths, initial=0.0))
    group_index = array_position(lit(group_names), group).cast("int") - 1
    hash_fraction = pmod(xxhash64(*unit), lit(_HASH_RANGE)) / _HASH_RANGE
    partition_id = (
        get(lit(range_starts), group_index)
        + get(lit(range_widths), group_index) * hash_fraction
    )
    return files.repartitionById(n_tasks, partition_id.cast("int"))


def repartition_by_size(
    files: DataFrame, size: Column, unit: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`repartition_by_weight` with a single group. ``files`` is read twice and should be checkpointed."""
    total_weight = files.agg(weight(size)).first()[0] or 0
    return repartition_by_weight(files, unit, lit(""), {"": total_weight})


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file into ranges of up to ``range_bytes``, one row per range with ``start`` and ``end``.

    ``files`` must have ``location`` and ``size_bytes``. An empty file produces one empty range.
    """
    size, start = col("size_bytes"), col("start")
    start_offsets = sequence(
        lit(0).cast("bigint"), greatest(size - 1, lit(0)), lit(range_bytes)
    )
    ranges = files.withColumn("start", explode(start_offsets))
    return ranges.withColumn("end", least(start + range_bytes, size))
