"""Helpers for applying NumPy and Arrow functions to DataFrame columns in bounded-size chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dropmill.tasks import limit_arrow_batch_size
from dropmill.workspace import collect_bounded, create_local_df, materialize

# Approximate amount of text per chunk. A single text longer than this is never split.
CHUNK_BYTES = 2 << 20

_GROUPS_PER_TASK = 8

ChunkFunction = Callable[..., Sequence]


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def temp_column_name(label: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def materialize_any_columns(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory, supporting arbitrary column names."""
    return materialize(df.toDF(*(f"c{i}" for i in range(len(df.columns))))).toDF(
        *df.columns
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, evaluating the struct only once."""
    struct_col = temp_column_name("struct")
    return (
        df.withColumn(struct_col, struct)
        .withColumns({n: col(struct_col)[n] for n in field_names})
        .drop(struct_col)
    )


def join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on a null-safe match of its first column with ``key``, adding its other columns.

    ``lookup_df`` should be materialized, so that Spark knows its size and broadcasts it only if it is small.
    Otherwise the join is a plain shuffle of both sides, where adaptive query execution splits skewed keys.
    """
    left_key = temp_column_name("own")
    right_key = temp_column_name("key")
    values_col = temp_column_name("found")
    key_name, *value_names = lookup_df.columns
    right_df = lookup_df.select(
        named(key_name).alias(right_key),
        F.struct(*map(named, value_names)).alias(values_col),
    )
    # Compute the join key up front so that its source columns don't have to be shuffled.
    joined_df = df.withColumn(left_key, key).join(
        right_df, col(left_key).eqNullSafe(col(right_key)), "left"
    )
    return joined_df.withColumns(
        {name: col(values_col)[name] for name in value_names}
    ).drop(left_key, right_key, values_col)


def with_row_index(df: DataFrame, order_by: Column, name: str) -> DataFrame:
    """Add a zero-based row index in sort order. Partitions are indexed in parallel, then offset by their sizes."""
    partition_col = temp_column_name("task")
    row_id_col = temp_column_name("row")
    offset_col = temp_column_name("shift")
    sorted_df = df.orderBy(order_by).withColumns(
        {partition_col: spark_partition_id(), row_id_col: monotonically_increasing_id()}
    )
    sorted_df = materialize_any_columns(sorted_df)
    partition_stats = sorted(
        collect_bounded(
            sorted_df.groupBy(partition_col).agg(F.min(row_id_col), count("*")), "tasks"
        )
    )
    starts = accumulate((n_rows for _, _, n_rows in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_row_id)
        for (partition_id, min_row_id, _), start in zip(partition_stats, starts)
    ]
    joined_df = sorted_df.join(
        create_local_df(
            df.sparkSession, offsets, f"{partition_col} int, {offset_col} bigint"
        ),
        partition_col,
    )
    return joined_df.withColumn(name, col(row_id_col) + col(offset_col)).drop(
        partition_col, row_id_col, offset_col
    )


def chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split columns into chunks of whole rows, sized by the string or list lengths in the first column."""
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    sizes = length_func(columns[0]).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        yield [column[start:stop] for column in columns]
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_rows(
    func: ChunkFunction,
    inputs: Sequence[Column],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a struct column computed by ``func``, which maps chunks of ``inputs`` to one array per field."""
    limit_arrow_batch_size()
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(
                batch if isinstance(batch, tuple) else [batch], chunk_bytes
            ):
                yield to_record_batch(func(*chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and evaluate it twice.
    return arrow_udf(process_batches, spark_schema).asNondeterministic()(*inputs)


def with_mapped_columns(
    df: DataFrame,
    func: ChunkFunction,
    inputs: Sequence[Column],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the fields returned by :func:`map_rows` as columns. Only ``inputs`` are serialized to Python."""
    return with_struct_fields(
        df,
        map_rows(func, inputs, schema, chunk_bytes),
        StructType.fromDDL(schema).names,
    )


def map_chunks(
    df: DataFrame, func: ChunkFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It may return any number of rows, such as partial counts."""
    limit_arrow_batch_size()
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches):
        for batch in batches:
            for chunk in chunks(batch.columns, chunk_bytes):
                yield to_record_batch(func(*chunk), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: ChunkFunction, schema: str, n_groups: int
) -> DataFrame:
    """Map each of roughly ``n_groups`` groups to any number of rows. The caller must bound the group size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group):
        return pa.Table.from_batches([to_record_batch(func(group), arrow_schema)])

    return _repartition_and_group(df, keys, n_groups).applyInArrow(
        process_group, spark_schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: ChunkFunction,
    schema: str,
    n_groups: int,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each pair of groups, like :func:`map_groups`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_cogroup(left, right):
        return pa.Table.from_batches([to_record_batch(func(left, right), arrow_schema)])

    return (
        _repartition_and_group(left_df, keys, n_groups)
        .cogroup(_repartition_and_group(right_df, keys, n_groups))
        .applyInArrow(process_cogroup, spark_schema)
    )


def _repartition_and_group(
    df: DataFrame, keys: Sequence[str], n_groups: int
) -> GroupedData:
    # Groups are expensive relative to their size, so adaptive query execution must not coalesce their partitions.
    return (
        df.toDF(*df.columns)
        .repartition(choose_num_partitions(df.sparkSession, n_groups), *keys)
        .groupBy(*keys)
    )


def choose_num_partitions(spark: SparkSession, n_groups: int) -> int:
    """Return the session's shuffle partition count, adjusted if most would be empty or each would get many groups."""
    capped_default = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * n_groups
    )
    return max(1, capped_default, -(-n_groups // _GROUPS_PER_TASK))


def assign_block(row: Column, n_blocks: Column) -> Column:
    """Hash rows uniformly into blocks ``0`` to ``n_blocks - 1``."""
    return pmod(xxhash64(row), n_blocks)
