"""Pipe-delimited datasets, partitioned by period and keyword, with a header in every part file.

This is the default output. Every task writes its own part file, so no sort or shuffle is needed::

    <root>/delivery_period=2024-12/delivery_keyword=Housing/part-00000-....csv
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from dropmill import storage
from dropmill.functions.quoting import PIPE_QUOTING, QuoteConfig
from dropmill.functions.text import PIPE, to_pipe_delimited, prepare_for_csv_writer
from dropmill.sinks.layout import build_partitioned_layout, require_layout
from dropmill.sinks.metrics import MetricsCollector
from dropmill.sources.registry import Entry, Registry
from dropmill.workspace import run_concurrently, create_local_df, materialize

DATASET_KEYS = ("period", "keyword")


def get_value_columns(entry: Entry) -> list[Column]:
    """Return the elements of the ``values`` array, one column per field of the entry."""
    return [col("values")[i] for i in range(len(entry.fields))]


@cache
def header_of(registry: Registry, quoting: QuoteConfig = PIPE_QUOTING) -> Column:
    """Return a column with the header line for each row's ``keyword``."""

    def build_header(entry: Entry) -> Column:
        return to_pipe_delimited(
            [lit(name) for name in entry.columns or [""]], **quoting.writer_options
        )

    return registry.per_keyword(build_header, "string")


def build_header_lines(
    spark: SparkSession,
    registry: Registry,
    datasets: Sequence[Row],
    quoting: QuoteConfig = PIPE_QUOTING,
) -> DataFrame:
    """Return the ``period``, ``keyword`` and header ``line`` of each dataset."""
    for row in datasets:
        registry.datasets[row.keyword].require_table()
    keys = [(row.period, row.keyword) for row in datasets]
    table = create_local_df(spark, keys, "period string, keyword string")
    return table.withColumn("line", header_of(registry, quoting))


def write_delimited(
    table: DataFrame, location: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write a table as pipe-delimited text with headers, overwriting the target directory.

    ``options`` are passed to Spark's CSV writer and override the defaults.
    """
    defaults = {"sep": PIPE, "header": True, "partitionOverwriteMode": "static"}
    writer = table.write.mode("overwrite").options(**{**defaults, **options})
    writer.partitionBy(*partition_by).csv(location)


def _write_single_column(
    table: DataFrame, root: str, partition_by: Sequence[str], quoting: QuoteConfig
) -> None:
    """Write a single-column table as text, because Spark's CSV writer drops a record that is a single null."""
    n_tasks = table.sparkSession.sparkContext.defaultParallelism
    column_name = table.columns[0]
    task_id = (spark_partition_id() % n_tasks).alias("task")
    line = to_pipe_delimited([col("value")], **quoting.writer_options).alias("line")
    header = to_pipe_delimited([lit(column_name)], **quoting.writer_options)
    row_id = monotonically_increasing_id().alias("row")
    lines = materialize(
        table.toDF("value", *partition_by).select(*partition_by, task_id, row_id, line)
    )
    headers = (
        lines.select(*partition_by, "task").distinct().select("*", lit(-1), header)
    )
    parts = (
        lines.union(headers)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions(*partition_by, "row")
    )
    writer = (
        parts.select(*partition_by, "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.option("maxRecordsPerFile", 0).partitionBy(*partition_by).text(root)


def write_datasets(
    spark: SparkSession,
    root: str,
    registry: Registry,
    datasets: Sequence[Row],
    get_rows: Callable[[Entry], DataFrame],
    keys: Sequence[str] = DATASET_KEYS,
    quoting: QuoteConfig = PIPE_QUOTING,
    meter: MetricsCollector | None = None,
    order: str | None = None,
) -> None:
    """Overwrite the partitions of the listed datasets, leaving all others unchanged.

    Each row of ``datasets`` has ``n_records`` and the ``keys``, or a prefix of them. ``get_rows`` returns
    the rows of one keyword: ``keys`` and the ``values`` array. There is one write per keyword, regardless
    of its number of months and files. Spark stages the output and replaces the partitions only on success.
    ``meter`` collects metrics on the input of each write. If ``order`` is set, each task writes one part file
    per partition directory, sorted by that column.
    """
    partition_by = require_layout(root, build_partitioned_layout(keys))
    aliased_keys = [
        col(key).alias(partition_name)
        for key, partition_name in zip(keys, partition_by)
    ]
    entries = {
        row.keyword: registry.datasets[row.keyword].require_table() for row in datasets
    }

    def get_partition_column(entry: Entry, key: str) -> Column:
        """Return the partition column, as a literal if it has only one value so the writer can skip sorting by it."""
        values = {
            row[key] for row in datasets if row.keyword == entry.keyword and key in row
        }
        return lit(values.pop()) if len(values) == 1 and order is None else col(key)

    def write(entry: Entry) -> None:
        columns = *prepare_for_csv_writer(get_value_columns(entry)), *(
            get_partition_column(entry, key) for key in keys
        )
        rows = (
            get_rows(entry)
            if order is None
            else get_rows(entry).sortWithinPartitions(*keys, order)
        )
        table = rows.select(*columns).toDF(*entry.columns, *partition_by)
        table = table if meter is None else meter.watch_table(table, entry)
        if len(entry.fields) == 1:
            _write_single_column(table, root, partition_by, quoting)
        else:
            options = quoting.writer_options | (
                {} if order is None else {"maxRecordsPerFile": 0}
            )
            write_delimited(
                table, root, partition_by, partitionOverwriteMode="dynamic", **options
            )

    def write_headers(empty_partitions: list[tuple]) -> None:
        table = create_local_df(
            spark, empty_partitions, ", ".join(f"{key} string" for key in keys)
        )
        writer = (
            table.select(header_of(registry.only(entries), quoting), *aliased_keys)
            .coalesce(1)
            .write
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).text(root)

    non_empty_keywords = sorted({row.keyword for row in datasets if row.n_records})
    write_tasks = [partial(write, entries[keyword]) for keyword in non_empty_keywords]
    # An empty dataset must still overwrite the previously published partition.
    if empty_partitions := [
        tuple(row[key] for key in keys) for row in datasets if not row.n_records
    ]:
        write_tasks.append(partial(write_headers, empty_partitions))
    storage.make_folder(root)
    run_concurrently(spark, write_tasks)
