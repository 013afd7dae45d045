"""Streaming jobs that load extracted files and Population rows into tables and live datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from dropmill import storage
from dropmill.operators.records import bind_schema, problem_of, read_records
from dropmill.operators.routing import with_routes
from dropmill.plans import population
from dropmill.plans.mixed import publish_stored, staged_by_keyword
from dropmill.sinks.datasets import write_delimited
from dropmill.sinks.layout import (
    build_partitioned_layout,
    format_partition_folder,
    require_layout,
)
from dropmill.sources.published import read_dataset_lines
from dropmill.sources.registry import Entry, Field, Registry
from dropmill.streaming.batches import append_batch, get_batch_folder, on_each_batch
from dropmill.workspace import collect_bounded, run_concurrently, materialize

_LIVE_PARTITION_KEYS = ("keyword", "period", "batch")


def ingest_files(
    files: DataFrame,
    fields: Sequence[Field],
    table: str,
    quarantine: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Parse the incoming files of one dataset against a declared schema.

    Valid records are appended to ``table``, partitioned by period. Malformed records are appended
    to ``quarantine`` with their raw line.
    """
    validation_error = problem_of(Registry((Entry("stream", "", tuple(fields)),)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = read_records(batch_df.select("period", "file_id", "content"))
        records = records.withColumn("keyword", lit("")).withColumn(
            "problem", validation_error
        )
        records = records.withColumn(
            "raw_line", when(col("problem").isNotNull(), col("raw_line"))
        )
        parsed_df = materialize(
            bind_schema(
                records,
                fields,
                ["period", "file_id", "record_no", "problem", "raw_line"],
            )
        )
        valid_df = parsed_df.where(col("problem").isNull()).drop("problem", "raw_line")
        malformed_df = parsed_df.where(col("problem").isNotNull())
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    append_batch,
                    valid_df.hint("rebalance", "period"),
                    table,
                    batch_id,
                    ["period"],
                ),
                partial(append_batch, malformed_df, quarantine, batch_id),
            ],
        )

    return on_each_batch(files, checkpoint, process_batch)


def _get_live_period(dataset_path: str) -> str | None:
    partitions = (
        storage.list_visible_subfolders(dataset_path)
        if storage.is_folder(dataset_path)
        else []
    )
    return max(
        (unquote(partition.partition("=")[2]) for partition in partitions), default=None
    )


def _swap_live_datasets(
    records: DataFrame, registry: Registry, root: str, datasets: Sequence[Row]
) -> None:
    with storage.scratch_folder(root) as staging:
        publish_stored(
            records, registry, staging, _LIVE_PARTITION_KEYS, expected=datasets
        )
        for folder in (
            format_partition_folder("keyword", dataset.keyword) for dataset in datasets
        ):
            # Overwrite the folder with an empty DataFrame to drop the previous period.
            write_delimited(
                records.select("batch", "period").limit(0),
                storage.join(root, folder),
                ["period"],
            )
            for path, entry in storage.list_folder(
                storage.join(staging, folder), recursive=True
            ):
                if entry.is_file:
                    storage.move(
                        storage.join(staging, folder, path),
                        storage.join(root, folder, path),
                    )


def maintain_latest_snapshot(
    files: DataFrame, registry: Registry, root: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain one dataset per keyword, containing the latest period seen so far.

    The first batch of a newer period is written to a staging folder before it replaces the keyword's entire
    folder. Readers therefore never see two periods at once, and a failed write leaves the previous period
    live. The live period is determined from the partition folder names.
    """
    require_layout(root, build_partitioned_layout(_LIVE_PARTITION_KEYS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        keyword_col = col("keyword")
        period_col = col("period")
        routed_df = with_routes(batch_df, "path", registry).dropna(subset="keyword")
        datasets = []
        swap_keywords = []
        is_latest = lit(False)
        for keyword, latest_period in collect_bounded(
            routed_df.groupBy(keyword_col).agg(F.max(period_col)), "keywords"
        ):
            live_period = _get_live_period(
                storage.join(root, format_partition_folder("keyword", keyword))
            )
            if live_period is None or latest_period >= live_period:
                datasets.append(
                    Row(keyword=keyword, period=latest_period, batch=str(batch_id))
                )
                is_latest |= (keyword_col == keyword) & (period_col == latest_period)
            if live_period is not None and latest_period > live_period:
                swap_keywords.append(keyword)
        records = read_records(routed_df.where(is_latest)).withColumn(
            "batch", lit(str(batch_id))
        )
        with staged_by_keyword(
            records.select(*_LIVE_PARTITION_KEYS, "fields")
        ) as staged_df:
            append_datasets = [
                row for row in datasets if row.keyword not in swap_keywords
            ]
            publish_stored(
                staged_df.where(~keyword_col.isin(swap_keywords)),
                registry,
                root,
                _LIVE_PARTITION_KEYS,
                expected=append_datasets,
            )
            if swap_keywords:
                _swap_live_datasets(
                    staged_df.where(keyword_col.isin(swap_keywords)),
                    registry,
                    root,
                    [row for row in datasets if row not in append_datasets],
                )

    return on_each_batch(files, checkpoint, process_batch)


def read_live_lines(
    spark: SparkSession, root: str, with_blank: bool = False
) -> DataFrame:
    """Read ``keyword``, ``period`` and ``line`` from the live datasets."""
    return read_dataset_lines(
        spark, root, _LIVE_PARTITION_KEYS, with_blank=with_blank
    ).drop("batch")


def upsert_population(
    rows: DataFrame, table: str, quarantine: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert a stream of Population rows into the table of current observations."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_table = population.open_current_table(batch_df.sparkSession, table)
        population.upsert(
            current_table, batch_df, get_batch_folder(quarantine, batch_id)
        )

    return on_each_batch(rows, checkpoint, process_batch)
