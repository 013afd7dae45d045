"""Streaming jobs that convert and deduplicate incoming archives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from dropmill import storage
from dropmill.operators.packing import pack_into_bins, range_join_owners
from dropmill.operators.records import format_fields, read_records
from dropmill.operators.routing import MEMBER_ORDER
from dropmill.plans.intake import Intake, list_datasets
from dropmill.sinks.datasets import DATASET_KEYS, write_datasets
from dropmill.sinks.layout import (
    build_partitioned_layout,
    parse_partition_value,
    require_layout,
)
from dropmill.sources.blocks import LARGE_FILE_BYTES, read_blocks, stream_blocks
from dropmill.sources.folders import with_digests
from dropmill.sources.lines import file_part, read_lines
from dropmill.sources.registry import Entry, Registry
from dropmill.streaming.batches import append_batch, on_each_batch, read_batches
from dropmill.streaming.notices import (
    write_archive_notifications,
    read_notification_stream,
)
from dropmill.tasks import repartition_by_size
from dropmill.workspace import collect_bounded, run_concurrently, materialize

BUNDLE_KEYS = (*DATASET_KEYS, "bundle")
# At this size, only members that are too large for a single task get a dedicated bundle.
BUNDLE_BYTES = 2 * LARGE_FILE_BYTES
LINEAGE_FOLDER = "_archives"
_LINEAGE_SCHEMA = "period string, keyword string, bundle string, archive_path string, entry_no int, first_line bigint, n_lines bigint"

UPLOAD_KEYS = ["period", "sha256"]
_UPLOAD_STATS_SCHEMA = (
    "period string, sha256 string, n_copies bigint, first_at timestamp_ntz,"
    " last_at timestamp_ntz, archive_path string"
)


def convert_arrivals(
    archives: DataFrame,
    registry: Registry,
    output: str,
    quarantine: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Append each incoming archive's records exactly once to the dataset for its period and keyword.

    ``archives`` is a stream of arrival notifications with ``archive_path``, ``period``, ``location``
    and ``size_bytes``. Output lines match those of the batch job. Each micro-batch packs a dataset's members into
    *bundles*: folders with one file of up to :data:`BUNDLE_BYTES`, or with the part files of one large member. A
    replayed batch overwrites its own bundles. The ``_archives`` lineage table in ``output`` maps line ranges to
    their source archives.
    """
    require_layout(output, build_partitioned_layout(BUNDLE_KEYS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        intake = Intake.of(batch_df, registry)

        def write_bundles() -> None:
            members = _assign_bundles(intake.members, batch_id)
            lineage_df = members.select(
                *(column.split()[0] for column in _LINEAGE_SCHEMA.split(","))
            )
            append_batch(lineage_df, storage.join(output, LINEAGE_FOLDER), batch_id)
            read_rows = partial(_read_bundle_rows, members)
            write_datasets(
                spark,
                output,
                registry,
                list_datasets(members),
                read_rows,
                BUNDLE_KEYS,
                order="line_no",
            )

        run_concurrently(
            spark,
            [
                write_bundles,
                partial(append_batch, intake.set_aside, quarantine, batch_id),
            ],
        )

    return on_each_batch(archives, checkpoint, process_batch)


def _assign_bundles(members: DataFrame, batch_id: int) -> DataFrame:
    non_empty_df = members.where(col("n_records") > 0).withColumn(
        "origin", struct(*MEMBER_ORDER)
    )
    packed_df = pack_into_bins(
        non_empty_df,
        DATASET_KEYS,
        "origin",
        ["size_bytes", "n_records"],
        lit(0),
        BUNDLE_BYTES,
    )
    bundle_cols = {
        "bundle": concat_ws("-", lit(f"batch-{batch_id}"), "bin"),
        "first_line": col("n_records_before") + 1,
        "n_lines": col("n_records"),
    }
    return materialize(packed_df.withColumns(bundle_cols))


def _read_bundle_rows(members: DataFrame, entry: Entry) -> DataFrame:
    """Read a dataset's members in the tasks that write their bundles, to avoid shuffling the records."""
    dataset_members = members.where(col("keyword") == entry.keyword)
    keep_cols = [*BUNDLE_KEYS, "first_line"]
    small_member_blocks = stream_blocks(
        repartition_by_size(
            dataset_members.where("NOT alone"), col("size_bytes"), BUNDLE_KEYS
        ),
        keep_cols,
    )
    records = read_records(
        small_member_blocks.union(
            read_blocks(dataset_members.where("alone"), keep_cols)
        )
    )
    line_no = col("first_line") + col("record_no") - 1
    return records.withColumns(
        {"line_no": line_no, "values": array(*format_fields(entry))}
    )


def convert_new_archives(
    spark: SparkSession, landing: str, registry: Registry, output: str, state: str
) -> None:
    """Run :func:`convert_arrivals` on archives that have landed since the last call, and block until done.

    The ``notices``, ``quarantine`` and ``checkpoint`` folders are created under ``state``.
    """
    notifications_path, quarantine, checkpoint = (
        storage.join(storage.absolute(state), name)
        for name in ("notices", "quarantine", "checkpoint")
    )
    require_layout(output, build_partitioned_layout(BUNDLE_KEYS))
    write_archive_notifications(spark, landing, notifications_path)
    writer = convert_arrivals(
        read_notification_stream(spark, notifications_path),
        registry,
        output,
        quarantine,
        checkpoint,
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def read_lines_with_lineage(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines written by :func:`convert_arrivals`, each with its source ``archive_path``."""
    lineage_df = read_batches(
        spark, storage.join(output, LINEAGE_FOLDER), _LINEAGE_SCHEMA
    )
    lines = read_lines(spark, [output] if storage.is_folder(output) else [], "part-*")
    partition_cols = {
        key: parse_partition_value(file_part(index))
        for index, key in enumerate(BUNDLE_KEYS, -len(BUNDLE_KEYS) - 1)
    }
    return range_join_owners(
        lines.withColumns(partition_cols), lineage_df, BUNDLE_KEYS
    ).select(*DATASET_KEYS, "line", "archive_path")


def deduplicate_archives(
    archives: DataFrame, output: str, ledger: str, checkpoint: str
) -> DataStreamWriter:
    """Append archives to ``output``, deduplicated by period and content hash.

    Each micro-batch appends one row of statistics per distinct upload to ``ledger``, which also serves as
    the deduplication state. It is partitioned by period, and a batch reads only the periods it contains.
    Duplicates are partially aggregated before the shuffle, so a frequently resent archive is not a hot key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        upload_stats = (
            with_digests(batch_df)
            .groupBy(UPLOAD_KEYS)
            .agg(
                count("*").alias("n_copies"),
                F.min("modified_at").alias("first_at"),
                F.max("modified_at").alias("last_at"),
                F.min("archive_path").alias("archive_path"),
            )
        )
        append_batch(upload_stats, ledger, batch_id, ["period"])
        periods = [
            period
            for (period,) in collect_bounded(
                batch_df.select("period").distinct(), "periods"
            )
        ]
        history_df = read_batches(spark, ledger, _UPLOAD_STATS_SCHEMA).where(
            col("period").isin(periods)
        )
        seen_df = history_df.where(col("batch") < batch_id)
        new_df = history_df.where(col("batch") == batch_id).join(
            seen_df, UPLOAD_KEYS, "left_anti"
        )
        new_paths_df = materialize(new_df.select("archive_path", "sha256"))
        append_batch(batch_df.join(new_paths_df, "archive_path"), output, batch_id)

    return on_each_batch(archives, checkpoint, process_batch)


def read_uploads(spark: SparkSession, output: str, ledger: str) -> DataFrame:
    """Return each distinct upload with its copy count, first and last arrival times and ``passed_path``."""
    totals = (
        read_batches(spark, ledger, _UPLOAD_STATS_SCHEMA)
        .groupBy(UPLOAD_KEYS)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    deduplicated_df = read_batches(
        spark, output, "period string, sha256 string, archive_path string"
    )
    return totals.join(
        deduplicated_df.select(*UPLOAD_KEYS, col("archive_path").alias("passed_path")),
        UPLOAD_KEYS,
    )
