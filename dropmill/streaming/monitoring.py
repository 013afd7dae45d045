"""Streaming aggregations over arrivals: daily volume and upload sessions per uploader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lag,
    last_day,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import DataStreamWriter

from dropmill.functions.periods import period_start_date
from dropmill.operators.groups import keep_last
from dropmill.sinks.keyed_table import KeyedTable
from dropmill.streaming.batches import on_each_batch

SESSION_GAP_SECONDS = 30 * 60

_DAILY_TOTALS_SCHEMA = (
    "day date, period string, n_archives bigint, total_bytes bigint, max_bytes bigint"
)
_SLOT_TOTALS_SCHEMA = (
    "uploader string, slot bigint, n_files bigint, total_bytes bigint,"
    " first_at timestamp_ntz, last_at timestamp_ntz"
)


def _open_totals_table(spark: SparkSession, location: str, schema: str) -> KeyedTable:
    """Open a running totals table. ``schema`` must start with two keys and a monotonically increasing count."""
    *key_cols, count_col = [column.split()[0] for column in schema.split(",")[:3]]
    return KeyedTable(
        spark,
        location,
        schema,
        key_cols,
        lambda df: keep_last(df, key_cols, [count_col]),
    )


def _upsert_totals(
    totals: DataFrame, location: str, schema: str, checkpoint: str
) -> DataStreamWriter:
    def process_batch(updates_df: DataFrame, _: int) -> None:
        _open_totals_table(updates_df.sparkSession, location, schema).merge(updates_df)

    return on_each_batch(totals, checkpoint, process_batch).outputMode("update")


def track_arrivals(
    archives: DataFrame, table: str, checkpoint: str
) -> DataStreamWriter:
    """Aggregate archive counts and sizes by UTC arrival date and period."""
    totals = archives.groupBy(
        col("modified_at").cast("date").alias("day"), "period"
    ).agg(
        count("*").alias("n_archives"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
    )
    return _upsert_totals(totals, table, _DAILY_TOTALS_SCHEMA, checkpoint)


def read_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """Read the totals from :func:`track_arrivals`, adding ``days_late`` relative to the end of the period."""
    days_late = datediff("day", last_day(period_start_date(col("period"))))
    daily_totals = _open_totals_table(spark, table, _DAILY_TOTALS_SCHEMA).read()
    return daily_totals.withColumn("days_late", greatest(days_late, lit(0)))


def track_uploads(files: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Maintain totals per uploader and time slot, which :func:`read_sessions` merges into sessions.

    A slot is as long as the session gap, so its files always belong to the same session. Unlike session
    windows, slots are partially aggregated before the shuffle and need no watermark, so a high-volume
    uploader is not a hot key and a late file can still merge two sessions.
    """
    since_epoch = col("modified_at") - lit("1970-01-01").cast("timestamp_ntz")
    slot = floor(since_epoch.cast("decimal(20,6)") / SESSION_GAP_SECONDS).cast("bigint")
    totals = (
        files.where(col("uploader").isNotNull())
        .groupBy("uploader", slot.alias("slot"))
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
        )
    )
    return _upsert_totals(totals, table, _SLOT_TOTALS_SCHEMA, checkpoint)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Return each uploader's sessions, split on inactivity gaps of more than 30 minutes."""
    uploader_window = Window.partitionBy("uploader").orderBy("slot")
    gap = col("first_at") - lag("last_at").over(uploader_window)
    is_new_session = gap > make_dt_interval(secs=lit(SESSION_GAP_SECONDS))
    return (
        _open_totals_table(spark, table, _SLOT_TOTALS_SCHEMA)
        .read()
        .withColumn("starts", is_new_session)
        .withColumn("session", count_if("starts").over(uploader_window))
        .groupBy("uploader", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("session")
    )
