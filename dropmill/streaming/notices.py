"""Stream a landing zone through a table of arrival notifications, one per archive.

Spark's file source would skip empty archives and those whose name starts with ``_`` or ``.``.
Instead, the zone is listed as in a batch run, and the stream reads the table of discovered archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropmill import storage
from dropmill.sources import landing
from dropmill.workspace import read_table

NOTIFICATION_SCHEMA = (
    "archive_path string, period string, location string, size_bytes bigint,"
    " modified_at timestamp_ntz"
)


def write_archive_notifications(
    spark: SparkSession, root: str, notifications_path: str
) -> None:
    """Append a notification for each newly discovered archive, across all months.

    Senders must upload under a temporary name and then rename, or a partially written archive may be picked up.
    """
    storage.make_folder(notifications_path)
    existing_df = read_table(spark, notifications_path, NOTIFICATION_SCHEMA)
    archives_df = landing.list_all_archives(spark, root).select(existing_df.columns)
    new_df = archives_df.join(existing_df, "archive_path", "left_anti")
    new_df.hint("rebalance").write.mode("append").parquet(notifications_path)


def read_notification_stream(spark: SparkSession, notifications_path: str) -> DataFrame:
    """Read the notifications as a stream, with the schema that the archive streaming jobs expect."""
    return spark.readStream.schema(NOTIFICATION_SCHEMA).parquet(
        storage.literal_glob(notifications_path)
    )
