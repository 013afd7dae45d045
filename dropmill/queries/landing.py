"""Queries on the landing zone's contents and how the monthly run will handle them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropmill.operators import landing
from dropmill.sources.landing import select_archives
from dropmill.sources.snapshot import Snapshot


def partition_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List the monthly directories with their month and data volume, and flag the latest one."""
    snapshot = Snapshot(spark, folder)
    return landing.summarize_monthly_directories(
        snapshot.table("landing_dirs"), snapshot.table("landing_files")
    )


def period_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the month from every landing path and flag files whose name indicates a different month."""
    return landing.extract_path_periods(Snapshot(spark, folder).table("landing_files"))


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the monthly run selects each landing file, with the reason if it is skipped."""
    snapshot = Snapshot(spark, folder)
    return landing.explain_file_selection(
        snapshot.table("landing_dirs"), snapshot.table("landing_files")
    )


def late_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving archives that no monthly run reads because a later directory already existed."""
    snapshot = Snapshot(spark, folder)
    directories_df = snapshot.table("landing_dirs")
    archives_df = select_archives(snapshot.table("landing_files"), directories_df)
    late_df = landing.late_archives(directories_df, archives_df)
    return late_df.select(
        "archive_path", "period", "uploader", "overtaken_by", "late_seconds"
    )
