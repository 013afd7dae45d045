"""Landing zone reports based on paths and timestamps only, without reading file contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from dropmill.functions import paths
from dropmill.functions.periods import (
    period_start_date,
    extract_period,
    extract_valid_period,
)
from dropmill.sources import landing
from dropmill.workspace import collect_bounded


def _is_latest(dir_name: Column, directories: DataFrame) -> Column:
    latest = landing.get_latest_directory(directories)
    return lit(False) if latest is None else dir_name == latest.dir_name


def summarize_monthly_directories(
    directories: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the ``month``, file count, total size and ``is_latest`` flag of each directory with a period."""
    dir_totals = files.groupBy(paths.top_level_dir(col("path")).alias("dir_name")).agg(
        count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )
    return (
        landing.with_period(directories)
        .join(dir_totals, "dir_name", "left")
        .select(
            "dir_name",
            "period",
            period_start_date(col("period")).alias("month"),
            coalesce("n_files", lit(0)).alias("n_files"),
            coalesce("total_bytes", lit(0)).alias("total_bytes"),
            _is_latest(col("dir_name"), directories).alias("is_latest"),
        )
    )


def extract_path_periods(files: DataFrame) -> DataFrame:
    """Extract the periods from each path that contains one.

    ``misfiled`` is true when the periods in the file name and the directory name differ.
    """
    path = col("path")
    periods = files.select(
        path,
        extract_period(path).alias("period"),
        period_start_date(extract_period(path)).alias("month"),
        extract_period(paths.top_level_dir(path)).alias("dir_period"),
        extract_period(paths.base_name(path)).alias("name_period"),
    )
    is_misfiled = coalesce(col("dir_period") != col("name_period"), lit(False))
    return periods.where(col("period").isNotNull()).withColumn("misfiled", is_misfiled)


def explain_file_selection(directories: DataFrame, files: DataFrame) -> DataFrame:
    """Label each file as ``selected`` by the monthly run, or with the first reason it is skipped."""
    path = col("path")
    dir_name = paths.top_level_dir(path)
    has_valid_period = dir_name.isin(
        landing.collect_directory_names(
            landing.filter_valid_period_directories(directories)
        )
    )
    selection_status = (
        when(dir_name.isNull(), "in_root")
        .when(~has_valid_period, "undated")
        .when(paths.path_depth(path) > 1, "in_subfolder")
        .when(~path.endswith(paths.ARCHIVE_SUFFIX), "not_zip")
        .when(_is_latest(dir_name, directories), "selected")
        .otherwise("older")
    )
    period = when(has_valid_period, extract_period(dir_name))
    return files.select(
        path, "size_bytes", period.alias("period"), selection_status.alias("verdict")
    )


def late_archives(directories: DataFrame, archives: DataFrame) -> DataFrame:
    """Return archives that arrived when a later directory already existed, with ``overtaken_by``
    and ``late_seconds``. A run that reads only the latest directory never picks them up.

    The earliest-created successor of each directory is computed on the directory listing, which
    has about one row per month. The archives then need only one equi-join.
    """
    later_dirs_window = Window.orderBy("period", "dir_name").rowsBetween(
        1, Window.unboundedFollowing
    )
    age = lit("1970-01-01").cast("timestamp_ntz") - col("created_at")
    successor = F.max(struct(age, "dir_name", "created_at")).over(later_dirs_window)
    superseded_dirs = landing.filter_valid_period_directories(directories).select(
        "dir_name",
        successor["dir_name"].alias("overtaken_by"),
        successor["created_at"].alias("since"),
    )
    late_archives = archives.join(superseded_dirs, "dir_name").where(
        col("since") <= col("modified_at")
    )
    delay = col("modified_at") - col("since")
    return late_archives.withColumn("late_seconds", delay.cast("bigint")).drop("since")


def filter_latest_snapshot(df: DataFrame, column: str = "period") -> DataFrame:
    """Return the rows for the latest valid period in ``column``.

    The period is resolved from the column's few distinct values. The filter then uses literals,
    so it is pushed down to the scan, which can skip the other periods.
    """
    periods = (
        df.select(column).distinct().select(column, extract_valid_period(col(column)))
    )
    valid_periods = [
        row for row in collect_bounded(periods, f"values of {column}") if row[1]
    ]
    latest = max((period for _, period in valid_periods), default=None)
    return df.where(
        col(column).isin([value for value, period in valid_periods if period == latest])
    )
