"""Read the landing zone, where senders upload archives into one directory per delivery month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from dropmill import storage
from dropmill.functions import paths
from dropmill.functions.periods import (
    is_valid_period,
    extract_period,
    extract_valid_period,
)
from dropmill.sources.folders import list_files
from dropmill.workspace import collect_bounded, create_local_df


def list_directories(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``dir_name`` of every directory directly under the root, including empty ones."""
    return create_local_df(
        spark, [(name,) for name in storage.list_subfolders(root)], "dir_name string"
    )


def with_period(directories: DataFrame) -> DataFrame:
    """Extract ``period`` from each directory name, without validating it, and drop directories that have none."""
    parsed_directories = directories.withColumn(
        "period", extract_period(col("dir_name"))
    )
    return parsed_directories.where(col("period").isNotNull())


def filter_valid_period_directories(directories: DataFrame) -> DataFrame:
    return with_period(directories).where(is_valid_period(col("period")))


def filter_invalid_period_directories(directories: DataFrame) -> DataFrame:
    return with_period(directories).where(~is_valid_period(col("period")))


def get_latest_directory(directories: DataFrame) -> Row | None:
    """Return ``dir_name`` and ``period`` of the directory with the latest valid period, breaking ties by greatest name.

    An empty directory still counts, because falling back to an earlier one would republish an old month.
    """
    sorted_directories = filter_valid_period_directories(directories).orderBy(
        desc("period"), desc("dir_name")
    )
    return sorted_directories.select("dir_name", "period").first()


def collect_directory_names(directories: DataFrame) -> list[str]:
    return [
        row.dir_name
        for row in collect_bounded(directories.select("dir_name"), "directories")
    ]


def is_archive_path(path: Column) -> Column:
    """Check whether a path is a ``.zip`` file directly inside a top-level directory."""
    return path.endswith(paths.ARCHIVE_SUFFIX) & (paths.path_depth(path) == 1)


def _filter_archive_files(files: DataFrame) -> DataFrame:
    dir_name = paths.top_level_dir(col("path"))
    return (
        files.where(is_archive_path(col("path")))
        .withColumns({"dir_name": dir_name, "period": extract_valid_period(dir_name)})
        .where(col("period").isNotNull())
        .withColumnRenamed("path", "archive_path")
    )


def select_archives(files: DataFrame, directories: DataFrame) -> DataFrame:
    """Filter batch or streaming ``files`` to the archives in those ``directories`` that have a valid period.

    Renames ``path`` to ``archive_path`` and adds ``dir_name`` and ``period``. The directories are
    applied as a filter rather than a join to avoid shuffling the archive contents.
    """
    dir_names = collect_directory_names(filter_valid_period_directories(directories))
    return _filter_archive_files(files).where(col("dir_name").isin(dir_names))


def list_archives(
    spark: SparkSession, root: str, dir_names: Sequence[str]
) -> DataFrame:
    """Like :func:`select_archives`, but list the archives from storage. Only ``dir_names`` are listed."""
    return _filter_archive_files(list_files(spark, root, dir_names, recursive=False))


def list_all_archives(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`list_archives` on every directory that has a valid period."""
    return list_archives(
        spark,
        root,
        collect_directory_names(
            filter_valid_period_directories(list_directories(spark, root))
        ),
    )
