"""Read snapshots, which store an installation's zones as Parquet tables with one row per file or line.

Reports read the tables directly. For jobs that operate on folders, the zones are restored unchanged
into a working folder, so the jobs can be tested on a copy of production data without affecting production.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from dropmill import storage
from dropmill.functions.paths import top_level_dir
from dropmill.sinks.contents import write_contents
from dropmill.sinks.files import publish_files
from dropmill.sources import landing
from dropmill.sources.registry import Registry, get_latest_valid_document
from dropmill.workspace import collect_bounded, create_temp_folder, read_table

_DELIVERED_ROWS_SCHEMA = (
    "load_id bigint, line_no bigint, period string, received_at timestamp_ntz, number string,"
    " year string, series string, value string, footnotes string, source string"
)
SCHEMAS = {
    "landing_dirs": "dir_name string, created_at timestamp_ntz",
    "landing_files": (
        "path string, uploader string, modified_at timestamp_ntz, size_bytes bigint, content binary"
    ),
    "schema_docs": "version_id bigint, saved_at timestamp_ntz, document string",
    "extracted_files": (
        "file_id bigint, period string, path string, extracted_at timestamp_ntz, content binary"
    ),
    "edited_files": "file_id bigint, period string, path string, content binary",
    "staged_files": "period string, keyword string, file_name string, content string",
    "published_lines": (
        "period string, keyword string, line_no bigint, published_at timestamp_ntz, line string"
    ),
    "population_rows": _DELIVERED_ROWS_SCHEMA,
    "reviewed_rows": _DELIVERED_ROWS_SCHEMA,
    "load_reviews": "load_id bigint, faulty boolean",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Up to this size, reading a table in a single task is faster than repartitioning it.
_SINGLE_TASK_MAX_BYTES = 512 << 10
# Above this many bytes per core, Spark's own input splitting provides enough parallelism.
_SPLIT_BYTES = 32 << 20


class Snapshot:
    """Access to the ``<folder>/<name>.parquet`` tables, with a dedicated working folder for jobs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _table_location(self, name: str) -> str:
        return storage.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._table_location(name), SCHEMAS[name])

    def spread_table(self, name: str) -> DataFrame:
        """Read a table whose rows are expensive to process, repartitioning it if its size suggests
        too few row groups to use every core. Large tables are never repartitioned."""
        location = self._table_location(name)
        n_cores = self.spark.sparkContext.defaultParallelism
        if storage.is_folder(location):
            n_bytes = sum(
                entry.size or 0 for _, entry in storage.list_folder(location, True)
            )
        else:
            n_bytes = storage.info(location).size or 0
        if _SINGLE_TASK_MAX_BYTES < n_bytes < n_cores * _SPLIT_BYTES:
            return self.table(name).repartition(
                min(n_cores, n_bytes // _SINGLE_TASK_MAX_BYTES + 1)
            )
        return self.table(name)

    @cached_property
    def registry(self) -> Registry:
        """The latest valid registry."""
        return Registry.parse(get_latest_valid_document(self.table("schema_docs")))

    def archives(self) -> DataFrame:
        """Return the archives, including their content, from all directories that have a valid period."""
        return landing.select_archives(
            self.spread_table("landing_files"), self.table("landing_dirs")
        )

    def extracted(self) -> DataFrame:
        """Return all extracted files with their content and ``keyword``, which is null for unrouted files."""
        files = self.spread_table("extracted_files")
        return files.withColumn("keyword", self.registry.route(col("path")))

    def routed(self, keyword: str | None = None) -> DataFrame:
        """Return the extracted files routed to ``keyword``, or all routed files if it is ``None``."""
        keyword_col = col("keyword")
        return self.extracted().where(
            keyword_col.isNotNull() if keyword is None else keyword_col == keyword
        )

    @cached_property
    def _work(self) -> str:
        return create_temp_folder(self.spark, "run")

    def location(self, name: str) -> str:
        """Return the path of ``name`` inside the working folder."""
        return storage.join(self._work, name)

    def restore_registry(self) -> str:
        location = self.location("schemas.json")
        storage.write_bytes(
            location, get_latest_valid_document(self.table("schema_docs")).encode()
        )
        return location

    def restore_landing(self) -> str:
        """Restore the landing zone with the directories listed in ``landing_dirs``, and return its root."""
        root = self.location("landing")
        dir_names = landing.collect_directory_names(self.table("landing_dirs"))
        directory = top_level_dir(col("path"))
        files = self.spread_table("landing_files").where(
            directory.isNull() | directory.isin(dir_names)
        )
        write_contents(files, col("path"), root)
        for name in dir_names:
            storage.make_folder(storage.join(root, name))
        return root

    def restore_arrivals(self) -> DataFrame:
        """Restore the landing zone and return its files with their arrival times and a
        ``location`` column in place of ``content``."""
        location = concat(lit(f"{self.restore_landing()}/"), "path")
        return (
            self.table("landing_files").drop("content").withColumn("location", location)
        )

    def restore_output(self) -> str:
        root = self.location("output")
        publish_files(self.table("published_lines"), "line_no", root)
        return root

    def restore_staging(self, root: str) -> list[tuple[str, str]]:
        """Restore the staging directories under ``root`` and return their ``(period, keyword)`` pairs."""
        files = self.spread_table("staged_files")
        write_contents(files, concat_ws("/", "period", "keyword", "file_name"), root)
        directories = self.table("staged_files").select("period", "keyword").distinct()
        return [
            tuple(row) for row in collect_bounded(directories, "staging directories")
        ]
