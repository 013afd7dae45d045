"""Queries on archive contents: manifests, integrity checks, duplicate deliveries and extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dropmill.operators import figures, manifests, nesting, observations, routing
from dropmill.plans import extract, salvage
from dropmill.plans.intake import Intake, find_contained_members
from dropmill.plans.landing_tables import LandingTables
from dropmill.sinks.reports import build_report_rows, write_report
from dropmill.sources import landing
from dropmill.sources.archives import inspect_archives, select_members
from dropmill.sources.folders import list_files, with_digests
from dropmill.sources.registry import make_string_fields
from dropmill.sources.snapshot import Snapshot
from dropmill.workspace import checkpoint

RESIDENTS_BY_YEAR_SQL = """
    SELECT period, year, count(*) AS n_records, count(DISTINCT number) AS n_areas,
           count(DISTINCT archive_path) AS n_archives
    FROM {population}
    WHERE series = :series AND year RLIKE r'\\A[0-9]{{4}}\\z'
    GROUP BY period, year
"""
RECORDS_BY_MEMBER_SQL = """
    SELECT period, archive_path, entry_no, member, count(*) AS n_records, count(DISTINCT fields[0]) AS n_areas
    FROM {records}
    WHERE keyword = :keyword
    GROUP BY period, archive_path, entry_no, member
"""


def _load_manifest(
    snapshot: Snapshot, *columns: str, digest: bool = False
) -> DataFrame:
    archives_df = snapshot.archives().select(
        "archive_path", "period", *columns, "content"
    )
    return inspect_archives(archives_df, digest)


def _load_usable_members(
    snapshot: Snapshot, *columns: str, digest: bool = False
) -> DataFrame:
    manifest_df = _load_manifest(snapshot, *columns, digest=digest)
    return routing.usable(routing.classify_members(manifest_df, snapshot.registry))


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of all readable archives and write a report of the unreadable archives."""
    snapshot = Snapshot(spark, folder)
    manifest_df = checkpoint(_load_manifest(snapshot))
    write_report(
        build_report_rows(manifest_df, col("fault"), "archive_path"),
        snapshot.location("manifest"),
    )
    columns = "entry_no", "member", "size_bytes", "packed_bytes", "crc32"
    return select_members(manifest_df).select("period", "archive_path", *columns)


def archive_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check the integrity of every archive before a run, with the failure reason for unusable ones."""
    return manifests.summarize_integrity(_load_manifest(Snapshot(spark, folder)))


def unsafe_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find members that pose a path traversal or zip bomb risk, without writing anything."""
    unsafe_df = manifests.find_unsafe_members(_load_manifest(Snapshot(spark, folder)))
    return unsafe_df.select(
        "archive_path", "entry_no", "member", "size_bytes", "reason"
    )


def unrouted_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find unrouted members that would fail a strict run, with a hint for case-only mismatches."""
    snapshot = Snapshot(spark, folder)
    unrouted_df = routing.find_unrouted_members(
        _load_manifest(snapshot), snapshot.registry
    )
    return unrouted_df.select(
        "period", "archive_path", "entry_no", "member", "size_bytes", "hint"
    )


def last_writer_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Report which member is kept and how much is lost if a keyword's members overwrite each other."""
    last_writers_df = routing.find_last_writers(
        _load_usable_members(Snapshot(spark, folder), "dir_name")
    )
    columns = "archive_path", "entry_no", "member", "n_members", "n_kept", "n_lost"
    return last_writers_df.select("dir_name", "keyword", *columns)


def storage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum compressed and uncompressed sizes by month and dataset, for planning extraction capacity."""
    snapshot = Snapshot(spark, folder)
    return manifests.compute_storage_totals(_load_manifest(snapshot), snapshot.registry)


def redelivered_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find byte-identical duplicates of earlier members, which would be double-counted in a union."""
    return manifests.find_duplicate_members(
        _load_usable_members(Snapshot(spark, folder), "modified_at", digest=True)
    )


def redelivery_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group archives linked by duplicate members, so they can be reviewed or rolled back together."""
    return manifests.group_redelivered_archives(
        _load_usable_members(Snapshot(spark, folder), digest=True)
    )


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of months in which an uploader delivered no readable archive."""
    snapshot = Snapshot(spark, folder)
    latest_dir = landing.get_latest_directory(snapshot.table("landing_dirs"))
    return manifests.find_delivery_gaps(
        _load_manifest(snapshot, "uploader"), latest_dir and latest_dir.period
    )


def nested_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in nested archives, which conversion jobs do not read."""
    snapshot = Snapshot(spark, folder)
    return nesting.list_nested_members(snapshot.archives(), snapshot.registry)


def archive_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the intact members of truncated or corrupt archives into a separate folder."""
    snapshot = Snapshot(spark, folder)
    return salvage.salvage_archives(
        snapshot.archives(), snapshot.location("salvage")
    ).drop("written")


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every archive into its own folder and return each file's size and hash as read back."""
    snapshot = Snapshot(spark, folder)
    output_dirs = snapshot.location("extracted"), snapshot.location("reports")
    extracted_df = extract.extract_all(spark, snapshot.restore_landing(), *output_dirs)
    columns = "period", "archive_path", "member", "size_bytes"
    written_df = extracted_df.select(*columns, col("target").alias("location"))
    return with_digests(written_df).select(*columns, "sha256")


def extract_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the latest directory into its month's folder and list the resulting files."""
    snapshot = Snapshot(spark, folder)
    extract_dir = snapshot.location("extracted")
    extracted_df = extract.extract_latest(
        spark, snapshot.restore_landing(), extract_dir, snapshot.location("reports")
    )
    listing_df = with_digests(list_files(spark, extract_dir))
    listing_df = listing_df.join(
        extracted_df.select("path", "n_sources"), "path", "left"
    )
    return listing_df.select("path", "size_bytes", "sha256", "n_sources")


def query_archives_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """Count the residents records of all months by running SQL directly on the archives."""
    snapshot = Snapshot(spark, folder)
    intake = Intake.of_all(spark, snapshot.restore_landing(), snapshot.registry)
    population_df = intake.table(
        observations.KEYWORD, make_string_fields(observations.COLUMNS)
    )
    return spark.sql(
        RESIDENTS_BY_YEAR_SQL,
        {"series": figures.RESIDENTS_SERIES},
        population=population_df,
    )


def archive_source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Count records and areas per Population member with SQL, using filter pushdown to skip other members."""
    snapshot = Snapshot(spark, folder)
    tables = LandingTables(spark, snapshot.restore_landing(), snapshot.registry)
    return tables.sql(RECORDS_BY_MEMBER_SQL, keyword=observations.KEYWORD)


def contained_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find members with at least 80% of their distinct lines in another same-keyword member, with the best match."""
    snapshot = Snapshot(spark, folder)
    contained_df = find_contained_members(
        Intake.of_all(spark, snapshot.restore_landing(), snapshot.registry)
    )
    count_columns = ["n_lines", "n_containers"]
    match_columns = ["container_path", "container_entry_no", "n_shared"]
    return contained_df.select(
        "archive_path", "entry_no", "keyword", *count_columns, *match_columns
    )
