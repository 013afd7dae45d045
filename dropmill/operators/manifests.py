"""Manifest reports: archive integrity, storage totals, redeliveries and delivery gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lead,
    lit,
    struct,
    when,
)

from dropmill.functions import paths
from dropmill.functions.periods import period_to_month_index, month_index_to_period
from dropmill.operators.groups import connected_components, with_group_min
from dropmill.operators.routing import with_routes
from dropmill.sources.archives import select_members
from dropmill.sources.registry import Registry
from dropmill.workspace import checkpoint, materialize

# A member is a suspected zip bomb if it exceeds both this uncompressed size and this compression ratio.
ZIP_BOMB_BYTES = 100_000
ZIP_BOMB_RATIO = 100
ALL_LABEL = "(all)"
UNROUTED_LABEL = "(unrouted)"


def summarize_integrity(manifest: DataFrame) -> DataFrame:
    """Return each archive's ``status`` and, if it is readable, ``n_members`` and ``unpacked_bytes``."""
    archives = manifest.groupBy("archive_path", "period", "has_signature").agg(
        F.max("fault").alias("fault"),
        count("entry_no").alias("n_members"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("unpacked_bytes"),
    )
    is_not_zip = ~col("has_signature") & ~col("fault").eqNullSafe("no_bytes")
    fault = when(is_not_zip, "not_zip").otherwise(col("fault"))
    status = coalesce(fault, when(col("n_members") == 0, "no_members").otherwise("ok"))
    counts = [
        when(fault.isNull(), col(n)).alias(n) for n in ("n_members", "unpacked_bytes")
    ]
    return archives.select("archive_path", "period", status.alias("status"), *counts)


def find_unsafe_members(manifest: DataFrame) -> DataFrame:
    """Return members with an absolute path, path traversal or zip bomb risk, with the ``reason``."""
    member = col("member")
    size = col("size_bytes")
    reason = (
        when(paths.is_absolute(member), "absolute")
        .when(paths.has_path_traversal(member), "escapes")
        .when(
            (size > ZIP_BOMB_BYTES) & (size > ZIP_BOMB_RATIO * col("packed_bytes")),
            "swells",
        )
    )
    return (
        select_members(manifest)
        .withColumn("reason", reason)
        .where(col("reason").isNotNull())
    )


def compute_storage_totals(manifest: DataFrame, registry: Registry) -> DataFrame:
    """Count members, archives and bytes by period and keyword, with subtotals labeled ``(all)``."""
    keyword = coalesce("keyword", lit(UNROUTED_LABEL))
    per_archive = (
        with_routes(select_members(manifest), "member", registry)
        .groupBy("period", keyword.alias("keyword"), "archive_path")
        .agg(
            count("*").alias("n_members"),
            F.sum("packed_bytes").alias("packed_bytes"),
            F.sum("size_bytes").alias("unpacked_bytes"),
        )
    )
    totals = per_archive.cube("period", "keyword").agg(
        F.sum("n_members").alias("n_members"),
        count_distinct("archive_path").alias("n_archives"),
        F.sum("packed_bytes").alias("packed_bytes"),
        F.sum("unpacked_bytes").alias("unpacked_bytes"),
    )
    return totals.fillna(ALL_LABEL, ["period", "keyword"])


def find_duplicate_members(members: DataFrame) -> DataFrame:
    """Return each non-empty member that duplicates earlier content, with its first occurrence."""
    columns = "sha256", "modified_at", "archive_path", "entry_no", "period", "member"
    members = checkpoint(members.where(col("size_bytes") > 0).select(*columns))
    arrival_order = struct("modified_at", "archive_path", "entry_no", "period")
    duplicates = with_group_min(members, "sha256", arrival_order, "first").where(
        arrival_order != col("first")
    )
    return duplicates.select(
        "archive_path",
        "entry_no",
        "member",
        col("first.archive_path").alias("first_archive_path"),
        col("first.entry_no").alias("first_entry_no"),
        (col("first.period") == col("period")).alias("same_period"),
    )


def group_redelivered_archives(members: DataFrame) -> DataFrame:
    """Group archives linked, directly or transitively, by identical members that contain records.

    Each archive is linked only to the minimum archive path with the same content hash, which
    gives the same connected components as linking all pairs.
    """
    member_hashes = members.where(col("n_records") > 0).select(
        "sha256", "archive_path", "period"
    )
    member_hashes = checkpoint(member_hashes)
    edges = with_group_min(member_hashes, "sha256", col("archive_path"), "least")
    groups = connected_components(edges, "archive_path", "least").toDF(
        "archive_path", "group_path"
    )
    archives = groups.join(
        member_hashes.select("archive_path", "period").distinct(), "archive_path"
    )
    group_sizes = archives.groupBy("group_path").agg(
        count("*").alias("n_archives"),
        count_distinct("period").cast("int").alias("n_periods"),
    )
    joined = groups.join(materialize(group_sizes), "group_path")
    return joined.select("archive_path", "group_path", "n_archives", "n_periods")


def find_delivery_gaps(manifest: DataFrame, end_period: str | None) -> DataFrame:
    """Return each range of months in which an uploader sent no readable archive, from their first
    delivery through ``end_period``. The window input has one row per uploader and month.
    """
    is_readable = col("entry_no").isNull() & col("fault").isNull()
    month = col("month")
    end_exclusive = period_to_month_index(lit(end_period).cast("string")) + 1
    deliveries = (
        manifest.where(is_readable & col("uploader").isNotNull())
        .select("uploader", period_to_month_index(col("period")).alias("month"))
        .distinct()
        .withColumn(
            "next", lead(month).over(Window.partitionBy("uploader").orderBy(month))
        )
    )
    next_month = coalesce("next", end_exclusive)
    return deliveries.where(next_month > month + 1).select(
        "uploader",
        month_index_to_period(month + 1).alias("first_missing"),
        month_index_to_period(next_month - 1).alias("last_missing"),
        (next_month - month - 1).alias("n_months"),
        col("next").isNull().alias("still_open"),
    )
