"""Unpack archives into the extraction zone on executors, in parallel across members."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, when

from dropmill import storage
from dropmill.functions import paths
from dropmill.operators import routing
from dropmill.operators.groups import keep_last
from dropmill.plans.intake import Intake
from dropmill.sinks.contents import write_members
from dropmill.sinks.reports import build_report_rows, write_report
from dropmill.sources.registry import Registry
from dropmill.workspace import checkpoint, get_shared_folder

UNWRITABLE = "unwritable_name"


@dataclass(frozen=True)
class ExtractionResult:
    """``files`` has one row per written file: its ``path`` in the zone, its ``target`` location,
    its source member, and ``n_sources``, the number of members that mapped to that path.
    """

    files: DataFrame
    unwritable: DataFrame


def extract_members(
    manifest: DataFrame, zone: str, flat: bool = False
) -> ExtractionResult:
    """Copy the bytes of every safe member, regardless of file type, overwriting existing files.

    Files are written to ``<period>/<directory>/<archive>/<member>``, or with ``flat`` to
    ``<period>/<member>``. Members are deduplicated by path before writing, keeping the last
    by archive and entry, so the result doesn't depend on task timing.
    """
    dir_columns = ["period"] if flat else ["period", "archive_path"]
    path = concat_ws("/", *dir_columns, paths.normalize_path(col("member")))
    columns = (
        *routing.MEMBER_ORDER,
        "period",
        "member",
        "location",
        "size_bytes",
        "draft",
    )
    candidates = routing.filter_extractable(manifest).select(
        path.alias("path"), *columns
    )
    deduplicated = keep_last(
        candidates, ["path"], routing.MEMBER_ORDER, count("*").alias("n_sources")
    )
    results = write_members(checkpoint(deduplicated), zone)
    unwritable = build_report_rows(
        results, when(~col("written"), UNWRITABLE), "archive_path"
    )
    return ExtractionResult(
        results.where("written").drop("written", "draft"), unwritable
    )


def _extract(intake: Intake, zone: str, reports: str | None, flat: bool) -> DataFrame:
    extraction = extract_members(intake.manifest, zone, flat)
    skipped = intake.set_aside.where(~col("reason").isin(routing.NON_FATAL_REASONS))
    write_report(
        skipped.union(extraction.unwritable),
        reports or get_shared_folder(skipped.sparkSession),
    )
    return extraction.files


def extract_latest(
    spark: SparkSession, landing: str, zone: str, reports: str | None = None
) -> DataFrame:
    """Unpack the latest directory to ``<period>/<member>``; later members overwrite earlier ones.

    The zone holds only extracted files. The report is written under ``reports``, by default the shared folder.
    """
    with storage.scratch_folder(zone) as staging:
        return _extract(
            Intake.of_latest(spark, landing, Registry(), staging=staging),
            zone,
            reports,
            flat=True,
        )


def extract_all(
    spark: SparkSession, landing: str, zone: str, reports: str | None = None
) -> DataFrame:
    """Unpack every archive of every month into its own directory, reporting as in :func:`extract_latest`."""
    with storage.scratch_folder(zone) as staging:
        return _extract(
            Intake.of_all(spark, landing, Registry(), staging),
            zone,
            reports,
            flat=False,
        )
