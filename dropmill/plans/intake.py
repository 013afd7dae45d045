"""The ingestion stage of every conversion: validate archives, route their members and read the records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from dropmill.errors import NoDatedDirectoryError, RejectedDeliveryError
from dropmill.operators import dialects, routing
from dropmill.operators.containment import find_containers
from dropmill.operators.dialects import Dialect
from dropmill.operators.records import bind_schema, published_line, read_records
from dropmill.sinks.datasets import DATASET_KEYS
from dropmill.sinks.reports import build_report_rows, write_report
from dropmill.sources import landing
from dropmill.sources.archives import inspect_archives
from dropmill.sources.blocks import read_blocks
from dropmill.sources.compressed import with_codecs
from dropmill.sources.registry import Field, Registry
from dropmill.workspace import checkpoint, collect_bounded

BAD_MONTH = "bad_month"


@dataclass(frozen=True)
class Intake:
    """Archives that have been validated and routed. The manifest is computed once and checkpointed."""

    registry: Registry
    manifest: DataFrame
    directories: DataFrame | None = None

    @classmethod
    def of(
        cls,
        archives: DataFrame,
        registry: Registry,
        directories: DataFrame | None = None,
        max_member_bytes: int | None = None,
        staging: str | None = None,
    ) -> Intake:
        """Validate and route ``archives``. With ``staging``, unpacked members are kept there for later extraction."""
        manifest = routing.classify_members(
            inspect_archives(archives, staging=staging), registry, max_member_bytes
        )
        return cls(
            registry,
            checkpoint(manifest) if "content" in archives.columns else manifest,
            directories,
        )

    @classmethod
    def of_latest(
        cls,
        spark: SparkSession,
        root: str,
        registry: Registry,
        max_member_bytes: int | None = None,
        staging: str | None = None,
    ) -> Intake:
        """Create an intake from the latest directory of a landing zone."""
        directories = landing.list_directories(spark, root)
        latest = landing.get_latest_directory(directories)
        if latest is None:
            raise NoDatedDirectoryError(
                f"no directory in {root} has a valid YYYY-MM in its name"
            )
        archives = landing.list_archives(spark, root, [latest.dir_name])
        return cls.of(archives, registry, directories, max_member_bytes, staging)

    @classmethod
    def of_all(
        cls,
        spark: SparkSession,
        root: str,
        registry: Registry,
        staging: str | None = None,
    ) -> Intake:
        """Create an intake from all dated directories of a landing zone."""
        archives = landing.list_all_archives(spark, root)
        return cls.of(
            archives, registry, landing.list_directories(spark, root), staging=staging
        )

    def decompressing(self, max_member_bytes: int | None = None) -> Intake:
        """Return a copy that decompresses members by file extension. Members that fail to decompress are skipped."""
        return replace(self, manifest=with_codecs(self.manifest, max_member_bytes))

    @property
    def members(self) -> DataFrame:
        """The members to convert: safe and routed, in readable archives."""
        return routing.usable(self.manifest)

    @property
    def set_aside(self) -> DataFrame:
        """Report rows for the directories, archives and members skipped as unusable."""
        rows = build_report_rows(self.manifest, col("reason"), "archive_path")
        if self.directories is None:
            return rows
        invalid_dirs = landing.filter_invalid_period_directories(self.directories)
        return rows.union(build_report_rows(invalid_dirs, lit(BAD_MONTH), "dir_name"))

    def table(self, keyword: str, fields: Sequence[Field] | None = None) -> DataFrame:
        """Read one keyword's records from the archives as a table for DataFrame or SQL queries.

        The columns are ``period``, ``archive_path`` and ``fields``, which defaults to the registry schema.
        """
        lineage_columns = ["period", "archive_path"]
        records = member_records(
            self.members.where(col("keyword") == keyword), lineage_columns
        )
        return bind_schema(
            records, fields or self.registry.datasets[keyword].fields, lineage_columns
        )

    def require_clean(self, report_dir: str) -> None:
        """Write a report of all skipped inputs and raise if anything other than macOS metadata was skipped."""
        self._require_none(col("reason") != routing.METADATA, report_dir)

    def require_no_oversized(self, report_dir: str) -> None:
        """Raise if a member exceeds the size limit, since its dataset would be published without it."""
        self._require_none(col("reason") == routing.OVERSIZED, report_dir)

    def _require_none(self, is_violation: Column, report_dir: str) -> None:
        violations = self.set_aside.where(is_violation)
        if first := violations.orderBy("path", "entry_no").first():
            detail = f"{first.reason}: {first.path} {first.member or ''}".rstrip()
            report = write_report(self.set_aside, report_dir)
            raise RejectedDeliveryError(
                f"{violations.count()} inputs can't be used, first {detail}. See {report}",
                report,
            )


def list_datasets(members: DataFrame, keys: Sequence[str] = DATASET_KEYS) -> list[Row]:
    """Return ``keys``, ``n_members`` and ``n_records`` for each dataset that the members belong to."""
    totals = count("*").alias("n_members"), F.sum("n_records").alias("n_records")
    return sorted(collect_bounded(members.groupBy(*keys).agg(*totals), "datasets"))


def member_records(
    members: DataFrame, keep: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the members' records directly from their archives, passing through the ``keep`` columns.

    For a non-default dialect, ``members`` must have the columns that ``with_dialects`` adds.
    """
    non_empty = members.where(col("n_records") > 0)
    if dialect.reads_comma_text:
        return read_records(read_blocks(non_empty, keep, group="period"))
    return dialects.read_dialect_records(non_empty, keep, dialect)


def find_contained_members(intake: Intake, min_percent: int = 80) -> DataFrame:
    """Find members largely duplicated by another member, such as after an edited or extended redelivery.

    A *container* is another member of the same keyword with at least ``min_percent`` of a member's ``n_lines`` distinct
    output lines. Returns ``n_containers`` and the container with the most overlap, or the first by archive and entry
    on a tie.
    """
    member_keys = [*routing.MEMBER_ORDER, "keyword"]
    line = struct("keyword", published_line(intake.registry).alias("line"))
    lines = member_records(intake.members, member_keys).select(
        struct(*member_keys).alias("owner"), line.alias("element")
    )
    return find_containers(lines, min_percent).select(
        "owner.*",
        col("n_elements").alias("n_lines"),
        "n_containers",
        col("container.archive_path").alias("container_path"),
        col("container.entry_no").alias("container_entry_no"),
        "n_shared",
    )
