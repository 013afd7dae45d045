"""Convert landing zone archives into output datasets: the monthly conversion job and its variants."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    transform,
    when,
)

from dropmill import storage
from dropmill.errors import ReplacedArchive
from dropmill.functions.periods import is_valid_period
from dropmill.functions.text import line_checksum, strip
from dropmill.operators import routing
from dropmill.operators.dialects import Dialect, describe_dialects, with_dialects
from dropmill.operators.groups import keep_last
from dropmill.operators.published import diff_lines
from dropmill.operators.records import format_fields, published_line, published_values
from dropmill.plans.extract import extract_members
from dropmill.plans.intake import Intake, list_datasets, member_records
from dropmill.sinks.datasets import DATASET_KEYS, build_header_lines, write_datasets
from dropmill.sinks.files import publish_files
from dropmill.sinks.layout import (
    SINGLE_FILE_LAYOUT,
    build_partitioned_layout,
    folder_column,
    require_layout,
)
from dropmill.sinks.metrics import KeywordMetrics, MetricsCollector, write_metrics
from dropmill.sinks.reports import write_report
from dropmill.sources import landing as landing_zone
from dropmill.sources.published import (
    read_publish_times,
    read_dataset_lines,
    scan_file_lines,
)
from dropmill.sources.registry import Entry, Registry
from dropmill.tasks import raising_from_tasks
from dropmill.workspace import collect_bounded, run_concurrently, create_local_df, store

RECORD_ORDER = (*routing.MEMBER_ORDER, "record_no")
COLLISION_RULES = ("union", "last")
STRICT_KEYS = ("dir_name", *DATASET_KEYS)

OnPublished = Callable[[str, str], None]


@dataclass(frozen=True)
class Conversion:
    """The result of a run: one row per published dataset, per-keyword ``metrics``, the converted ``members`` and
    the report paths. The per-member ``dialects`` report is written only for non-default input dialects.
    """

    datasets: list[Row]
    metrics: list[KeywordMetrics]
    members: DataFrame
    report: str
    dialects: str | None = None


def publish_as_datasets(
    members: DataFrame,
    registry: Registry,
    output: str,
    keys: Sequence[str] = DATASET_KEYS,
    dialect: Dialect = Dialect(),
) -> tuple[list[Row], list[KeywordMetrics]]:
    """Publish members as directories of part files, without shuffling the records.

    Returns the datasets and their metrics. A member that changed after validation fails its keyword's write, leaving
    the previous dataset in place. Any other count mismatch with the manifest fails the run after the write.
    """

    def build_rows(entry: Entry) -> DataFrame:
        records = member_records(
            members.where(col("keyword") == entry.keyword), keys, dialect
        )
        return records.withColumn(
            "values", array(*format_fields(entry, dialect.multi_line))
        )

    datasets = list_datasets(members, keys)
    collector = MetricsCollector(datasets)
    write_datasets(
        members.sparkSession,
        output,
        registry,
        datasets,
        build_rows,
        keys,
        dialect.output,
        collector,
    )
    return datasets, collector.require_balance()


def build_file_lines(
    members: DataFrame,
    registry: Registry,
    datasets: Sequence[Row],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Build each dataset's header and record lines for single-file output, to be sorted by :data:`RECORD_ORDER`."""
    registry = registry.only({dataset.keyword for dataset in datasets})
    records = member_records(members, [*DATASET_KEYS, *routing.MEMBER_ORDER], dialect)
    line = published_line(registry, dialect.output, dialect.multi_line)
    lines = records.select(*DATASET_KEYS, *RECORD_ORDER, line.alias("line"))
    headers = build_header_lines(
        members.sparkSession, registry, datasets, dialect.output
    )
    return lines.unionByName(headers, allowMissingColumns=True)


def _publish_as_files(
    members: DataFrame,
    registry: Registry,
    output: str,
    dialect: Dialect,
    on_published: OnPublished | None,
) -> tuple[list[Row], list[KeywordMetrics]]:
    datasets = list_datasets(members)
    collector = MetricsCollector(datasets)
    publish_files(
        build_file_lines(members, registry, datasets, dialect),
        RECORD_ORDER,
        output,
        (),
        on_published,
        collector,
    )
    return datasets, collector.require_balance()


def _require_output_layout(output: str, single_file: bool) -> None:
    require_layout(
        output,
        SINGLE_FILE_LAYOUT if single_file else build_partitioned_layout(DATASET_KEYS),
    )


def _has_single_file_layout(output: str) -> bool:
    """Return whether the zone uses the single-file layout rather than the partitioned one. True for an empty zone."""
    return (
        require_layout(
            output, SINGLE_FILE_LAYOUT, build_partitioned_layout(DATASET_KEYS)
        )
        == SINGLE_FILE_LAYOUT
    )


@raising_from_tasks(ReplacedArchive)
def _convert(
    intake: Intake,
    output: str,
    single_file: bool,
    extraction: str | None = None,
    overwrite: bool = False,
    dialect: Dialect = Dialect(),
    on_published: OnPublished | None = None,
) -> Conversion:
    """Publish and extract concurrently. Large members are unpacked only once: they are read from the files staged
    during validation, which are moved afterwards. Small members are faster to read directly from their archive.
    """

    def publish() -> tuple[list[Row], list[KeywordMetrics]]:
        try:
            if not single_file:
                return publish_as_datasets(members, registry, output, dialect=dialect)
            return _publish_as_files(members, registry, output, dialect, on_published)
        finally:
            publish_finished.set()

    def extract_and_report() -> str:
        skipped = intake.set_aside
        if extraction is not None:
            if not members.dropna(subset="unpacked").isEmpty():
                publish_finished.wait()
            extracted = extract_members(intake.manifest, extraction, flat=overwrite)
            skipped = skipped.union(extracted.unwritable)
        return write_report(skipped, output)

    registry, steps, publish_finished = (
        intake.registry,
        [publish, extract_and_report],
        Event(),
    )
    members = (
        keep_last(intake.members, DATASET_KEYS, routing.MEMBER_ORDER)
        if overwrite
        else intake.members
    )
    members = members.withColumn(
        "unpacked", when(col("size_bytes") >= storage.CHUNK_BYTES, col("draft"))
    )
    if not dialect.reads_comma_text:
        if len(registry.datasets) > routing.MAX_INLINE_KEYWORDS:
            registry = registry.only(
                {dataset.keyword for dataset in list_datasets(members)}
            )
        members = with_dialects(members, registry, dialect)
        steps.append(partial(write_report, describe_dialects(members), output))
    (datasets, metrics), *reports = run_concurrently(members.sparkSession, steps)
    write_metrics(metrics, reports[0])
    return Conversion(datasets, metrics, members.drop("unpacked"), *reports)


def compute_member_fingerprints(members: DataFrame, registry: Registry) -> DataFrame:
    """Add ``line_sum``, the sum of the checksums of its output lines, to each comma-delimited member."""
    member_keys = list(routing.MEMBER_ORDER)
    records = member_records(members, [*member_keys, "keyword"])
    checksums = records.groupBy(member_keys).agg(
        F.sum(line_checksum(published_line(registry))).alias("line_sum")
    )
    return members.join(checksums, member_keys, "left").fillna(0, "line_sum")


def convert_latest(
    spark: SparkSession,
    landing: str,
    registry_file: str,
    extraction: str | None,
    output: str,
    *,
    on_collision: str = "union",
    single_file: bool = False,
    strict: bool = False,
    max_member_bytes: int | None = None,
    dialect: Dialect = Dialect(),
    decompress: bool = False,
    on_published: OnPublished | None = None,
) -> Conversion:
    """Convert the archives of the latest monthly directory into one dataset per keyword.

    Members are also extracted to the ``extraction`` zone, unless it is None. ``on_collision`` controls
    how members with the same keyword or name are handled. ``union`` combines them and extracts
    each archive to its own directory. ``last`` keeps only the last by archive and entry, and
    extracts to ``<period>/<member>``. ``single_file`` publishes ``<period>/<keyword>.csv`` instead
    of a directory of part files, and calls ``on_published`` for each file. ``dialect`` holds the
    read and write options. With ``decompress``, members named ``*.gz`` or ``*.bz2`` are decompressed
    on read, but are still extracted in their original form.

    Unusable input is reported and skipped. With ``strict``, it fails the run after the report is
    written. A member whose uncompressed size exceeds ``max_member_bytes`` does so in either mode. The run
    also fails if a member changes after validation, or if the number of records written differs from
    the number counted during validation.
    """
    if on_collision not in COLLISION_RULES:
        raise ValueError(f"on_collision must be one of {COLLISION_RULES}")
    _require_output_layout(output, single_file)
    registry = Registry.load(registry_file)
    # If the run can reject its input, don't write any member until all have been validated.
    use_staging = extraction is not None and not strict and max_member_bytes is None
    with (
        storage.scratch_folder(extraction) if use_staging else nullcontext()
    ) as staging:
        intake = Intake.of_latest(spark, landing, registry, max_member_bytes, staging)
        intake = intake.decompressing(max_member_bytes) if decompress else intake
        if strict:
            intake.require_clean(output)
        elif max_member_bytes is not None:
            intake.require_no_oversized(output)
        return _convert(
            intake,
            output,
            single_file,
            extraction,
            on_collision == "last",
            dialect,
            on_published,
        )


def preview_latest(
    spark: SparkSession, landing: str, registry_file: str, output: str
) -> DataFrame:
    """Return the lines that converting the latest directory would add to or remove from the output
    zone (a dry run). Headers are compared only in the single-file layout."""
    is_single_file = _has_single_file_layout(output)
    intake = Intake.of_latest(spark, landing, Registry.load(registry_file))
    datasets = list_datasets(intake.members)
    new_lines = build_file_lines(intake.members, intake.registry, datasets)
    if is_single_file:
        return diff_lines(
            scan_file_lines(spark, output, [(d.period, d.keyword) for d in datasets]),
            new_lines,
        )
    period, keyword = (col(folder_column(key)) for key in DATASET_KEYS)
    partition_filter = period.isin([d.period for d in datasets]) & keyword.isin(
        [d.keyword for d in datasets]
    )
    existing_lines = read_dataset_lines(
        spark, output, DATASET_KEYS, partition_filter, intake.registry.has_blank_lines
    )
    return diff_lines(existing_lines, new_lines.where(col("record_no").isNotNull()))


def convert_all(
    spark: SparkSession,
    landing: str,
    registry_file: str,
    output: str,
    *,
    single_file: bool = False,
    dialect: Dialect = Dialect(),
    decompress: bool = False,
) -> Conversion:
    """Convert every month in one run. Directories of the same period are combined."""
    _require_output_layout(output, single_file)
    intake = Intake.of_all(spark, landing, Registry.load(registry_file))
    return _convert(
        intake.decompressing() if decompress else intake,
        output,
        single_file,
        dialect=dialect,
    )


def convert_latest_distinct(
    spark: SparkSession, landing: str, registry_file: str, output: str, provenance: str
) -> DataFrame:
    """Publish the latest directory with duplicate lines removed.

    Overwrites and returns the table at ``provenance``, which holds the ``values``, ``n_copies``
    and ``first_archive_path`` of each distinct line. Duplicates are partially aggregated in each
    task before the shuffle, so a line repeated millions of times doesn't cause skew.
    """
    intake = Intake.of_latest(spark, landing, Registry.load(registry_file))
    registry = intake.registry
    members = intake.members
    line_counts = (
        member_records(members, [*DATASET_KEYS, "archive_path"])
        .groupBy(
            *DATASET_KEYS, transform(published_values(registry), strip).alias("values")
        )
        .agg(
            count("*").alias("n_copies"),
            F.min("archive_path").alias("first_archive_path"),
        )
    )
    distinct_lines, datasets, _ = run_concurrently(
        spark,
        [
            partial(store, line_counts, provenance, ["keyword"]),
            partial(list_datasets, members),
            partial(write_report, intake.set_aside, output),
        ],
    )

    def build_rows(entry: Entry) -> DataFrame:
        return distinct_lines.where(col("keyword") == entry.keyword)

    write_datasets(spark, output, registry, datasets, build_rows)
    return distinct_lines


def _compute_directory_statuses(intake: Intake) -> DataFrame:
    reason = col("reason")
    is_archive = col("entry_no").isNull()
    conditions = {
        "n_archives": is_archive,
        "n_unreadable": is_archive & reason.isNotNull(),
        "n_unsafe": reason == routing.UNSAFE,
        "n_unrouted": reason == routing.UNROUTED,
        "n_routed": ~is_archive & reason.isNull(),
    }
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    status = (
        when(~is_valid_period(col("period")), "bad_period")
        .when(greatest("n_unreadable", "n_unsafe", "n_unrouted") > 0, "rejected")
        .when(col("n_routed") == 0, "empty")
        .otherwise("published")
    )
    return (
        landing_zone.with_period(intake.directories)
        .join(intake.manifest.groupBy("dir_name").agg(*counts), "dir_name", "left")
        .fillna(0)
        .select("dir_name", status.alias("status"), *list(conditions)[:-1])
    )


def convert_each_strictly(
    spark: SparkSession, landing: str, registry_file: str, output: str
) -> DataFrame:
    """Convert each monthly directory into its own output directory, on an all-or-nothing basis.

    Returns each directory's ``status`` and error counts; the report lists the invalid inputs.
    All directories are validated first, then the valid ones are published together.
    """
    intake = Intake.of_all(spark, landing, Registry.load(registry_file))
    statuses = _compute_directory_statuses(intake)
    status_rows = collect_bounded(statuses, "directories")
    valid_dirs = [row.dir_name for row in status_rows if row.status == "published"]
    members = intake.members.where(col("dir_name").isin(valid_dirs))
    publish = partial(
        publish_as_datasets, members, intake.registry, output, STRICT_KEYS
    )
    run_concurrently(spark, [publish, partial(write_report, intake.set_aside, output)])
    return create_local_df(spark, status_rows, statuses.schema.toDDL())


def republish_stale(
    archives: DataFrame, published: DataFrame, registry: Registry, output: str
) -> DataFrame:
    """Fully reprocess each period with an archive that arrived after the period was last published.

    ``published`` has ``period`` and ``published_at``. The zone's existing layout is preserved. Returns
    ``n_members`` and ``n_new_members`` for each replaced dataset. Archives of other periods are not opened.
    """
    spark = archives.sparkSession
    is_single_file = _has_single_file_layout(output)
    publish_times = published.groupBy("period").agg(
        F.max("published_at").alias("published_at")
    )
    publish_times = create_local_df(
        spark, collect_bounded(publish_times, "periods"), publish_times.schema.toDDL()
    )
    is_new = coalesce(col("modified_at") > col("published_at"), lit(True))
    archives = archives.join(broadcast(publish_times), "period", "left").withColumn(
        "is_new", is_new
    )
    stale_periods = collect_bounded(
        archives.where("is_new").select("period").distinct(), "periods"
    )
    intake = Intake.of(
        archives.where(col("period").isin([row.period for row in stale_periods])),
        registry,
    )
    _convert(intake, output, is_single_file)
    counts = count("*").alias("n_members"), count_if("is_new").alias("n_new_members")
    return intake.members.groupBy(*DATASET_KEYS).agg(*counts)


def convert_stale(
    spark: SparkSession, landing: str, registry_file: str, output: str
) -> DataFrame:
    """Run :func:`republish_stale` using the modification times of the archives and published files."""
    registry = Registry.load(registry_file)
    archives = landing_zone.list_all_archives(spark, landing)
    storage.make_folder(output)
    return republish_stale(
        archives, read_publish_times(spark, output), registry, output
    )
