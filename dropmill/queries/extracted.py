"""Queries that read, validate and convert the files in the extraction zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    format_string,
    lit,
    substring_index,
    when,
)

from dropmill.functions import paths
from dropmill.operators import (
    encodings,
    headers,
    observations,
    profiles,
    recognition,
    records,
    references,
)
from dropmill.operators.dependencies import discover_dataset_dependencies
from dropmill.operators.published import FILE_KEYS
from dropmill.operators.repairs import UNREPAIRED
from dropmill.operators.routing import with_routes
from dropmill.plans import extracted, mixed
from dropmill.sinks.contents import write_contents
from dropmill.sinks.reports import build_report_rows, write_report
from dropmill.sources.folders import list_files, with_digests
from dropmill.sources.lines import file_part
from dropmill.sources.published import read_file_lines
from dropmill.sources.registry import Field, make_string_fields
from dropmill.sources.snapshot import Snapshot
from dropmill.workspace import store

POPULATION_FIELDS = make_string_fields(observations.COLUMNS)
POPULATION_REQUIRED_COLUMNS = ("number", "year", "series", "value")
HOUSING_KEYWORD = "Housing"
HOUSING_FIELDS = (
    Field("area_code"),
    Field("year", "IntegerType"),
    Field("dwellings", "IntegerType"),
    Field("vacancy_rate", "DoubleType"),
    Field("floor_area", "DoubleType"),
    Field("surveyed_on"),
)
# 1-based positions of each dataset's area code columns, which are foreign keys to Population.
AREA_REFERENCES = {
    "PopulationAge": [1],
    "Housing": [1],
    "Land.Use": [1],
    "Migration": [1, 2],
}
REMARKS_KEYWORD = "Remarks"
REMARKS_COLUMNS = ("number", "year", "remark")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the Housing files to storage and read them with an explicit schema."""
    snapshot = Snapshot(spark, folder)
    extract_dir = snapshot.location("extracted")
    relative_path = concat_ws("/", "period", "file_id")
    write_contents(snapshot.routed(HOUSING_KEYWORD), relative_path, extract_dir)
    records_df = records.read_file_records(spark, [extract_dir]).withColumn(
        "file_id", file_part(-1).cast("bigint")
    )
    return records.bind_schema(records_df, HOUSING_FIELDS, ["file_id", "record_no"])


def union_members(spark: SparkSession, folder: str) -> DataFrame:
    """Union the Population files of all months, tagging each row with its source file."""
    files_df = Snapshot(spark, folder).routed(observations.KEYWORD)
    return records.bind_schema(
        records.read_records(files_df), POPULATION_FIELDS, ["period", "file_id"]
    )


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Housing files using the registry's field names, lowercased and with dots preserved."""
    snapshot = Snapshot(spark, folder)
    entry = snapshot.registry.datasets.get(HOUSING_KEYWORD)
    records_df = records.read_records(snapshot.routed(HOUSING_KEYWORD))
    return records.bind_schema(
        records_df, entry.fields if entry else (), ["file_id", "record_no"]
    )


def csv_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed records, each with its raw line and the line that would be published."""
    snapshot = Snapshot(spark, folder)
    malformed_df = records.find_malformed_records(snapshot.routed(), snapshot.registry)
    columns = (
        "file_id",
        "record_no",
        "keyword",
        "n_fields",
        "problem",
        "raw_line",
        "kept_line",
    )
    return store(malformed_df.select(*columns), snapshot.location("quarantine"))


def csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Population files by header name and write a report of files missing a required column."""
    snapshot = Snapshot(spark, folder)
    files_df = snapshot.routed(observations.KEYWORD)
    rejected_df = headers.find_files_missing_columns(
        files_df, POPULATION_REQUIRED_COLUMNS
    )
    rejected_df = rejected_df.withColumn("path", concat_ws("/", "period", "path"))
    write_report(
        build_report_rows(rejected_df, lit("missing_columns"), "path"),
        snapshot.location("output"),
    )
    population_df = headers.read_by_header(
        files_df, observations.COLUMNS, POPULATION_REQUIRED_COLUMNS
    )
    return population_df.select("file_id", "record_no", *observations.COLUMNS)


def csv_multiline_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Remarks feed, whose values contain line breaks and doubled quotes."""
    path = col("path")
    files_df = Snapshot(spark, folder).table("extracted_files")
    remarks_df = files_df.where(
        path.contains(REMARKS_KEYWORD) & ~paths.is_metadata(path)
    )
    return records.read_multiline(
        remarks_df.select("file_id", "content"), REMARKS_COLUMNS
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each routed file's header with its schema."""
    snapshot = Snapshot(spark, folder)
    drift_df = headers.detect_header_drift(snapshot.routed(), snapshot.registry)
    return drift_df.select("file_id", "keyword", "state", "n_missing", "n_extra")


def schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer registry fields and types for files that have no schema yet."""
    files_df = Snapshot(spark, folder).extracted()
    return headers.infer_schemas(
        files_df.where(headers.lacks_schema(col("path"), col("keyword")))
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every dataset: null count, distinct count, maximum length and value range."""
    snapshot = Snapshot(spark, folder)
    profile_df = profiles.profile_columns(snapshot.routed(), snapshot.registry)
    metric_columns = (
        "n_records",
        "n_nulls",
        "n_distinct",
        "max_length",
        "min_value",
        "max_value",
    )
    return profile_df.select("keyword", "position", "column_name", *metric_columns)


def dataset_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover each dataset's minimal keys and functional dependencies violated by at most 5% of its records."""
    snapshot = Snapshot(spark, folder)
    return discover_dataset_dependencies(snapshot.routed(), snapshot.registry)


def unknown_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find area codes that other datasets reference but Population lacks, with a suggested correction."""
    return references.find_orphan_codes(
        Snapshot(spark, folder).routed(), observations.KEYWORD, AREA_REFERENCES
    )


def volume_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count each dataset's records per month and flag spikes and drops."""
    return profiles.detect_volume_drift(
        profiles.compute_record_volumes(Snapshot(spark, folder).routed())
    )


def sample_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 20 random raw records per month and dataset for review."""
    sample_df = profiles.sample_records(Snapshot(spark, folder).routed())
    return sample_df.select(
        "file_id", "record_no", "period", "keyword", "raw_line", "n_group"
    )


def transcode_files(spark: SparkSession, folder: str) -> DataFrame:
    """Transcode each routed file to UTF-8 with LF endings and return its original format and new size and hash."""
    snapshot = Snapshot(spark, folder)
    transcoded_df = encodings.transcode(snapshot.routed())
    relative_path = format_string(
        "%s/%d_%s", "period", "file_id", paths.base_name(col("path"))
    )
    output_dir = snapshot.location("transcoded")
    write_contents(transcoded_df, relative_path, output_dir)
    file_id = (
        substring_index(paths.base_name(col("path")), "_", 1)
        .cast("bigint")
        .alias("file_id")
    )
    written_df = with_digests(list_files(spark, output_dir)).select(
        file_id, "size_bytes", "sha256"
    )
    return transcoded_df.select("file_id", "encoding", "line_ends").join(
        written_df, "file_id"
    )


def convert_file(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the extracted files, each overwriting the output file for its month and keyword."""
    snapshot = Snapshot(spark, folder)
    output_dir = snapshot.location("output")
    source_files_df = extracted.convert_files(
        snapshot.table("extracted_files"), snapshot.registry, output_dir
    )
    lines_df = read_file_lines(spark, output_dir).join(
        broadcast(source_files_df), FILE_KEYS
    )
    return lines_df.select(*FILE_KEYS, "file_id", "line_no", "line")


def convert_other_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Convert semicolon- and tab-delimited files, parsing each with its detected delimiter."""
    snapshot = Snapshot(spark, folder)
    records_df = headers.read_non_comma_records(snapshot.routed())
    mixed.publish_records(records_df, snapshot.registry, snapshot.location("output"))
    line = records.published_line(snapshot.registry).alias("line")
    return records_df.select("file_id", "record_no", "keyword", "delimiter", line)


def line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all routed files and reconcile every line as blank, header, kept or rejected."""
    snapshot = Snapshot(spark, folder)
    output_dirs = snapshot.location("output"), snapshot.location("quarantine")
    return extracted.convert_and_reconcile(
        snapshot.routed(), snapshot.registry, *output_dirs
    )


def _repair_files(
    snapshot: Snapshot, files_df: DataFrame, *extra_columns: str
) -> DataFrame:
    output_dirs = snapshot.location("output"), snapshot.location("ledger")
    repair_log_df = extracted.repair_and_publish(
        files_df, snapshot.registry, *output_dirs
    )
    line = when(col("outcome") != UNREPAIRED, records.published_line(snapshot.registry))
    columns = (
        "file_id",
        "record_no",
        "period",
        "keyword",
        "outcome",
        "repairs",
        "raw_text",
    )
    return repair_log_df.select(*columns, line.alias("line"), *extra_columns)


def repair_broken_records(spark: SparkSession, folder: str) -> DataFrame:
    """Repair split and misaligned records, publish, and return each record's outcome and output line."""
    snapshot = Snapshot(spark, folder)
    return _repair_files(snapshot, snapshot.routed())


def repair_edited_files(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and publish files that senders edited manually, with the reason for each rejected record."""
    snapshot = Snapshot(spark, folder)
    files_df = with_routes(
        snapshot.spread_table("edited_files"), "path", snapshot.registry
    )
    return _repair_files(snapshot, files_df.dropna(subset="keyword"), "reason")


def learned_route(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a keyword for unrouted files and evaluate the model on the latest month's files."""
    snapshot = Snapshot(spark, folder)
    latest_period = snapshot.table("extracted_files").agg(F.max("period")).first()[0]
    return recognition.suggest_keywords(snapshot.extracted(), latest_period)


def learned_column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the column mapping for Population files with renamed or reordered headers."""
    files_df = Snapshot(spark, folder).routed(observations.KEYWORD)
    return recognition.predict_column_mapping(files_df, observations.COLUMNS)
