"""Queries for the schema registry, file routing and type mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropmill.operators import registries, routing
from dropmill.operators.records import apply_types
from dropmill.sources.registry import Field, parse_versions
from dropmill.sources.snapshot import Snapshot
from dropmill.workspace import checkpoint

# A schema that covers each kind of type name, including an unrecognized one.
POPULATION_TYPES = (
    Field("number", "LongType"),
    Field("year", "IntegerType"),
    Field("series", "StringType"),
    Field("value", "DoubleType"),
)


def schema_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries and typed fields of every valid registry version, in document order."""
    return registries.explode_registry_fields(
        parse_versions(Snapshot(spark, folder).table("schema_docs"))
    )


def registry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every registry version, reporting whether it loads and which problems it would cause."""
    snapshot = Snapshot(spark, folder)
    versions = checkpoint(parse_versions(snapshot.table("schema_docs")))
    return registries.validate_versions(versions, snapshot.table("extracted_files"))


def registry_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries and fields added, removed, moved or retyped between consecutive valid versions."""
    return registries.diff_versions(
        parse_versions(Snapshot(spark, folder).table("schema_docs"))
    )


def keyword_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema each extracted file is routed to, and the number of schemas that match it."""
    snapshot = Snapshot(spark, folder)
    routes = routing.explain_routes(
        snapshot.table("extracted_files"), snapshot.registry
    )
    return routes.select("file_id", "path", "entry_name", "keyword", "n_matches")


def route_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Route each extracted file to an entry under every valid registry version, using a keyword index."""
    snapshot = Snapshot(spark, folder)
    files = snapshot.table("extracted_files").select("file_id", "path")
    routes = routing.route_by_version(
        files, parse_versions(snapshot.table("schema_docs"))
    )
    return routes.select("file_id", "version_id", "entry_name", "keyword", "n_matches")


def route_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return files that need reprocessing because the registry version in effect at the time handled them differently."""
    snapshot = Snapshot(spark, folder)
    versions = parse_versions(snapshot.table("schema_docs"))
    changes = registries.find_route_changes(
        snapshot.table("extracted_files"), versions, snapshot.registry
    )
    return changes.select(
        "file_id", "old_version_id", "old_keyword", "new_keyword", "change"
    )


def type_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the Population string columns to their declared types, using the same rules as file reads."""
    rows = Snapshot(spark, folder).table("population_rows")
    columns = [field.column for field in POPULATION_TYPES]
    return apply_types(rows.select("load_id", "line_no", *columns), POPULATION_TYPES)
