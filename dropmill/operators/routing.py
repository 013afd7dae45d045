"""Route files and archive members to schemas by keyword, and flag those that must be rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, posexplode, when

from dropmill.functions import paths
from dropmill.operators.groups import keep_last
from dropmill.operators.keywords import find_first_matches
from dropmill.sources.archives import select_members
from dropmill.sources.compressed import BAD_COMPRESSION, OVERSIZED
from dropmill.sources.registry import Registry
from dropmill.workspace import create_local_df, materialize

# Members are processed in this order, so the last one overwrites the others.
MEMBER_ORDER = ("archive_path", "entry_no")

UNSAFE = "unsafe_name"
UNROUTED = "unrouted"
METADATA = "metadata"
# Members rejected for these reasons aren't converted, but they are still extracted.
NON_FATAL_REASONS = [UNROUTED, METADATA, BAD_COMPRESSION]
# Up to this many keywords are matched in order by an inline expression, which avoids a shuffle.
MAX_INLINE_KEYWORDS = 200


def with_routes(files: DataFrame, name: str, registry: Registry) -> DataFrame:
    """Add the first ``keyword`` matching the column ``name``, or null. Large registries use an index join."""
    if len(registry.datasets) <= MAX_INLINE_KEYWORDS:
        return files.withColumn("keyword", registry.route(col(name)))
    return _with_route_matches(files, name, registry, ["keyword"])


def _with_route_matches(
    files: DataFrame, name: str, registry: Registry, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the first match for each ``name``: any of ``keyword``, ``entry_name`` and ``n_matches``."""
    rows = (
        (priority, entry.keyword, entry.name)
        for priority, entry in enumerate(registry.entries)
    )
    entries = materialize(
        create_local_df(
            files.sparkSession, rows, "priority int, keyword string, entry_name string"
        )
    )
    matches = find_first_matches(_select_routable_names(files, name), entries).select(
        col("name").alias(name), *columns
    )
    base_df = files.drop(*columns)
    return base_df.join(materialize(matches), name, "left").select(
        *base_df.columns, *columns
    )


def _select_routable_names(files: DataFrame, name: str) -> DataFrame:
    return files.where(~paths.is_metadata(col(name))).select(col(name).alias("name"))


def route_by_version(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per file and valid version that routes its ``path``, with ``version_id``, the matching
    ``entry_name`` and ``keyword``, and ``n_matches``. Entries stay in a DataFrame, so there is no size limit.
    """
    exploded = versions.where("status = 'valid'").select(
        "version_id", posexplode("entries").alias("priority", "entry")
    )
    entries = materialize(
        exploded.selectExpr(
            "version_id", "priority", "entry.keyword", "entry.name AS entry_name"
        )
    )
    matches = find_first_matches(
        _select_routable_names(files, "path"), entries, ["version_id"]
    ).withColumnRenamed("name", "path")
    return files.join(materialize(matches), "path")


def classify_members(
    manifest: DataFrame, registry: Registry, max_member_bytes: int | None = None
) -> DataFrame:
    """Add each member's ``keyword`` and, for rejected rows, the rejection ``reason``.

    The reason is the archive's ``fault``, or ``unsafe_name``, ``oversized`` (only if a limit on the
    uncompressed size is given), ``metadata`` or ``unrouted``.
    """
    member = col("member")
    reason = (
        when(col("entry_no").isNull(), col("fault"))
        .when(~paths.is_safe_path(member), UNSAFE)
        .when(col("size_bytes") > lit(max_member_bytes), OVERSIZED)
        .when(paths.is_metadata(member), METADATA)
        .when(col("keyword").isNull(), UNROUTED)
    )
    return with_routes(manifest, "member", registry).withColumn("reason", reason)


def usable(classified: DataFrame) -> DataFrame:
    """Return the safe, routed members."""
    return select_members(classified).where(col("reason").isNull())


def filter_extractable(classified: DataFrame) -> DataFrame:
    """Return the members that may be written to storage, whether or not they are routed."""
    return select_members(classified).where(
        col("reason").isNull() | col("reason").isin(NON_FATAL_REASONS)
    )


def explain_routes(files: DataFrame, registry: Registry) -> DataFrame:
    """Add the ``entry_name`` and ``keyword`` of the first entry matching each ``path``, and
    ``n_matches``, the total number of matching entries."""
    if len(registry.entries) > MAX_INLINE_KEYWORDS:
        matched = _with_route_matches(
            files, "path", registry, ["keyword", "entry_name", "n_matches"]
        )
        return matched.withColumn(
            "n_matches", coalesce(col("n_matches").cast("int"), lit(0))
        )
    path = col("path")
    match_flags = (
        path.contains(entry.keyword).cast("int") for entry in registry.entries
    )
    n_matches = when(paths.is_metadata(path), 0).otherwise(sum(match_flags, lit(0)))
    entry_name = registry.per_keyword(lambda entry: lit(entry.name), "string")
    routed = files.withColumn("keyword", registry.route(path))
    return routed.withColumns({"entry_name": entry_name, "n_matches": n_matches})


def find_unrouted_members(manifest: DataFrame, registry: Registry) -> DataFrame:
    """Return the members that match no schema, with any case-insensitive keyword match as ``hint``."""
    if len(registry.datasets) > MAX_INLINE_KEYWORDS:
        return _find_unrouted_by_index(manifest, registry)
    member = col("member")
    hint = registry.first_match(
        lambda entry: lower(member).contains(entry.keyword.lower()),
        lambda entry: lit(entry.keyword),
        "string",
    )
    is_unmatched = registry.route(member).isNull() & ~paths.is_metadata(member)
    return select_members(manifest).where(is_unmatched).withColumn("hint", hint)


def _find_unrouted_by_index(manifest: DataFrame, registry: Registry) -> DataFrame:
    """Find unrouted members with an index join, then match their lowercased names to lowercased keywords for hints."""
    members = materialize(
        select_members(manifest).where(~paths.is_metadata(col("member")))
    )
    unmatched = _with_route_matches(members, "member", registry, ["n_matches"]).where(
        "n_matches IS NULL"
    )
    unmatched = unmatched.drop("n_matches").withColumn("name", lower("member"))
    rows = (
        (priority, keyword.lower(), keyword)
        for priority, keyword in enumerate(registry.datasets)
    )
    entries = materialize(
        create_local_df(
            manifest.sparkSession, rows, "priority int, keyword string, hint string"
        )
    )
    hints = materialize(find_first_matches(unmatched, entries).select("name", "hint"))
    return unmatched.join(hints, "name", "left").select(*members.columns, "hint")


def find_last_writers(members: DataFrame) -> DataFrame:
    """Return the member retained per directory and keyword under last-write-wins, with the group size
    (``n_members``), its own record count (``n_kept``) and the number of overwritten records (``n_lost``).
    """
    totals = count("*").alias("n_members"), F.sum("n_records").alias("n_all")
    last_members = keep_last(members, ["dir_name", "keyword"], MEMBER_ORDER, *totals)
    n_kept = col("n_records")
    return last_members.withColumns(
        {"n_kept": n_kept, "n_lost": col("n_all") - n_kept}
    ).drop("n_all")
