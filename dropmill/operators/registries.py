"""Inspect, validate and diff saved schema registry versions, and report their effect on routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    exists,
    explode,
    flatten,
    get,
    inline,
    lead,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from dropmill.functions import paths
from dropmill.functions.values import DECLARED_TYPES
from dropmill.sources.registry import Registry
from dropmill.workspace import collect_bounded, materialize


def explode_registry_fields(versions: DataFrame) -> DataFrame:
    """Return one row per field of each valid version, in document order, with its Spark ``data_type``."""
    valid_versions = versions.where(col("status") == "valid")
    spark_types = create_map(
        *(lit(name) for pair in DECLARED_TYPES.items() for name in pair)
    )
    data_type = coalesce(
        try_element_at(spark_types, "field.declared_type"), lit("string")
    )
    is_current = col("version_id") == valid_versions.agg(F.max("version_id")).scalar()
    return (
        valid_versions.select(
            "version_id", posexplode("entries").alias("entry_index", "entry")
        )
        .select("*", posexplode("entry.fields").alias("field_index", "field"))
        .select(
            "version_id",
            (col("entry_index") + 1).alias("priority"),
            (col("field_index") + 1).alias("position"),
            col("entry.name").alias("entry_name"),
            "entry.keyword",
            col("field.name").alias("field_name"),
            "field.declared_type",
            data_type.alias("data_type"),
            is_current.alias("in_force"),
        )
    )


def _count_matching(items: Column, predicate) -> Column:
    return array_size(F.filter(items, predicate))


def _count_routed_files(
    versions: DataFrame, files: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the number of files routed by each version, and the total file count.

    Files are first grouped by the set of known keywords in their path, so only those few sets
    are joined to the versions, rather than every file.
    """
    version_keywords = versions.select(
        "version_id", explode("entries.keyword").alias("keyword")
    )
    keyword_rows = collect_bounded(
        version_keywords.select("keyword").distinct(), "keywords"
    )
    keywords = lit(sorted(row.keyword for row in keyword_rows)).cast("array<string>")
    path = col("path")
    files = files.where(~paths.is_metadata(path))
    routed_counts = (
        files.groupBy(
            F.filter(keywords, lambda keyword: path.contains(keyword)).alias("found")
        )
        .count()
        .withColumn("keyword", explode("found"))
        .join(version_keywords, "keyword")
        .select("version_id", "found", "count")
        .distinct()
        .groupBy("version_id")
        .agg(F.sum("count").alias("n_routed"))
    )
    return routed_counts, files.agg(count("*")).scalar()


def validate_versions(versions: DataFrame, files: DataFrame) -> DataFrame:
    """Return each version's ``status`` and, if it is valid, its counts of shadowed entries,
    unknown types, entries with duplicate field names and ``files`` it would leave unrouted.
    """
    entries = col("entries")

    def is_shadowed(entry: Column, index: Column) -> Column:
        earlier_entries = F.slice(entries, 1, index)
        return exists(
            earlier_entries, lambda other: entry["keyword"].contains(other["keyword"])
        )

    def has_unknown_type(field: Column) -> Column:
        return ~field["declared_type"].isin(*DECLARED_TYPES)

    def has_duplicate_names(entry: Column) -> Column:
        names = transform(entry["fields"], lambda field: lower(field["name"]))
        return array_size(array_distinct(names)) < array_size(entry["fields"])

    routed_counts, n_files = _count_routed_files(versions, files)
    n_unrouted = when(entries.isNotNull(), n_files - coalesce("n_routed", lit(0)))
    return versions.join(routed_counts, "version_id", "left").select(
        "version_id",
        "status",
        array_size(entries).alias("n_entries"),
        _count_matching(entries, is_shadowed).alias("n_shadowed"),
        _count_matching(flatten(entries["fields"]), has_unknown_type).alias(
            "n_unknown_types"
        ),
        _count_matching(entries, has_duplicate_names).alias("n_name_clashes"),
        n_unrouted.alias("n_unrouted"),
    )


def find_route_changes(
    files: DataFrame, versions: DataFrame, current_registry: Registry
) -> DataFrame:
    """Return the files whose route or schema differs between the registry as of their ``extracted_at``
    and ``current_registry``. ``change`` is ``gained``, ``lost``, ``moved`` or ``retyped``.

    The as-of lookup searches an array of save timestamps, then joins the version's entries by ID.
    """
    valid_versions = versions.where(col("status") == "valid")
    history = materialize(
        valid_versions.select(
            col("version_id").alias("old_version_id"), "saved_at", "entries"
        )
    )
    timeline = sorted(
        collect_bounded(
            history.select("saved_at", "old_version_id"), "registry versions"
        )
    )
    save_times = lit([str(saved_at) for saved_at, _ in timeline]).cast(
        "array<timestamp_ntz>"
    )
    version_ids = lit([version_id for _, version_id in timeline]).cast("array<bigint>")
    as_of_index = (
        _count_matching(save_times, lambda time: time <= col("extracted_at")) - 1
    )
    path = col("path")
    old_keyword = col("old_keyword")
    new_keyword = col("new_keyword")
    matched_entry = get(
        F.filter("entries", lambda entry: path.contains(entry["keyword"])), 0
    )

    def build_schema_array(entry) -> Column:
        pairs = [[field.name, field.declared_type] for field in entry.fields]
        return array(*map(lit, pairs)).cast("array<array<string>>")

    old_schema = transform("old.fields", lambda f: array(f["name"], f["declared_type"]))
    new_schema = current_registry.first_match(
        lambda e: new_keyword == e.keyword, build_schema_array, "array<array<string>>"
    )
    change = (
        when(old_keyword.isNull() & new_keyword.isNotNull(), "gained")
        .when(old_keyword.isNotNull() & new_keyword.isNull(), "lost")
        .when(old_keyword != new_keyword, "moved")
        .when(old_schema != new_schema, "retyped")
    )
    return (
        files.where(~paths.is_metadata(path))
        .withColumn("old_version_id", get(version_ids, as_of_index))
        .join(history.drop("saved_at"), "old_version_id", "left")
        .withColumn("old", matched_entry)
        .withColumns(
            {
                "old_keyword": col("old.keyword"),
                "new_keyword": current_registry.route(path),
            }
        )
        .withColumn("change", change)
        .where(col("change").isNotNull())
        .drop("entries", "old")
    )


def diff_versions(versions: DataFrame) -> DataFrame:
    """Diff consecutive valid versions, returning one row per ``change`` to an entry or a field.

    Entries are matched by name, and fields by name and ``occurrence``. A single aggregation pairs
    the old and new sides, so items present on only one side don't need an outer join.
    """
    valid_versions = materialize(
        versions.where(col("status") == "valid").select("version_id", "entries")
    )
    next_version = lead("version_id").over(Window.orderBy("version_id"))
    version_pairs = valid_versions.select(
        col("version_id").alias("from_version"), next_version.alias("to_version")
    ).dropna()
    version_id = explode(array("from_version", "to_version")).alias("version_id")
    entries = version_pairs.select("*", version_id).join(valid_versions, "version_id")
    entries = entries.select(
        *version_pairs.columns,
        (col("version_id") == col("to_version")).alias("is_new"),
        posexplode("entries").alias("index", "entry"),
    ).withColumn("entry_name", col("entry.name"))
    entry_key = [*version_pairs.columns, "entry_name"]
    entry_pairs = _pair_old_and_new(
        entries, entry_key, col("entry.keyword"), col("entry.fields")
    )

    sides = array(
        *(
            struct(lit(s == "new").alias("is_new"), f"{s}.fields")
            for s in ("old", "new")
        )
    )
    fields = entry_pairs.dropna(subset=["old", "new"]).select(*entry_key, inline(sides))
    fields = fields.select("*", posexplode("fields").alias("index", "field"))
    name = col("field.name")
    occurrence = _count_matching(
        F.slice("fields", 1, col("index") + 1), lambda other: other["name"] == name
    )
    fields = fields.withColumns({"field_name": name, "occurrence": occurrence})
    field_key = [*entry_key, "field_name", "occurrence"]

    field_changes = _pair_old_and_new(fields, field_key, col("field.declared_type"))
    field_changes = field_changes.select(
        *field_key, _explode_changes("field", "field_retyped")
    )
    entry_changes = entry_pairs.select(
        *entry_key, _explode_changes("entry", "keyword_changed")
    )
    return field_changes.unionByName(entry_changes, allowMissingColumns=True)


def _pair_old_and_new(
    items: DataFrame, key_columns: list[str], value: Column, *extra_columns: Column
) -> DataFrame:
    """Return each item's value and position as ``old`` and ``new`` structs, null where the item is absent."""
    side = struct(
        value.alias("value"),
        (col("index") + 1).cast("string").alias("place"),
        *extra_columns,
    )
    is_new = col("is_new")
    return items.groupBy(key_columns).agg(
        F.max(when(~is_new, side)).alias("old"), F.max(when(is_new, side)).alias("new")
    )


def _explode_changes(item_type: str, value_change_label: str) -> Column:
    old, new = col("old"), col("new")

    def build_change(label: str, condition: Column, attribute: str) -> Column:
        values = old[attribute].alias("old_value"), new[attribute].alias("new_value")
        return when(condition, struct(lit(label).alias("change"), *values))

    changes = array(
        build_change(f"{item_type}_added", old.isNull(), "value"),
        build_change(f"{item_type}_removed", new.isNull(), "value"),
        build_change(value_change_label, old["value"] != new["value"], "value"),
        build_change(f"{item_type}_moved", old["place"] != new["place"], "place"),
    )
    return inline(array_compact(changes))
