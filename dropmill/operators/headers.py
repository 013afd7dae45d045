"""Detect schema drift, column order and delimiters from file headers.

These operators take whole files with a ``content`` column. The header is parsed once per file, before
the file is exploded into rows, so no join is needed to attach it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    lit,
    nullif,
    posexplode,
    replace,
    struct,
    transform,
    when,
)

from dropmill.functions import paths, text, values
from dropmill.operators.records import (
    count_records,
    fields_of_line,
    filter_without_pushdown,
    read_raw_records,
    read_records,
)
from dropmill.sources.registry import Registry

# Delimiters used by senders, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t"}


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` line, or null if the file has no non-blank line."""
    return files.withColumn(
        "header", text.header_line(text.decode_file_content(col("content")))
    )


def normalize_header_names(header: Column) -> Column:
    return transform(text.split_fields(header), text.fold)


def detect_header_drift(files: DataFrame, registry: Registry) -> DataFrame:
    """Compare each routed file's header with its schema, adding ``state``, ``n_missing`` and ``n_extra``.

    Fields bind by position, so ``reordered`` and the states after it can put values in the wrong columns.
    """

    def get_schema_names(normalize: Callable[[str], str]) -> Column:
        def get_field_names(entry) -> Column:
            return lit([normalize(field.name) for field in entry.fields]).cast(
                "array<string>"
            )

        return registry.per_keyword(get_field_names, "array<string>")

    actual = col("given")
    normalized = col("folded")
    expected = col("expected")
    n_missing = col("n_missing")
    n_extra = col("n_extra")
    state = (
        when(actual.isNull(), "no_header")
        .when(actual == get_schema_names(str), "exact")
        .when(normalized == expected, "case_or_space")
        .when((n_missing == 0) & (n_extra == 0), "reordered")
        .when(n_missing == 0, "wider")
        .when(n_extra == 0, "narrower")
        .otherwise("different")
    )
    return (
        with_header(files)
        .withColumn("given", text.split_fields(col("header")))
        .withColumn("folded", transform(actual, text.fold))
        .withColumn(
            "expected",
            get_schema_names(lambda name: name.strip(text.WHITESPACE).lower()),
        )
        .withColumn("n_missing", array_size(array_except(expected, normalized)))
        .withColumn("n_extra", array_size(array_except(normalized, expected)))
        .withColumn("state", state)
        .drop("content", "given", "folded", "expected")
    )


def _with_positions(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    files_with_names = with_header(files).withColumn(
        "names", normalize_header_names(col("header"))
    )
    positions = [array_position("names", name).cast("int") - 1 for name in columns]
    return files_with_names.withColumn("positions", array(*positions))


def _has_required_columns(columns: Sequence[str], required: Sequence[str]) -> Column:
    positions = [col("positions")[columns.index(name)] for name in required]
    return coalesce(array_min(array(*positions)) >= 0, lit(False))


def read_by_header(
    files: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings by header name, using the leftmost field if a name is duplicated.

    Files whose header lacks a ``required`` name produce no rows; see :func:`find_files_missing_columns`.
    """
    files_with_positions = _with_positions(files, columns).drop("header", "names")
    records = read_records(
        files_with_positions, wanted=_has_required_columns(columns, required)
    )
    column_exprs = {
        name: text.field_at(col("fields"), col("positions")[i])
        for i, name in enumerate(columns)
    }
    return records.withColumns(column_exprs).drop("positions", "fields", "raw_line")


def find_files_missing_columns(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the files whose header is missing any of the ``required`` names."""
    names = coalesce(normalize_header_names(col("header")), array())
    missing = array_except(lit(list(required)), names)
    return filter_without_pushdown(with_header(files), array_size(missing) > 0).drop(
        "content"
    )


def detect_delimiter(header: Column) -> Column:
    """Return the name of the most frequent delimiter in a header line."""
    length = F.length(header)
    candidates = [
        struct(
            (length - F.length(replace(header, lit(char)))).alias("n"),
            lit(-priority).alias("tie"),
            lit(name).alias("name"),
        )
        for priority, (name, char) in enumerate(DELIMITERS.items())
    ]
    return when(header.isNotNull(), greatest(*candidates)["name"])


def dispatch_on_delimiter(build_expr: Callable[[str], Column]) -> Column:
    """Evaluate ``build_expr`` with the character named by the row's ``delimiter`` column."""
    cases = (
        when(col("delimiter") == name, build_expr(char))
        for name, char in DELIMITERS.items()
    )
    return coalesce(*cases)


def read_non_comma_records(files: DataFrame) -> DataFrame:
    """Read the records of files that aren't comma-separated, splitting on the detected ``delimiter``."""
    sniffed = with_header(files).withColumn(
        "delimiter", detect_delimiter(col("header"))
    )
    records = read_raw_records(
        sniffed.drop("header"), wanted=col("delimiter") != "comma"
    )
    return records.withColumn("fields", dispatch_on_delimiter(fields_of_line))


def lacks_schema(path: Column, keyword: Column) -> Column:
    """Return whether a file is a CSV data file that matches no registry entry."""
    return keyword.isNull() & path.endswith(".csv") & ~paths.is_metadata(path)


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest registry type that fits all observed values, for each distinct header line
    and column position."""
    files = with_header(files.select("content"))
    header, value = col("header"), col("value")
    header_columns = (
        files.groupBy(header)
        .agg(
            count("*").alias("n_files"),
            F.sum(count_records(col("content"))).alias("n_records"),
        )
        .select("*", posexplode(text.split_fields(header)).alias("index", "name"))
    )
    type_counts = (
        read_records(files)
        .select(header, posexplode("fields").alias("index", "value"))
        .where(value != "")
        .groupBy(header, "index")
        .agg(
            count("*").alias("n_values"),
            count(values.to_int(value)).alias("n_ints"),
            count(values.to_double(value)).alias("n_doubles"),
        )
    )
    inferred_type = (
        when(col("n_ints") == col("n_values"), "IntegerType")
        .when(col("n_doubles") == col("n_values"), "DoubleType")
        .otherwise("StringType")
    )
    return header_columns.join(type_counts, ["header", "index"], "left").select(
        "header",
        (col("index") + 1).alias("position"),
        nullif(col("name"), lit("")).alias("field_name"),
        "n_files",
        "n_records",
        coalesce("n_values", lit(0)).alias("n_values"),
        inferred_type.alias("proposed_type"),
    )
