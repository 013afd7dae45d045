"""Parse files into records, and convert records to typed columns or published lines.

The input is a DataFrame of whole files with ``content``, or of file blocks. Schemas are
declared, never inferred; fields bind by position; and malformed records are never dropped.

Expressions that reference only fixed column names are cached. Building one takes hundreds of JVM
calls, which adds up across the fields of a registry and the micro-batches of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    from_csv,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    when,
)

from dropmill.functions import text, values
from dropmill.functions.quoting import PIPE_QUOTING, QuoteConfig
from dropmill.sources.lines import read_lines
from dropmill.sources.registry import Entry, Field, Registry

_BLOCK_COLUMNS = ("content", "block_start", "lines_before")
# Matches one RFC 4180 record: a line break ends the record only outside quotes.
_MULTILINE_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n]++|")++'
_MULTILINE_OPTIONS = {"escape": '"', "multiLine": "true"}


@cache
def _non_blank_lines(in_blocks: bool) -> Column:
    is_first_block = col("block_start") == 0 if in_blocks else None
    return text.non_blank_lines(
        text.decode(text.strip_bom(col("content"), is_first_block))
    )


@cache
def fields_of_line(delimiter: str) -> Column:
    """Split ``raw_line`` into an array of fields."""
    return text.split_fields(col("raw_line"), delimiter)


@cache
def typed_field(index: int, data_type: str) -> Column:
    """Cast an element of ``fields`` to ``data_type``; null if it is missing, empty or fails to cast."""
    return values.cast_to_type(text.field_at(col("fields"), index), data_type)


@cache
def _format_field(index: int, data_type: str) -> Column:
    return values.format_value(typed_field(index, "string"), data_type)


def explode_records(files: DataFrame, lines: Column, output_col: str) -> DataFrame:
    """Explode a whole file's ``lines`` into rows with a 1-based ``record_no``, skipping the header."""
    numbered = files.select("*", posexplode(lines).alias("record_no", output_col))
    return _drop_header(numbered.withColumn("lines_before", lit(0).cast("bigint")))


def _drop_header(lines: DataFrame) -> DataFrame:
    numbered = lines.withColumn("record_no", expr("lines_before + record_no"))
    return numbered.where("record_no > 0").drop(*_BLOCK_COLUMNS)


def read_raw_records(files: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Return one row per non-blank line after the header, with a 1-based ``record_no`` and ``raw_line``.

    Files that don't satisfy ``wanted`` produce no rows. Unlike a filter, which Spark would push
    down, this condition doesn't recompute the columns it references.
    """
    in_blocks = "block_start" in files.columns
    lines = (
        _non_blank_lines(in_blocks)
        if wanted is None
        else when(wanted, _non_blank_lines(in_blocks))
    )
    return (
        explode_block_records(files, lines)
        if in_blocks
        else explode_records(files, lines, "raw_line")
    )


def explode_block_records(blocks: DataFrame, lines: Column) -> DataFrame:
    """Explode a block's ``lines`` into ``raw_line`` rows with a 1-based ``record_no``, skipping the file header."""
    return _drop_header(
        blocks.select("*", posexplode(lines).alias("record_no", "raw_line"))
    )


def read_records(files: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Return :func:`read_raw_records` with each comma-separated line split into a ``fields`` array."""
    return read_raw_records(files, wanted).withColumn(
        "fields", fields_of_line(text.COMMA)
    )


def read_file_records(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read plain CSV files, or all files under directories, as ``file``, ``record_no``, ``raw_line``
    and ``fields``. Uses Spark's text source, so a large file is split across tasks."""
    lines = read_lines(spark, locations, counted=~text.is_blank(col("line")))
    records = lines.toDF("file", "record_no", "raw_line").where("record_no > 0")
    return records.withColumn("fields", fields_of_line(text.COMMA))


def count_records(content: Column) -> Column:
    """Count the records in a whole file without exploding it into rows."""
    n_lines = array_size(text.non_blank_lines(text.decode_file_content(content)))
    return greatest(n_lines - 1, lit(0)).cast("bigint")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, preserving values, types and order. Names may contain dots and spaces."""
    return df.toDF(*(name.lower() for name in df.columns))


def bind_schema(
    records: DataFrame, fields: Sequence[Field], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols`` and one typed column per schema field, all with lowercase names.

    Missing and empty fields become null, extra fields are dropped, and a failed numeric cast
    nulls only that field.
    """
    columns = [typed_field(i, field.data_type) for i, field in enumerate(fields)]
    typed_df = records.select(*passthrough_cols, *columns).toDF(
        *passthrough_cols, *(field.name for field in fields)
    )
    return lowercase_columns(typed_df)


def apply_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast string columns to their declared types, using the same rules as when reading files."""
    types = {field.column: field.data_type for field in fields}

    def cast_column(name: str) -> Column:
        column = df[f"`{name.replace('`', '``')}`"]
        return values.cast_to_type(column, types.get(name.lower(), "string")).alias(
            name
        )

    return df.select(*map(cast_column, df.columns))


def format_fields(entry: Entry, multi_line: bool = False) -> list[Column]:
    """Cast a record's ``fields`` to the entry's types and format them as strings for publishing.

    ``multi_line`` fields are stripped first, or the writer would quote a value for a line break that it then trims.
    """
    formatted = [
        _format_field(i, field.data_type)
        for i, field in enumerate(entry.fields or [Field("")])
    ]
    return list(map(text.strip, formatted)) if multi_line else formatted


@cache
def published_values(registry: Registry) -> Column:
    """Return :func:`format_fields` as an array, using the schema for each record's keyword."""
    return registry.per_keyword(
        lambda entry: array(*format_fields(entry)), "array<string>"
    )


@cache
def published_line(
    registry: Registry, quoting: QuoteConfig = PIPE_QUOTING, multi_line: bool = False
) -> Column:
    """Format each record as a pipe-delimited line, using the schema for its keyword."""
    options = quoting.writer_options
    return registry.per_keyword(
        lambda entry: text.to_pipe_delimited(
            format_fields(entry, multi_line), **options
        ),
        "string",
    )


def has_invalid_number(entry: Entry) -> Column:
    """Return whether any non-empty numeric field fails to cast."""
    result = lit(False)
    for i, field in enumerate(entry.fields):
        if field.data_type != "string":
            result |= (
                typed_field(i, "string").isNotNull()
                & typed_field(i, field.data_type).isNull()
            )
    return result


@cache
def problem_of(registry: Registry) -> Column:
    """Classify a malformed record as ``short``, ``long`` or ``bad_number``; null if it is valid."""

    def classify_error(entry: Entry) -> Column:
        field_count_diff = array_size("fields") - len(entry.fields)
        field_count_error = when(field_count_diff < 0, "short").when(
            field_count_diff > 0, "long"
        )
        return field_count_error.when(has_invalid_number(entry), "bad_number")

    return registry.per_keyword(classify_error, "string")


def find_malformed_records(files: DataFrame, registry: Registry) -> DataFrame:
    """Return the records of routed files that a permissive read silently pads, truncates or nulls,
    with ``n_fields``, ``problem`` and ``kept_line``, the line that would be published.
    """
    records = read_records(files).withColumn("problem", problem_of(registry))
    records = filter_without_pushdown(records, col("problem").isNotNull())
    details = {"n_fields": array_size("fields"), "kept_line": published_line(registry)}
    return records.withColumns(details).drop("fields")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but block predicate pushdown past expensive columns.

    A regular filter would be pushed below the projections it depends on, re-splitting each line
    for every field it references. A generator that emits zero or one row is not pushed down.
    """
    match_marker = when(condition, array(lit(True)))
    return df.withColumn("is_kept", explode(match_marker)).drop("is_kept")


def read_multiline(
    files: DataFrame, columns: Sequence[str], **options: str
) -> DataFrame:
    """Parse whole RFC 4180 files, whose quoted values may contain line breaks and doubled quotes.

    Returns ``record_no`` and one string column per name. ``options`` are passed to Spark's CSV parser.
    """
    body = replace(text.decode_file_content(col("content")), lit("\r\n"), lit("\n"))
    raw_records = regexp_extract_all(body, lit(_MULTILINE_RECORD_PATTERN), 0)
    records = explode_records(files, raw_records, "record")
    schema = ", ".join(f"cell_{i} string" for i in range(len(columns)))
    parsed = from_csv("record", schema, {**_MULTILINE_OPTIONS, **options})
    passthrough_cols = [name for name in files.columns if name != "content"]
    parsed_df = records.select(*passthrough_cols, "record_no", parsed.alias("cells"))
    return parsed_df.select(*passthrough_cols, "record_no", "cells.*").toDF(
        *passthrough_cols, "record_no", *columns
    )
