"""Read, audit and migrate published files, given as rows of ``period``, ``keyword``, ``line_no``
and ``line``. No operator here shuffles all of a file's lines into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    when,
)

from dropmill.functions import text
from dropmill.operators.records import bind_schema
from dropmill.sinks.datasets import header_of
from dropmill.sources.registry import Entry, Field, Registry
from dropmill.workspace import collect_bounded, create_local_df, materialize

FILE_KEYS = ["period", "keyword"]


def _split_pipe_fields(line_col: str = "line") -> Column:
    return text.split_fields(col(line_col), text.PIPE)


def compute_fingerprints(
    lines: DataFrame, keys: Sequence[str] = tuple(FILE_KEYS)
) -> DataFrame:
    """Return the line count (``n_lines``) and sum of line checksums (``line_sum``) per group."""
    line_sum = F.sum(text.line_checksum(col("line"))).alias("line_sum")
    return lines.groupBy(*keys).agg(count("*").alias("n_lines"), line_sum)


def diff_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the lines whose count within a file changed, with ``n_before`` and ``n_after``.

    Uses a union and one aggregation, because a join would fan out on duplicate lines.
    """
    is_after = col("is_after")
    tagged_before = before.select(*FILE_KEYS, "line", lit(False).alias("is_after"))
    return (
        tagged_before.union(after.select(*FILE_KEYS, "line", lit(True)))
        .groupBy(*FILE_KEYS, "line")
        .agg(count_if(~is_after).alias("n_before"), count_if(is_after).alias("n_after"))
        .where(col("n_before") != col("n_after"))
    )


def read_published(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse published lines into records with the given schema, plus ``period`` and ``line_no``."""
    non_blank_lines = lines.where(~text.is_blank(col("line")))
    headers = materialize(
        non_blank_lines.groupBy(FILE_KEYS).agg(F.min("line_no").alias("header_no"))
    )
    records = non_blank_lines.join(headers, FILE_KEYS).where(
        col("line_no") > col("header_no")
    )
    return bind_schema(
        records.withColumn("fields", _split_pipe_fields()),
        fields,
        ["period", "line_no"],
    )


def audit_files(lines: DataFrame, registry: Registry) -> DataFrame:
    """Return each file's header state and its counts of repeated headers, ragged lines and duplicate lines.

    Avoids a join by using three successively smaller aggregations: by line, by field count and by file.
    """
    line_counts = lines.groupBy(*FILE_KEYS, "line").agg(
        F.min("line_no").alias("first_no"), count("*").alias("n_copies")
    )
    width_stats = line_counts.groupBy(
        *FILE_KEYS, array_size(_split_pipe_fields()).alias("width")
    ).agg(
        F.min(struct("first_no", "line", "n_copies")).alias("first"),
        F.sum("n_copies").alias("n_of_width"),
        count("*").alias("n_distinct"),
    )
    file_stats = width_stats.groupBy(FILE_KEYS).agg(
        F.min(struct("first.*", "n_of_width")).alias("header"),
        F.sum("n_of_width").alias("n_lines"),
        F.sum("n_distinct").alias("n_distinct"),
    )
    expected_header = registry.per_keyword(
        lambda entry: lit(text.PIPE.join(entry.columns)), "string"
    )
    header_state = when(expected_header.isNull(), "no_schema").when(
        col("header.line") == expected_header, "ok"
    )
    n_lines = col("n_lines")
    header_repeats = col("header.n_copies") - 1
    n_distinct_after_header = col("n_distinct") - (header_repeats == 0).cast("int")
    return file_stats.select(
        *FILE_KEYS,
        n_lines,
        header_state.otherwise("wrong").alias("header_state"),
        header_repeats.alias("n_header_repeats"),
        (n_lines - col("header.n_of_width")).alias("n_ragged"),
        (n_lines - 1 - n_distinct_after_header).alias("n_repeats"),
    )


def _find_source_positions(
    header_names: list[str], entry: Entry | None
) -> list[int] | None:
    """Return each current column's index in an outdated header, or -1 if it is absent.

    Returns None if there is no entry, or the header is current or has duplicate or unknown names.
    """
    if entry is None or header_names == entry.columns:
        return None
    if len(set(header_names)) < len(header_names) or not set(header_names) <= set(
        entry.columns
    ):
        return None
    return [
        header_names.index(name) if name in header_names else -1
        for name in entry.columns
    ]


def find_outdated_files(headers: DataFrame, registry: Registry) -> list[tuple]:
    """Return (period, keyword, header, column positions) for each file whose first ``line`` is an outdated header."""
    return [
        (period, keyword, line, positions)
        for period, keyword, line, names in collect_bounded(
            headers.select(*FILE_KEYS, "line", _split_pipe_fields()), "files"
        )
        if (positions := _find_source_positions(names, registry.datasets.get(keyword)))
    ]


def migrate_lines(
    lines: DataFrame, outdated_files: Sequence[tuple], registry: Registry
) -> DataFrame:
    """Migrate the files from :func:`find_outdated_files` to the current schema, replacing the header
    and remapping each record's values to the current columns. ``line_no`` is only a sort key.
    """
    schema = "period string, keyword string, header string, positions array<int>"
    outdated_df = create_local_df(lines.sparkSession, outdated_files, schema)

    def remap_fields(entry: Entry) -> Column:
        positions = [get("positions", i) for i in range(max(len(entry.fields), 1))]
        return text.to_pipe_delimited(
            [text.field_at(col("fields"), i) for i in positions]
        )

    line = col("line")
    records = (
        lines.join(broadcast(outdated_df), FILE_KEYS)
        .where((line != col("header")) & ~text.is_blank(line))
        .withColumn("fields", _split_pipe_fields())
        .select(
            *FILE_KEYS,
            "line_no",
            registry.per_keyword(remap_fields, "string").alias("line"),
        )
    )
    return records.union(outdated_df.select(*FILE_KEYS, lit(-1), header_of(registry)))
