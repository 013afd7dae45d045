"""Referential integrity checks to run on datasets before joining them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    ltrim,
    when,
)

from dropmill.functions import text
from dropmill.operators.records import read_records
from dropmill.workspace import materialize


def find_orphan_codes(
    files: DataFrame, master_keyword: str, references: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the referenced codes that don't match the first field of any ``master_keyword`` record.

    ``references`` maps each keyword to the 1-based positions of its code fields. Codes are trimmed and
    compared exactly. ``suggestion`` is the smallest master code that differs only in leading zeros.
    Files are read once and aggregated to distinct codes before any join.
    """
    keyword, code = col("keyword"), col("code")
    positions_by_keyword = {**references, master_keyword: [1]}
    positions = coalesce(
        *(
            when(keyword == name, lit(list(indices)))
            for name, indices in positions_by_keyword.items()
        )
    )
    records = read_records(
        files.where(keyword.isin(*positions_by_keyword)).select(
            "file_id", "period", keyword, "content"
        )
    )
    cells = records.select(
        "file_id", "period", keyword, "fields", explode(positions).alias("position")
    )
    codes = cells.withColumn("code", text.strip(get("fields", col("position") - 1)))
    code_stats = materialize(
        codes.groupBy("keyword", "position", "code").agg(
            count("*").alias("n_records"),
            count_distinct("file_id").alias("n_files"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    ).where(code != "")
    master_codes = code_stats.where(keyword == master_keyword).select("code")
    suggestions = master_codes.groupBy(_strip_leading_zeros(code).alias("digits")).agg(
        F.min(code).alias("suggestion")
    )
    orphans = code_stats.where(keyword != master_keyword).join(
        master_codes, "code", "left_anti"
    )
    with_suggestions = orphans.withColumn("digits", _strip_leading_zeros(code)).join(
        suggestions, "digits", "left"
    )
    return with_suggestions.select(*code_stats.columns, "suggestion")


def _strip_leading_zeros(code: Column) -> Column:
    return ltrim(code, lit("0"))
