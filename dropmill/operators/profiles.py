"""Data profiling of routed files, for review before their records are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dropmill.operators.records import (
    count_records,
    read_raw_records,
    read_records,
    typed_field,
)
from dropmill.sources.registry import Entry, Registry

BASELINE_PERIODS = 3
DRIFT_FACTOR = 2


def _build_typed_cells(entry: Entry) -> Column:
    """Build an array of a record's typed fields, each as a string or a double. Ints cast to double losslessly."""
    cells = []
    for i, field in enumerate(entry.fields):
        value = typed_field(i, field.data_type)
        string_value, numeric_value = (
            (value, lit(None)) if field.data_type == "string" else (lit(None), value)
        )
        cells.append(
            struct(
                string_value.cast("string").alias("word"),
                numeric_value.cast("double").alias("number"),
            )
        )
    return array(*cells)


def profile_columns(files: DataFrame, registry: Registry) -> DataFrame:
    """Compute the null count, exact distinct count, max length and numeric range of each dataset column.

    Values are counted before the statistics are computed, so partial aggregation collapses a
    frequent value to one row before the shuffle.
    """
    cells = registry.per_keyword(
        _build_typed_cells, "array<struct<word: string, number: double>>"
    )
    column_names = registry.per_keyword(
        lambda e: lit(e.columns).cast("array<string>"), "array<string>"
    )
    string_value = col("word")
    numeric_value = col("number")
    frequency = col("count")
    is_null = string_value.isNull() & numeric_value.isNull()
    finite_value = when(F.abs(numeric_value) < float("inf"), numeric_value)
    return (
        read_records(files.select("keyword", "content"))
        .select("keyword", posexplode(cells).alias("index", "cell"))
        .select("keyword", "index", "cell.*")
        .groupBy("keyword", "index", string_value, numeric_value)
        .count()
        .groupBy("keyword", (col("index") + 1).alias("position"))
        .agg(
            F.sum(frequency).alias("n_records"),
            F.sum(when(is_null, frequency).otherwise(0)).alias("n_nulls"),
            count_if(~is_null).alias("n_distinct"),
            F.max(length(string_value)).alias("max_length"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
        .withColumn("column_name", get(column_names, col("position") - 1))
    )


def compute_record_volumes(files: DataFrame) -> DataFrame:
    """Return ``n_records`` for each keyword and period that has at least one file."""
    n_records = F.sum(count_records(col("content"))).alias("n_records")
    return files.groupBy("keyword", "period").agg(n_records)


def detect_volume_drift(volumes: DataFrame) -> DataFrame:
    """Flag volumes above twice or below half the mean of the keyword's preceding periods."""
    baseline_window = (
        Window.partitionBy("keyword")
        .orderBy("period")
        .rowsBetween(-BASELINE_PERIODS, -1)
    )
    baseline_total = F.sum("n_records").over(baseline_window)
    n_periods = count("*").over(baseline_window)
    scaled_volume = col("n_records") * n_periods
    flag = (
        when(coalesce(baseline_total, lit(0)) == 0, "no_baseline")
        .when(scaled_volume > DRIFT_FACTOR * baseline_total, "high")
        .when(DRIFT_FACTOR * scaled_volume < baseline_total, "low")
        .otherwise("normal")
    )
    return volumes.withColumns(
        {"baseline": try_divide(baseline_total, n_periods), "flag": flag}
    )


def sample_records(files: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of ``size`` raw records per period and keyword, with
    the group's total record count as ``n_group``.

    Records are ranked by a hash of their file and record number. Spark keeps only each task's top
    ``size`` rows per group before the shuffle, so a large group never ends up whole in one task.
    """
    sort_hash = xxhash64(lit(seed), "file_id", "record_no")
    sample_window = Window.partitionBy("period", "keyword").orderBy(
        sort_hash, "file_id", "record_no"
    )
    records = read_raw_records(files.select("file_id", "period", "keyword", "content"))
    sampled = records.withColumn("draw", row_number().over(sample_window)).where(
        col("draw") <= size
    )
    group_sizes = compute_record_volumes(files).withColumnRenamed(
        "n_records", "n_group"
    )
    return sampled.drop("draw").join(group_sizes, ["period", "keyword"])
