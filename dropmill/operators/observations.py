"""Deduplication and change tracking for observations in the Population dataset.

An *observation* is keyed by non-null ``number`` (the area), ``year`` and ``series``. Rows from all
deliveries are aggregated before any window function runs, so a window never processes more than
one row per observation and month, however often an area is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    lag,
    lead,
    max_by,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dropmill.functions import text, values
from dropmill.operators.groups import keep_last
from dropmill.workspace import materialize

KEYWORD = "Population"
COLUMNS = ("number", "year", "series", "value", "footnotes", "source")
OBSERVATION_KEYS = ("number", "year", "series")
# Sorting ascending by these columns orders rows from oldest to newest.
RECENCY_ORDER = ("period", "received_at", "load_id", "line_no")
STATUS_OK = "ok"


def has_key() -> Column:
    return (
        col("number").isNotNull() & col("year").isNotNull() & col("series").isNotNull()
    )


def get_latest_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest record for each observation, with ``columns`` and its lineage columns."""
    keyed_df = df.where(has_key()).select(*OBSERVATION_KEYS, *RECENCY_ORDER, *columns)
    return keep_last(keyed_df, OBSERVATION_KEYS, RECENCY_ORDER)


def _is_missing(name: str) -> Column:
    return col(name).isNull() | text.is_blank(col(name))


def row_status() -> Column:
    """Return ``ok``, or the first validation error that prevents casting an all-string row."""
    return (
        when(
            col("number").rlike(r"(?i)\A[\x00-\x20]*+number[\x00-\x20]*+\z"),
            "header_row",
        )
        .when(
            _is_missing("number") | _is_missing("year") | _is_missing("series"),
            "missing_key",
        )
        .when(values.parse_year(col("year")).isNull(), "bad_year")
        .when(_is_missing("value"), "missing_value")
        .when(values.parse_figure(col("value")).isNull(), "bad_value")
        .otherwise(STATUS_OK)
    )


def _get_latest_per_period(df: DataFrame) -> DataFrame:
    keyed_df = df.where(has_key()).select(*OBSERVATION_KEYS, *RECENCY_ORDER, "value")
    return keep_last(keyed_df, [*OBSERVATION_KEYS, "period"], RECENCY_ORDER[1:]).drop(
        *RECENCY_ORDER[1:]
    )


def build_value_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each observation's value, with ``valid_from`` and ``valid_to`` periods."""
    history_window = Window.partitionBy(*OBSERVATION_KEYS).orderBy("period")
    previous = lag(struct("value")).over(history_window)
    is_new = previous.isNull() | ~previous["value"].eqNullSafe(col("value"))
    return (
        _get_latest_per_period(df)
        .withColumn("is_new", is_new)
        .where("is_new")
        .select(
            *OBSERVATION_KEYS,
            row_number().over(history_window).alias("version_no"),
            "value",
            col("period").alias("valid_from"),
            lead("period").over(history_window).alias("valid_to"),
        )
    )


def find_conflicts(df: DataFrame) -> DataFrame:
    """Return observations with conflicting numeric values within one period's deliveries.

    Most observations have a single raw value per period. A cheap aggregation over hashes filters
    those out, and only the rest have their values parsed and counted exactly. Nothing downstream
    relies on the join's partitioning, so adaptive query execution can split a skewed key.
    """
    group_keys = ["period", *OBSERVATION_KEYS]
    amount = col("amount")
    value_hash = xxhash64("value")
    df = df.where(has_key() & col("value").isNotNull()).withColumn(
        "group_hash", xxhash64(*group_keys)
    )
    group_flags = df.groupBy("group_hash").agg(
        (F.min(value_hash) < F.max(value_hash)).alias("varies")
    )
    return (
        df.join(
            materialize(group_flags.where("varies").select("group_hash")),
            "group_hash",
            "left_semi",
        )
        .withColumn(
            "amount", values.parse_figure(col("value"), values.FIGURE_DECIMAL_TYPE)
        )
        .groupBy(*group_keys, amount, "received_at", "load_id")
        .agg(F.max("line_no").alias("line_no"))
        .where(amount.isNotNull())
        .groupBy(group_keys)
        .agg(
            count_distinct(amount).alias("n_values"),
            count_distinct("load_id").alias("n_loads"),
            F.min(amount).cast("double").alias("min_value"),
            F.max(amount).cast("double").alias("max_value"),
            max_by(amount, struct(*RECENCY_ORDER[1:]))
            .cast("double")
            .alias("newest_value"),
        )
        .where(col("n_values") > 1)
    )


def diff_latest_periods(df: DataFrame) -> DataFrame:
    """Return observations ``added``, ``removed`` or ``revised`` between each area's last two periods."""
    period = col("period")
    old = col("old")
    new = col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["value"].eqNullSafe(new["value"]), "revised")
    )

    def value_in_period(period_col: str) -> Column:
        return F.max(when(period == col(period_col), struct("value")))

    # An area has few distinct periods regardless of its row count, so collect them in an aggregation.
    periods = sort_array(collect_set(period), asc=False)
    last_two_periods = (
        df.where(has_key())
        .groupBy("number")
        .agg(get(periods, 1).alias("old_period"), get(periods, 0).alias("new_period"))
    )
    return (
        _get_latest_per_period(df)
        .join(materialize(last_two_periods.dropna()), "number")
        .where(period >= col("old_period"))
        .groupBy(*OBSERVATION_KEYS, "old_period", "new_period")
        .agg(
            value_in_period("old_period").alias("old"),
            value_in_period("new_period").alias("new"),
        )
        .withColumns(
            {
                "change": change_type,
                "old_value": old["value"],
                "new_value": new["value"],
            }
        )
        .where(col("change").isNotNull())
        .drop("old", "new")
    )


def summarize_footnote_usage(df: DataFrame) -> DataFrame:
    """Return the row count, area count and first and last period of each footnote."""
    notes = array_remove(
        array_distinct(transform(split("footnotes", ";"), text.strip)), ""
    )
    return (
        df.where(col("footnotes").isNotNull())
        .select("load_id", "line_no", "period", "number", "footnotes")
        .distinct()
        .withColumn("note", explode(notes))
        .groupBy("note")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("number").alias("n_areas"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
