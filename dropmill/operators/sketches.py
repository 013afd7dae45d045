"""Approximate statistics from bounded-size sketches, for tables too large to count exactly each month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from dropmill.functions import values
from dropmill.workspace import create_local_df

ALL_LABEL = "(all)"
SUMMARY_SCHEMA = "column_name string, n_values bigint, sketch binary, period string"
# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# With this many counters, the count error is below 0.1% of all rows.
_FREQUENT_ITEMS_COUNTERS = 2000
_NUM_MERGE_TASKS = 64


def build_distinct_sketches(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a non-null count and a HyperLogLog sketch per period and column in a single pass."""

    def summarize_column(name: str):
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            hll_sketch_agg(hashed, _HLL_PRECISION).alias("sketch"),
        )

    per_period = rows.groupBy("period").agg(
        array(*map(summarize_column, columns)).alias("summaries")
    )
    return per_period.select(inline("summaries"), "period")


def estimate_distinct_counts(summaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``est_distinct`` per period and column, plus an ``(all)`` rollup, using only the summaries."""
    empty_totals = create_local_df(
        summaries.sparkSession,
        [(c, 0, None, ALL_LABEL) for c in columns],
        SUMMARY_SCHEMA,
    )
    with_rollup = summaries.withColumn(
        "period", explode(array("period", lit(ALL_LABEL)))
    )
    return (
        with_rollup.unionByName(empty_totals)
        .groupBy("period", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct"),
        )
    )


def estimate_quantiles(rows: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of the numeric values in each series."""
    estimates = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        rows.select("series", values.parse_figure(col("value")).alias("value"))
        .dropna()
        .groupBy("series")
        .agg(
            count("*").alias("n_values"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_values(
    rows: DataFrame, column: str, share: float = 0.00375
) -> DataFrame:
    """Return the values estimated to occur in more than ``share`` of a column's ``n_total`` non-null rows.

    Frequent-items sketches are merged in two stages, so the final task receives a bounded number of
    them regardless of how many tasks read the table.
    """
    accumulate = call_function(
        "approx_top_k_accumulate", col(column), lit(_FREQUENT_ITEMS_COUNTERS)
    )
    combine = call_function(
        "approx_top_k_combine", col("sketch"), lit(_FREQUENT_ITEMS_COUNTERS)
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(1 / share) + 1)
    )
    return (
        rows.where(col(column).isNotNull())
        .select(column, (spark_partition_id() % _NUM_MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(accumulate.alias("sketch"), count("*").alias("n_total"))
        # Group by a constant so empty input yields no rows. A global aggregate would fail with no sketches to merge.
        .groupBy(lit(True).alias("everything"))
        .agg(combine.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(inline(top_k).alias(column, "est_rows"), "n_total")
        .where(col("est_rows") > share * col("n_total"))
    )
