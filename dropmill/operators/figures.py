"""Analyses of the current Population figures.

A *figure* is the latest row of an observation, provided it has a plain year and a numeric value. An
area has at most 10,000 figures per series, one per year, which bounds group sizes in this module.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    inline,
    lag,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from dropmill.functions import values
from dropmill.operators.groups import keep_last
from dropmill.operators.observations import get_latest_records

ALL_AREAS_CODE = "0000001"
RESIDENTS_SERIES = "Residents at mid-year"
# Maps each pivoted series to its column name in the wide table.
HEADLINE_SERIES = {
    RESIDENTS_SERIES: "residents",
    "Residents, female": "females",
    "Residents, male": "males",
    "Households": "households",
    "Residents per km²": "per_km2",
}
SCALE_FACTOR = 100
MIN_FIGURES_FOR_SCALE = 5
MIN_FIGURES_FOR_TREND = 3

_TIME_SERIES_KEYS = ("number", "series")


def get_current_figures(df: DataFrame) -> DataFrame:
    """Return each figure's ``number``, ``series``, ``year``, ``value`` and exact decimal ``amount``.

    If the latest row is invalid, the observation is dropped with no fallback to an older row.
    """
    year = values.parse_year(col("year"))
    amount = values.parse_figure(col("value"), values.FIGURE_DECIMAL_TYPE)
    return (
        get_latest_records(df.where(year.isNotNull()), ["value"])
        .select(*_TIME_SERIES_KEYS, year.alias("year"), amount.alias("amount"))
        .where(col("amount").isNotNull())
        .withColumn("value", col("amount").cast("double"))
    )


def pivot_series(
    figures: DataFrame, series_columns: Mapping[str, str] = HEADLINE_SERIES
) -> DataFrame:
    """Pivot to one row per area and year, with a column for each series in ``series_columns``."""
    series = col("series")
    aggregates = [
        F.max(when(series == s, col("value"))).alias(name)
        for s, name in series_columns.items()
    ]
    return (
        figures.where(series.isin(*series_columns))
        .groupBy("number", "year")
        .agg(*aggregates)
    )


def compute_yearly_growth(figures: DataFrame) -> DataFrame:
    """Compute each figure's compound ``yearly_rate`` since the previous one; null unless both are positive."""
    window = Window.partitionBy(*_TIME_SERIES_KEYS).orderBy("year")
    value = col("value")
    prev_value = col("prev_value")
    n_years = col("year") - col("prev_year")
    rate = when(
        (value > 0) & (prev_value > 0), F.pow(value / prev_value, 1 / n_years) - 1
    )
    return (
        figures.select(*_TIME_SERIES_KEYS, "year", "value")
        .withColumn("prev_year", lag("year").over(window))
        .withColumn("prev_value", lag("value").over(window))
        .where(col("prev_year").isNotNull())
        .withColumn("yearly_rate", rate)
    )


def find_scale_errors(figures: DataFrame) -> DataFrame:
    """Find figures more than 100 times above or below the median magnitude of their area's series.

    The comparison uses decimals, so rounding never flags a figure that is exactly on the threshold.
    """
    magnitudes = col("sizes")
    n = array_size("figures")
    middle_sum = get(magnitudes, floor((n - 1) / 2).cast("int")) + get(
        magnitudes, floor(n / 2).cast("int")
    )
    magnitude = F.abs("amount")
    median = col("typical")
    direction = when(magnitude > median * SCALE_FACTOR, "high").when(
        (magnitude > 0) & (magnitude * SCALE_FACTOR < median), "low"
    )
    return (
        figures.groupBy(*_TIME_SERIES_KEYS)
        .agg(collect_list(struct("year", "amount")).alias("figures"))
        .where(n >= MIN_FIGURES_FOR_SCALE)
        .withColumn("sizes", sort_array(transform("figures.amount", F.abs)))
        .select(
            *_TIME_SERIES_KEYS, (middle_sum / 2).alias("typical"), inline("figures")
        )
        .where((median > 0) & direction.isNotNull())
        .select(
            *_TIME_SERIES_KEYS,
            "year",
            col("amount").cast("double").alias("value"),
            median.cast("double"),
            direction.alias("direction"),
        )
    )


def get_top_areas(figures: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` areas for each series and year, with their ``share`` of the total.

    The total is a separate aggregation, so the ranking only needs the top ``n`` rows from each task.
    """
    areas = figures.where((col("number") != ALL_AREAS_CODE) & (col("amount") > 0))
    totals = areas.groupBy("series", "year").agg(
        F.sum("amount").cast("double").alias("total")
    )
    rank_window = Window.partitionBy("series", "year").orderBy(desc("amount"), "number")
    return (
        areas.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= n)
        .join(totals, ["series", "year"])
        .withColumn("share", col("value") / col("total"))
        .select("series", "year", "place", "number", "value", "share")
    )


def fit_linear_trends(figures: DataFrame) -> DataFrame:
    """Fit a least-squares line to each area's series and evaluate it at the last year and the next.

    The sums are exact decimals, so the result doesn't depend on row order.
    """
    year = col("year").cast("decimal(4,0)")
    sums = figures.groupBy(*_TIME_SERIES_KEYS).agg(
        count("*").cast("decimal(5,0)").alias("n"),
        F.max("year").alias("last_year"),
        F.sum(year).cast("decimal(8,0)").alias("x"),
        F.sum(year * year).cast("decimal(12,0)").alias("xx"),
        F.sum("amount").cast("decimal(26,6)").alias("y"),
        F.sum(year * col("amount")).cast("decimal(30,6)").alias("xy"),
    )
    n = col("n")
    sum_x = col("x")
    sum_y = col("y")
    slope = (n * col("xy") - sum_x * sum_y).cast("double") / (
        n * col("xx") - sum_x * sum_x
    ).cast("double")

    def predict(year: Column) -> Column:
        return (
            sum_y.cast("double") + slope * (n * year - sum_x).cast("double")
        ) / n.cast("double")

    return sums.where(n >= MIN_FIGURES_FOR_TREND).select(
        *_TIME_SERIES_KEYS,
        n.cast("int").alias("n_years"),
        "last_year",
        predict(col("last_year")).alias("fitted_last"),
        predict(col("last_year") + 1).alias("forecast"),
    )


def compute_residents_per_dwelling(figures: DataFrame, housing: DataFrame) -> DataFrame:
    """Divide each residents figure by the latest valid dwelling count for its area and year.

    ``housing`` has ``area_code``, ``year`` and ``dwellings``, plus the columns that order its records.
    Both sides are deduplicated to one row per join key before the join.
    """
    order_by = ["period", "extracted_at", "file_id", "record_no"]
    valid_housing = housing.select(
        col("area_code").alias("number"), "year", "dwellings", *order_by
    )
    valid_housing = valid_housing.dropna(subset=["number", "year"]).where(
        col("dwellings") > 0
    )
    dwellings = keep_last(valid_housing, ["number", "year"], order_by).drop(*order_by)
    return (
        figures.where(col("series") == RESIDENTS_SERIES)
        .select("number", "year", col("value").alias("residents"))
        .join(dwellings, ["number", "year"], "left")
        .withColumn("per_dwelling", col("residents") / col("dwellings"))
    )
