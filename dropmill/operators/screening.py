"""Anomaly detection that separates broken loads from those with a normal rate of bad rows.

Historical loads provide the baseline magnitude of each area's series, the common series and code
lengths, and the per-row rate of each anomaly type. A new load is scored by how unlikely its anomaly
counts are at those rates, and held if it scores above nearly all loads of the latest historical month.
That month is a holdout, scored against earlier magnitudes so its own values don't bias its scores down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    length,
    lit,
    log,
    log10,
    percentile_approx,
    struct,
    when,
)

from dropmill.functions import values
from dropmill.operators.observations import has_key
from dropmill.workspace import checkpoint, collect_bounded, materialize

ANOMALY_TYPES = (
    "missing_key",
    "bad_year",
    "bad_value",
    "odd_area_code",
    "unknown_series",
    "off_level",
)
# A value is an outlier if it is at least this many orders of magnitude from its baseline.
OUTLIER_LOG10_THRESHOLD = 1.5
# A series name or code length is common if it occurs in at least this share of historical rows.
COMMON_VALUE_MIN_SHARE = 0.001
NORMAL_QUANTILE = 0.999
# Lower bound on the score threshold, regardless of history. Corresponds to odds of about 1 in 20,000.
MIN_THRESHOLD = 10.0


def _measure(rows: DataFrame) -> DataFrame:
    """Return one row per line of a load, with the row-level features that need no history."""
    numeric_value = values.parse_figure(col("value"))
    return rows.select(
        "load_id",
        "line_no",
        "period",
        "number",
        "series",
        (~has_key()).alias("missing_key"),
        values.parse_year(col("year")).isNull().alias("bad_year"),
        numeric_value.isNull().alias("bad_value"),
        log10(F.abs(numeric_value)).alias("magnitude"),
    ).distinct()


def _get_common_values(history: DataFrame, value: Column, n_rows: int) -> list:
    """Collect the common values. The minimum share limits them to 1 / COMMON_VALUE_MIN_SHARE items."""
    counts = history.groupBy(value).count().dropna()
    common = counts.where(col("count") >= COMMON_VALUE_MIN_SHARE * n_rows)
    return [row[0] for row in collect_bounded(common, "common values")]


def _count_anomalies(
    features: DataFrame, history: DataFrame, holdout_period: str | None
) -> DataFrame:
    code_length = length("number")
    series = col("series")
    n_rows = history.count()
    magnitude = col("magnitude")
    period = col("period")
    # Averaging logarithms makes the baseline robust to a few values that are off by a factor of 1,000.
    baselines = history.groupBy("number", "series").agg(
        avg(magnitude).alias("level"),
        avg(when(period < holdout_period, magnitude)).alias("level_before_trial"),
    )
    baseline = when(period == holdout_period, col("level_before_trial")).otherwise(
        col("level")
    )
    anomaly_flags = {
        "odd_area_code": ~code_length.isin(
            _get_common_values(history, code_length, n_rows)
        ),
        "unknown_series": ~series.isin(_get_common_values(history, series, n_rows)),
        "off_level": F.abs(magnitude - baseline) >= OUTLIER_LOG10_THRESHOLD,
    }
    return (
        features.join(materialize(baselines), ["number", "series"], "left")
        .withColumns(anomaly_flags)
        .groupBy("load_id", "period", "is_normal")
        .agg(
            F.count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in ANOMALY_TYPES),
        )
    )


def _chernoff_score(n_anomalies: Column, rate: float) -> Column:
    """Return the negative log of the Chernoff bound on seeing at least ``n_anomalies`` at the baseline ``rate``."""
    n = col("n_rows")
    n_clean = n - n_anomalies
    clean_term = when(n_clean > 0, n_clean * log(n_clean / (n * (1 - rate)))).otherwise(
        0.0
    )
    return when(
        n_anomalies > n * rate, n_anomalies * log(n_anomalies / (n * rate)) + clean_term
    ).otherwise(0.0)


def screen_loads(
    rows: DataFrame,
    since: str,
    approved: DataFrame | None = None,
    quantile: float = NORMAL_QUANTILE,
    min_threshold: float = MIN_THRESHOLD,
) -> DataFrame:
    """Score the loads from period ``since`` onward against earlier loads.

    Returns ``load_id``, ``period``, ``n_rows``, ``score``, the learned ``threshold``, the top-scoring
    anomaly type (``symptom``) and whether the load is ``held``. No load is held if there is no history.
    If ``approved`` is given, only earlier loads whose ``load_id`` appears in it form the baseline.
    """
    is_historical = col("period") < since
    is_normal = col("is_normal")
    features = _measure(rows).withColumn("is_normal", is_historical)
    if approved is not None:
        with_approval = features.join(
            approved.select("load_id", lit(True).alias("mark")).distinct(),
            "load_id",
            "left",
        )
        features = with_approval.withColumn(
            "is_normal", is_normal & col("mark").isNotNull()
        ).drop("mark")
    features = materialize(features)
    holdout_period = features.where(is_normal).agg(F.max("period")).first()[0]
    loads = checkpoint(
        _count_anomalies(features, features.where(is_normal), holdout_period)
    )
    n_baseline_rows, *anomaly_counts = (
        loads.where(is_normal).agg(*map(F.sum, ["n_rows", *ANOMALY_TYPES])).first()
    )
    scores = [
        (
            _chernoff_score(col(name), (count + 1) / (n_baseline_rows + 2))
            if n_baseline_rows
            else lit(0.0)
        )
        for name, count in zip(ANOMALY_TYPES, anomaly_counts)
    ]
    named_scores = (
        struct(s.alias("score"), lit(n).alias("name"))
        for n, s in zip(ANOMALY_TYPES, scores)
    )
    top_anomaly = greatest(*named_scores)
    scored = loads.withColumns(
        {
            "score": top_anomaly["score"],
            "symptom": when(top_anomaly["score"] > 0, top_anomaly["name"]),
        }
    )
    holdout_loads = scored.where(is_normal & (col("period") == holdout_period))
    quantile_score = holdout_loads.agg(percentile_approx("score", quantile)).first()[0]
    threshold = max(quantile_score or 0.0, min_threshold)
    return scored.where(~is_historical).select(
        "load_id",
        "period",
        "n_rows",
        "score",
        lit(threshold).alias("threshold"),
        "symptom",
        (col("score") > threshold).alias("held"),
    )
