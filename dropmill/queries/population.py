"""Maintenance, validation and analytics queries over previously loaded Population rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dropmill import storage
from dropmill.operators import figures, observations, records, sketches
from dropmill.operators.landing import filter_latest_snapshot
from dropmill.operators.observations import STATUS_OK, COLUMNS
from dropmill.operators.screening import screen_loads
from dropmill.plans import population
from dropmill.queries.extracted import HOUSING_FIELDS, HOUSING_KEYWORD
from dropmill.sources.snapshot import Snapshot
from dropmill.workspace import store

# A few loads that passed manual review are still faulty, so scores above this quantile are ignored.
REVIEWED_QUANTILE = 0.95
# Loads sent to review are often faulty, so odds of 1 in 150 are enough to flag an anomaly.
REVIEWED_THRESHOLD = 5.0


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("population_rows")


def _load_current_figures(spark: SparkSession, folder: str) -> DataFrame:
    return figures.get_current_figures(_rows(spark, folder))


def latest_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the latest month's rows, even if older months were loaded later."""
    return filter_latest_snapshot(_rows(spark, folder)).select(
        "load_id", "line_no", "period", *COLUMNS
    )


def population_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the deliveries in two batches, earlier ones first, and return the resulting table."""
    snapshot = Snapshot(spark, folder)
    rows = snapshot.table("population_rows")
    received_at = col("received_at")
    midpoint = F.min(received_at) + (F.max(received_at) - F.min(received_at)) / 2
    cutoff = lit(rows.agg(midpoint.cast("string")).first()[0]).cast("timestamp_ntz")
    table = population.open_current_table(spark, snapshot.location("current"))
    for batch_id, batch in enumerate(
        [rows.where(received_at <= cutoff), rows.where(received_at > cutoff)]
    ):
        population.upsert(
            table,
            batch,
            storage.join(snapshot.location("quarantine"), f"batch={batch_id}"),
        )
    return table.read().select(*COLUMNS, "period", "load_id")


def withdraw_faulty_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the reviewed rows, roll back the loads marked faulty, and return the action taken per observation."""
    snapshot = Snapshot(spark, folder)
    rows = snapshot.table("reviewed_rows")
    table = population.open_current_table(spark, snapshot.location("current"))
    population.upsert(table, rows, snapshot.location("quarantine"))
    audit_log = population.roll_back_loads(
        table, rows, snapshot.table("load_reviews").where("faulty")
    )
    return audit_log.select(
        *observations.OBSERVATION_KEYS,
        "action",
        "old_load_id",
        "load_id",
        "period",
        "value",
    )


def population_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each observation's revision history, with the months in which each value was effective."""
    snapshot = Snapshot(spark, folder)
    history = observations.build_value_history(snapshot.table("population_rows"))
    return store(history, snapshot.location("history"))


def population_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Split the rows into a typed table and a quarantine table, and return each row's validation status."""
    snapshot = Snapshot(spark, folder)
    output_paths = snapshot.location("typed"), snapshot.location("quarantine")
    typed, quarantined = population.validate(
        snapshot.table("population_rows"), *output_paths
    )
    accepted = typed.select(
        "load_id",
        "line_no",
        lit(STATUS_OK).alias("status"),
        col("year").alias("year_number"),
        col("value").alias("value_number"),
    )
    rejected = quarantined.select("load_id", "line_no", "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def population_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations with conflicting values across deliveries of the same month."""
    return observations.find_conflicts(_rows(spark, folder))


def population_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes between each area's last two monthly deliveries."""
    return observations.diff_latest_periods(_rows(spark, folder))


def footnote_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage statistics for each footnote."""
    return observations.summarize_footnote_usage(_rows(spark, folder))


def population_scale_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return current figures that are 100x off their area's typical level, e.g. because of a unit mismatch."""
    return figures.find_scale_errors(_load_current_figures(spark, folder))


def population_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the headline figures into a wide table with one row per area and year, and store it."""
    pivoted = figures.pivot_series(_load_current_figures(spark, folder))
    return store(pivoted, Snapshot(spark, folder).location("wide"))


def population_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annual growth rate per area and series, accounting for missing years."""
    return figures.compute_yearly_growth(_load_current_figures(spark, folder))


def population_top_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest areas per series and year, with their share of the total."""
    return figures.get_top_areas(_load_current_figures(spark, folder))


def population_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return a linear forecast per area and series, for sanity-checking the next delivery."""
    return figures.fit_linear_trends(_load_current_figures(spark, folder))


def residents_per_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    """Join Population with Housing on area and year to compute residents per dwelling."""
    raw_records = records.read_records(Snapshot(spark, folder).routed(HOUSING_KEYWORD))
    lineage_columns = ["period", "extracted_at", "file_id", "record_no"]
    housing = records.bind_schema(raw_records, HOUSING_FIELDS, lineage_columns)
    return figures.compute_residents_per_dwelling(
        _load_current_figures(spark, folder), housing
    )


def approx_column_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts per column and month, computed from stored sketches."""
    snapshot = Snapshot(spark, folder)
    rows = snapshot.table("population_rows")
    summaries = population.summarize_months(rows, snapshot.location("summaries"))
    return sketches.estimate_distinct_counts(summaries, COLUMNS)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of each series' values, for use as plausibility bounds."""
    return sketches.estimate_quantiles(_rows(spark, folder))


def approx_frequent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent sources (heavy hitters) with approximate row counts."""
    return sketches.estimate_frequent_values(_rows(spark, folder), "source")


def learned_suspect_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest month's loads against earlier months and quarantine the anomalous ones."""
    snapshot = Snapshot(spark, folder)
    rows = snapshot.table("population_rows")
    latest_period = rows.agg(F.max("period")).first()[0] or ""
    output_paths = snapshot.location("verdicts"), snapshot.location("screened")
    return population.quarantine_suspect_loads(rows, latest_period, *output_paths)


def screen_reviewed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the latest reviewed loads using earlier review labels, and join each result with its own label."""
    snapshot = Snapshot(spark, folder)
    rows = snapshot.table("reviewed_rows")
    reviews = snapshot.table("load_reviews")
    latest_period = rows.agg(F.max("period")).first()[0] or ""
    results = screen_loads(
        rows,
        latest_period,
        reviews.where("NOT faulty"),
        REVIEWED_QUANTILE,
        REVIEWED_THRESHOLD,
    )
    return results.join(reviews, "load_id", "left")
