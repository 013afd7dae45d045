"""Jobs that maintain the persisted Population tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dropmill.functions import values
from dropmill.operators import observations, sketches
from dropmill.operators.groups import keep_last
from dropmill.operators.observations import STATUS_OK, RECENCY_ORDER, OBSERVATION_KEYS
from dropmill.operators.screening import screen_loads
from dropmill.sinks.keyed_table import KeyedTable
from dropmill.workspace import run_concurrently, materialize, read_table, store

_PAYLOAD_COLUMNS = ("value", "footnotes", "source")
_CURRENT_SCHEMA = (
    "number string, year string, series string, period string, received_at timestamp_ntz,"
    " load_id bigint, line_no bigint, value string, footnotes string, source string,"
    " first_period string"
)


def open_current_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table that holds each observation's latest row and the ``first_period`` it appeared in."""

    def deduplicate(df: DataFrame) -> DataFrame:
        earliest_period = F.min("first_period").alias("earliest")
        latest_df = keep_last(df, OBSERVATION_KEYS, RECENCY_ORDER, earliest_period)
        return latest_df.withColumn("first_period", col("earliest")).drop("earliest")

    return KeyedTable(spark, location, _CURRENT_SCHEMA, OBSERVATION_KEYS, deduplicate)


def upsert(table: KeyedTable, batch_df: DataFrame, quarantine_path: str) -> None:
    """Upsert a batch of deliveries into the table and quarantine rows with a missing key.

    A stored row is only replaced by a newer one, so batches may arrive late, out of order, or more than once.
    ``quarantine_path`` must be specific to this batch because it is overwritten.
    """
    write_quarantine = partial(
        store, batch_df.where(~observations.has_key()), quarantine_path
    )
    run_concurrently(
        batch_df.sparkSession,
        [partial(table.merge, _select_keyed_rows(batch_df)), write_quarantine],
    )


def roll_back_loads(
    table: KeyedTable, history_df: DataFrame, loads_df: DataFrame
) -> DataFrame:
    """Roll back the loads with the given ``load_id`` values, as if they had never been merged.

    ``history_df`` must contain all merged rows, and ``loads_df`` every load rolled back so far. Only observations
    delivered by those loads are recomputed, and the rollback is idempotent. Returns a materialized audit log with
    one row per observation in the table before the rollback: its ``old_load_id``, the ``action`` taken (``kept``,
    ``restored`` or ``deleted``), and its current row.
    """
    keys = list(OBSERVATION_KEYS)
    rollback_ids = materialize(loads_df.select("load_id").distinct())
    before_df = materialize(
        table.read().select(*keys, col("load_id").alias("old_load_id"))
    )
    affected_keys = materialize(
        _select_keyed_rows(history_df)
        .join(rollback_ids, "load_id", "left_semi")
        .select(keys)
        .distinct()
    )
    if not affected_keys.isEmpty():
        remaining_df = _select_keyed_rows(history_df).join(
            rollback_ids, "load_id", "left_anti"
        )
        table.replace(
            affected_keys, remaining_df.join(affected_keys, keys, "left_semi")
        )
    load_id = col("load_id")
    action = (
        when(load_id.isNull(), "deleted")
        .when(load_id == col("old_load_id"), "kept")
        .otherwise("restored")
    )
    return materialize(
        before_df.join(table.read(), keys, "left").withColumn("action", action)
    )


def _select_keyed_rows(df: DataFrame) -> DataFrame:
    columns = (
        *OBSERVATION_KEYS,
        *RECENCY_ORDER,
        *_PAYLOAD_COLUMNS,
        col("period").alias("first_period"),
    )
    return df.where(observations.has_key()).select(*columns)


def validate(
    df: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write distinct valid rows to a typed table, and quarantine distinct invalid rows with their ``status``.

    Rows are split before deduplication, so each row is shuffled only once.
    """
    status_df = df.withColumn("status", observations.row_status())
    typed_columns = {
        "year": values.parse_year(col("year")),
        "value": values.parse_figure(col("value")),
    }
    valid_df = (
        status_df.where(col("status") == STATUS_OK)
        .drop("status")
        .withColumns(typed_columns)
    )
    invalid_df = status_df.where(col("status") != STATUS_OK)
    writes = [
        partial(store, valid_df.distinct(), table_path),
        partial(store, invalid_df.distinct(), quarantine_path),
    ]
    typed_df, quarantined_df = run_concurrently(df.sparkSession, writes)
    return typed_df, quarantined_df


def summarize_months(df: DataFrame, location: str) -> DataFrame:
    """Write distinct-count sketches for the periods in ``df``, leaving other period partitions intact.

    Returns all stored sketches, which provide estimates without rescanning the source rows.
    """
    sketches_df = sketches.build_distinct_sketches(df, observations.COLUMNS)
    writer = sketches_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("period").parquet(location)
    return read_table(df.sparkSession, location, sketches.SUMMARY_SCHEMA)


def quarantine_suspect_loads(
    df: DataFrame, start_period: str, results_path: str, screened_path: str
) -> DataFrame:
    """Screen the loads from ``start_period`` onward before they are merged.

    The screening results are written to ``results_path`` and returned. The loads' rows are written to
    ``screened_path``, partitioned by ``held``: merge the ``held=false`` partition and review ``held=true``.
    """
    results_df = store(screen_loads(df, start_period), results_path)
    new_rows_df = df.where(col("period") >= start_period)
    flags_df = results_df.select("load_id", "period", "held")
    store(new_rows_df.join(flags_df, ["load_id", "period"]), screened_path, ["held"])
    return results_df
