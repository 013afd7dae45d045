"""Reports of the input a job rejected or skipped, so that nothing is dropped silently."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dropmill import storage

log = logging.getLogger(__name__)

REPORT_SCHEMA = "reason string, path string, entry_no int, member string"
REPORTS_FOLDER = "_reports"


def build_report_rows(df: DataFrame, reason: Column, path_col: str) -> DataFrame:
    """Return rows with a non-null ``reason`` in the report schema. ``path_col`` holds the rejected input's path."""
    member_cols = [
        col(name) if name in df.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in (("entry_no", "int"), ("member", "string"))
    ]
    report_df = df.select(
        reason.alias("reason"), col(path_col).alias("path"), *member_cols
    )
    return report_df.where(col("reason").isNotNull())


def write_report(rows: DataFrame, zone: str) -> str:
    """Write a report as JSON Lines to a new hidden folder in ``zone`` and return the folder's path."""
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    location = storage.join(zone, REPORTS_FOLDER, run_id)
    rows.hint("rebalance").write.json(location)
    log.info("input that was set aside is listed in %s", location)
    return location


def read_report(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(storage.literal_glob(location))
