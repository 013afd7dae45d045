"""Load archives into one typed Parquet table per keyword, partitioned by period."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import DataType, StructField, StructType

from dropmill import storage
from dropmill.operators.records import bind_schema
from dropmill.plans.intake import Intake, list_datasets, member_records
from dropmill.sinks.layout import folder_column
from dropmill.sinks.files import escape_file_name
from dropmill.sinks.reports import write_report
from dropmill.sources.registry import Entry, Registry
from dropmill.workspace import run_concurrently, create_local_df, read_table

PERIOD_COLUMN = folder_column("period")
_COLUMN_REPORT_SCHEMA = (
    "keyword string, period string, position int, column_name string, data_type string,"
    " n_rows bigint, n_nulls bigint"
)


def _schema(entry: Entry) -> StructType:
    return StructType(
        [StructField(f.column, DataType.fromDDL(f.data_type)) for f in entry.fields]
    )


def read_typed_table(spark: SparkSession, root_dir: str, entry: Entry) -> DataFrame:
    """Read a keyword's table, with its schema columns followed by ``delivery_period``."""
    table_path = storage.join(root_dir, escape_file_name(entry.keyword))
    return read_table(spark, table_path, _schema(entry).add(PERIOD_COLUMN, "string"))


def load_tables(
    spark: SparkSession, landing_dir: str, registry_file: str, root_dir: str
) -> list[Entry]:
    """Load all months and return the registry entries whose tables were written.

    Only the partitions of the loaded periods are overwritten.
    """
    intake = Intake.of_all(spark, landing_dir, Registry.load(registry_file))
    datasets = list_datasets(intake.members)
    entries = {
        d.keyword: intake.registry.datasets[d.keyword].require_table() for d in datasets
    }

    def load_table(entry: Entry) -> None:
        table_path = storage.join(root_dir, escape_file_name(entry.keyword))
        members_df = intake.members.where(col("keyword") == entry.keyword)
        records_df = member_records(members_df, ["period"]).withColumnRenamed(
            "period", PERIOD_COLUMN
        )
        writer = bind_schema(records_df, entry.fields, [PERIOD_COLUMN]).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            PERIOD_COLUMN
        ).parquet(table_path)
        # Dynamic overwrite skips periods that have members but no records, so clear their old data explicitly.
        for dataset in datasets:
            if dataset.keyword == entry.keyword and not dataset.n_records:
                empty_df = create_local_df(spark, [], _schema(entry).toDDL())
                partition_path = storage.join(
                    table_path, f"{PERIOD_COLUMN}={dataset.period}"
                )
                empty_df.write.mode("overwrite").parquet(partition_path)

    load_tasks = [partial(load_table, entry) for entry in entries.values()]
    run_concurrently(
        spark, [*load_tasks, partial(write_report, intake.set_aside, root_dir)]
    )
    return list(entries.values())


def _describe_table(df: DataFrame, keyword: str) -> DataFrame:
    fields = df.schema.fields[:-1]
    aliases = [f"cell_{i}" for i in range(len(fields))]
    column_stats = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(isnull(alias)).alias("n_nulls"),
        )
        for position, (field, alias) in enumerate(zip(fields, aliases), 1)
    ]
    period_stats_df = (
        df.toDF(*aliases, "period")
        .groupBy("period")
        .agg(array(*column_stats).alias("columns"))
    )
    return period_stats_df.select(
        lit(keyword).alias("keyword"), "period", inline("columns")
    )


def describe_tables(
    spark: SparkSession, root_dir: str, entries: list[Entry]
) -> DataFrame:
    """Return the type, row count and null count of every stored column, per keyword and period."""
    reports = (
        _describe_table(read_typed_table(spark, root_dir, e), e.keyword)
        for e in entries
    )
    return reduce(
        DataFrame.unionByName,
        reports,
        create_local_df(spark, [], _COLUMN_REPORT_SCHEMA),
    )
