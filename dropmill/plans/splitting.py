"""Split a large delimited file into independently readable pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, substring_index

from dropmill import storage
from dropmill.errors import DropmillError
from dropmill.functions.quoting import RFC_4180, QuoteConfig
from dropmill.sinks.layout import require_safe_overwrite
from dropmill.sources.lines import file_part, is_hidden
from dropmill.sources.multiline import read_quoted_records, scan_records
from dropmill.tasks import estimate_task_count
from dropmill.workspace import materialize, read_table, store

INDEX_FOLDER = "_pieces"

_INDEX_SCHEMA = "piece_no bigint, first_record_no bigint, first_byte bigint, n_records bigint, header_bytes bigint"


def split_file(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    piece_bytes: int,
    quoting: QuoteConfig = RFC_4180,
) -> DataFrame:
    """Split a file into ``<output_dir>/piece_no=<n>/`` partitions, each with the header, overwriting existing ones.

    A record is assigned to the ``piece_bytes``-sized byte range it starts in, so records are never split and a very
    long one leaves gaps in the piece numbers. Concatenating the pieces in order without the repeated headers
    reproduces the file, except that a missing trailing newline is added. Returns the stored index, with each
    piece's ``first_record_no``, ``first_byte`` and ``n_records``.
    """
    if piece_bytes < 1:
        raise ValueError("a piece has at least one byte")
    if not storage.info(input_path).is_file or is_hidden(input_path.rpartition("/")[2]):
        raise DropmillError(f"{input_path} isn't a file that Spark's text source reads")
    require_safe_overwrite(output_dir, ("piece_no",), input_path)
    records_df = scan_records(spark, [input_path], quoting)
    records_df = materialize(
        records_df.drop("file").withColumn(
            "piece_no", expr(f"byte_offset DIV {piece_bytes}")
        )
    )
    header = records_df.where("record_no = 0").select("record").scalar()
    data_df = records_df.where("record_no > 0")
    index_df = data_df.groupBy("piece_no").agg(
        F.min("record_no").alias("first_record_no"),
        F.min("byte_offset").alias("first_byte"),
        count("*").alias("n_records"),
    )
    index_df = materialize(
        index_df.withColumn("header_bytes", octet_length(header).cast("bigint") + 1)
    )

    lines_df = data_df.select("piece_no", "record_no", "record").union(
        index_df.select("piece_no", lit(0), header)
    )
    partitioned_df = lines_df.repartition(
        estimate_task_count(spark, storage.info(input_path).size), "piece_no"
    )
    writer = (
        partitioned_df.sortWithinPartitions("piece_no", "record_no")
        .drop("record_no")
        .write.mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).partitionBy(
        "piece_no"
    ).text(output_dir)
    return store(index_df, storage.join(output_dir, INDEX_FOLDER))


def read_pieces(
    spark: SparkSession, output_dir: str, quoting: QuoteConfig = RFC_4180
) -> DataFrame:
    """Read each record's ``piece_no`` and ``fields``, with its original ``record_no`` and ``byte_offset``."""
    records_df = read_quoted_records(spark, [output_dir], quoting, "part-*.txt")
    records_df = records_df.withColumn(
        "piece_no", substring_index(file_part(-2), "=", -1).cast("bigint")
    )
    return records_df.join(
        read_table(spark, storage.join(output_dir, INDEX_FOLDER), _INDEX_SCHEMA),
        "piece_no",
    ).select(
        (col("first_record_no") + col("record_no") - 1).alias("record_no"),
        (col("first_byte") + col("byte_offset") - col("header_bytes")).alias(
            "byte_offset"
        ),
        "piece_no",
        "fields",
    )
