"""Shared streaming utilities: idempotent micro-batch writes and replaying a table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from dropmill import storage
from dropmill.workspace import intermediates, create_local_df, read_table


def on_each_batch(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Run ``process_batch`` on each micro-batch and clean up its intermediate results afterwards."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with intermediates(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint
    )


def get_batch_folder(table: str, batch_id: int) -> str:
    return storage.join(table, f"batch={batch_id}")


def append_batch(
    rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its ``batch`` partition of a Parquet table, overwriting any earlier attempt."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(get_batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`, with their ``batch``. Empty before the first write."""
    schema = f"{schema}, batch bigint"
    if not storage.is_folder(table):
        return create_local_df(spark, [], schema)
    return read_table(spark, table, schema)


def replay_as_stream(
    table: DataFrame,
    key_cols: Sequence[str],
    folder: str,
    job: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = 3,
) -> None:
    """Replay a table through a streaming job as files that arrive in batches.

    Rows are assigned to batches by a hash of ``key_cols``, so they arrive out of order. The job stops
    after each batch and restarts from its checkpoint.
    """
    pending_path = storage.join(folder, "waiting")
    input_path = storage.join(folder, "inbox")
    batch_index = pmod(xxhash64(*key_cols), lit(n_batches))
    table.withColumn("instalment", batch_index).write.partitionBy("instalment").parquet(
        pending_path
    )
    storage.make_folder(input_path)
    reader = table.sparkSession.readStream.schema(table.schema).option(
        "recursiveFileLookup", True
    )
    for partition in storage.list_subfolders(pending_path):
        for file, _ in storage.list_folder(storage.join(pending_path, partition)):
            storage.move(
                storage.join(pending_path, partition, file),
                storage.join(input_path, partition, file),
            )
        stream = reader.parquet(storage.literal_glob(input_path))
        job(stream).trigger(availableNow=True).start().awaitTermination()
