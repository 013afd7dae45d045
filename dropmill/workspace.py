"""Intermediate results that survive executor loss, and size-limited collects to the driver."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from dropmill import storage
from dropmill.errors import DropmillError, TooLarge

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_INHERITED_SETTING = "spark.dropmill.inheritedCheckpointDir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Jobs collect lists of months, datasets and directories for planning. These stay far below this limit.
MAX_COLLECT_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    configured_folder = _get_configured_folder(spark)
    current_folder = sc.getCheckpointDir()
    if configured_folder:
        if (
            current_folder is None
            or storage.resolve(configured_folder)[1] not in current_folder
        ):
            sc.setCheckpointDir(configured_folder)
    elif current_folder is None:
        if sc.master.partition("[")[0] != "local":
            raise DropmillError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dropmill-"))
    return storage.absolute(sc.getCheckpointDir())


def propagate_shared_folder(spark: SparkSession, target_session: SparkSession) -> None:
    """Pass this session's shared folder to another session. ``spark.checkpoint.dir`` can't be set at runtime."""
    if configured_folder := _get_configured_folder(spark):
        target_session.conf.set(_INHERITED_SETTING, configured_folder)


def _get_configured_folder(spark: SparkSession) -> str | None:
    return spark.conf.get(_INHERITED_SETTING, None) or spark.conf.get(
        CHECKPOINT_SETTING, None
    )


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Store the intermediate results of a ``with`` block in a temporary folder that is deleted on exit.

    DataFrames that depend on them can't be used after the block.
    """
    with storage.scratch_folder(get_shared_folder(spark)) as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | bool) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a job's shuffle files as soon as its table is written."""
    return setting(spark, _SHUFFLE_CLEANUP_SETTING, True)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named folder under the shared folder and return its location."""
    folder = storage.join(
        _job_folder.get() or get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )
    storage.make_folder(folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    if _job_folder.get():
        return materialize(frame)
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(
    frame: DataFrame, location: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write a DataFrame as a Parquet table, overwriting any existing one, and read it back."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(location)
    return read_table(frame.sparkSession, location, frame.schema)


def read_table(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with an explicit schema, which also works when the table is empty."""
    return spark.read.schema(schema).parquet(storage.literal_glob(location))


def materialize(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write a Parquet table, which is compressed, columnar and of known size.

    In a join, Spark broadcasts the result only if that size is below the broadcast threshold.
    Otherwise both sides are plain shuffles, so adaptive query execution can split skewed partitions.
    """
    return store(frame, create_temp_folder(frame.sparkSession, "table"))


def collect_bounded(
    frame: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect rows to the driver for job planning, raising instead of truncating if they exceed ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLarge(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Waits for all to finish, then raises the first error, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
