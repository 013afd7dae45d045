"""Publish records that span multiple keywords and have ``period``, ``keyword`` and ``fields`` columns.

Each keyword needs a separate write. To avoid parsing the records again for each write, they are
materialized once, partitioned by keyword, and every write reads only its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col

from dropmill import storage
from dropmill.operators.records import format_fields
from dropmill.sinks.datasets import DATASET_KEYS, write_datasets
from dropmill.sources.registry import Entry, Registry
from dropmill.workspace import collect_bounded, get_shared_folder, store


def write_partitioned_by_keyword(
    records: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write records partitioned by the ``partition_by`` columns and then by keyword, and read them back."""
    # Rebalancing produces a few well-sized files per dataset and splits skewed datasets.
    stored = store(
        records.hint("rebalance", *DATASET_KEYS), location, [*partition_by, "keyword"]
    )
    # An empty partition value is read back as null.
    return stored.fillna("", ["keyword"])


@contextmanager
def staged_by_keyword(records: DataFrame) -> Iterator[DataFrame]:
    """Stage records in the shared folder with :func:`write_partitioned_by_keyword`, and clean up on exit."""
    with storage.scratch_folder(get_shared_folder(records.sparkSession)) as staging:
        yield write_partitioned_by_keyword(records, storage.join(staging, "records"))


def publish_stored(
    stored: DataFrame,
    registry: Registry,
    output: str,
    keys: Sequence[str] = DATASET_KEYS,
    expected: Sequence[Row] = (),
) -> None:
    """Publish stored records. ``expected`` lists datasets to overwrite even if they have no records."""
    counts = dict.fromkeys((tuple(row[key] for key in keys) for row in expected), 0)
    for *dataset_key, n_records in collect_bounded(
        stored.groupBy(*keys).count(), "datasets"
    ):
        counts[tuple(dataset_key)] = n_records
    row_factory = Row(*keys, "n_records")
    datasets = [
        row_factory(*dataset_key, n_records)
        for dataset_key, n_records in counts.items()
    ]

    def build_rows(entry: Entry) -> DataFrame:
        keyword_records = stored.where(col("keyword") == entry.keyword)
        return keyword_records.withColumn("values", array(*format_fields(entry)))

    write_datasets(stored.sparkSession, output, registry, datasets, build_rows, keys)


def publish_records(
    records: DataFrame,
    registry: Registry,
    output: str,
    keys: Sequence[str] = DATASET_KEYS,
) -> None:
    """Publish records as one dataset for each value of ``keys``."""
    with staged_by_keyword(records.select(*keys, "fields")) as staged:
        publish_stored(staged, registry, output, keys)
