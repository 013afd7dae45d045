"""Run metrics collected during the write, so that validating a run needs no extra pass over the data."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, count, count_if, lit

from dropmill import storage
from dropmill.errors import CountMismatchError
from dropmill.functions.columns import named
from dropmill.sources.registry import Entry

METRICS_FILE = "_metrics.json"


class KeywordMetrics(NamedTuple):
    """Record counts for one keyword: the number expected from archive verification and the number written.

    ``n_nulls`` holds per-column null counts. It is only populated for output written as columns, not preformatted lines.
    """

    keyword: str
    n_expected: int
    n_written: int
    n_nulls: dict[str, int]


class MetricsCollector:
    """Counts the records a run writes and reconciles them against the ``n_records`` of its datasets.

    The two counts are computed independently in separate passes, so lines dropped by a reader show up as a mismatch.
    Rows must be observed in the write stage: Spark counts each of its tasks once, but would double-count an upstream
    stage that is recomputed after an executor is lost.
    """

    def __init__(self, datasets: Iterable[Row]) -> None:
        self._expected = Counter()
        self._n_files = Counter()
        for dataset in datasets:
            self._expected[dataset.keyword] += dataset.n_records
            self._n_files[dataset.keyword] += 1
        self._tables: dict[Entry, Observation] = {}
        self._lines: Observation | None = None

    def watch_table(self, df: DataFrame, entry: Entry) -> DataFrame:
        """Observe row and null counts for one keyword. ``df`` must have the columns of its registry ``entry``."""
        null_counts = (
            count_if(named(name).isNull()).alias(f"nulls_{i}")
            for i, name in enumerate(entry.columns)
        )
        self._tables[entry] = Observation()
        return df.observe(
            self._tables[entry], count(lit(1)).alias("n_rows"), *null_counts
        )

    def watch_lines(self, lines_df: DataFrame) -> DataFrame:
        """Observe line counts per ``keyword`` for single-file output, which includes one header line per file."""
        if not self._expected:
            return lines_df
        counts = (
            count_if(col("keyword") == keyword).alias(f"lines_{i}")
            for i, keyword in enumerate(self._expected)
        )
        self._lines = Observation()
        return lines_df.observe(self._lines, *counts)

    def require_balance(self) -> list[KeywordMetrics]:
        """Return per-keyword metrics, raising on a count mismatch. Call after all observed DataFrames are written."""
        metrics = {
            keyword: KeywordMetrics(keyword, n, 0, {})
            for keyword, n in self._expected.items()
        }
        for entry, observation in self._tables.items():
            observed = observation.get
            n_nulls = {
                column: observed[f"nulls_{i}"] for i, column in enumerate(entry.columns)
            }
            metrics[entry.keyword] = metrics[entry.keyword]._replace(
                n_written=observed["n_rows"], n_nulls=n_nulls
            )
        if self._lines is not None:
            observed = self._lines.get
            for i, keyword in enumerate(self._expected):
                metrics[keyword] = metrics[keyword]._replace(
                    n_written=observed[f"lines_{i}"] - self._n_files[keyword]
                )
        for keyword, n_expected, n_written, _ in metrics.values():
            if n_written != n_expected:
                raise CountMismatchError(
                    f"{keyword}: {n_written} records were written, not the {n_expected} listed"
                )
        return list(metrics.values())


def write_metrics(metrics: Iterable[KeywordMetrics], report_folder: str) -> None:
    """Write a run's metrics as JSON to its report folder."""
    content = json.dumps(
        [keyword_metrics._asdict() for keyword_metrics in metrics], indent=2
    )
    storage.write_bytes(storage.join(report_folder, METRICS_FILE), content.encode())
