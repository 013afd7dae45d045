"""Query landing zone archives in place with DataFrames or SQL, without a manifest or extraction."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dropmill import storage
from dropmill.functions import paths
from dropmill.operators.records import bind_schema, read_records
from dropmill.sources.archive_source import FORMAT, ArchiveSource
from dropmill.sources.registry import Registry

LINEAGE_COLUMNS = (
    "period",
    "dir_name",
    "archive_path",
    "entry_no",
    "member",
    "record_no",
)

_PUSHDOWN_CONF_KEY = "spark.sql.python.filterPushdown.enabled"


@dataclass(frozen=True)
class LandingTables:
    """Tables over a landing zone. Each call returns a new scan that supports filter pushdown.

    Spark keeps one set of pushed filters per scan of a Python data source. A DataFrame that uses a table twice
    must therefore request it twice, or disable ``prune``. :meth:`sql` handles this automatically.
    """

    spark: SparkSession
    root: str
    registry: Registry = Registry()
    verify: str = "archive"
    prune: bool = True

    def members(self) -> DataFrame:
        """Return every member with its archive, size, checksum and ``keyword`` (null if unrouted)."""
        return self._scan(blocks=False)

    def records(self) -> DataFrame:
        """Return the ``raw_line`` and ``fields`` of every record in the safe, routed members."""
        usable = self._scan(blocks=True).where(
            col("keyword").isNotNull() & paths.is_safe_path(col("member"))
        )
        return read_records(usable).select(
            *LINEAGE_COLUMNS, "keyword", "raw_line", "fields"
        )

    def dataset(self, keyword: str) -> DataFrame:
        """Return one keyword's records with its schema, preceded by any non-conflicting :data:`LINEAGE_COLUMNS`."""
        entry = self.registry.datasets[keyword].require_table()
        lineage_columns = [
            name for name in LINEAGE_COLUMNS if name not in entry.columns
        ]
        return bind_schema(
            self.records().where(col("keyword") == keyword),
            entry.fields,
            lineage_columns,
        )

    def sql(self, statement: str, **arguments: object) -> DataFrame:
        """Run a query in which ``{members}``, ``{records}`` and ``{<keyword>}`` are placeholders for these tables.

        ``arguments`` are bound to its ``:name`` parameters.
        """
        name_pattern = "|".join(
            map(re.escape, ["members", "records", *self.registry.datasets])
        )
        prefix, *parts = re.split(rf"\{{({name_pattern})\}}", statement)
        tables = {
            f"table_{index}": self._table(name) for index, name in enumerate(parts[::2])
        }
        fragments = [
            part.replace("{", "{{").replace("}", "}}") if tables else part
            for part in [prefix, *parts[1::2]]
        ]
        query = fragments[0] + "".join(
            f"{{{name}}}{part}" for name, part in zip(tables, fragments[1:])
        )
        if self.prune:
            plan = self.spark.sql(f"EXPLAIN {query}", arguments, **tables).first()[0]
            # A CTE that is referenced twice produces two scans of the same table.
            if plan.count(f"BatchScan {FORMAT}") != len(tables):
                return replace(self, prune=False).sql(statement, **arguments)
        return self.spark.sql(query, arguments, **tables)

    def _table(self, name: str) -> DataFrame:
        if name in self.registry.datasets:
            return self.dataset(name)
        return self.members() if name == "members" else self.records()

    def _scan(self, blocks: bool) -> DataFrame:
        storage.require_folder(self.root)
        self.spark.conf.set(_PUSHDOWN_CONF_KEY, True)
        self.spark.dataSource.register(ArchiveSource)
        reader = self.spark.read.format(FORMAT).options(
            keywords=json.dumps(list(self.registry.datasets)),
            verify=self.verify,
            blocks=blocks,
            prune=self.prune,
            tasks=self.spark.sparkContext.defaultParallelism,
        )
        # Always push down a filter; otherwise Spark would reuse the filters from the scan's previous query.
        return reader.load(storage.absolute(self.root)).where(col("entry_no") >= 0)
