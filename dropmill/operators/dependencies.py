"""Discover minimal keys and approximate functional dependencies with a level-wise search (Huhtala et al., 1999).

A *rule* states that a column set determines another column, or the whole record. Its violation count is the minimum
number of records to remove for it to hold. Each level tests sets with one more column, for all datasets in the same
jobs, and only against the dependents that no subset determines.

Records are shuffled once per column, regardless of the number of sets, and stored as dictionary-encoded *slices* of
bounded size. A value with too many records for one slice is *hot*. Records that agree on a set are co-located in a
slice of the set's first column with a non-hot value, so each level only scans the slices and sums their violations.
Records that are hot in every column of a set are split across slices, which gives a lower bound. If that bound doesn't
reject a rule, the exact count is computed with aggregations, which combine hot values map-side before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from dropmill.errors import TooLarge
from dropmill.operators.records import read_records, typed_field
from dropmill.sources.registry import Entry, Registry
from dropmill.tasks import flat_map
from dropmill.workspace import (
    MAX_COLLECT_ROWS,
    collect_bounded,
    shuffle_cleanup,
    intermediates,
    create_local_df,
    materialize,
)

WHOLE_RECORD = "(record)"
# Target number of records per slice. A value is hot if it occurs in at least a quarter as many records.
SLICE_RECORDS = 100_000
# A job shuffles each record at most once, unless that would be fewer rows than this.
JOB_ROWS = 500_000

_SLICES_PER_TASK = 2
_SLICE_SCHEMA = "keyword string, pivot int, width int, n_rows int, cells binary"
_COUNTS_SCHEMA = (
    "set array<int>, dependent int, n_exact bigint, n_at_least bigint, n_divided bigint"
)
_RECORD_INDEX = -1
_RULES_SCHEMA = "keyword string, determinant string, dependent string, n_records bigint, n_violations bigint"

# A dataset keyword and column positions in ascending order.
ColumnSet = tuple[str, tuple[int, ...]]
# Maps each column set to its remaining candidate dependents.
Candidates = dict[ColumnSet, set[int]]
# A dataset keyword, the determinant's column positions and the dependent's position.
Rule = tuple[str, tuple[int, ...], int]


def discover_dataset_dependencies(
    files: DataFrame, registry: Registry, max_percent: int = 5
) -> DataFrame:
    """Run :func:`find_minimal_dependencies` on the records of routed files, cast to their schema's types."""

    def normalize_field(index: int, data_type: str) -> Column:
        value = typed_field(index, data_type)
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0 if data_type == "double" else value).cast("string")

    def build_values_array(entry: Entry) -> Column:
        return array(
            *(
                normalize_field(index, field.data_type)
                for index, field in enumerate(entry.fields)
            )
        )

    records = read_records(files).select(
        "keyword",
        registry.per_keyword(build_values_array, "array<string>").alias("values"),
    )
    return find_minimal_dependencies(
        records,
        {keyword: entry.columns for keyword, entry in registry.datasets.items()},
        max_percent,
    )


def find_minimal_dependencies(
    records: DataFrame, columns: Mapping[str, Sequence[str]], max_percent: int = 5
) -> DataFrame:
    """Return the minimal dependencies violated by at most ``max_percent`` of a keyword's distinct records.

    ``records`` has a ``keyword`` and a ``values`` array, compared null-safely; ``columns`` gives their column names.
    Returns ``keyword``, ``determinant`` (names joined with ``|``), ``dependent``, ``n_records`` and ``n_violations``.
    The number of sets can grow exponentially with schema width; a level with too many candidates raises an error.
    """
    spark, dependencies = records.sparkSession, []
    with intermediates(spark), shuffle_cleanup(spark):
        records = materialize(records.select("keyword", "values").distinct())
        record_counts = dict(
            collect_bounded(records.groupBy("keyword").count(), "keywords")
        )
        widths = {keyword: len(columns[keyword]) for keyword in record_counts}
        candidates = {
            (keyword, ()): {_RECORD_INDEX, *range(width)}
            for keyword, width in widths.items()
        }
        max_violations = {
            keyword: max_percent * n_records // 100
            for keyword, n_records in record_counts.items()
        }
        records, slices = _with_hot_flags(records), None
        while candidates := dict(_generate_next_level(candidates, widths)):
            if sum(map(len, candidates.values())) > MAX_COLLECT_ROWS:
                raise TooLarge(
                    f"more than {MAX_COLLECT_ROWS} rules on one level of the search"
                )
            if slices is None:
                slices = _build_slices(records, record_counts, max(widths.values()))
            violations = _count_violations(
                records,
                slices,
                candidates,
                max_violations,
                max(sum(record_counts.values()), JOB_ROWS),
            )
            for (keyword, positions), dependents in candidates.items():
                names = [*columns[keyword], WHOLE_RECORD]
                for dependent in sorted(dependents):
                    n_violations = violations.get((keyword, positions, dependent), 0)
                    if n_violations <= max_violations[keyword]:
                        determinant = "|".join(
                            names[position] for position in positions
                        )
                        dependencies.append(
                            (
                                keyword,
                                determinant,
                                names[dependent],
                                record_counts[keyword],
                                n_violations,
                            )
                        )
                        dependents.remove(dependent)
    return create_local_df(spark, dependencies, _RULES_SCHEMA)


def _generate_next_level(
    level: Candidates, widths: Mapping[str, int]
) -> Iterator[tuple[ColumnSet, set[int]]]:
    """Yield each set extended by one trailing column, with the dependents that are still candidates in all subsets."""
    for keyword, positions in level:
        for new_position in range(max(positions, default=-1) + 1, widths[keyword]):
            subsets = combinations((*positions, new_position), len(positions))
            if dependents := set.intersection(
                *(level.get((keyword, subset), set()) for subset in subsets)
            ) - {new_position}:
                yield (keyword, (*positions, new_position)), dependents


def _with_hot_flags(records: DataFrame) -> DataFrame:
    """Add a ``hot`` flag for each value. Values are compared by hash: collisions affect performance, never results."""
    hashes = transform(
        "values", lambda value, position: xxhash64("keyword", position, value)
    )
    counts = records.select(explode(hashes).alias("hash")).groupBy("hash").count()
    hot_hashes = [
        row.hash
        for row in collect_bounded(
            counts.where(4 * col("count") >= SLICE_RECORDS), "hot values"
        )
    ]
    return records.withColumn(
        "hot", transform(hashes, lambda value_hash: value_hash.isin(hot_hashes))
    )


def _build_slices(
    records: DataFrame, record_counts: Mapping[str, int], width: int
) -> DataFrame:
    """Materialize slices for each ``pivot`` column position, hash-partitioning records by its non-hot values.

    An overflow pivot, one past a keyword's last column, evenly distributes all records that have a hot value.
    """
    spark = records.sparkSession
    pivot = col("pivot")
    values = col("values")
    n_slices = {
        keyword: math.ceil(n_records / SLICE_RECORDS)
        for keyword, n_records in record_counts.items()
    }
    with_slice_counts = records.join(
        broadcast(create_local_df(spark, n_slices.items(), "keyword string, n bigint")),
        "keyword",
    )
    is_overflow = pivot == size(values)
    belongs_to_pivot = when(is_overflow, array_contains("hot", True)).otherwise(
        ~get("hot", pivot)
    )
    partition_hash = when(is_overflow, xxhash64(values)).otherwise(
        xxhash64(get(values, pivot))
    )
    keys = ["keyword", "pivot", "slice"]

    def materialize_slices(pivots: range) -> DataFrame:
        exploded = with_slice_counts.withColumn(
            "pivot", explode(lit(list(pivots)))
        ).where(belongs_to_pivot)
        bucketed = exploded.select(
            "keyword",
            pivot,
            pmod(partition_hash, col("n")).alias("slice"),
            values,
            "hot",
        )
        n_groups = len(pivots) * sum(n_slices.values())
        n_tasks = max(
            min(n_groups, spark.sparkContext.defaultParallelism),
            n_groups // _SLICES_PER_TASK,
        )
        return materialize(
            bucketed.repartition(n_tasks, *keys)
            .groupBy(*keys)
            .applyInArrow(_encode_slice, _SLICE_SCHEMA)
        )

    pivots = range(width + 1)
    pivots_per_job = max(JOB_ROWS // sum(record_counts.values()), 1)
    return reduce(
        DataFrame.union,
        [
            materialize_slices(pivots[start : start + pivots_per_job])
            for start in pivots[::pivots_per_job]
        ],
    )


def _encode_slice(group: pa.Table) -> pa.Table:
    """Encode each cell as twice its per-column dictionary code, plus one if hot, then byte-shuffle and compress."""
    values, hot = (group[name].combine_chunks().flatten() for name in ("values", "hot"))
    indices_by_column = np.arange(len(values)).reshape(len(group), -1).T
    codes = np.stack(
        [_factorize(values.take(indices)) for indices in indices_by_column]
    )
    cells = (2 * codes + hot.to_numpy(zero_copy_only=False)[indices_by_column]).astype(
        "<u4", order="C"
    )
    compressed = pa.compress(
        cells.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )
    key_row = group.select(["keyword", "pivot"]).slice(0, 1)
    shape = [pa.array([n], pa.int32()) for n in cells.shape]
    return pa.table(
        [*key_row.columns, *shape, pa.array([compressed])],
        [*key_row.column_names, "width", "n_rows", "cells"],
    )


def _decode_slice(
    compressed: bytes, width: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's dictionary codes and hot flags, each with shape ``(width, n_rows)``."""
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * width * n_rows, "zstd", asbytes=True), np.uint8
    )
    cells = (
        np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), "<u4")
        .reshape(width, n_rows)
        .astype(np.int64)
    )
    return cells >> 1, (cells & 1).astype(bool)


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, treating null as a value of its own."""
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _factorize_pairs(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(one * (other.max() + 1) + other))


def _count_consistent_records(
    group_ids: np.ndarray, dependent_codes: np.ndarray
) -> int:
    """Count the records that remain if each group keeps only its most frequent dependent value."""
    pair_ids = _factorize_pairs(group_ids, dependent_codes)
    max_counts = np.zeros(group_ids.max() + 1, np.int64)
    np.maximum.at(max_counts, group_ids, np.bincount(pair_ids)[pair_ids])
    return int(max_counts.sum())


def _count_violations(
    records: DataFrame,
    slices: DataFrame,
    candidates: Candidates,
    max_violations: Mapping[str, int],
    max_job_rows: int,
) -> dict[Rule, int]:
    """Return each rule's violation count, or a lower bound if that already exceeds ``max_violations``."""

    def count_slice_violations(
        keyword: str, pivot: int, width: int, n_rows: int, compressed: bytes
    ) -> Iterator[tuple]:
        codes, hot = _decode_slice(compressed, width, n_rows)
        for (candidate_keyword, positions), dependents in candidates.items():
            if candidate_keyword != keyword or pivot not in (*positions, width):
                continue
            row_indices = np.flatnonzero(
                hot[[position for position in positions if position < pivot]].all(
                    axis=0
                )
            )
            if not len(row_indices):
                continue
            group_ids = reduce(
                _factorize_pairs,
                (codes[position, row_indices] for position in positions),
            )
            # Singleton groups can't violate a rule.
            group_sizes = np.bincount(group_ids)
            is_duplicate = group_sizes[group_ids] > 1
            n_divided = len(row_indices)
            row_indices, group_ids = row_indices[is_duplicate], group_ids[is_duplicate]
            for dependent in dependents:
                # Records are distinct, so a key allows only one record per group.
                is_key = dependent == _RECORD_INDEX or not len(row_indices)
                n = len(row_indices) - (
                    int(np.sum(group_sizes > 1))
                    if is_key
                    else _count_consistent_records(
                        group_ids, codes[dependent, row_indices]
                    )
                )
                yield list(positions), dependent, *(
                    (0, n, n_divided) if pivot == width else (n, 0, 0)
                )

    candidate_slices = slices.where(
        col("keyword").isin(list({keyword for keyword, _ in candidates}))
    )
    slice_counts = flat_map(
        candidate_slices,
        count_slice_violations,
        ["keyword", "pivot", "width", "n_rows", "cells"],
        _COUNTS_SCHEMA,
        ["keyword"],
    )
    totals = slice_counts.groupBy("keyword", "set", "dependent").sum(
        "n_exact", "n_at_least", "n_divided"
    )
    violations = {}
    rule_batches = []
    remaining_capacity = 0
    for (
        keyword,
        positions,
        dependent,
        n_exact,
        n_at_least,
        n_divided,
    ) in collect_bounded(totals, "rules"):
        rule = keyword, tuple(positions), dependent
        violations[rule] = n_exact
        if n_exact + n_at_least > max_violations[keyword]:
            violations[rule] += n_at_least
        elif n_divided:
            if n_divided > remaining_capacity:
                rule_batches = [*rule_batches, []]
                remaining_capacity = max_job_rows
            rule_batches[-1].append(rule)
            remaining_capacity -= n_divided
    for rules in rule_batches:
        for keyword, positions, dependent, n in _count_hot_violations(records, rules):
            violations[keyword, tuple(positions), dependent] += n
    return violations


def _count_hot_violations(records: DataFrame, rules: Sequence[Rule]) -> list[tuple]:
    """Count each rule's violations among the records that are hot in every determinant column."""
    dependent = col("dependent")
    rules_df = create_local_df(
        records.sparkSession, rules, "keyword string, set array<int>, dependent int"
    )
    hot_records = records.join(broadcast(rules_df), "keyword").where(
        forall("set", lambda position: get("hot", position))
    )
    determinant_values = transform(
        "set", lambda position: get("values", position)
    ).alias("agreed")
    counts = hot_records.groupBy(
        "keyword", "set", dependent, determinant_values, get("values", dependent)
    ).count()
    n_consistent = when(dependent == _RECORD_INDEX, 1).otherwise(F.max("count"))
    group_violations = counts.groupBy("keyword", "set", dependent, "agreed").agg(
        (F.sum("count") - n_consistent).alias("n")
    )
    return collect_bounded(
        group_violations.groupBy("keyword", "set", dependent).agg(F.sum("n")), "rules"
    )
