"""Rank-based Z-order clustering, which preserves data locality across multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    getbit,
    left,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from dropmill.functions.columns import named
from dropmill.workspace import collect_bounded

MAX_RANK_BITS = 10

_MAX_SAMPLE_ROWS = 1 << 15
_HASH_RANGE = 1 << 40
# Strings are ranked by prefix to bound the size of the sample in bytes.
_RANK_PREFIX_LENGTH = 64


def row_hash(df: DataFrame) -> Column:
    return xxhash64(*map(named, df.columns))


def compute_z_value(
    df: DataFrame, columns: Sequence[Column], bits: int, n_rows: int
) -> Column:
    """Compute a Z-value for each of the ``n_rows`` rows by interleaving the ``bits`` of its rank in each column.

    Ranks are quantiles of a bounded sample, nulls first, so each rank covers about the same number of rows regardless
    of skew. Ties are broken by row hash: a value that fills a third of the table spans a third of the ranks, without
    displacing adjacent values from their own ranks.
    """
    tiebreaker = pmod(row_hash(df), lit(_HASH_RANGE))
    types = [field.dataType for field in df.select(*columns).schema]
    keys = [
        (
            left(column, lit(_RANK_PREFIX_LENGTH))
            if isinstance(data_type, StringType)
            else column
        )
        for column, data_type in zip(columns, types)
    ]
    is_sampled = pmod(xxhash64(tiebreaker), lit(max(n_rows, 1))) < _MAX_SAMPLE_ROWS
    sample = collect_bounded(
        df.where(is_sampled).select(tiebreaker, *keys).distinct(), "sampled rows"
    )

    def compute_rank(index: int) -> Column:
        points = sorted(
            (row[index + 1] is not None, row[index + 1], row[0]) for row in sample
        ) or [(False, None, 0)]
        _, values, hashes = zip(
            *(points[len(points) * step >> bits] for step in range(1 << bits))
        )
        values, hashes = lit(list(values)).cast(
            f"array<{types[index].simpleString()}>"
        ), lit(list(hashes))

        def binary_search_step(rank: Column, step: Column) -> Column:
            boundary = struct(
                values[rank + step].alias("key"),
                hashes[rank + step].cast("bigint").alias("hash"),
            )
            sort_key = struct(keys[index].alias("key"), tiebreaker.alias("hash"))
            return when(boundary <= sort_key, rank + step).otherwise(rank)

        return aggregate(
            lit([1 << bit for bit in reversed(range(bits))]),
            lit(0),
            binary_search_step,
            spread_bits,
        )

    def spread_bits(rank: Column) -> Column:
        shifted = (
            shiftleft(getbit(rank, lit(bit)).cast("bigint"), bit * len(keys))
            for bit in range(bits)
        )
        return sum(shifted)

    return sum(shiftleft(compute_rank(index), index) for index in range(len(keys)))
