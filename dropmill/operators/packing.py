"""Bin packing based on cumulative sums, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dropmill.workspace import materialize

# Fixed so that bin assignment is deterministic regardless of cluster size.
_NUM_SALTS = 1024
_LINES_PER_RANGE = 256


def pack_into_bins(
    items: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    measures: Sequence[str],
    overhead: Column,
    capacity: int,
) -> DataFrame:
    """Assign each item a ``bin`` within its group, and add each measure's offset in that bin as ``<measure>_before``.

    The first of ``measures`` is the item size, which must be at least 1. Each bin also includes the group's
    ``overhead`` once. An item that fills over half a bin gets its own bin and is flagged ``alone``; only such bins
    may exceed ``capacity``. Other items are binned by cumulative size, with a stride that leaves room for the largest
    of them. The stride is over half the capacity, and close to full capacity when the items are small.

    The cumulative sum is salted to avoid skew: only a group's per-salt totals are processed in a single task.
    """
    size = col(measures[0])
    is_large = 2 * (size + overhead) > capacity
    # Large items get a width of 1, so the cumulative sum gives each its own bin number.
    items = items.withColumns(
        {
            "alone": is_large,
            "width": when(is_large, 1).otherwise(size),
            "share": pmod(xxhash64(id_col), lit(_NUM_SALTS)),
        }
    )
    partition_keys = [*group_keys, "alone"]
    salted_keys = [*group_keys, "alone", "share"]
    width = col("width")
    salt_stats = items.groupBy(*salted_keys).agg(
        F.sum(width).alias("total"), F.max(width).alias("widest")
    )
    salt_stats = salt_stats.select(
        *salted_keys,
        (
            F.sum("total").over(Window.partitionBy(*partition_keys).orderBy("share"))
            - col("total")
        ).alias("start"),
        F.max("widest").over(Window.partitionBy(*partition_keys)).alias("widest"),
    )
    offset = col("start") + _exclusive_cumsum(width, salted_keys, id_col)
    stride = when(col("alone"), 1).otherwise(capacity - overhead - col("widest") + 1)
    bin_no = call_function("div", offset, stride).cast("string")
    binned = items.join(salt_stats, salted_keys).withColumn(
        "bin", concat_ws("-", when(col("alone"), "single"), bin_no)
    )
    bin_offsets = {
        f"{name}_before": _exclusive_cumsum(col(name), [*group_keys, "bin"], id_col)
        for name in measures
    }
    return binned.withColumns(bin_offsets).drop("width", "share", "start", "widest")


def range_join_owners(
    lines: DataFrame, owners: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Join each line to its file's ``owners`` row where ``first_line <= line_no < first_line + n_lines``.

    Line numbers are bucketed, so a line is compared only with the owners overlapping its bucket, not all in its file.
    """
    line_no = col("line_no")
    first_line = col("first_line")
    last_line = expr("first_line + n_lines - 1")
    buckets = sequence(
        floor(first_line / _LINES_PER_RANGE), floor(last_line / _LINES_PER_RANGE)
    )
    bucketed_owners = owners.withColumn("range", explode(buckets))
    joined = lines.withColumn("range", floor(line_no / _LINES_PER_RANGE)).join(
        materialize(bucketed_owners), [*file_keys, "range"]
    )
    return joined.where(line_no.between(first_line, last_line)).drop("range")


def _exclusive_cumsum(value: Column, keys: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(running_window) - value
