"""Skew-tolerant deduplication, per-group minimums and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from dropmill.workspace import checkpoint

_MIN_SALTS = 64


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row of each group as sorted by ``order_by``, plus aggregates over the group.

    Uses an aggregation rather than a window, so rows are combined map-side before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    last_row = F.max(struct(*order_by, *other_columns)).alias("last_row")
    aggregated = df.groupBy(*keys).agg(last_row, *aggregates)
    return aggregated.select(*keys, "last_row.*", *aggregated.columns[len(keys) + 1 :])


def with_group_min(
    df: DataFrame, key: str, value: Column, output_column: str
) -> DataFrame:
    """Add the minimum ``value`` of each row's group as ``output_column``.

    Groups are salted into buckets. Only the per-bucket minimums are shuffled to a single task, and the
    result is joined back on key and salt, so a skewed group is spread over many tasks.
    """
    n_salts = max(_MIN_SALTS, df.sparkSession.sparkContext.defaultParallelism)
    salted = df.withColumn("salt", pmod(xxhash64(*df.columns), lit(n_salts)))
    minimums = salted.groupBy(key, "salt").agg(F.min(value).alias(output_column))
    minimums = minimums.withColumn(
        output_column, F.min(output_column).over(Window.partitionBy(key))
    )
    return salted.join(minimums, [key, "salt"]).drop("salt")


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("peer")
    return df.where(src != dst).select(*endpoints)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    n_smaller_neighbors = count_if(col("peer") < col("node"))
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(n_smaller_neighbors.alias("down"), count("*").alias("all"))
    )
    return degrees.where((col("down") > 0) & (col("all") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each ``node`` that has an edge with its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of the longest
    path, and the number of edges never grows.
    """
    node = col("node")
    peer = col("peer")
    min_node = col("least")
    current_edges = checkpoint(
        _build_edges(edges, col(src_column), col(dst_column)).distinct()
    )
    while not _is_star_forest(current_edges):
        neighbors = with_group_min(
            _symmetrize_edges(current_edges), "node", least(node, peer), "least"
        )
        current_edges = checkpoint(
            _build_edges(neighbors.where(peer > node), peer, min_node)
        )
        smaller_neighbors = with_group_min(current_edges, "node", peer, "least")
        node_to_relink = when(peer == min_node, node).otherwise(peer)
        current_edges = checkpoint(
            _build_edges(smaller_neighbors, node_to_relink, min_node).distinct()
        )
    roots = current_edges.select(peer.alias("node"), peer.alias("root")).distinct()
    return current_edges.select("node", peer.alias("root")).union(roots)
