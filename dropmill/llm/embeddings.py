"""Exact near-duplicate detection for embeddings, using int8 quantization with provable error bounds.

Each unit vector is approximated as ``scale * code`` with a known error norm. The scaled dot product of two codes
therefore estimates their cosine similarity to within ``e1 + e2 + e1 * e2``, which decides almost every pair.
Only borderline pairs are recomputed in double precision.

Identical vectors are deduplicated first. The rest are partitioned into blocks, each quantized once and written to a
file. A *tile* is a pair of blocks. Tasks receive only the block ids of their tiles and read the codes from those
files, so the number of times a vector is shuffled doesn't depend on how many tiles it is in. A tile emits link counts
and a spanning forest instead of pairs, so its output stays linear even if all vectors are similar. The number of dot
products is still quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from dropmill import storage
from dropmill.llm.frames import (
    assign_block,
    join_lookup,
    named,
    map_groups,
    temp_column_name,
    choose_num_partitions,
)
from dropmill.llm.words import as_numpy
from dropmill.operators.groups import connected_components
from dropmill.workspace import materialize, get_shared_folder

_MAX_CODE = 127
_MAX_BLOCK_VECTORS = 8192
_MATMUL_BATCH_ROWS = 128
_RECOMPUTE_BATCH_VALUES = 1 << 21
# Well above the worst-case float32 rounding error in a cosine similarity.
_ROUNDING_MARGIN = 1e-5


@dataclass(frozen=True)
class QuantizedVectors:
    """Vectors with their int8 codes and the L2 norm of each unit vector's quantization error."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        # Rescaling by a power of two is lossless, and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            vectors,
            norms,
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the double-precision cosine similarity of each ``(left, right)`` index pair."""
        dots = np.empty(len(left))
        batch_size = max(1, _RECOMPUTE_BATCH_VALUES // self.vectors.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            dots[batch] = np.einsum(
                "ij,ij->i", self.vectors[left[batch]], self.vectors[right[batch]]
            )
        return dots / (self.norms[left] * self.norms[right])

    def links(
        self, n_left: int, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs whose cosine similarity is at least ``threshold``.

        Compares the first ``n_left`` vectors with the rest, or with each other if there are no others.
        """
        n_vectors, n_dimensions = self.codes.shape
        # Use floats for fast matrix multiplication, wide enough to represent every dot product of codes exactly.
        codes = self.codes.astype(
            np.float32 if n_dimensions * _MAX_CODE**2 < 2**24 else np.float64
        )
        scales = self.scales.astype(np.float32)
        max_error = self.errors.max()
        cutoffs = (
            threshold
            - self.errors
            - max_error
            - self.errors * max_error
            - _ROUNDING_MARGIN
        ) / self.scales
        for start in range(0, n_left, _MATMUL_BATCH_ROWS):
            stop = min(start + _MATMUL_BATCH_ROWS, n_left)
            right_start = n_left if n_left < n_vectors else start
            products = codes[start:stop] @ codes[right_start:].T
            products *= scales[right_start:]
            candidate_rows = np.flatnonzero(products.max(axis=1) >= cutoffs[start:stop])
            rows, columns = np.nonzero(
                products[candidate_rows] >= cutoffs[start + candidate_rows, None]
            )
            left = start + candidate_rows[rows]
            right = right_start + columns
            estimates = products[candidate_rows[rows], columns] * self.scales[left]
            error_bounds = (
                (1 + self.errors[left]) * (1 + self.errors[right])
                - 1
                + _ROUNDING_MARGIN
            )
            is_linked = estimates - error_bounds >= threshold
            is_borderline = (
                ~is_linked & (estimates + error_bounds >= threshold) & (left < right)
            )
            is_linked[is_borderline] = (
                self.cosines(left[is_borderline], right[is_borderline]) >= threshold
            )
            is_linked &= left < right
            yield left[is_linked], right[is_linked]


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    id: str = "vec_id",
    embedding: str = "embedding",
    block_values: int = 1 << 20,
) -> DataFrame:
    """Link rows whose cosine similarity is at least ``threshold``, and label the connected components.

    Adds ``n_links``, the number of other rows directly linked to the row; ``component_id``, the minimum id
    in its component; and ``kept``, whether that is the row's own id. Vectors that are null, empty or all
    zero, or that contain a null or non-finite value, are never linked, nor are vectors of different lengths.
    Duplicate rows are linked to each other. Each block holds about ``block_values`` scalar values.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine")
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors have equal digests.
    vector = transform(named(embedding), lambda x: x.cast("double") + 0.0)
    digest = when(_is_valid_vector(vector), unhex(md5(vector.cast("string"))))
    hashed = vectors.select(
        named(id).alias("id"), named(embedding).alias("vector"), digest.alias("digest")
    )
    distinct = hashed.where(col("digest").isNotNull()).groupBy("digest")
    distinct = distinct.agg(
        F.min("id").alias("id"),
        count("*").alias("n_rows"),
        first("vector").alias("vector"),
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    tile_links = _link_blocks(nodes, threshold, block_values)
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = nodes.drop("vector").join(link_counts, "node", "left")
    labelled = labelled.join(
        connected_components(tile_links, "node", "root"), "node", "left"
    )
    labelled = materialize(labelled.withColumn("component", coalesce("root", "node")))
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    n_links = coalesce("n_links", lit(0)) + col("n_rows") - 1
    results = materialize(
        labelled.join(component_ids, "component").select(
            "digest", n_links.alias("n_links"), "component_id"
        )
    )

    join_key = temp_column_name("digest")
    joined = join_lookup(vectors.withColumn(join_key, digest), col(join_key), results)
    component_id = when(col(join_key).isNull(), named(id)).otherwise(
        col("component_id")
    )
    return joined.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(named(id)),
        }
    ).drop(join_key)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return all_finite & exists(vector, lambda x: x != 0)


def _link_blocks(nodes: DataFrame, threshold: float, block_values: int) -> DataFrame:
    """Materialize one row per tile and linked ``node``, with its ``n_links`` and ``root`` within that tile."""
    spark = nodes.sparkSession
    with_length = nodes.select(
        "node", "n_rows", "vector", size("vector").alias("length")
    )
    vectors_per_block = least(
        lit(_MAX_BLOCK_VECTORS), ceil(block_values / col("length"))
    )
    # Split even small inputs into enough blocks to give every task a tile.
    min_blocks = math.ceil(
        math.sqrt(2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    n_blocks = greatest(
        count("*") / vectors_per_block,
        least(count("*") / _MATMUL_BATCH_ROWS, lit(min_blocks)),
    )
    block_counts = materialize(
        with_length.groupBy("length").agg(ceil(n_blocks).alias("n_blocks"))
    )
    totals = block_counts.selectExpr(
        "sum(n_blocks)", "sum(n_blocks * (n_blocks + 1) DIV 2)"
    ).first()
    with_block = with_length.join(block_counts, "length").withColumn(
        "block", assign_block(col("node"), col("n_blocks"))
    )

    with storage.scratch_folder(get_shared_folder(spark)) as folder:
        save_block = partial(_save_block, folder)
        schema = "length int, block bigint, n_blocks bigint"
        blocks = materialize(
            map_groups(
                with_block, ["length", "block"], save_block, schema, totals[0] or 0
            )
        )
        tiles = blocks.select(
            "length", "block", explode(sequence("block", col("n_blocks") - 1))
        )
        tiles = tiles.repartition(
            choose_num_partitions(spark, totals[1] or 0), *tiles.columns
        )
        link_tiles = partial(_link_tiles, folder, threshold)
        return materialize(
            tiles.mapInArrow(link_tiles, "node bigint, n_links bigint, root bigint")
        )


def _save_block(folder: str, block: pa.Table) -> list[list]:
    length, block_id, n_blocks = (
        block[name][0].as_py() for name in ("length", "block", "n_blocks")
    )
    values = as_numpy(block["vector"].combine_chunks().flatten().cast(pa.float64()))
    buffer = io.BytesIO()
    quantized = QuantizedVectors.of(values.reshape(len(block), length))
    np.savez(
        buffer,
        nodes=as_numpy(block["node"]),
        n_rows=as_numpy(block["n_rows"]),
        **vars(quantized),
    )
    with storage.replacing(
        storage.join(folder, f"{length}-{block_id}.npz"), folder
    ) as out:
        out.write(buffer.getvalue())
    return [[length], [block_id], [n_blocks]]


class _Tile(QuantizedVectors):
    """The concatenation of one or two stored blocks. Arrays are loaded lazily, so the full-precision
    vectors are only read if a borderline pair needs them."""

    def __init__(self, blocks: list[np.lib.npyio.NpzFile]) -> None:
        vars(self)["_blocks"] = blocks

    def __getattr__(self, name: str) -> np.ndarray:
        return vars(self).setdefault(
            name, np.concatenate([block[name] for block in self._blocks])
        )


def _link_tiles(
    folder: str, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for length, *block_ids in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        locations = [
            storage.join(folder, f"{length}-{block_id}.npz")
            for block_id in dict.fromkeys(block_ids)
        ]
        # Empty blocks have no file.
        if storage.info(locations[-1]).is_file:
            with ExitStack() as streams:
                blocks = [
                    np.load(streams.enter_context(storage.open_input(location)))
                    for location in locations
                ]
                columns = _link_tile(_Tile(blocks), len(blocks[0]["nodes"]), threshold)
            yield pa.record_batch(columns, ["node", "n_links", "root"])


def _link_tile(tile: _Tile, n_left: int, threshold: float) -> list[np.ndarray]:
    n_links = np.zeros(len(tile.nodes), np.int64)
    labels = np.arange(len(tile.nodes))
    for left, right in tile.links(n_left, threshold):
        np.add.at(n_links, left, tile.n_rows[right])
        np.add.at(n_links, right, tile.n_rows[left])
        labels = _merge_components(labels, left, right)
    linked = np.flatnonzero(n_links)
    # Use the minimum node id as the root, so spanning forests are as consistent as possible across tiles.
    roots = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(roots, labels, tile.nodes)
    return [tile.nodes[linked], n_links[linked], roots[labels[linked]]]


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each ``(left, right)`` pair. Each label is the minimum index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels
