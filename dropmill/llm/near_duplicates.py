"""Cluster near-duplicates using weighted MinHash LSH for candidates and weighted Jaccard for verification.

Two texts are linked if they share an LSH band and their exact similarity meets the threshold. Clusters
are the connected components of the resulting graph, in which exact duplicates are a single node. Each
bucket's members are first compared with its pivot, the most typical member, which resolves a group of
duplicates in linear time. If a bucket still spans several clusters, all of its cross-cluster pairs are
compared in tiles of bounded size. Bucket sizes are not capped, and only edges that merge two clusters
are emitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from dropmill.llm.frames import (
    assign_block,
    join_lookup,
    named,
    map_groups,
    temp_column_name,
    clean_text_column,
)
from dropmill.llm.weighted_minhash import (
    WeightedMinHashSampler,
    Shingles,
    TfIdf,
    fit_tfidf,
)
from dropmill.llm.words import GOLDEN_RATIO_64, as_numpy, mix64
from dropmill.operators.groups import connected_components
from dropmill.workspace import (
    shuffle_cleanup,
    intermediates,
    materialize,
    create_temp_folder,
    store,
)

# Well above the floating-point error from summing weights in a different order.
_ROUNDING_MARGIN = 1e-12
_BLOOM_FILTER_CELLS = 1 << 22
# Row limits per block, regardless of text length. Pivots are cheap to replicate, so their blocks are small.
_PIVOT_BLOCK_ROWS, _BLOCK_ROWS = 128, 512


@dataclass(frozen=True)
class LshConfig:
    """Near-duplicate detection settings. A pair with similarity s becomes a candidate with probability
    ``1 - (1 - s^rows)^bands``: by default 0.998 at s = 0.8 and over 0.9999 at s = 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 6
    block_bytes: int = 2 << 20
    seed: int = 0


def cluster_near_duplicates(
    documents: DataFrame,
    config: LshConfig = LshConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the minimum id in the row's cluster), ``class_size`` (its row count) and ``kept``.

    Matching ignores case and the type of whitespace. Texts with no words, including nulls, form one
    cluster, and a text shorter than a shingle only matches texts with the same words. ``kept`` marks the
    row with the cluster's minimum id, along with any rows that have the same id and text. If different
    texts share that id, the one with the lowest digest is kept.
    """
    canonical_col = temp_column_name("keeper")
    clusters = _materialize_clusters(documents, config, id, text).withColumnRenamed(
        "keeper", canonical_col
    )
    is_kept = col(canonical_col) & col("class_id").eqNullSafe(named(id))
    return (
        join_lookup(documents, _digest(clean_text_column(text)), clusters)
        .withColumn("kept", is_kept)
        .drop(canonical_col)
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: LshConfig = LshConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return exactly one row per cluster from :func:`cluster_near_duplicates`, with its columns unchanged."""

    def dedup_key(digest: Column, doc_id: Column) -> Column:
        return concat_ws(":", F.hex(digest), doc_id.cast("string")).alias("key")

    # Deduplicate and join on the same key so that the rows are shuffled only once.
    canonical_keys = (
        _materialize_clusters(documents, config, id, text)
        .where("keeper")
        .select(dedup_key(col("digest"), col("class_id")))
    )
    keyed_docs = documents.select(
        struct("*").alias("row"), dedup_key(_digest(clean_text_column(text)), named(id))
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _digest(text: Column) -> Column:
    return unhex(md5(text))


def _materialize_clusters(
    documents: DataFrame, config: LshConfig, id: str, text: str
) -> DataFrame:
    """Materialize one row per distinct text, with ``digest``, ``class_id``, ``class_size`` and ``keeper``."""
    spark = documents.sparkSession
    folder = create_temp_folder(spark, "table")
    with intermediates(spark), shuffle_cleanup(spark):
        return store(_compute_clusters(documents, config, id, text), folder)


def _compute_clusters(
    documents: DataFrame, config: LshConfig, id: str, text: str
) -> DataFrame:
    docs = documents.select(
        named(id).alias("id"), clean_text_column(text).alias("text")
    )
    weights = fit_tfidf(docs, config.shingle_words)
    docs = docs.withColumn("digest", _digest(col("text")))
    nodes = _compute_signatures(docs, weights, config)
    members = _bucket_members(nodes)
    candidate_texts = _fetch_candidate_texts(members, nodes, docs)

    def verify_candidates(comparisons: DataFrame, block_rows: int) -> DataFrame:
        tiles, n_full_blocks = _build_tiles(
            materialize(comparisons), config.block_bytes, block_rows
        )
        find_edges = partial(
            _link_tile, weights=weights, threshold=config.threshold - _ROUNDING_MARGIN
        )
        tile_keys = ["group", "left_block", "right_block"]
        return map_groups(
            tiles.join(candidate_texts, "node"),
            tile_keys,
            find_edges,
            "node bigint, root bigint",
            n_full_blocks,
        )

    components = materialize(
        connected_components(
            verify_candidates(_pivot_comparisons(members), _PIVOT_BLOCK_ROWS),
            "node",
            "root",
        )
    )
    edges = components.union(
        verify_candidates(_cross_cluster_comparisons(members, components), _BLOCK_ROWS)
    )
    components = connected_components(edges, "node", "root")
    labelled_nodes = materialize(
        _with_component(nodes.drop("bands", "frequencies"), components)
    )
    clusters = labelled_nodes.groupBy("component").agg(
        F.min(struct(col("id").isNull(), "id", "digest")).alias("least"),
        F.sum("n_rows").alias("class_size"),
    )
    return labelled_nodes.join(materialize(clusters), "component").select(
        "digest",
        col("least.id").alias("class_id"),
        "class_size",
        (col("least.digest") == col("digest")).alias("keeper"),
    )


def _compute_signatures(
    docs: DataFrame, weights: TfIdf, config: LshConfig
) -> DataFrame:
    """Compute LSH band keys and a ``node`` id for each distinct text. Typical texts have a low ``rarity``."""
    sampler = WeightedMinHashSampler(config.bands * config.rows, config.seed)

    def compute_band_keys(
        block: pa.Table, shingles: Shingles, frequencies: list[bytes]
    ) -> list:
        samples = sampler.sign(shingles).reshape(len(block), config.bands, config.rows)
        band_keys = np.broadcast_to(
            np.arange(config.bands, dtype=np.uint64), samples.shape[:2]
        )
        for row in range(config.rows):
            band_keys = mix64(band_keys * GOLDEN_RATIO_64 + samples[:, :, row])
        bands = pa.FixedSizeListArray.from_arrays(
            band_keys.view(np.int64).ravel(), config.bands
        )
        return [block["digest"].combine_chunks(), bands, shingles.rarities, frequencies]

    # Ids can be of any type, so keep them out of Python. Their hash is enough to spread duplicates across blocks.
    salted = docs.select("digest", "text", xxhash64("id").alias("spread"))
    signatures = weights.per_block(
        salted,
        compute_band_keys,
        "digest binary, bands array<bigint>, rarity double, frequencies binary",
    )
    text_stats = docs.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("n_rows"),
        F.max(octet_length("text") + 1).alias("size"),
    )
    nodes = text_stats.join(
        signatures.dropDuplicates(["digest"]).hint("merge"), "digest"
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and the bucket's ``pivot`` for buckets with at least two nodes."""
    entries = nodes.select(explode("bands").alias("bucket"), "node", "size", "rarity")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), min_by("node", "rarity").alias("pivot")
    )
    return materialize(
        entries.drop("rarity").join(
            materialize(buckets.where("n > 1").drop("n")), "bucket"
        )
    )


def _fetch_candidate_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Fetch the text and shingle frequencies of each candidate node.

    A bounded-size Bloom filter drops most other texts before the shuffle. Including the id in the
    join key avoids skew from large groups of exact duplicates.
    """
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "digest", "id"
        )
    )
    bloom_cell = pmod(xxhash64("digest", "id"), lit(_BLOOM_FILTER_CELLS)).alias("cell")
    docs = docs.select("*", bloom_cell).join(
        broadcast(candidates.select(bloom_cell).distinct()), "cell", "left_semi"
    )
    matched = docs.join(
        candidates,
        (docs.digest == candidates.digest) & docs.id.eqNullSafe(candidates.id),
    )
    texts = matched.select("node", "text").dropDuplicates(["node"])
    return materialize(
        texts.join(nodes.select("node", "frequencies").hint("merge"), "node")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _pivot_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, with the pivot on the left and its buckets' members on the right."""
    node, pivot = col("node"), col("pivot")
    comparisons = members.select(
        pivot.alias("group"),
        node,
        node.alias("component"),
        "size",
        (node == pivot).alias("left"),
    )
    return comparisons.distinct()


def _cross_cluster_comparisons(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build comparison groups for buckets that still span several clusters.

    All non-pivot nodes go on the right, and those outside the largest cluster also go on the left.
    """
    non_pivots = members.where(col("node") != col("pivot")).select(
        "bucket", "node", "size"
    )
    non_pivots = materialize(_with_component(non_pivots, components))
    component_stats = non_pivots.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"), bit_xor(xxhash64("node")).alias("group")
    )
    # Buckets with identical members get the same group key, so they are compared only once.
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        bit_xor("group").alias("group"),
        count("*").alias("n_classes"),
    )
    unresolved = non_pivots.join(
        materialize(bucket_stats.where(col("n_classes") > 1)), "bucket"
    )
    sides = when(col("component") == col("largest"), lit([False])).otherwise(
        lit([True, False])
    )
    return unresolved.select(
        "group", "node", "component", "size", explode(sides).alias("left")
    ).distinct()


def _build_tiles(
    comparisons: DataFrame, block_bytes: int, block_rows: int
) -> tuple[DataFrame, int]:
    """Split both sides of each group into blocks and replicate each node for every block on the other side.

    Return the tiles and their total size, measured in full blocks.
    """
    is_left, size = col("left"), col("size")
    # An oversized text counts as one block, so that there are never more blocks than texts.
    clamped_size = greatest(
        least(size, lit(block_bytes)), lit(block_bytes // block_rows)
    )
    side_sizes = [
        (F.sum(when(side, clamped_size)) / block_bytes) for side in (is_left, ~is_left)
    ]
    block_counts = comparisons.groupBy("group").agg(
        ceil(side_sizes[0]).alias("n_left"),
        ceil(side_sizes[1]).alias("n_right"),
        (
            side_sizes[0] * ceil(side_sizes[1]) + side_sizes[1] * ceil(side_sizes[0])
        ).alias("work"),
    )
    block_counts = materialize(block_counts)
    n_full_blocks = block_counts.agg(ceil(F.sum("work"))).first()[0] or 0

    def explode_block_ids(is_own_side: Column, n_blocks_col: str) -> Column:
        assigned_block = array(assign_block(col("node"), col(n_blocks_col)))
        return explode(
            when(is_own_side, assigned_block).otherwise(
                sequence(lit(0), col(n_blocks_col) - 1)
            )
        )

    tiles = comparisons.join(block_counts, "group").withColumn(
        "left_block", explode_block_ids(is_left, "n_left")
    )
    tiles = tiles.withColumn("right_block", explode_block_ids(~is_left, "n_right"))
    return tiles.drop("size", "n_left", "n_right", "work"), n_full_blocks


def _link_tile(tile: pa.Table, weights: TfIdf, threshold: float) -> list[np.ndarray]:
    """Find edges by comparing each left text, lowest rarity first, with the right texts in other components."""
    shingles = weights.weigh(tile["text"].combine_chunks(), tile["frequencies"])
    nodes, labels, is_left = (
        as_numpy(tile[name]).copy() for name in ("node", "component", "left")
    )
    total_weights = shingles.totals()
    right_indices = np.flatnonzero(~is_left)
    rarity_order = np.argsort(shingles.rarities, kind="stable")
    edges = [np.empty((2, 0), np.int64)]
    for i in rarity_order[is_left[rarity_order]]:
        # The ratio of the total weights is an upper bound on the similarity.
        can_match = (total_weights[right_indices] >= threshold * total_weights[i]) & (
            total_weights[i] >= threshold * total_weights[right_indices]
        )
        candidates = right_indices[can_match & (labels[right_indices] != labels[i])]
        if len(candidates):
            matches = candidates[shingles.similarities(i, candidates) >= threshold]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges.append(
                np.stack(
                    [
                        np.full(len(first_indices), nodes[i]),
                        nodes[matches[first_indices]],
                    ]
                )
            )
            labels[np.isin(labels, matched_labels)] = labels[i]
    return list(np.concatenate(edges, axis=1))
