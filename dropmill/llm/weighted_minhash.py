"""TF-IDF weighting of word shingles, and weighted MinHash via improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, struct

from dropmill.llm.exchange import FAN_OUT, PACKET_SCHEMA, Exchange, unpack_packets
from dropmill.llm.frames import ChunkFunction, assign_block, map_groups, map_cogroups
from dropmill.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    factorize,
    lengths_to_offsets,
    ranges,
    mix64,
    hash_words,
)

_BLOCK_BYTES = 3 << 20
# Per-row overhead on top of the text size, so that blocks of short texts are also bounded.
_ROW_OVERHEAD_BYTES = 100
_SAMPLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Shingles:
    """The sorted, distinct shingle hashes of each text, concatenated, with a count or weight per shingle.

    After weighting, ``rarities`` holds one score per text, which is low if the text is typical of its near-duplicates.
    """

    hashes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    rarities: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Count the lowercased shingles of ``width`` words. A shorter text, even an empty one, yields one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        word_hashes = hash_words(words.vocabulary)
        n_words = words.counts()
        padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.ids)) + width * words.rows.astype(np.int64)] = (
            word_hashes[words.ids]
        )
        windows = padded[:-width].copy()
        for shift in range(1, width):
            windows = (windows ^ (windows >> np.uint64(29))) * GOLDEN_RATIO_64 + padded[
                shift : shift - width
            ]
        n_shingles = np.maximum(n_words - width + 1, 1)
        hashes = mix64(
            windows[ranges(lengths_to_offsets(n_words + width)[:-1], n_shingles)]
        )
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        is_first = np.diff(hashes, prepend=hashes[:1]) != 0
        is_first[offsets[:-1]] = True
        indices = np.flatnonzero(is_first)
        return cls(
            hashes[indices],
            np.diff(indices, append=len(hashes)),
            np.searchsorted(indices, offsets),
        )

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[span], self.values[span]

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.values, self.offsets[:-1])

    def similarities(self, text: int, others: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between one text and each of ``others``."""
        hashes, weights = self[text]
        lengths = self.offsets[others + 1] - self.offsets[others]
        other_idx = ranges(self.offsets[others], lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        idx = np.searchsorted(hashes, self.hashes[other_idx]).clip(max=len(hashes) - 1)
        min_weights = np.minimum(weights[idx], self.values[other_idx]) * (
            hashes[idx] == self.hashes[other_idx]
        )
        intersection = np.add.reduceat(min_weights, starts)
        return intersection / (
            weights.sum()
            + np.add.reduceat(self.values[other_idx], starts)
            - intersection
        )


@dataclass(frozen=True)
class TfIdf:
    """Weights each shingle by its count times ``1 + log10(n_texts / document frequency)``.

    Duplicates inflate the document frequency of their shingles, so the more duplicates a text has, the more weight
    an edit would carry. To prevent this, document frequencies are floored at the median within the text, minus one
    for the text itself. Passages that are more common than the bulk of a text are still down-weighted.
    """

    width: int
    n_texts: int
    n_blocks: int
    fan_out: int = FAN_OUT

    def weigh(self, texts: pa.Array, frequencies: pa.Array) -> Shingles:
        """Return weighted shingles, using the compressed per-text ``frequencies`` from :meth:`per_block`."""
        return self._weighted(
            Shingles.of(texts, self.width), _decompress_counts(frequencies)
        )

    def per_block(
        self, df: DataFrame, function: ChunkFunction, schema: str
    ) -> DataFrame:
        """Apply ``function`` to each block of rows, its weighted shingles, and each text's compressed frequencies.

        Document frequencies are exact. Each block sends its distinct shingles to hash-range partitions. A partition
        sums the counts and returns totals only for shingles that also occur in other blocks, keyed by their index
        in the block. No shingle is shuffled twice, and no task holds more than one block or partition. Rows are
        assigned to blocks by all their columns, which spreads out groups of duplicates.
        """
        exchange = Exchange(self.n_blocks, self.fan_out)

        def send_local_counts(block: pa.Table) -> list:
            shingles = Shingles.of(block["text"].combine_chunks(), self.width)
            hashes, counts = np.unique(shingles.hashes, return_counts=True)
            payload = np.stack(
                [
                    np.full(len(hashes), block["slice"][0].as_py()),
                    np.arange(len(hashes)),
                    counts,
                ]
            )
            partition_ids = (hashes >> np.uint64(32)) * np.uint64(
                self.n_blocks
            ) >> np.uint64(32)
            return exchange.send(
                partition_ids, np.vstack([payload.astype(np.uint64), hashes])
            )

        def aggregate_counts(packets: pa.Table) -> list:
            block_ids, indices, counts, hashes = unpack_packets(packets)
            shingle_ids = factorize(hashes)
            totals = np.bincount(shingle_ids, counts).astype(np.uint64)[shingle_ids]
            is_shared = totals > counts
            return exchange.send(
                block_ids[is_shared], np.stack([indices[is_shared], totals[is_shared]])
            )

        def process_block(block: pa.Table, responses: pa.Table) -> list:
            shingles = Shingles.of(block["text"].combine_chunks(), self.width)
            _, inverse, totals = np.unique(
                shingles.hashes, return_inverse=True, return_counts=True
            )
            if len(responses):
                totals.put(*unpack_packets(responses).astype(np.int64))
            compressed = list(
                map(_compress_counts, np.split(totals[inverse], shingles.offsets[1:-1]))
            )
            return function(
                block, self._weighted(shingles, totals[inverse]), compressed
            )

        blocks = df.withColumn(
            "slice", assign_block(struct(*df.columns), lit(self.n_blocks))
        )
        requests = exchange.deliver(
            map_groups(
                blocks, ["slice"], send_local_counts, PACKET_SCHEMA, self.n_blocks
            )
        )
        responses = exchange.deliver(
            map_groups(
                requests, ["slice"], aggregate_counts, PACKET_SCHEMA, self.n_blocks
            )
        )
        return map_cogroups(
            blocks, responses, ["slice"], process_block, schema, self.n_blocks
        )

    def _weighted(self, shingles: Shingles, frequencies: np.ndarray) -> Shingles:
        starts = shingles.offsets[:-1]
        lengths = np.diff(shingles.offsets)
        idf = 1 + np.log10(self.n_texts / frequencies)
        rarities = np.add.reduceat(shingles.values * idf, starts) / lengths
        # Skip texts with a median frequency of 2 or less, where the IDF cap has no effect.
        for text in np.flatnonzero(
            2 * np.add.reduceat(frequencies > 2, starts, dtype=np.int64) > lengths
        ):
            span = slice(starts[text], starts[text] + lengths[text])
            median_idx = (lengths[text] - 1) // 2
            n_duplicates = (
                int(np.partition(frequencies[span], median_idx)[median_idx]) - 1
            )
            idf[span] = np.minimum(idf[span], 1 + np.log10(self.n_texts / n_duplicates))
        return Shingles(
            shingles.hashes, shingles.values * idf, shingles.offsets, rarities
        )


def fit_tfidf(df: DataFrame, width: int = 5, block_bytes: int = _BLOCK_BYTES) -> TfIdf:
    """Fit a TF-IDF weighting with blocks of about ``block_bytes``. The ``text`` column must not contain nulls."""
    n_texts, n_bytes = df.agg(
        count("*"), F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
    ).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return TfIdf(width, n_texts, n_blocks)


def _compress_counts(counts: np.ndarray) -> bytes:
    """Downcast to the narrowest dtype and compress, since most counts are 1. The first byte is the item size."""
    dtype = np.min_scalar_type(int(counts.max()))
    return bytes([dtype.itemsize]) + zlib.compress(counts.astype(dtype).tobytes(), 1)


def _decompress_counts(compressed: pa.Array) -> np.ndarray:
    return np.concatenate(
        [
            np.frombuffer(zlib.decompress(p[1:]), f"u{p[0]}")
            for p in compressed.to_pylist()
        ]
    )


class WeightedMinHashSampler:
    """Computes signatures in which each sample matches with probability equal to the weighted Jaccard similarity."""

    def __init__(self, n_samples: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(0, 2**64, (5, 1), np.uint64)
        self._multipliers = rng.integers(
            0, 2**32, (5, n_samples, 1), np.uint32
        ) | np.uint32(1)
        self._samples = np.arange(n_samples)

    def sign(self, shingles: Shingles) -> np.ndarray:
        """Return one signature row per text, holding a hash of each sample's shingle and step."""
        signatures = np.empty(
            (len(shingles.offsets) - 1, len(self._samples)), np.uint64
        )
        for text, signature in enumerate(signatures):
            hashes, weights = shingles[text]
            seeds = mix64(hashes + self._salts).astype(np.uint32) | np.uint32(1)
            log_weights = np.log(weights).astype(np.float32)
            min_keys = np.full(len(self._samples), np.inf, np.float32)
            for start in range(0, len(hashes), _SAMPLE_BATCH_SIZE):
                batch = slice(start, start + _SAMPLE_BATCH_SIZE)
                min_idx, steps, keys = self._race(seeds[:, batch], log_weights[batch])
                is_smaller = keys < min_keys
                min_keys[is_smaller] = keys[is_smaller]
                signature[is_smaller] = (
                    hashes[start + min_idx] + steps.astype(np.int64).view(np.uint64)
                )[is_smaller]
        return mix64(signatures)

    def _race(
        self, seeds: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per sample, the index of the shingle that minimizes ``ln a``, its step ``t``, and that ``ln a``.

        ``r`` and ``c`` are Gamma(2, 1) and ``beta`` is uniform, all deterministic per shingle and sample.
        Then ``t = floor(ln weight / r + beta)`` and ``ln a = ln c - r * (t - beta + 1)``.
        """

        def draw_uniform(stream: int) -> np.ndarray:
            return (
                (self._multipliers[stream] * seeds[stream])
                .view(np.int32)
                .astype(np.float32)
            )

        def to_gamma(u1: np.ndarray, u2: np.ndarray) -> np.ndarray:
            u1 *= u2
            # The numerator slightly exceeds the maximum product, so that the result is never 0.
            np.divide(np.float32(2.0**62 * 1.000001), np.abs(u1, out=u1), out=u1)
            return np.log(u1, out=u1)

        r = to_gamma(draw_uniform(0), draw_uniform(1))
        c = to_gamma(draw_uniform(2), draw_uniform(3))
        beta = draw_uniform(4)
        beta *= np.float32(2.0**-32)
        steps = log_weights / r
        steps += beta
        np.floor(steps, out=steps)
        beta -= steps
        beta -= 1
        beta *= r
        keys = np.log(c, out=c)
        keys += beta
        min_idx = keys.argmin(axis=1)
        return min_idx, steps[self._samples, min_idx], keys[self._samples, min_idx]
