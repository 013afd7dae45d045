"""N-gram context extraction, and skew-aware partitioning that co-locates each context with its suffixes.

A *window* is a matrix column holding a token followed by its preceding words, most recent first. A *context* of depth
d is the d words before a token, and its suffix drops the oldest of them. N-grams are identified by 64-bit hash keys.

Windows are partitioned by their most recent context word, so one slice (logical partition) can count all contexts
ending in that word. A word too frequent for one slice is *hot*, and its windows are further partitioned by the next
older word; likewise for a hot bigram, and so on. A slice therefore holds every occurrence of its *cold* contexts, but
only a subset of the occurrences of hot ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dropmill.llm.sieves import BloomFilter
from dropmill.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    mix64,
    hash_words,
)

# Sentinel that ends each text and also serves as the context of its first word. It never equals a real word.
END_TOKEN = ""
END_TOKEN_KEY = hash_words(pa.array([END_TOKEN]))[0]


def tokenize_texts(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased words and append :data:`END_TOKEN`."""
    words = Words.of(pc.ascii_lower(texts))
    end_offsets = lengths_to_offsets(words.counts())[1:]
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    ids = np.insert(words.ids, end_offsets, len(words.vocabulary))
    return Words(
        vocabulary,
        ids,
        np.insert(words.rows, end_offsets, np.arange(len(texts))),
        len(texts),
    )


def extended(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one word to each n-gram in ``runs``."""
    return mix64(runs * GOLDEN_RATIO_64 + words)


def ngram_keys(word_keys: np.ndarray) -> np.ndarray:
    """Return the n-gram key for each column of a matrix of word keys, ordered most recent word first."""
    return reduce(extended, word_keys[::-1])


def iter_contexts(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 1, yield the positions of tokens with a context that deep and their context + token keys."""
    positions = np.arange(len(words))
    keys = np.roll(words, 1)
    while True:
        keys = extended(keys, words[positions])
        yield positions, keys
        has_next = words[positions] != END_TOKEN_KEY
        positions = positions[has_next] + 1
        keys = keys[has_next]


@dataclass(frozen=True)
class ContextPartitioner:
    """Builds context windows and partitions them, spreading hot contexts to mitigate skew.

    ``alphabet`` holds the keys of a bounded number of the most frequent words, in descending order of frequency.
    These words are encoded as their rank for the shuffle, and all others as their key. ``shares`` holds each hot
    word's fraction of all tokens, and ``hot`` is a Bloom filter of the longer hot contexts. The choice of hot
    contexts affects only performance, never the counts.
    """

    alphabet: pd.Index
    shares: np.ndarray
    hot: BloomFilter

    def windows(self, texts: pa.Array, max_depth: int) -> np.ndarray:
        tokens = tokenize_texts(texts)
        keys = hash_words(tokens.vocabulary)
        ranks = self.alphabet.get_indexer(keys)
        symbols = np.where(ranks >= 0, ranks.astype(np.uint64), keys)[tokens.ids]
        return np.stack([np.roll(symbols, lag) for lag in range(max_depth + 1)])

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        alphabet_keys = self.alphabet.to_numpy().take(
            symbols.view(np.int64), mode="clip"
        )
        return np.where(symbols < len(self.alphabet), alphabet_keys, symbols)

    def places(self, windows: np.ndarray) -> np.ndarray:
        """Map each window to a position in [0, 1). A hot word gets a contiguous range so its counts pre-aggregate."""
        positions = _hash_to_unit_interval(windows[1] + GOLDEN_RATIO_64)
        depths, salts = self.hot_depths(windows)
        hot_indices = np.flatnonzero(depths)
        positions[hot_indices] += (
            _hash_to_unit_interval(salts[hot_indices])
            * np.minimum(2 * self.shares, 1)[windows[1, hot_indices]]
        )
        return positions % 1

    def hot_depths(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's maximum hot depth and a salt: the next deeper context's key, or arbitrary if none."""
        depths = np.zeros(windows.shape[1], np.int8)
        salts = np.arange(windows.shape[1], dtype=np.uint64)
        hot_indices = np.flatnonzero(windows[1] < len(self.shares))
        depths[hot_indices] = 1
        for depth in range(2, len(windows)):
            words = self.keys(windows[1 : depth + 1, hot_indices])
            has_context = words[-2] != END_TOKEN_KEY
            hot_indices = hot_indices[has_context]
            context_keys = ngram_keys(words[:, has_context])
            is_hot = self.hot.passes(context_keys)
            salts[hot_indices[~is_hot]] = context_keys[~is_hot]
            hot_indices = hot_indices[is_hot]
            depths[hot_indices] = depth
        return depths, salts


def _hash_to_unit_interval(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys) >> np.uint64(11)) / 2.0**53
