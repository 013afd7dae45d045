"""Array representation of tokenized text batches, for vectorized processing within tasks."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# 2^64 divided by the golden ratio: an odd number whose multiples spread evenly over 64 bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Texts dictionary-encoded against a shared vocabulary, so that each distinct word is processed once."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        return cls.of_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_pieces(cls, tokens: pa.ListArray) -> Words:
        """Build from one list of tokens per text, dropping empty tokens."""
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        rows = np.repeat(
            np.arange(len(tokens), dtype=np.int32), np.diff(tokens.offsets.to_numpy())
        )
        non_empty = (as_numpy(pc.binary_length(encoded.dictionary)) > 0)[ids]
        return cls(encoded.dictionary, ids[non_empty], rows[non_empty], len(tokens))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def total(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per vocabulary entry, over the words of each text."""
        return sum_by_group(
            self.rows, as_numpy(word_values)[self.ids], self.n_texts
        ).astype(np.int64)


def as_numpy(values: pa.Array | np.ndarray) -> np.ndarray:
    return (
        values
        if isinstance(values, np.ndarray)
        else values.to_numpy(zero_copy_only=False)
    )


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.float64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, one code per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, as_numpy(words.cast(pa.binary()))), np.uint64, len(words)
    )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and the length of each word."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
    )
    code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.uint32)
    return code_points, as_numpy(pc.utf8_length(words))


def build_letter_mask() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
