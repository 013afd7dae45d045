"""Multi-pattern glob matching with the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

All patterns are concatenated into one bit vector, stored in as many 64-bit words as needed. Each pattern has a
start bit and one bit per character it must consume. A bit is set while the input so far matches the pattern up
to that position. Consuming a character shifts the vector by one and keeps the bits that accept that character.
A star is a self-loop: the preceding bit may also remain set.

=============  ===================================================
``?``          any single character except ``/``
``*``          any sequence of characters except ``/``
``**``         any sequence of characters
``[a-c_]``     any character in the set; ``[!a-c_]`` negates it
``\\x``         the literal character ``x``
=============  ===================================================
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dropmill.errors import TooLarge
from dropmill.llm.words import to_code_points, lengths_to_offsets

# The masks are shipped to tasks, so their size is limited.
MAX_MASK_BYTES = 128 << 20
NO_MATCH = -1

_WORD_BITS = 64
# Texts are processed in vectorized batches whose state vectors total about this many words.
_MAX_STATE_WORDS = 1 << 16
_GLOB_TOKEN_RE = re.compile(r"(\*+)|(\?)|\[(!?)(.[^\]]*)\]|\\?(.)", re.DOTALL)
_CHAR_RANGE_RE = re.compile(r"(.)(?:-(.))?", re.DOTALL)


class CharacterClass(NamedTuple):
    """The set of code points in the inclusive ``ranges``, or its complement if ``negated``."""

    ranges: tuple[tuple[int, int], ...] = ()
    negated: bool = False

    def holds(self, code_points: np.ndarray) -> np.ndarray:
        in_range = np.zeros(len(code_points), bool)
        for low, high in self.ranges:
            in_range |= (low <= code_points) & (code_points <= high)
        return in_range != self.negated


_NOTHING = CharacterClass()
_ANYTHING = CharacterClass(negated=True)
_NO_SLASH = CharacterClass(((ord("/"), ord("/")),), negated=True)


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``literal``."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


class WildcardAutomaton:
    """Matches whole texts against glob patterns, in time linear in the text length regardless of wildcards."""

    def __init__(self, patterns: Sequence[str]) -> None:
        parsed = [_parse_pattern(pattern) for pattern in patterns]
        bits = [bit for pattern in parsed for bit in pattern]
        self._last_bits = (
            lengths_to_offsets([len(pattern) for pattern in parsed])[1:] - 1
        )
        self._n_words = max(1, -(-len(bits) // _WORD_BITS))
        # Code points between two range boundaries are equivalent in every pattern, so they share one mask row.
        bounds = (
            bound
            for bit in bits
            for chars in bit
            for low, high in chars.ranges
            for bound in (low, high + 1)
        )
        self._borders = np.array(sorted({0, *bounds}))
        if 2 * len(self._borders) * self._n_words * _WORD_BITS // 8 > MAX_MASK_BYTES:
            raise TooLarge(
                f"the masks of {len(patterns)} patterns take more than {MAX_MASK_BYTES} bytes"
            )
        self._enter = self._masks([enter_chars for enter_chars, _ in bits])
        self._stay = self._masks([loop_chars for _, loop_chars in bits])
        self._start = self._row(
            [
                pos
                for pos, (enter_chars, _) in enumerate(bits)
                if enter_chars is _NOTHING
            ]
        )
        self._accept = self._row(self._last_bits)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or :data:`NO_MATCH`."""
        matches = np.full(len(texts), NO_MATCH, np.int32)
        for rows, accepted in self._run(texts):
            has_match = accepted.any(axis=1)
            word_idx = (accepted[has_match] != 0).argmax(axis=1)
            word = accepted[has_match, word_idx]
            lowest_bit = (
                np.frexp((word & (~word + np.uint64(1))).astype(np.float64))[1] - 1
            )
            matches[rows[has_match]] = self._last_bits.searchsorted(
                word_idx * _WORD_BITS + lowest_bit
            )
        return matches

    def _run(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices with the accepting bits that are set after consuming each row's text."""
        code_points, lengths = to_code_points(texts)
        symbols = self._borders.searchsorted(code_points, "right") - 1
        starts = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _MAX_STATE_WORDS // self._n_words)
        for offset in range(0, len(texts), batch_size):
            rows = longest_first[offset : offset + batch_size]
            states = np.tile(self._start, (len(rows), 1))
            row_starts = starts[rows]
            active_counts = (-lengths[rows]).searchsorted(-np.arange(lengths[rows[0]]))
            for pos, n_rows in enumerate(active_counts):
                state = states[:n_rows]
                symbol = symbols[row_starts[:n_rows] + pos]
                shifted = state << np.uint64(1)
                shifted[:, 1:] |= state[:, :-1] >> np.uint64(_WORD_BITS - 1)
                state &= self._stay[symbol]
                state |= shifted & self._enter[symbol]
            yield rows, states & self._accept

    def _row(self, positions: Sequence[int]) -> np.ndarray:
        row, (words, bits) = np.zeros(self._n_words, np.uint64), np.divmod(
            np.array(positions, np.int64), _WORD_BITS
        )
        np.bitwise_or.at(row, words, np.uint64(1) << bits.astype(np.uint64))
        return row

    def _masks(self, char_classes: Sequence[CharacterClass]) -> np.ndarray:
        """Build one mask per input symbol, setting the bits whose character class contains that symbol."""
        positions_by_class: dict[CharacterClass, list[int]] = {}
        for pos, char_class in enumerate(char_classes):
            positions_by_class.setdefault(char_class, []).append(pos)
        masks = np.zeros((len(self._borders), self._n_words), np.uint64)
        for char_class, positions in positions_by_class.items():
            masks[char_class.holds(self._borders)] |= self._row(positions)
        return masks


def _parse_pattern(pattern: str) -> list[tuple[CharacterClass, CharacterClass]]:
    """Return the character classes of the incoming transition and the self-loop for each bit of a pattern.

    The start bit has no incoming transition, so a bit is never shifted from one pattern into the next.
    """
    bits = [(_NOTHING, _NOTHING)]
    for stars, any_char, negated, members, literal in _GLOB_TOKEN_RE.findall(pattern):
        if stars:
            bits[-1] = bits[-1][0], _NO_SLASH if stars == "*" else _ANYTHING
        elif any_char:
            bits.append((_NO_SLASH, _NOTHING))
        else:
            ranges = tuple(
                (ord(low), ord(high or low))
                for low, high in _CHAR_RANGE_RE.findall(members or literal)
            )
            bits.append((CharacterClass(ranges, bool(negated)), _NOTHING))
    return bits
