"""Byte-level BPE that encodes each shared word prefix only once.

Every prefix of a BPE encoding is itself the encoding of its bytes, so the last token of each prefix
determines the full encoding. The last token of a longer prefix is the unique vocabulary suffix that
is compatible with the preceding token. A depth-first traversal of the trie of a chunk's distinct words
passes this state from parent to child, so each trie node is computed once.
"""

from __future__ import annotations

import json
import math
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from dropmill import storage
from dropmill.llm.frames import with_mapped_columns, named, clean_text_column
from dropmill.llm.words import to_code_points, lengths_to_offsets

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Those tokenizers use Unicode 16.0, while Python 3.13 ships 15.1. These are the letters and numbers added in 16.0.
UNICODE_16_ADDITIONS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E"
    " 11390-113B5 113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D 16130-16139"
    " 16D40-16D6C 16D70-16D79 18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA"
)

_CHUNK_BYTES = 4 << 20
_MAX_CACHE_ENTRIES = 300_000
_STEM_KEY = "stem"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, the ``(left, right, merged)`` merges in rank order, and the special tokens."""

    spellings: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def load(cls, location: str) -> Vocabulary:
        """Load a ``tokenizer.json``. Raises ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(storage.read_bytes(location))
        _validate_tokenizer_config(config)
        token_to_id = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            id: bytes(map(char_to_byte.get, token))
            for token, id in token_to_id.items()
            if token not in special
        }
        id_to_bytes |= {id: token.encode() for token, id in special.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        defined_ids = {token_to_id[character] for character in char_to_byte}
        for left, right, merged in merges:
            if (
                left not in defined_ids
                or right not in defined_ids
                or merged in defined_ids
            ):
                raise ValueError("each merge must make a new token out of earlier ones")
            defined_ids.add(merged)
        return cls(
            [id_to_bytes.get(id, b"") for id in range(max(id_to_bytes) + 1)],
            merges,
            special,
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text. Null or empty text yields an empty array.

    Special token strings are encoded as their token ids. No extra tokens are inserted, and no shuffle is needed.
    """
    encoder = _TextEncoder(vocabulary)
    return with_mapped_columns(
        documents,
        encoder.encode,
        [clean_text_column(text)],
        "token_ids array<int>",
        _CHUNK_BYTES,
    )


def decode(
    documents: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids, including special tokens.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = pa.array(vocabulary.spellings, pa.binary())
    ids = coalesce(named(token_ids), array())
    return with_mapped_columns(
        documents,
        lambda id_lists: [_decode_token_ids(id_lists, token_bytes)],
        [ids],
        "decoded string",
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through the Python worker."""
    encoder = _TextEncoder(vocabulary)
    token_bytes = pa.array(vocabulary.spellings, pa.binary())

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder.encode(texts)
        return [ids, _decode_token_ids(ids, token_bytes)]

    return with_mapped_columns(
        documents,
        encode_and_decode,
        [clean_text_column(text)],
        "token_ids array<int>, decoded string",
        _CHUNK_BYTES,
    )


class TrieEncoder:
    """Encodes words by traversing their trie. Lookups are memoized in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = vocabulary.spellings
        self._n_ids = len(vocabulary.spellings)
        self._rank = [-1] * self._n_ids
        self._parts: dict[int, tuple[int, int]] = {}
        self._pair_ranks: dict[tuple[int, int], int] = {}
        special_ids = set(vocabulary.special.values())
        reachable_ids = {
            id for id, token in enumerate(self._spellings) if len(token) == 1
        } - special_ids
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            # A token is unreachable if an earlier merge applies across the boundary between its two parts.
            if (
                left in reachable_ids
                and right in reachable_ids
                and self._may_follow(left, right)
            ):
                reachable_ids.add(merged)
            self._rank[merged], self._parts[merged], self._pair_ranks[left, right] = (
                rank,
                (left, right),
                rank,
            )
        self._tokens = {self._spellings[id]: id for id in reachable_ids}
        self._stems = {
            token[:end] for token in self._tokens for end in range(1, len(token) + 1)
        }
        self._steps: dict[bytes, dict] = {}
        self._endings: dict[bytes, list[tuple[int, int]]] = {}
        self._follows: dict[int, bool] = {}

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Return the token ids of each word. Visiting words in sorted order traverses their trie depth-first."""
        if len(self._follows) > _MAX_CACHE_ENTRIES:
            self._follows = {}
        pair_cache = self._follows
        vocab_size = self._n_ids
        token_bytes = self._spellings
        encodings: list[list[int]] = [[]] * len(words)
        # Track the matcher state and last token of each prefix on the path from the root to the current node.
        states = [self._state(b"")]
        last_tokens = [-1]
        prev_word = b""
        for index in sorted(range(len(words)), key=words.__getitem__):
            word, depth = words[index], 0
            for word_byte, prev_byte in zip(word, prev_word):
                if word_byte != prev_byte:
                    break
                depth += 1
            del states[depth + 1 :], last_tokens[depth + 1 :]
            state, prev_word = states[depth], word
            for byte in word[depth:]:
                depth += 1
                state, candidates = state.get(byte) or self._step(state, byte)
                for token, length in candidates:
                    if length == depth:
                        break
                    pair_key = last_tokens[depth - length] * vocab_size + token
                    is_compatible = pair_cache.get(pair_key)
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._may_follow(
                            last_tokens[depth - length], token
                        )
                    if is_compatible:
                        break
                states.append(state)
                last_tokens.append(token)
            tokens = []
            while depth:
                tokens.append(last_tokens[depth])
                depth -= len(token_bytes[last_tokens[depth]])
            encodings[index] = tokens[::-1]
        return encodings

    def _state(self, prefix: bytes) -> dict:
        """Return the byte-to-transition map for ``prefix``, the longest input suffix that is a token prefix."""
        return self._steps.setdefault(prefix, {_STEM_KEY: prefix})

    def _step(self, state: dict, byte: int) -> tuple[dict, list[tuple[int, int]]]:
        """Return the next state and the ``(token, length)`` matches that end there, longest first."""
        prefix = state[_STEM_KEY] + bytes([byte])
        while prefix not in self._stems:
            prefix = prefix[1:]
        if prefix not in self._endings:
            suffixes = (prefix[start:] for start in range(len(prefix)))
            self._endings[prefix] = [
                (self._tokens[s], len(s)) for s in suffixes if s in self._tokens
            ]
        state[byte] = self._state(prefix), self._endings[prefix]
        return state[byte]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of these two tokens as the same two tokens.

        Undoes their merges in reverse rank order, checking at each step that no merge across the token
        boundary takes priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class PreTokenizer:
    """Splits text by :data:`WORD_PATTERN`, treating letters and numbers added after Unicode 16.0 as symbols."""

    def __init__(self) -> None:
        spans = (
            [int(bound, 16) for bound in span.split("-")]
            for span in UNICODE_16_ADDITIONS.split()
        )
        unicode_16_points = {
            point for span in spans for point in range(span[0], span[-1] + 1)
        }
        alnum_chars = regex.findall(
            r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
        )
        newer_points = [
            ord(char)
            for char in alnum_chars
            if unicodedata.category(char) == "Cn" and ord(char) not in unicode_16_points
        ]
        self._as_symbols = dict.fromkeys(newer_points, "#")
        self._words = regex.compile(WORD_PATTERN)

    def has_newer(self, texts: pa.Array) -> bool:
        return bool(
            np.isin(
                to_code_points(texts)[0], list(self._as_symbols), kind="table"
            ).any()
        )

    def cut(self, text: str, has_newer: bool = True) -> list[str]:
        if not has_newer:
            return self._words.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._words.finditer(text.translate(self._as_symbols))
        ]


class _TextEncoder:
    """Splits texts into words and encodes each distinct word once per chunk."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._cutter = PreTokenizer()
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        self._trie: TrieEncoder | None = None

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        self._trie = self._trie or TrieEncoder(self._vocabulary)
        # Masking characters newer than Unicode 16.0 is slower, so only retry with it if the distinct words contain any.
        for mask_newer in (False, True):
            pieces = pa.array(
                (self._cut(text.as_py(), mask_newer) for text in texts),
                pa.list_(pa.string()),
            )
            distinct = pieces.flatten().dictionary_encode()
            if not self._cutter.has_newer(distinct.dictionary):
                break
        encodings = self._trie.encode(distinct.dictionary.cast(pa.binary()).to_pylist())
        for token, id in self._vocabulary.special.items():
            if (index := distinct.dictionary.index(token).as_py()) >= 0:
                encodings[index] = [id]
        ids_per_piece = pa.array(encodings, pa.list_(pa.int32())).take(distinct.indices)
        return [
            pa.ListArray.from_arrays(
                ids_per_piece.offsets.take(pieces.offsets), ids_per_piece.values
            )
        ]

    def _cut(self, text: str, mask_newer: bool) -> list[str]:
        pieces = []
        for index, part in enumerate(self._special.split(text)):
            pieces += [part] if index % 2 else self._cutter.cut(part, mask_newer)
        return pieces


def _decode_token_ids(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().cast(pa.int64())
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()).astype(
        np.int32
    )
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), pa.scalar(b""))
    return pa.array(
        (text.as_py().decode(errors="replace") for text in joined), pa.string()
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map alphabet characters to bytes. Printable bytes represent themselves; the rest use U+0100 onward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or affixes is supported"
        )
