"""Language identification with bit-sliced Bloom filters, one per language, so that each probe queries them all.

A slot holds one bit per language, so the AND of an n-gram's slots is a bitmask of the languages that
contain it. Summing a language's bits over a text gives its hit count. Fuller filters produce more false
positives, so the counts are corrected for each filter's false positive rate before a language is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

from dropmill.llm.frames import (
    CHUNK_BYTES,
    with_mapped_columns,
    named,
    map_chunks,
    clean_text_column,
)
from dropmill.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    as_numpy,
    to_code_points,
    build_letter_mask,
    mix64,
    sum_by_group,
)
from dropmill.workspace import collect_bounded, materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4, 5)
MAX_FILTER_BYTES = 32 << 20

_LANGUAGES_PER_WORD = 8
_SLOTS_PER_NGRAM = 12
_MIN_SLOT_BITS = 16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Each slot has one byte per eight ``languages``, sorted by descending document count."""

    languages: tuple[str, ...]
    slots: np.ndarray
    n_probes: int

    def masks(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, a bitmask of the languages that may contain it."""
        start = ngram_hashes >> np.uint64(32)
        stride = ngram_hashes | np.uint64(1)
        slot_mask = np.uint64(len(self.slots) - 1)
        masks = self.slots[start & slot_mask]
        for probe in range(1, self.n_probes):
            masks &= self.slots[(start + np.uint64(probe) * stride) & slot_mask]
        return masks

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        return (
            np.array([bits.mean() for bits in self._bits(self.slots)]) ** self.n_probes
        )

    def _bits(self, masks: np.ndarray) -> Iterator[np.ndarray]:
        for language_index in range(len(self.languages)):
            byte_index, bit_index = divmod(language_index, _LANGUAGES_PER_WORD)
            yield (masks[:, byte_index] >> bit_index) & 1

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the corrected fraction of the full text's n-grams found in that language.

        Ties go to the language with the most training documents. Texts that are null or have no letters
        are labelled ``und`` with a score of 0, as are all texts if the filters contain no languages.
        """
        fp_rates = self.false_positive_rates()
        letter_mask = build_letter_mask()
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_language(texts: pa.Array) -> list:
            words = Words.of(pc.utf8_lower(texts))
            ngram_hashes, word_ids = _hash_ngrams(words.vocabulary, letter_mask)

            def sum_per_text(ngram_weights: np.ndarray | None) -> np.ndarray:
                return words.total(
                    np.bincount(word_ids, ngram_weights, len(words.vocabulary))
                )

            ngram_counts = sum_per_text(None)
            best_indices = np.full(len(texts), len(self.languages))
            best_scores = np.full(len(texts), -np.inf)
            for language_index, bits in enumerate(self._bits(self.masks(ngram_hashes))):
                scores = (
                    sum_per_text(bits) / np.maximum(ngram_counts, 1)
                    - fp_rates[language_index]
                ) / max(1 - fp_rates[language_index], 1e-9)
                is_better = (scores.clip(0, 1) > best_scores) & (ngram_counts > 0)
                best_indices[is_better], best_scores[is_better] = (
                    language_index,
                    scores.clip(0, 1)[is_better],
                )
            return [labels.take(best_indices), best_scores.clip(0, 1)]

        return with_mapped_columns(
            documents,
            predict_language,
            [clean_text_column(text)],
            "lang_pred string, score double",
        )


def fit_language_filters(
    documents: DataFrame,
    *,
    slot_bits: int | None = None,
    n_probes: int = 3,
    min_frequency_ratio: float = 0.3,
    text: str = "text",
    language: str = "lang",
) -> LanguageFilters:
    """Count the n-grams of all labelled documents and build Bloom filters with ``2^slot_bits`` slots.

    A language's filter includes every n-gram seen in it, however rare, unless the n-gram's relative frequency is
    below ``min_frequency_ratio`` times its highest relative frequency in any language. This prevents quotations
    and shared boilerplate from adding every n-gram to every filter.

    By default the filters are sized for the language with the most n-grams, capped at :data:`MAX_FILTER_BYTES`. The
    cap drops no n-grams: it only raises the false positive rate, which scoring corrects for. The slots are
    collected to the driver, but the n-grams are not.
    """
    labelled_df = documents.select(
        clean_text_column(text).alias("text"),
        named(language).cast("string").alias("language"),
    )
    labelled_df = labelled_df.where(col("language").isNotNull())
    doc_counts = collect_bounded(labelled_df.groupBy("language").count(), "languages")
    languages = tuple(
        name for name, _ in sorted(doc_counts, key=lambda row: (-row[1], row[0]))
    )
    language_names = pa.array(languages, pa.string())
    letter_mask = build_letter_mask()

    def count_ngrams(texts: pa.Array, labels: pa.Array) -> list[np.ndarray]:
        language_indices = as_numpy(pc.index_in(labels, language_names))
        parts = []
        for language_index in np.unique(language_indices):
            words = Words.of(
                pc.utf8_lower(texts.filter(language_indices == language_index))
            )
            ngram_hashes, word_ids = _hash_ngrams(words.vocabulary, letter_mask)
            encoded = pa.array(ngram_hashes.view(np.int64)).dictionary_encode()
            occurrences = np.bincount(words.ids, minlength=len(words.vocabulary))[
                word_ids
            ]
            counts = sum_by_group(
                as_numpy(encoded.indices), occurrences, len(encoded.dictionary)
            ).astype(np.int64)
            parts.append(
                (
                    np.full(len(counts), language_index),
                    as_numpy(encoded.dictionary),
                    counts,
                )
            )
        return [np.concatenate(column) for column in zip(*parts)]

    partial_counts_df = map_chunks(
        labelled_df,
        count_ngrams,
        "language int, gram bigint, n bigint",
        2 * CHUNK_BYTES,
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = materialize(
        counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    )
    frequencies_df = counts_df.join(totals_df, "language").withColumn(
        "share", col("n") / col("total")
    )
    ngrams_df = frequencies_df.join(
        frequencies_df.groupBy("gram").agg(F.max("share").alias("best")), "gram"
    )
    ngrams_df = materialize(
        ngrams_df.where(col("share") >= min_frequency_ratio * col("best")).select(
            counts_df.columns
        )
    )

    bytes_per_slot = -(-len(languages) // _LANGUAGES_PER_WORD)
    if slot_bits is None:
        max_ngrams = (
            ngrams_df.groupBy("language").count().agg(F.max("count")).first()[0] or 0
        )
        target_bits = max((max_ngrams * _SLOTS_PER_NGRAM).bit_length(), _MIN_SLOT_BITS)
        slot_bits = min(
            target_bits, (MAX_FILTER_BYTES // max(bytes_per_slot, 1)).bit_length() - 1
        )
    return LanguageFilters(
        languages,
        _build_filter_slots(ngrams_df, 1 << slot_bits, bytes_per_slot, n_probes),
        n_probes,
    )


def _build_filter_slots(
    ngrams_df: DataFrame, n_slots: int, bytes_per_slot: int, n_probes: int
) -> np.ndarray:
    """Set the filter bits for each n-gram. Bits are packed into 64-bit cells on the executors before collection."""
    ngram_hash, slot_mask = col("gram"), n_slots - 1
    start = shiftrightunsigned(ngram_hash, 32)
    stride = ngram_hash.bitwiseOR(1).bitwiseAND(slot_mask)
    slots = (
        (start + probe * stride).bitwiseAND(slot_mask) for probe in range(n_probes)
    )
    bit_positions = array(
        *(
            slot * bytes_per_slot * _LANGUAGES_PER_WORD + col("language")
            for slot in slots
        )
    )
    grouped = ngrams_df.select(explode(bit_positions).alias("place")).groupBy(
        shiftright("place", 6).alias("cell")
    )
    nonzero_cells = grouped.agg(
        expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")
    ).toArrow()
    cells = np.zeros(n_slots * bytes_per_slot // 8, "<i8")
    cells[as_numpy(nonzero_cells["cell"])] = as_numpy(nonzero_cells["bits"])
    return cells.view(np.uint8).reshape(n_slots, bytes_per_slot)


def _hash_ngrams(
    words: pa.Array, letter_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every character n-gram in ``words`` and the index of its source word.

    An n-gram is a sequence of letters, optionally including the word boundary on either side.
    """
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    is_letter = letter_mask[code_points]
    code_points = (code_points * is_letter).astype(np.uint64)
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    starts = np.arange(len(code_points), dtype=np.int32)
    ngram_hashes, ngram_word_ids = [], []
    for order in range(1, max(NGRAM_ORDERS) + 1):
        # Only extend n-grams that end in a letter, except that a bigram may also be a boundary followed by a letter.
        if order == 2:
            can_extend = is_letter | np.roll(is_letter, -1)
        else:
            can_extend = is_letter[starts + order - 2] | (order == 1)
        starts = starts[can_extend]
        hashes = (
            hashes[can_extend] + code_points[starts + order - 1] + np.uint64(1)
        ) * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
        if order in NGRAM_ORDERS:
            selection = is_letter if order == 1 else slice(None)
            ngram_hashes.append(hashes[selection])
            ngram_word_ids.append(word_ids[starts[selection]])
    return mix64(np.concatenate(ngram_hashes)), np.concatenate(ngram_word_ids)
