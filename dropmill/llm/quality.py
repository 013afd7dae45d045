"""Rule-based quality filtering that computes text metrics once and applies policies separately.

The ledger table stores each document's metrics and a bitmask of the rules it fails. A policy is a
mask over those bits, so changing the policy or running a rule ablation never rescans the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from dropmill.llm.frames import with_mapped_columns, named, clean_text_column
from dropmill.llm.words import Words, as_numpy, factorize, sum_by_group
from dropmill.workspace import materialize, store

METRICS = {
    "n_words": "words, which are runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words with capitals and no small letter",
    "top_word_count": "occurrences of the most frequent word",
    "n_repeat_words": "words in a window of three words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "dup_line_chars": "code points in those repeated lines",
    "line_chars": "code points in all lines with a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}

# Maps each rule to its SQL failure condition. A rule's position determines its bit, and stored
# ledgers depend on that order, so only append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * line_chars",
    "bullet_list": "n_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A document must pass all ``required`` rules and may fail up to ``tolerance`` of the ``tolerated`` ones."""

    version: int
    required: tuple[str, ...]
    tolerated: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        n_tolerated = bit_count(failure_bits.bitwiseAND(rule_bitmask(self.tolerated)))
        return (failure_bits.bitwiseAND(rule_bitmask(self.required)) == 0) & (
            n_tolerated <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_windows"))
CURRENT_POLICY = QualityPolicy(
    2,
    required=(
        *BASE_POLICY.required,
        "odd_word_length",
        "many_symbols",
        "few_letter_words",
        "shouting",
        "one_word_dominates",
        "repeated_lines",
    ),
    tolerated=("bullet_list", "cut_off_lines"),
    tolerance=1,
)


def rule_bitmask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


def evaluate_rules(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``METRICS`` columns, computed over the full text, and ``failure_bits``.

    For null or empty text, every metric is 0 and only ``too_few_words`` fails.
    """
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    with_metrics = with_mapped_columns(
        documents, _measure, [clean_text_column(text)], schema
    )
    failure_bits = sum(
        expr(condition).cast("bigint") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return with_metrics.withColumn("failure_bits", failure_bits)


def write_ledger(
    documents: DataFrame,
    location: str | None = None,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write each document's id, metrics and failure bits (no text) to ``location`` or the shared folder."""
    ledger = evaluate_rules(documents.select(named(id), named(text)), text)
    ledger = ledger.select(named(id), *METRICS, "failure_bits")
    return materialize(ledger) if location is None else store(ledger, location)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the failing documents and the extra documents and words kept without the rule.

    ``fails_with`` is the bitmask of other rules failed by any of the failing documents, and ``implies``
    is the bitmask of those failed by all of them. The ledger is pre-aggregated by ``failure_bits``.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("n"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    other_failures = failure_bits.bitwiseAND(bitwise_not(rule_bit))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failure_bits)
    return (
        pattern_counts.select("*", inline(rules))
        .groupBy("rule", "bit")
        .agg(
            F.sum(when(fails_rule, col("n")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_recovered, col("n")).otherwise(0)).alias("n_regained"),
            F.sum(when(is_recovered, col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            bit_or(when(fails_rule, other_failures)).alias("fails_with"),
            bit_and(when(fails_rule, other_failures)).alias("implies"),
        )
    )


def _measure(texts: pa.Array) -> list[np.ndarray]:
    metrics = _word_metrics(Words.of(texts)) | _line_metrics(texts)
    return [metrics[name].astype(np.int64) for name in METRICS]


def _local_word_ids(words: Words) -> np.ndarray:
    """Assign an integer id to each distinct (text, word) pair, in order of first appearance."""
    return factorize(words.rows.astype(np.int64) * len(words.vocabulary) + words.ids)


def _word_metrics(words: Words) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    local_ids = _local_word_ids(words)
    top_word_count = np.zeros(words.n_texts, np.int64)
    np.maximum.at(top_word_count, words.rows, np.bincount(local_ids)[local_ids])
    return {
        "n_words": words.counts(),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, r"[#*$%&|<>]")),
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "top_word_count": top_word_count,
        "n_repeat_words": sum_by_group(
            words.rows, _in_repeated_window(local_ids), words.n_texts
        ),
    }


def _in_repeated_window(local_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Texts never share ids, so a trigram spanning two texts cannot repeat."""
    covered = np.zeros(len(local_ids), bool)
    if len(local_ids) > 3:
        bigrams = factorize(local_ids[:-2] * len(local_ids) + local_ids[1:-1])
        trigrams = factorize(bigrams * len(local_ids) + local_ids[2:])
        starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
        covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return covered


def _line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.of_pieces(pc.split_pattern(texts, "\n"))
    trimmed = pc.ascii_trim_whitespace(lines.vocabulary)
    is_nonblank = as_numpy(pc.binary_length(trimmed)) > 0
    char_counts = as_numpy(pc.utf8_length(lines.vocabulary)) * is_nonblank
    local_ids = _local_word_ids(lines)
    is_duplicate = np.diff(np.maximum.accumulate(local_ids), prepend=-1) == 0
    return {
        "n_lines": lines.total(is_nonblank),
        "n_dup_lines": sum_by_group(
            lines.rows, is_duplicate & is_nonblank[lines.ids], lines.n_texts
        ),
        "dup_line_chars": sum_by_group(
            lines.rows, is_duplicate * char_counts[lines.ids], lines.n_texts
        ),
        "line_chars": lines.total(char_counts),
        "n_bullet_lines": lines.total(pc.match_substring_regex(trimmed, r"^[-*•‣◦▪]")),
        "n_ellipsis_lines": lines.total(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }
