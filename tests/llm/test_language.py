from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from dropmill.llm import queries
from dropmill.llm.language import fit_language_filters
from dropmill.workspace import create_local_df
from tests.llm import corpus, plain
from tests.llm.corpus import generate_text


def make_labelled_documents(spark, pairs):
    return create_local_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id bigint, text string, lang string",
    )


def compute_accuracy(predictions_df) -> float:
    return predictions_df.agg(
        avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()[0]


def test_false_positive_correction_compensates_for_saturated_filter(spark):
    train_df = make_labelled_documents(
        spark,
        [
            (generate_text(seed, 100, lang), lang)
            for seed in range(20)
            for lang in corpus.SYLLABLES
        ],
    )
    filters = fit_language_filters(train_df, slot_bits=16, n_probes=2)
    test_df = make_labelled_documents(
        spark,
        [
            (generate_text(seed, 200, lang), lang)
            for seed in range(50, 55)
            for lang in corpus.SYLLABLES
        ],
    )
    assert (
        compute_accuracy(filters.identify(test_df)) == 1
        and filters.false_positive_rates().max() < 0.02
    )

    noise = (np.random.default_rng(0).random(filters.slots.shape) < 0.8).astype(
        np.uint8
    )
    saturated_filters = replace(filters, slots=filters.slots | noise)
    assert saturated_filters.false_positive_rates()[0] == pytest.approx(0.64, abs=0.03)
    code_points = np.random.default_rng(1).integers(0x4E00, 0x9F00, 3000)
    unknown_lang_row = saturated_filters.identify(
        make_labelled_documents(spark, [("".join(map(chr, code_points)), None)])
    ).first()
    assert (
        compute_accuracy(saturated_filters.identify(test_df)) == 1
        and unknown_lang_row.score < 0.05
    )


def extract_ngrams(text: str) -> list[str]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[start : start + n]
        for word in padded_words
        for n in range(1, 6)
        for start in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_filters_match_exact_ngram_sets(spark):
    train_pairs = [
        (f"{generate_text(seed, 80, lang)} {generate_text(seed, 3)}", lang)
        for seed in range(9)
        for lang in corpus.SYLLABLES
    ]
    counts = {
        lang: Counter(
            g
            for text, label in train_pairs
            if label == lang
            for g in extract_ngrams(text)
        )
        for _, lang in train_pairs
    }
    freqs = {
        lang: {ngram: n / lang_counts.total() for ngram, n in lang_counts.items()}
        for lang, lang_counts in counts.items()
    }

    def contains(lang: str, ngram: str) -> bool:
        return ngram in freqs[lang] and freqs[lang][ngram] >= 0.3 * max(
            lang_freqs.get(ngram, 0) for lang_freqs in freqs.values()
        )

    texts = [
        f"{generate_text(n, 40, 'cc')}, {generate_text(n, 10 * n, 'bb').upper()} x1y {generate_text(n, 7)}"
        for n in range(12)
    ]
    predictions_df = fit_language_filters(
        make_labelled_documents(spark, train_pairs)
    ).identify(corpus.make_documents(spark, texts))
    for text, row in zip(texts, sorted(predictions_df.collect()), strict=True):
        hit_rate, lang = max(
            (np.mean([contains(lang, ngram) for ngram in extract_ngrams(text)]), lang)
            for lang in freqs
        )
        assert (row.lang_pred, row.score) == (lang, pytest.approx(hit_rate, abs=0.005))


def test_retains_rare_words_with_large_training_set(spark):
    train_pairs = [
        ("xyzzy", "aa"),
        (generate_text(0, 200) * 3000, "aa"),
        *[(generate_text(1, 50, "cc"), "cc")] * 3,
    ]
    row = (
        fit_language_filters(make_labelled_documents(spark, train_pairs))
        .identify(corpus.make_documents(spark, ["xyzzy"]))
        .first()
    )
    assert (row.lang_pred, row.score) == ("aa", 1)


def test_supports_more_than_eight_languages(spark):
    def make_text(seed: int, lang: int) -> str:
        return generate_text(seed, 30).translate(
            {
                ord(letter): 0x4E00 + 32 * lang + i
                for i, letter in enumerate("katmrplns")
            }
        )

    filters = fit_language_filters(
        make_labelled_documents(
            spark, [(make_text(0, lang), f"l{lang}") for lang in range(19)]
        )
    )
    assert (
        compute_accuracy(
            filters.identify(
                make_labelled_documents(
                    spark, [(make_text(1, lang), f"l{lang}") for lang in range(19)]
                )
            )
        )
        == 1
    )


def test_query_accuracy_on_held_out_documents(spark, generated):
    predictions_df = queries.language_ids(spark, generated).join(
        queries.table(spark, generated, "documents"), "doc_id"
    )
    assert all(
        row.held_out == (plain.assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in predictions_df.collect()
    )
    assert compute_accuracy(predictions_df.where("held_out")) > 0.98


def test_handles_edge_cases_and_empty_input(spark, odd, empty):
    filters = fit_language_filters(odd)
    corpus.assert_preserves_input(filters.identify(odd), odd, ["lang_pred", "score"])
    texts = [None, "", " \n", "12 + 3 \U0001f600", "ψψψ"]
    rows = (
        filters.identify(corpus.make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 4 + [
        ("aa", 0)
    ]
    untrained_filters = fit_language_filters(empty)
    assert {row.lang_pred for row in untrained_filters.identify(odd).collect()} == {
        "und"
    }
    assert filters.identify(empty).count() == 0
