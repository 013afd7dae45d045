from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from dropmill.llm import queries, suffix_tree
from dropmill.llm.suffix_tree import GrowthConfig, fit_suffix_tree
from tests.helpers import get_query_plan
from tests.llm import corpus, plain

RESULT_COLUMNS = ["n_tokens", "n_known", "base_score", "score", "mean_depth"]


def generate_second_order_text(seed: int) -> str:
    """Generate text where "a x" is always followed by "c" and "b x" by "d"; other transitions are uniformly random."""
    rng, words = random.Random(seed), ["a"]
    while len(words) < 200:
        is_deterministic = words[-1] == "x" and words[-2] in "ab"
        words.append(
            {"a": "c", "b": "d"}[words[-2]] if is_deterministic else rng.choice("abcdx")
        )
    return " ".join(words)


TRAINING_TEXTS = [
    generate_second_order_text(seed) + f" rare{seed}" * (seed % 2)
    for seed in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_suffix_tree(
        corpus.make_documents(spark, TRAINING_TEXTS).repartition(3),
        GrowthConfig(min_divergence=0.003),
    )


def assert_same_scores(rows, expected: plain.SuffixTree, texts) -> None:
    for row, text in zip(sorted(rows), texts, strict=True):
        assert (row.score, row.mean_depth) == pytest.approx(expected.score(text))


def test_retains_only_divergent_contexts_and_probabilities_sum_to_one(spark, model):
    expected = plain.SuffixTree(TRAINING_TEXTS, min_divergence=0.003)
    bigrams = [state for state in expected.states if len(state) == 2]
    assert {("a", "x"), ("b", "x"), ("c", "x"), ("d", "x")} <= set(bigrams)
    assert not [bigram for bigram in bigrams if bigram[1] in ("a", "b")]

    histories = list(itertools.product([*"abcdx", "rare1"], repeat=3))
    tokens = {
        "unseen",
        *(token for text in TRAINING_TEXTS for token in plain.tokens(text)),
    }
    for history in histories:
        assert sum(
            expected.probability(history, token) for token in tokens
        ) == pytest.approx(1)
    texts = [
        " ".join((*history, word))
        for history in histories
        for word in [*"abcdx", "rare1", "new", ""]
    ]
    texts += [generate_second_order_text(1000), ""]
    assert_same_scores(
        model.score(corpus.make_documents(spark, texts)).collect(), expected, texts
    )


def test_scores_are_unaffected_by_skew_fan_out_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_PART_RUNS", 1500)
    texts = [
        *TRAINING_TEXTS[:60],
        *["the same " * 200] * 20,
        *[""] * 300,
        *(corpus.generate_text(n % 40, 60) for n in range(140)),
    ]
    documents_df = corpus.make_documents(spark, texts).repartition(3)
    scored_df = fit_suffix_tree(
        documents_df, GrowthConfig(slice_tokens=1000, fan_out=3, max_shipped=50)
    ).score(documents_df)
    assert_same_scores(scored_df.collect(), plain.SuffixTree(texts), texts)


def test_hot_phrase_is_spread_across_slices(spark):
    texts = [corpus.generate_text(seed, 200) + " again" * 100 for seed in range(200)]
    router = suffix_tree._collect_corpus_stats(
        corpus.make_documents(spark, texts).select("text"),
        GrowthConfig(slice_tokens=2000),
    )[1]
    slice_sizes = np.bincount(
        (router.places(router.windows(pa.array(texts), 3)) * 30).astype(int)
    )
    assert slice_sizes.max() < 3 * 2000


def test_learns_rare_phrase_in_large_corpus_regardless_of_broadcast_limit(spark):
    train_df = corpus.make_documents(
        spark, ["a b c d " * 2500] * 100 + ["a lone quiet heron"] * 8
    )
    test_df = corpus.make_documents(spark, ["a lone quiet heron", "a heron quiet lone"])
    in_order, reordered = (
        fit_suffix_tree(train_df).score(test_df).orderBy("doc_id").collect()
    )
    assert (
        in_order.base_score == pytest.approx(reordered.base_score)
        and in_order.score > reordered.score + 10
    )
    joined_rows = (
        fit_suffix_tree(train_df, GrowthConfig(max_shipped=0))
        .score(test_df)
        .orderBy("doc_id")
        .collect()
    )
    for default_row, joined_row in zip((in_order, reordered), joined_rows):
        assert [default_row[name] for name in RESULT_COLUMNS] == pytest.approx(
            [joined_row[name] for name in RESULT_COLUMNS]
        )


def test_scores_with_longest_matching_context(spark, model):
    documents_df = corpus.make_documents(
        spark, ["a x c b x d " * 9, "a x d b x c " * 9]
    )
    likely, unlikely = model.score(documents_df).orderBy("doc_id").collect()
    assert likely.base_score == pytest.approx(unlikely.base_score)
    assert unlikely.score < unlikely.base_score < likely.score < 0


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, generated, generated_table
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.suffix_tree_scores(spark, generated).collect()
    }
    documents = generated_table("documents")
    train_texts = [d["text"] for d in documents if plain.assign_fold(d["doc_id"], 10)]
    n_train_tokens = sum(len(plain.tokens(text)) for text in train_texts)
    for document, expected in zip(
        documents, plain.unigram_scores(train_texts, (d["text"] for d in documents))
    ):
        row = rows_by_id[document["doc_id"]]
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
        assert (row.held_out, row.train_tokens) == (
            plain.assign_fold(row.doc_id, 10) == 0,
            n_train_tokens,
        )
    sorted_documents = sorted(documents, key=lambda document: document["doc_id"])
    assert_same_scores(
        rows_by_id.values(),
        plain.SuffixTree(train_texts),
        [document["text"] for document in sorted_documents],
    )
    held_out = [row for row in rows_by_id.values() if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_edge_case_rows_and_vocabulary_over_broadcast_limit(odd):
    scored_df = fit_suffix_tree(odd, GrowthConfig(max_depth=2, max_shipped=1000)).score(
        odd
    )
    corpus.assert_preserves_input(scored_df, odd, RESULT_COLUMNS)
    rows = scored_df.collect()
    texts = [row[1] for row in corpus.EDGE_CASE_ROWS]
    for row, expected in zip(
        rows, plain.unigram_scores(texts, (row.text for row in rows))
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected
        ) and row.score < 0


def test_empty_tables(odd, empty):
    model = fit_suffix_tree(empty)
    assert model.score(empty).count() == 0
    assert {(row.n_known, row.score) for row in model.score(odd).collect()} == {
        (0, 0.0)
    }


def test_most_frequent_filter_supports_predicate_pushdown(spark, tmp_path, capsys):
    spark.range(3000).selectExpr("id key", "3000 DIV (id + 1) n").write.parquet(
        f"{tmp_path}/runs"
    )
    ngrams_df = spark.read.parquet(f"{tmp_path}/runs")
    is_frequent = suffix_tree._most_frequent_filter(ngrams_df, 100)
    assert "GreaterThanOrEqual(n," in get_query_plan(
        ngrams_df.where(is_frequent), capsys
    )
    selected_counts, excluded_counts = (
        [row.n for row in ngrams_df.where(predicate).collect()]
        for predicate in (is_frequent, ~is_frequent)
    )
    assert (
        90 < len(selected_counts) <= 100
        and len(selected_counts) + len(excluded_counts) == 3000
    )
    assert max(excluded_counts) < 2**0.25 * min(selected_counts)
    assert ngrams_df.where(suffix_tree._most_frequent_filter(ngrams_df, 0)).isEmpty()
