from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from dropmill.llm import queries
from dropmill.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from dropmill.llm.weighted_minhash import WeightedMinHashSampler, Shingles, fit_tfidf
from tests.llm import corpus, plain
from tests.llm.corpus import replace_words, generate_text


@pytest.mark.parametrize("n_shingles", [8, 700])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(n_shingles):
    rng = np.random.default_rng(1)
    hashes = np.sort(rng.integers(0, 2**64, n_shingles, np.uint64))
    left_weights = rng.uniform(0.5, 9, n_shingles)
    right_weights = left_weights * rng.uniform(0.4, 1.8, n_shingles)
    pair = Shingles(
        np.tile(hashes, 2),
        np.concatenate([left_weights, right_weights]),
        np.arange(3) * n_shingles,
    )
    jaccard = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert pair.similarities(0, np.array([1]))[0] == pytest.approx(jaccard)
    assert np.equal(*WeightedMinHashSampler(6000).sign(pair)).mean() == pytest.approx(
        jaccard, abs=0.02
    )


@pytest.mark.parametrize("block_bytes", [1000, 1 << 20])
def test_tfidf_weights_use_exact_frequencies(spark, block_bytes):
    texts = [
        generate_text(seed, 40)
        + f" {generate_text(1000 + seed % 4, 10)}" * (seed % 5 > 0)
        for seed in range(100)
    ]
    texts += [texts[0], texts[1], texts[1], ""]
    documents_df = (
        corpus.make_documents(spark, texts).repartition(3).select("doc_id", "text")
    )
    tfidf = replace(fit_tfidf(documents_df, block_bytes=block_bytes), fan_out=8)

    def extract_weights(block, shingles, frequencies):
        recomputed = tfidf.weigh(block["text"].combine_chunks(), pa.array(frequencies))
        weight_columns = [
            [sorted(batch[i][1].tolist()) for i in range(len(block))]
            for batch in (shingles, recomputed)
        ]
        return [block["doc_id"].combine_chunks(), *weight_columns]

    rows = tfidf.per_block(
        documents_df,
        extract_weights,
        "id bigint, signed array<double>, verified array<double>",
    ).collect()
    for row, expected in zip(sorted(rows), plain.weighted_shingles(texts), strict=True):
        assert row.signed == row.verified == pytest.approx(sorted(expected.values()))


def test_rare_shared_passage_is_downweighted_in_large_corpus(spark):
    # The first two texts are below the similarity threshold with exact TF-IDF weights, but above it with uniform weights.
    passage = generate_text(1, 814)
    texts = [
        f"{passage} {generate_text(2, 95)}",
        f"{passage} {generate_text(3, 95)}",
        generate_text(4, 300),
        replace_words(generate_text(4, 300), 150),
    ]
    texts += [generate_text(seed, 3000) for seed in range(10, 210)]
    expected = plain.near_copy_classes(range(len(texts)), texts)
    assert expected[:4] == [0, 1, 2, 2]
    clusters_df = cluster_near_duplicates(
        corpus.make_documents(spark, texts).repartition(4)
    )
    assert [
        row.class_id
        for row in clusters_df.select("doc_id", "class_id").orderBy("doc_id").collect()
    ] == expected


def test_hot_buckets_cause_no_missed_or_false_matches(spark):
    original = generate_text(1, 300)
    passage = generate_text(2, 260)
    chain = [generate_text(3, 400)]
    for step in range(8):
        chain.append(replace_words(chain[-1], *range(step * 45, step * 45 + 35, 7)))
    # Texts dominated by the same passage share LSH buckets, but only some pairs are near-duplicates.
    colliding_texts = [
        f"{passage} {generate_text(100 + seed // 2, 40)} {'end' * (seed % 2)}"
        for seed in range(60)
    ]
    duplicates = [
        replace_words(original, position) for position in range(5, 290, 4)
    ] + [original, original.upper()] * 10
    texts = [
        *duplicates,
        *chain,
        *colliding_texts,
        *(generate_text(seed, 100) for seed in range(200, 260)),
    ]
    expected = plain.near_copy_classes(range(len(texts)), texts)
    sizes = Counter(expected)
    assert (
        sizes[0] == len(duplicates)
        and sizes[len(duplicates)] == len(chain)
        and Counter(sizes.values())[2] == 30
    )

    clusters_df = cluster_near_duplicates(
        corpus.make_documents(spark, texts).repartition(4),
        LshConfig(block_bytes=20_000),
    )
    rows = (
        clusters_df.orderBy("doc_id").select("class_id", "class_size", "kept").collect()
    )
    assert list(map(tuple, rows)) == [
        (class_id, sizes[class_id], class_id == id)
        for id, class_id in enumerate(expected)
    ]


def test_finds_near_duplicates_regardless_of_exact_duplicate_count(spark):
    # Each near-duplicate replaces four words, so it shares 276 of 316 shingles with the original.
    def make_near_duplicate(original: str, variant: int) -> str:
        words = original.split()
        for position in range(10 + variant % 50, 280, 70):
            words[position] = f"edit{variant}"
        return " ".join(words)

    rare_text = generate_text(1, 300)
    frequent_text = generate_text(2, 300)
    unrelated_text = generate_text(3, 300)
    texts = [
        rare_text,
        make_near_duplicate(rare_text, 0),
        unrelated_text,
        *[frequent_text] * 200,
        *(make_near_duplicate(frequent_text, variant) for variant in range(100)),
    ]
    clusters_df = cluster_near_duplicates(
        corpus.make_documents(spark, texts).repartition(4)
    )
    assert [row.class_id for row in clusters_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        *[3] * 300,
    ]


def test_query_matches_all_pairs_comparison(spark, generated, generated_table):
    ids, texts = zip(*((d["doc_id"], d["text"]) for d in generated_table("documents")))
    actual = {
        row.doc_id: row.class_id
        for row in queries.near_duplicates(spark, generated).collect()
    }
    assert actual == dict(zip(ids, plain.near_copy_classes(ids, texts)))


def test_edge_case_rows(odd):
    clusters_df = cluster_near_duplicates(odd)
    corpus.assert_preserves_input(clusters_df, odd, ["class_id", "class_size", "kept"])
    clusters_by_id = {
        row.doc_id: (row.class_id, row.class_size, row.kept)
        for row in clusters_df.collect()
    }
    assert [clusters_by_id[id] for id in (0, 1, 2)] == [
        (0, 3, True),
        (0, 3, False),
        (0, 3, False),
    ]
    assert [clusters_by_id[id] for id in (5, 6, None)] == [
        (5, 3, True),
        (5, 3, False),
        (None, 1, True),
    ]
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 4, 5, 7, 8, None]
    )


def test_empty_table(empty):
    assert cluster_near_duplicates(empty).count() == 0
