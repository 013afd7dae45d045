from __future__ import annotations

import numpy as np
import pytest

from dropmill.llm import queries
from dropmill.llm.embeddings import QuantizedVectors, cluster_embeddings
from dropmill.workspace import create_local_df
from tests.helpers import assert_rows
from tests.llm import corpus, plain

RESULT_COLUMNS = ["n_links", "component_id", "kept"]


def table(spark, ids, vectors, element_type="float"):
    return create_local_df(
        spark,
        list(zip(ids, vectors)),
        f"vec_id bigint, embedding array<{element_type}>",
    )


@pytest.mark.parametrize("n_dimensions", [2, 64, 1500])
def test_quantization_error_bound_holds_for_all_pairs(n_dimensions):
    rng = np.random.default_rng(0)
    quantized = QuantizedVectors.of(
        rng.standard_cauchy((200, n_dimensions))
        * 10.0 ** rng.integers(-200, 200, (200, 1))
    )
    normalized = quantized.vectors / quantized.norms[:, None]
    dequantized = quantized.codes * quantized.scales[:, None]
    bounds = np.outer(1 + quantized.errors, 1 + quantized.errors) - 1
    assert (
        quantized.codes.dtype == np.int8
        and (
            np.abs(normalized @ normalized.T - dequantized @ dequantized.T)
            <= bounds + 1e-12
        ).all()
    )


def test_only_pairs_near_the_threshold_are_recomputed(monkeypatch):
    rng = np.random.default_rng(0)
    recomputed = []
    original_cosines = QuantizedVectors.cosines

    def spy_cosines(self, left, right):
        recomputed.extend(cosines := original_cosines(self, left, right))
        return cosines

    monkeypatch.setattr(QuantizedVectors, "cosines", spy_cosines)
    vectors = rng.normal(size=64) + rng.normal(size=(300, 64)) * rng.uniform(
        0, 0.5, (300, 1)
    )
    n_edges = sum(len(src) for src, _ in QuantizedVectors.of(vectors).links(300, 0.95))
    assert (
        n_edges
        == sum(row[1] for row in plain.cluster_vectors(range(300), vectors.tolist()))
        / 2
    )
    assert recomputed and np.abs(np.array(recomputed) - 0.95).max() < 0.05


def test_tiled_clustering_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    # Adjacent vectors in this chain have a cosine similarity just above or below the threshold.
    angles = np.arccos(0.95 + rng.choice([1e-6, 1e-6, 1e-6, -1e-6], 17)).cumsum()
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 14))
    )
    dense_cluster = rng.normal(size=16) + rng.normal(size=(200, 16)) * 0.22
    vectors = np.concatenate(
        [
            chain,
            dense_cluster,
            dense_cluster[:5].repeat(20, axis=0),
            rng.normal(size=(150, 16)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    vectors = vectors.astype(np.float32).tolist()
    result_df = cluster_embeddings(table(spark, ids, vectors), block_values=16 * 90)
    assert_rows(
        result_df.select("vec_id", *RESULT_COLUMNS), plain.cluster_vectors(ids, vectors)
    )


def test_query_matches_brute_force(spark, generated, generated_table):
    ids, vectors = zip(
        *((row["vec_id"], row["embedding"]) for row in generated_table("embeddings"))
    )
    assert_rows(
        queries.embedding_duplicates(spark, generated),
        plain.cluster_vectors(ids, vectors),
    )


def test_handles_edge_cases_and_empty_input(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
    ]
    vectors = [
        *invalid_vectors,
        [1.0, 0.0],
        [1.0, 0.0],
        [3.0, -0.0],
        [1.0, 0.0, 0.0],
        [1.0] * 50_000,
    ]
    ids = [*range(9), 10, 10, 9, 11, 12]
    input_df = corpus.with_conflicting_columns(table(spark, ids, vectors, "double"))
    result_df = cluster_embeddings(input_df)
    corpus.assert_preserves_input(result_df, input_df, RESULT_COLUMNS)
    assert_rows(
        result_df.select("vec_id", *RESULT_COLUMNS), plain.cluster_vectors(ids, vectors)
    )
    null_id_df = cluster_embeddings(
        table(spark, [None, 1, None], [[1.0], [2.0], [-1.0]])
    )
    assert_rows(
        null_id_df.select("vec_id", *RESULT_COLUMNS),
        [(None, 1, 1, False), (1, 1, 1, True), (None, 0, None, True)],
    )
    assert cluster_embeddings(table(spark, [], [])).count() == 0
