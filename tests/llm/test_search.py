from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from dropmill.llm import queries, search, sql
from dropmill.llm.search import SearchIndex, Segment, build_index
from dropmill.workspace import create_local_df
from tests.helpers import assert_rows, get_query_plan
from tests.llm import corpus
from tests.llm.corpus import generate_text

ITEM_SCHEMA = "item_id bigint, text string"
DOCUMENT_SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = ["item_id", "rank", "doc_id", "score"]


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force_search(documents: list[tuple], items: list[tuple], k: int = 10):
    doc_term_counts = [
        (id, Counter(terms(text))) for id, text, *_ in documents if terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(tf.total() for _, tf in doc_term_counts)
    doc_frequencies = Counter(term for _, tf in doc_term_counts for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_frequencies.items()
    }
    for item_id, text in items:
        scores, query_terms = [], terms(text)
        for id, tf in doc_term_counts:
            length_norm = 25 + 75 * tf.total() * n_docs // total_terms
            if score := sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
                for t in query_terms
                if t in tf
            ):
                scores.append((id, score))
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1))


def make_segment(impacts: np.ndarray) -> Segment:
    return Segment(
        (impacts > 0).sum(axis=1),
        np.nonzero(impacts)[1],
        impacts[impacts > 0],
        impacts.shape[1],
    )


@pytest.mark.parametrize("n_terms", [3, 32, 70])
def test_mask_groups_upper_bounds_and_top_k_match_brute_force(n_terms):
    rng = np.random.default_rng(n_terms)
    has_term = np.tile(rng.random((n_terms, 100)) < 0.3, 3)
    has_term[-1] = rng.random(300) < 0.5
    impacts = has_term * rng.integers(1, 4, has_term.shape)
    weights = rng.integers(1, 9, n_terms)
    segment = make_segment(impacts)
    scores = weights @ impacts
    groups, upper_bounds = segment.mask_groups(np.arange(n_terms), weights)
    masks = list(map(tuple, has_term.T))
    assert len(set(zip(groups, masks))) == len(set(masks)) == len(upper_bounds)
    assert (upper_bounds[groups] == (weights * impacts.max(axis=1)) @ has_term).all()
    for k in (1, 10, 1000):
        expected = [d for d in np.argsort(-scores, kind="stable")[:k] if scores[d]]
        assert [
            array.tolist() for array in segment.best(np.arange(n_terms), weights, k)
        ] == [expected, [*scores[expected]]]


def test_prunes_mask_groups_that_cannot_reach_top_k(monkeypatch):
    impacts = np.full((2, 5000), 10)
    scored_docs = []
    original_scores = Segment.scores
    impacts[1, 12:] = 0

    def spy_scores(self, terms, weights, documents):
        scored_docs.extend(documents)
        return original_scores(self, terms, weights, documents)

    monkeypatch.setattr(Segment, "scores", spy_scores)
    assert make_segment(impacts).best(np.arange(2), np.array([1, 50]), 1)[
        0
    ].tolist() == [0]
    assert scored_docs == list(range(12))


@pytest.mark.parametrize("whole", [True, False])
def test_small_segments_and_blocks_match_brute_force(spark, whole):
    texts = [
        generate_text(seed % 150, 5 + seed % 150) + " all" for seed in range(200)
    ] + ["ka-TA_ma, all É é İ 12"] * 40
    documents = [(id * 37 % 241, text) for id, text in enumerate(texts)]
    items = [
        *((seed, generate_text(seed, 1 + 9 * seed)) for seed in range(20)),
        (20, "KA ka ka É"),
        (21, "all"),
        (22, "nope"),
    ]
    items_df = create_local_df(spark, items, ITEM_SCHEMA)
    documents_df = create_local_df(spark, documents, DOCUMENT_SCHEMA)
    index = build_index(
        documents_df.repartition(3), None if whole else items_df, segment_documents=32
    )
    assert_rows(
        index.search(items_df, block_terms=300).select(RESULT_COLUMNS),
        brute_force_search(documents, items),
    )


def test_falls_back_to_shuffle_join_when_items_exceed_broadcast_limit(
    spark, monkeypatch, settings, capsys
):
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    documents = [(id, generate_text(id, 30)) for id in range(200)]
    items = [(seed, generate_text(seed, 20)) for seed in range(12)]
    index = build_index(
        create_local_df(spark, documents, DOCUMENT_SCHEMA), segment_documents=5
    )
    result_df = index.search(
        create_local_df(spark, items, ITEM_SCHEMA), block_terms=60
    ).select(RESULT_COLUMNS)
    plan = get_query_plan(result_df, capsys)
    assert (
        "hashpartitioning(lane" in plan
        and "hashpartitioning(block" not in plan
        and "Broadcast" not in plan
    )
    assert_rows(result_df, brute_force_search(documents, items))


def test_merged_batch_indexes_rank_like_single_index(spark, tmp_path):
    documents = [(id, generate_text(id % 45, 5 + id)) for id in range(60)]
    items = [(seed, generate_text(seed, 12)) for seed in range(8)]
    items_df = create_local_df(spark, items, ITEM_SCHEMA)
    paths = [f"{tmp_path}/[{n}]" for n in range(3)]
    for path, batch in zip(paths, (documents[40:], [], documents[:40])):
        build_index(create_local_df(spark, batch, DOCUMENT_SCHEMA)).write(path)
    assert_rows(
        SearchIndex.read(spark, *paths).search(items_df).select(RESULT_COLUMNS),
        brute_force_search(documents, items),
    )
    with pytest.raises(ValueError, match="only for some items"):
        build_index(create_local_df(spark, documents, DOCUMENT_SCHEMA), items_df).write(
            f"{tmp_path}/partial"
        )


def test_query_matches_reference_sql(spark, generated):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{generated}/{table}.parquet").create_view(table)
        expected = conn.sql(sql.BENCHMARK_SEARCH_SQL)
        result_df = queries.benchmark_search(spark, generated)
        assert result_df.dtypes == list(
            zip(expected.columns, ["bigint", "int", "bigint", "bigint"])
        )
        assert_rows(result_df, expected.fetchall())


def test_edge_case_rows_and_empty_tables(spark, odd, empty):
    items = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, "one ka"),
        (3, "one ka"),
        (None, generate_text(9, 5, "bb")),
    ]
    items += [(4, corpus.LONG_TEXT), (5, "x" * 30_000)]
    items_df = corpus.with_conflicting_columns(
        create_local_df(spark, items, ITEM_SCHEMA)
    )
    index = build_index(odd)
    result_df = index.search(items_df)
    assert sorted(result_df.columns) == sorted({*items_df.columns, *RESULT_COLUMNS})
    assert_rows(
        result_df.select(RESULT_COLUMNS),
        brute_force_search(corpus.EDGE_CASE_ROWS, items),
    )
    assert (
        index.search(items_df.limit(0)).isEmpty()
        and build_index(empty, items_df).search(items_df).isEmpty()
    )
