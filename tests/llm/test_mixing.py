from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dropmill.llm import queries
from dropmill.llm.frames import with_row_index
from dropmill.llm.mixing import fit_mix, find_water_filling_level, word_count
from dropmill.workspace import MAX_COLLECT_ROWS, create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm import corpus, plain


def allocate_by_water_filling(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    capped = set()
    while True:
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        remaining_budget = budget - sum(sizes[i] * max_epochs for i in capped)
        shares = [
            remaining_budget * w / uncapped_weight if uncapped_weight else 0
            for w in weights
        ]
        targets = [
            sizes[i] * max_epochs if i in capped else share
            for i, share in enumerate(shares)
        ]
        if not (
            over_cap := {
                i for i, target in enumerate(targets) if target > sizes[i] * max_epochs
            }
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(
        st.tuples(st.integers(0, 1000), st.integers(0, 5)), min_size=1, max_size=8
    ),
    st.integers(0, 9000),
)
def test_water_filling_level_matches_iterative_allocation(sources, budget):
    def totals_at(level):
        capped_total = sum(
            3 * size for size, weight in sources if 3 * size <= level * weight
        )
        return capped_total, sum(
            weight for size, weight in sources if 3 * size > level * weight
        )

    level = find_water_filling_level(Fraction(budget), totals_at)
    targets = [min(3 * size, level * weight) for size, weight in sources]
    assert targets == allocate_by_water_filling(*zip(*sources), Fraction(budget), 3)


@pytest.mark.parametrize("weights", [{"web": -1}, [1, -1]])
def test_rejects_negative_weights(empty, weights):
    with pytest.raises(ValueError):
        fit_mix(empty.withColumn("size", word_count()), weights)


def test_row_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed_df = with_row_index(session.range(5000), col("id").desc(), "place")
    assert sorted(map(tuple, indexed_df.collect())) == [
        (id, 4999 - id) for id in range(5000)
    ]


def test_handles_more_sources_than_collect_limit(spark):
    n_sources = MAX_COLLECT_ROWS + 20
    names = [
        *(f"host{id:06}" for id in range(n_sources - 3)),
        "\uff5a",
        "\U0001f600",
        None,
    ]
    sizes = [1 + id * 7919 % 400 for id in range(n_sources)]
    sized_df = create_local_df(
        spark,
        zip(range(n_sources), names, sizes),
        "doc_id bigint, source string, size bigint",
    )
    result = (
        fit_mix(sized_df, [5, 2, 1])
        .sources.select("source", "target")
        .toArrow()
        .to_pydict()
    )
    targets = dict(zip(result["source"], result["target"]))
    expected = allocate_by_water_filling(
        sizes, [(5, 2, 1)[i % 3] for i in range(n_sources)], sum(sizes), 3
    )
    assert len(targets) == n_sources and all(
        abs(targets[name] - t) < 1e-6 for name, t in zip(names, expected)
    )


def test_capped_and_skewed_sources_meet_their_targets(spark):
    rows = [
        (id, "hot" if id % 3 else ("tiny" if id < 30 else None), 1 + id * 7919 % 400)
        for id in range(3000)
    ]
    sized_df = create_local_df(spark, rows, "doc_id bigint, source string, size bigint")
    weights = {"hot": 1, "tiny": 5, None: 2}
    mixed_rows = fit_mix(sized_df, weights).with_copies(sized_df).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = dict(
        zip(
            sizes,
            allocate_by_water_filling(
                list(sizes.values()), [weights[s] for s in sizes], sizes.total(), 3
            ),
        )
    )
    assert targets["tiny"] == 3 * sizes["tiny"] == sampled_sizes["tiny"]
    assert all(row.target == pytest.approx(targets[row.source]) for row in mixed_rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 3 for source, target in targets.items()
    )
    assert {row.copies for row in mixed_rows if row.source == "hot"} == {0, 1}

    rerun_df = fit_mix(sized_df.repartition(5), weights).with_copies(sized_df)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        spark.createDataFrame(mixed_rows, rerun_df.schema)
    )
    assert collect_sorted_rows(
        fit_mix(sized_df, weights, seed=1).with_copies(sized_df)
    ) != collect_sorted_rows(rerun_df)


def test_query_assigns_weights_by_source_order(spark, generated, generated_table):
    rows_by_id = {
        row.doc_id: row for row in queries.mix_sources(spark, generated).collect()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for document in generated_table("documents"):
        row = rows_by_id[document["doc_id"]]
        assert (
            row.size == len(plain.split_words(document["text"]))
            and row.taken <= 3 * row.size
        )
        sizes[document["source"]] += row.size
        sampled_sizes[document["source"]] += row.taken
    names = sorted(sizes)
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    targets = allocate_by_water_filling(
        [sizes[name] for name in names], weights, sizes.total(), 3
    )
    assert [sampled_sizes[name] for name in names] == pytest.approx(targets, rel=0.05)


def test_edge_case_rows_and_empty_tables(odd, empty):
    sized_df = odd.withColumn("size", word_count())
    mix = fit_mix(sized_df, [1], budget=2)
    copies_df = mix.with_copies(odd)
    corpus.assert_preserves_input(copies_df, odd, ["source_size", "target", "copies"])
    assert copies_df.where("doc_id = 5").select("copies").distinct().count() == 1
    mixed_df = mix.apply(odd)
    assert (
        mixed_df.columns == odd.columns
        and mixed_df.count() == copies_df.agg(F.sum("copies")).first()[0]
    )
    empty_mix = fit_mix(empty.withColumn("size", word_count()), {})
    assert empty_mix.apply(odd).count() == 0 == empty_mix.with_copies(empty).count()
