"""Tests for set containment, functional dependency discovery and keyword search against brute-force results."""

from __future__ import annotations

import random

import pytest

from dropmill.errors import TooLarge
from dropmill.operators import containment, dependencies, routing
from dropmill.operators.keywords import find_keywords
from dropmill.plans import convert
from dropmill.sources.registry import Entry, Registry
from dropmill.workspace import create_local_df
from tests.helpers import (
    QUERIES,
    assert_rows,
    make_zip,
    get_query_plan,
    read_tree,
    make_registry_document,
    write_tree,
)
from tests.model import archives, texts, zones


def brute_force_overlaps(sets: dict[int, set], min_percent: int):
    for owner, elements in sets.items():
        overlaps = (
            (len(elements & other_elements), other)
            for other, other_elements in sets.items()
            if other != owner
        )
        if matches := [
            (-n, other)
            for n, other in overlaps
            if 100 * n >= min_percent * len(elements)
        ]:
            yield owner, len(elements), len(matches), min(matches)[1], -min(matches)[0]


def make_elements_df(spark, sets: dict[int, set]):
    rows = [
        (owner, str(element))
        for owner, elements in sets.items()
        for element in elements
    ]
    return create_local_df(spark, rows + rows[::5], "owner int, element string")


def test_find_containers_matches_brute_force(spark):
    rng = random.Random(0)
    sets = {
        owner: set(rng.sample(range(25), rng.randint(1, 14))) for owner in range(150)
    }
    sets |= {
        200 + n: sets[n % 20] | {f"{n}.{i}" for i in range(n % 4)} for n in range(100)
    }
    sets |= {
        400: set(range(100, 1100)),
        401: set(range(300, 1300)),
        402: set(range(501, 1501)),
        403: {"lone"},
    }
    assert_rows(
        containment.find_containers(make_elements_df(spark, sets)),
        brute_force_overlaps(sets, 80),
    )


def test_shared_header_and_near_duplicates_generate_no_candidate_pairs(
    spark, monkeypatch
):
    sets = {
        n: {"header", *(f"{n // 2}.{line}" for line in range(9)), f"own {n}"}
        for n in range(400)
    }
    sets |= {1000 + n: {"header", *range(9), f"edit {n}"} for n in range(400)}
    prefix_dfs = []
    original_prefixes = containment._prefixes
    monkeypatch.setattr(
        containment,
        "_prefixes",
        lambda postings: prefix_dfs.append(original_prefixes(postings))
        or prefix_dfs[0],
    )
    assert_rows(
        containment.find_containers(make_elements_df(spark, sets)),
        brute_force_overlaps(sets, 80),
    )
    assert prefix_dfs[0].isEmpty()


def test_minimal_dependencies_match_brute_force(spark):
    rng, columns = random.Random(0), list("abcde")
    combinations = [(a, b, c) for a in range(5) for b in range(5) for c in range(4)]
    # The fourth column violates its dependency in exactly 5% of the records, the fifth in one more record than that.
    rows = [
        (a, b, c, a + b + 50 * (n % 20 == 0), c + 50 * (n % 17 == 0))
        for n, (a, b, c) in enumerate(combinations)
    ]
    tables = {
        "planted": {
            tuple(str(value) if value else None for value in row) for row in rows
        },
        "random": {tuple(rng.choices([None, "", "x"], k=5)) for _ in range(25)},
        "single": {tuple(columns)},
    }
    input_rows = [
        (keyword, row) for keyword, table in tables.items() for row in table
    ] * 2
    records_df = create_local_df(
        spark, input_rows, "keyword string, values array<string>"
    )
    result_df = dependencies.find_minimal_dependencies(
        records_df, dict.fromkeys([*tables, "unused"], columns)
    )
    assert_rows(
        result_df,
        [
            (name, *fd)
            for name, table in tables.items()
            for fd in texts.brute_force_minimal_dependencies(table, columns)
        ],
    )


def test_dependencies_are_exact_with_skewed_values_and_many_slices(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "SLICE_RECORDS", 120)
    monkeypatch.setattr(dependencies, "JOB_ROWS", 2000)
    rng, columns = random.Random(3), list("abcd")
    areas = [None if n % 4 == 0 else rng.randrange(150) for n in range(600)]
    rows = [
        (area, n % 3, (area or 0) % 5 + 9 * (n % 31 == 0), n // 2)
        for n, area in enumerate(areas)
    ]
    distinct_rows = {
        tuple(None if value is None else str(value) for value in row) for row in rows
    }
    records_df = create_local_df(
        spark,
        [("skewed", row) for row in distinct_rows],
        "keyword string, values array<string>",
    )
    expected = [
        ("skewed", *fd)
        for fd in texts.brute_force_minimal_dependencies(distinct_rows, columns)
    ]
    assert any(fd[1:3] == ("a", "c") and fd[-1] > 0 for fd in expected)
    assert_rows(
        dependencies.find_minimal_dependencies(records_df, {"skewed": columns}),
        expected,
    )


def test_materialized_row_count_does_not_grow_with_column_combinations(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = dependencies.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(dependencies, "materialize", materialize_and_count)
    columns = list("abcde")
    rows = [[str(n >> shift & 3) for shift in range(0, 10, 2)] for n in range(1024)]
    records_df = create_local_df(
        spark, [("cube", row) for row in rows], "keyword string, values array<string>"
    )
    assert_rows(
        dependencies.find_minimal_dependencies(records_df, {"cube": columns}),
        [("cube", "a|b|c|d|e", "(record)", 1024, 0)],
    )
    assert sum(row_counts) < 2 * len(rows)


def test_dependency_search_raises_when_search_space_exceeds_limit(spark):
    columns = [f"c{n}" for n in range(400)]
    records_df = create_local_df(
        spark, [("wide", columns)], "keyword string, values array<string>"
    )
    with pytest.raises(TooLarge):
        dependencies.find_minimal_dependencies(records_df, {"wide": columns})


def test_routing_with_ten_thousand_keywords_matches_linear_scan(spark, capsys):
    rng = random.Random(0)
    keywords = [f"Feed_{n}" for n in rng.sample(range(50_000), 10_000)] + [
        "é😀",
        ".",
        "Feed_1",
        "",
    ]
    names = [
        f"in/Feed_{rng.randrange(60_000)}{rng.choice(['.csv', '', 'é😀'])}"
        for _ in range(500)
    ]
    names += ["", "feed_1", "__MACOSX/Feed_1", None, names[0]]
    registry = Registry(
        tuple(Entry(str(n), keyword, ()) for n, keyword in enumerate(keywords))
    )
    files_df = create_local_df(spark, [(name,) for name in names], "name string")

    def get_expected_route(name: str | None) -> str | None:
        return (
            None
            if name is None or "MACOSX" in name
            else next(keyword for keyword in keywords if keyword in name)
        )

    assert_rows(
        routing.with_routes(files_df, "name", registry),
        [(name, get_expected_route(name)) for name in names],
    )
    keyword_dfs = (
        create_local_df(
            spark, [(keyword,) for keyword in keywords[-n:]], "keyword string"
        )
        for n in (10, 10_000)
    )
    assert (
        len(
            {
                get_query_plan(find_keywords(files_df, df), capsys).count("\n")
                for df in keyword_dfs
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "model",
    [
        texts.keyword_route,
        texts.convert_file,
        texts.stream_latest_snapshot,
        archives.unrouted_members,
        archives.storage_rollup,
        archives.nested_archive_members,
    ],
)
def test_indexed_routing_matches_inline_routing(spark, handmade, monkeypatch, model):
    monkeypatch.setattr(routing, "MAX_INLINE_KEYWORDS", 0)
    monkeypatch.delattr(Registry, "route")
    assert_rows(QUERIES[model.__name__](spark, handmade), model(zones.load(handmade)))


def test_convert_latest_handles_large_registry(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "schemas.json": make_registry_document(
                **{f"Feed{n:05}": "A, B" for n in range(10_000)}
            )
        },
    )
    archive = make_zip(
        ("Feed09999.csv", "h\n1,2\n"),
        ("x_Feed00007_Feed00003", "h\n3,4\n"),
        ("Feed.csv", "h\n5\n"),
    )
    paths = (
        write_tree(tmp_path / "landing", {"2024-01/a.zip": archive}),
        f"{tmp_path}/schemas.json",
        None,
    )
    convert.convert_latest(spark, *paths, f"{tmp_path}/out", single_file=True)
    expected = {
        "2024-01/Feed09999.csv": b"a|b\n1|2\n",
        "2024-01/Feed00003.csv": b"a|b\n3|4\n",
    }
    assert read_tree(tmp_path / "out") == expected
