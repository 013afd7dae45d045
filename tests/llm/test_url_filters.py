"""All URLs in these tests are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dropmill.errors import TooLarge
from dropmill.llm import queries, wildcards
from dropmill.llm.url_filters import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    UrlRule,
    UrlFilter,
    normalized,
)
from dropmill.llm.wildcards import WildcardAutomaton, escape
from dropmill.workspace import create_local_df
from tests.helpers import assert_rows, get_query_plan
from tests.llm import corpus

RESULT_COLUMNS = ["host", "path", "rule", "verdict"]
GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "a*": "a[^/]*",
    "/**": "/.*",
    "[a-b]": "[a-b]",
    "[!a/]": "[^a/]",
    "\\*": r"\*",
}
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def make_pages(spark, urls):
    return create_local_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def apply_url_filter(spark, url_filter: UrlFilter, urls: list[str]) -> list[tuple]:
    return [
        (row.rule, row.verdict)
        for row in url_filter.judge(make_pages(spark, urls))
        .orderBy("page_id")
        .collect()
    ]


def reference_site_match(url: str | None) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(site + path_prefix), site + path_prefix, verdict)
        for verdict, site, path_prefix in SITE_RULES
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "*", "**"]),
            st.lists(st.sampled_from([*GLOB_TO_REGEX]), max_size=5),
        )
    ),
    st.lists(st.text("abé/*\n", max_size=7), min_size=1, max_size=40),
    st.integers(0, 130),
)
def test_automaton_matches_regex_reference(patterns, texts, padding):
    # The first pattern never matches; it shifts the others across bitmask word boundaries.
    globs = [
        "z" * padding + "z",
        *(prefix + "".join(tokens) for prefix, tokens in patterns),
    ]
    prefix_to_regex = {"": "", "*": "[^/]*", "**": ".*"}
    regexes = [
        "z",
        *(
            prefix_to_regex[prefix] + "".join(map(GLOB_TO_REGEX.get, tokens))
            for prefix, tokens in patterns
        ),
    ]
    expected = [
        next(
            (
                i
                for i, regex in enumerate(regexes)
                if re.fullmatch(regex, text, re.DOTALL)
            ),
            -1,
        )
        for text in texts
    ]
    assert WildcardAutomaton(globs).first_match(pa.array(texts)).tolist() == expected


def test_handles_thousands_of_patterns_and_patterns_longer_than_a_machine_word():
    patterns = [
        *(f"*.site{n}.example/**" for n in range(3000)),
        "x" * 200 + "*y",
        escape("a*[b]?\\"),
    ]
    texts = [f"www.site{n}.example/a/b" for n in range(0, 3300, 100)] + [
        "x" * 300 + "y",
        "x" * 199 + "y",
        "a*[b]?\\",
    ]
    expected = [*range(0, 3000, 100), -1, -1, -1, 3000, -1, 3001]
    assert WildcardAutomaton(patterns).first_match(pa.array(texts)).tolist() == expected


def test_many_wildcards_do_not_cause_backtracking():
    automaton = WildcardAutomaton(["**a" * 40 + "**b"])
    assert automaton.first_match(pa.array(["a" * 5000, "a" * 40 + "b"])).tolist() == [
        -1,
        0,
    ]


def test_raises_when_masks_exceed_size_limit(monkeypatch):
    monkeypatch.setattr(wildcards, "MAX_MASK_BYTES", 1000)
    with pytest.raises(TooLarge):
        WildcardAutomaton([f"site{n}" for n in range(100)])


def test_longest_rule_takes_precedence_and_block_breaks_ties(spark):
    rules = [
        UrlRule.site(ALLOW, "a.example", "/x"),
        UrlRule.glob(BLOCK, "a.example/?"),
        UrlRule.site(ALLOW, "a.example", "/xy"),
    ]
    urls = [
        "http://a.example/x",
        "http://b.a.example/xyz",
        "http://ba.example/x",
        "http://b/.a.example/x",
    ]
    expected = [
        ("a.example/?", BLOCK),
        ("a.example/xy", ALLOW),
        (None, BLOCK),
        (None, BLOCK),
    ]
    assert apply_url_filter(spark, UrlFilter(rules, default=BLOCK), urls) == expected


def test_normalizes_obfuscated_urls(spark):
    assert normalized("me:pw@a.example.:8080/x/../%45n//./Page") == "a.example/en/page"
    assert [normalized(url) for url in ("", "a", "a/b/..", "a/b/.")] == [
        "/",
        "a/",
        "a/",
        "a/b/",
    ]
    blocked = [
        "http://m.casino-x.example:80",
        "http://a.example/b/C.%4APG?x",
        "http://a.example/x/../login",
    ]
    allowed = [
        "http://roads.example/",
        "http://a.example/casino-night.html",
        "http://a.zip/loginhelp",
    ]
    verdicts = [
        verdict
        for _, verdict in apply_url_filter(
            spark, UrlFilter(BLOCKLIST_RULES), blocked + allowed
        )
    ]
    assert verdicts == [BLOCK] * 3 + [ALLOW] * 3


def test_query_applies_site_rules_without_shuffle(
    spark, generated_table, tmp_path, capsys
):
    urls = [page["url"] for page in generated_table("pages")]
    urls += [
        None,
        "",
        "a.com/x",
        "x://",
        "http://a.com",
        "http://com/",
        "http://.com/",
        "http://a.com?/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/x#y",
        "http://m.www.example.com/en/",
        "http://wwww.example.com/en/\n",
    ]
    urls += [
        "a://b://c.com/",
        "http://İ.net/ES/",
        "http://a.org/b.net/es/",
        "http://example.com:80/en/",
    ]
    make_pages(spark, urls).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert "Exchange" not in get_query_plan(result_df, capsys)
    rule_matches_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_rows(
        rule_matches_df,
        [(page_id, *reference_site_match(url)) for page_id, url in enumerate(urls)],
    )
    verdicts = {urls[row.page_id]: row.verdict for row in result_df.collect()}
    assert [verdicts[url] for url in (None, *urls[-3:])] == [ALLOW, BLOCK, ALLOW, BLOCK]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://ads.example/"),
        (2, "http://ads.example/"),
    ]
    rows += [(3, "http://a.example/" + "x/" * 20_000 + "y.exe")]
    input_df = corpus.with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )
    url_filter = UrlFilter(BLOCKLIST_RULES)
    corpus.assert_preserves_input(url_filter.judge(input_df), input_df, RESULT_COLUMNS)
    corpus.assert_preserves_input(
        url_filter.drop_blocked(input_df), input_df.limit(2), []
    )
    assert apply_url_filter(spark, url_filter, []) == [] and apply_url_filter(
        spark, UrlFilter([]), ["http://a/"]
    ) == [(None, ALLOW)]
