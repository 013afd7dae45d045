"""All pages in these tests are synthetic."""

from __future__ import annotations

import html
import re
from itertools import combinations, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from dropmill.llm import queries
from dropmill.llm.dom import (
    EQUAL_NAME_WEIGHT,
    EQUAL_TEXT_WEIGHT,
    Node,
    match_trees,
    parse,
)
from dropmill.llm.wrappers import TemplateThresholds, extract_main_text
from dropmill.workspace import create_local_df
from tests.llm import corpus
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(
    spark,
    pages: list[tuple[str | None, str | None]],
    thresholds: TemplateThresholds = TemplateThresholds(),
) -> list[str]:
    pages_df = create_local_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    ).repartition(3)
    return [
        row.text
        for row in extract_main_text(pages_df, rules=thresholds)
        .orderBy("page_id")
        .collect()
    ]


def blocks(page: str) -> list[str]:
    return [node.text for node in parse(page).walk() if node.text]


def test_parser_tolerates_malformed_html():
    page = (
        '<head><title>t</title><script>if (a<b) x = "</p>";</script></head><!-- <p>no</p> -->'
        '<P title="a>b">One <b>bo</b>ld &amp;amp; &#233;\n  more<p>1 < 2<br>next<ul><li>a<li>b</ul></div>end<p class="x'
    )
    assert blocks(page) == ["One bold &amp; é more", "1 < 2", "next", "a", "b", "end"]
    assert blocks("<div>" * 5000 + "deep") == ["deep"]


@given(
    st.lists(
        st.sampled_from(
            ["<div>", "</div>", "<p>", "<li>", "<td>", "</p>", "a", "b ", "<b>"]
        ),
        max_size=30,
    )
)
def test_tree_fully_matches_itself_and_preserves_text(tokens):
    page = "".join(tokens)
    left, right = parse(page), parse(page)
    assert set(match_trees(left, right)) == set(zip(left.walk(), right.walk()))
    assert re.sub(r"\s", "", "".join(blocks(page))) == re.sub(r"<[^>]*>|\s", "", page)


def test_matching_preserves_order_and_anchors_on_equal_text():
    pairs = match_trees(
        parse("<p>new</p><p>also new</p><p>same</p><ul></ul>"),
        parse("<ul></ul><p>same</p><p>x</p>"),
    )
    assert [(left.text, right.text) for left, right in pairs if left.text] == [
        ("same", "same")
    ]


def node_match_weight(one: Node, other: Node) -> int:
    if one.text:
        return EQUAL_TEXT_WEIGHT if one.text == other.text else 1
    return EQUAL_NAME_WEIGHT if one.name and one.name == other.name else 1


def heaviest_matching(one: Node, other: Node) -> int:
    """Return the maximum matching weight by brute force over all order-preserving alignments of the children."""
    if (one.tag, one.furniture) != (other.tag, other.furniture):
        return 0
    sizes = range(len(one.children) + 1)
    alignments = (
        alignment
        for n in sizes
        for alignment in product(
            combinations(one.children, n), combinations(other.children, n)
        )
    )
    return node_match_weight(one, other) + max(
        sum(map(heaviest_matching, *alignment)) for alignment in alignments
    )


SMALL_PAGES = st.lists(
    st.sampled_from(
        ["<div>", "<div id=x>", "</div>", "<p>", "<nav>", "a<br>", "b<br>"]
    ),
    max_size=7,
)


@settings(deadline=None)
@given(SMALL_PAGES, SMALL_PAGES)
def test_matching_maximizes_weight_and_preserves_hierarchy_and_order(
    left_tokens, right_tokens
):
    left = parse("".join(left_tokens))
    right = parse("".join(right_tokens))
    pairs = dict(match_trees(left, right))
    assert sum(node_match_weight(*pair) for pair in pairs.items()) == heaviest_matching(
        left, right
    )
    assert [pairs[node] for node in left.walk() if node in pairs] == [
        n for n in right.walk() if n in pairs.values()
    ]
    assert all(
        pairs[child] in pairs[node].children
        for node in left.walk()
        for child in node.children
        if child in pairs
    )


LAYOUTS = [
    '<div class="post category-social"><h1>{0}</h1><p>{1}</p><p>{2}</p></div>',
    '<h1>{0}</h1><div class="post category-social"><p>{1}</p><p>{2}</p></div>',
    '<div class="content no-sidebar"><h2>{0}</h2><p>{1}</p><p>{2}</p></div>',
    '<article><h1>{0}</h1><section id="binary-search"><p>{1}</p></section><p>{2}</p></article>',
    "<div><h2>{0}</h2><div>{1}</div><div><p>{2}</p></div></div>",
    "<div class=title>{0}</div><div class=lead>{1}</div><div><p>{2}</p></div>",
    "<div class=widget><h2>{0}</h2><p>{1}</p><p>{2}</p></div><div class=ad>Buy {0}</div>",
    "<div><header><h1>{0}</h1></header><p>{1}</p><p>{2}</p></div><div class=comments>{2} {2}</div>",
    '<div><h1>{0}<span hidden>no</span></h1><p>{1} <span class="ad">Buy <span>{0}</span> now</span><p>{2}</div>',
    "<article><h1>{0}</h1><pre><span class=comment>{1}</span></pre>{2}</article><div><h3>On {0}</h3>{2}{2}{2}{2}</div>",
]


def test_extracts_full_article_across_layouts_and_template_sizes(spark):
    pages, articles = [], []
    for host_id, (layout, n_pages, template_size) in enumerate(
        product(LAYOUTS, (2, 4, 12), (1, 2000))
    ):
        for seed in range(n_pages):
            article = [
                " ".join(generate_text(seed + offset, n).split())
                for offset, n in ((0, 3), (20, 6), (40, 40))
            ]
            page = f"<div>Welcome</div>{layout.format(*article)}<div><p>{generate_text(99, template_size)}</p></div>"
            pages.append((f"http://host{host_id}.example/{seed}", page))
            articles.append("\n".join(article))
    assert extract_texts(spark, pages) == articles


def test_learns_template_without_markup_hints(spark):
    def make_page(seed: int) -> tuple[str, list[str]]:
        article = [
            f"Title {seed}",
            *generate_text(seed, 24 + 12 * (seed % 4)).split("\n"),
        ]
        body = f"<h1>{article[0]}</h1><p>Written for you</p><p>{'</p><p>'.join(article[1:])}</p><p>Tell a friend</p>"
        return (
            f"<div>Welcome here</div><div><div>Tip {seed}</div><div>{body}</div></div><p>All ours</p>",
            article,
        )

    pages, articles = zip(*map(make_page, range(12)))
    urls = ["http://One.example/a", "https://user@one.example:80/b?c"] * 6
    other_host_page = "<div><p>Written for you</p><p>Tell a friend</p></div>"
    texts = extract_texts(
        spark,
        [*zip(urls, pages), ("http://two.example", other_host_page)],
        TemplateThresholds(use_markup=False),
    )
    assert texts == [
        *("\n".join(article) for article in articles),
        "Written for you\nTell a friend",
    ]


def test_removes_long_run_of_template_lines(spark):
    template = [f"House rule {n}" for n in range(40)]
    articles = [
        generate_text(seed, 36 + 48 * (seed % 4)).split("\n") for seed in range(12)
    ]
    pages = [
        ("http://a.example", "<div><p>" + "<p>".join([*lines, *template]) + "</div>")
        for lines in articles
    ]
    long_text = generate_text(50, 600)
    pages += [
        (
            "http://b.example",
            f"<div>Visitor {n}</div><div><p>" + long_text.replace("\n", "<p>"),
        )
        for n in range(4)
    ]
    assert extract_texts(spark, pages) == [*map("\n".join, articles), *[long_text] * 4]


def test_removes_boilerplate_and_keeps_full_article(spark):
    article = (
        "<article><header><h1>Title</h1></header><p>Shared line</p><div class='shareBar'>Share</div>"
        "<p><a href=x>Only a link</a></p><ul><li>Point</li></ul><aside>Also read</aside><p>%s</p></article>"
    )
    page = (
        "<form><header>Site</header><div id=cookie-notice>We use cookies</div><ul><li><a>Home</a></ul>"
        f"<div class='with-sidebar'>{article}<section class=comments><p>{generate_text(1, 300)}</p></section></div>"
        "<div hidden>Unseen</div><footer>Bye</footer></form>"
    )
    pages = [
        ("http://a.example", page % "One"),
        ("http://a.example", page % "Two"),
        (None, page % "Three"),
    ]
    assert extract_texts(spark, pages) == [
        f"Title\nShared line\nOnly a link\nPoint\n{n}" for n in ("One", "Two", "Three")
    ]


def test_keeps_article_inside_element_with_has_sidebar_class(spark):
    body = f"<div><h1>Title</h1><p>{generate_text(1, 12)}</p></div><div class=sidebar>Tip</div>"
    page = f"<div class=header><h1>Site</h1><p>Motto</p></div><div class=has-sidebar>{body}</div>"
    assert extract_texts(spark, [("http://a.example", page)]) == [
        f"Title\n{generate_text(1, 12)}"
    ]


def test_duplicate_articles_are_not_treated_as_template(spark):
    text = generate_text(1, 60)
    body = "<div><p>" + text.replace("\n", "<p>") + "</div>"
    pages = [
        ("http://a.example", f"<div>Visitor {n // 2}</div>{body}") for n in range(4)
    ]
    assert extract_texts(spark, pages) == [text] * 4


def test_query_extracts_articles_with_or_without_markup_hints(
    spark, generated, generated_table
):
    def extract_article(page: str) -> str:
        fragments = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in generated_table("pages")
    }
    rows = queries.main_texts(spark, generated).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )
    no_markup_df = extract_main_text(
        queries.table(spark, generated, "pages"),
        rules=TemplateThresholds(use_markup=False),
    )
    assert {row.page_id: row.text for row in no_markup_df.collect()} == expected
    article_as_div = regexp_replace("html", "article>", "div>")
    no_article_tag_df = queries.table(spark, generated, "pages").withColumn(
        "html", article_as_div
    )
    assert {
        row.page_id: row.text for row in extract_main_text(no_article_tag_df).collect()
    } == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<p>" + corpus.LONG_TEXT.replace("\n", "</p><p>")
    rows = [
        (0, None, None),
        (1, "http://a", ""),
        (2, "?", "plain"),
        (2, "?", "plain"),
        (None, "http://d", long_page),
    ]
    rows += [
        (4, "http://b", "<div>" * 3000 + "deep"),
        (5, "http://b", "<" * 20_000),
        (6, "http://c", "<a " * 20_000),
    ]
    pages_df = corpus.with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA)
    )
    result_df = extract_main_text(pages_df)
    corpus.assert_preserves_input(result_df, pages_df, ["text"])
    texts = {row.page_id: row.text for row in result_df.collect()}
    assert [texts[page_id] for page_id in (0, 1, 2, None, 4, 5)] == [
        "",
        "",
        "plain",
        corpus.LONG_TEXT,
        "deep",
        "<" * 20_000,
    ]
    assert extract_texts(spark, []) == []
