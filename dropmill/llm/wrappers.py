"""Main-text extraction by wrapper induction, which infers each host's template by comparing its pages.

Every distinct page is aligned in full with one seed page from its host. A block with the same text on most pages
is part of the template. The other blocks are slots, and the element containing the text that is unique to each page
is the main slot. Alignments are counted with aggregations, so no task ever has to hold an entire host.

Menus, ads and comments also vary. An element that the markup identifies as such boilerplate is penalized, and is
excluded unless it turns out to contain the host's main varying text.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    to_json,
)

from dropmill.llm.dom import HEADING_TAGS, TEXT_TAG, Node, hash_text, match_trees, parse
from dropmill.llm.frames import (
    with_mapped_columns,
    join_lookup,
    named,
    map_chunks,
    temp_column_name,
    clean_text_column,
)
from dropmill.llm.slots import PageLayout, find_counter_blocks
from dropmill.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_RUN_END_LENGTH = 8


@dataclass(frozen=True)
class TemplateThresholds:
    """The minimum number and fraction of a host's pages on which a text must appear to count as constant.

    Thresholds are higher inside an ``<article>``, since a few articles may well share a line. The higher fraction
    also applies to any other element that starts with a varying title. If ``use_markup`` is false, nothing is
    classified as boilerplate based on its tag, class or links.
    """

    min_pages: int = 2
    min_share: float = 0.6
    min_pages_under_title: int = 3
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.9
    use_markup: bool = True


def induce_wrappers(
    pages: DataFrame,
    rules: TemplateThresholds = TemplateThresholds(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return a materialized DataFrame with one row per ``host`` and its ``wrapper``.

    Pages that differ only in boilerplate and counters are deduplicated as one article. The seed is the shortest
    page with the most common layout; ties are broken by page outline, so the choice is deterministic.
    """

    def build_outlines(htmls: pa.Array) -> list:
        trees = [parse(page.as_py(), rules.use_markup) for page in htmls]
        outlines = [
            json.dumps(_serialize_tree(tree), separators=(",", ":")) for tree in trees
        ]
        return [
            outlines,
            list(map(_hash_layout, trees)),
            list(map(_hash_content, trees)),
        ]

    host_pages = pages.select(
        _extract_host(url).alias("host"), clean_text_column(html).alias("html")
    ).where(col("host").isNotNull())
    outlines = with_mapped_columns(
        host_pages,
        build_outlines,
        [col("html")],
        "outline string, layout bigint, content bigint",
    )
    deduplicated = outlines.groupBy("host", "content").agg(
        F.min(struct("outline", "layout")).alias("page")
    )
    outlines = materialize(deduplicated.select("host", "page.*"))

    shortest = F.min(struct(length("outline"), "outline"))["outline"]
    layouts = outlines.groupBy("host", "layout").agg(
        count("*").alias("n"), shortest.alias("seed")
    )
    seeds = layouts.groupBy("host").agg(
        F.max(struct("n", "seed"))["seed"].alias("seed"), F.sum("n").alias("n_pages")
    )
    seeds = materialize(seeds)

    with_seeds = outlines.join(seeds, "host").select("outline", "seed", "host")
    slot_values = map_chunks(
        with_seeds, _align_blocks, "host string, slot int, key bigint, chars bigint"
    )
    slot_values = slot_values.groupBy("host", "slot", "key").agg(
        count("*").alias("n"), F.max("chars").alias("chars")
    )
    slot_values = materialize(slot_values)
    run_values = slot_values.where(col("slot") < 0).join(
        seeds.select("host", "n_pages"), "host"
    )
    frequent = run_values.where(
        col("n") >= min(rules.min_share, rules.min_share_in_article) * col("n_pages")
    )
    block = struct((-1 - col("slot")).alias("slot"), "key", "n", "chars")
    runs = frequent.groupBy("host").agg(array_sort(collect_list(block)).alias("runs"))
    slots = (
        slot_values.where(col("slot") >= 0)
        .groupBy("host", "slot")
        .agg(
            F.sum("chars").alias("chars"),
            F.max(struct("n", "chars", "key")).alias("top"),
        )
    )
    host_slots = slots.groupBy("host").agg(
        array_sort(collect_list(struct("slot", "chars", "top"))).alias("slots")
    )
    wrapper = to_json(struct("seed", "n_pages", "slots", "runs")).alias("wrapper")
    return materialize(
        seeds.join(host_slots, "host")
        .join(runs, "host", "left")
        .select("host", wrapper)
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    rules: TemplateThresholds = TemplateThresholds(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's article in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. A null or empty page
    yields an empty string. A page falls back to single-page extraction if it has no host, does not match its host's
    seed, or is its host's only page. If no element stands out as the main slot, all varying text is kept.
    ``wrappers`` are induced from ``pages`` unless provided, for example from an earlier crawl.
    """
    wrappers = (
        induce_wrappers(pages, rules, url, html) if wrappers is None else wrappers
    )
    wrapper_col = temp_column_name("wrapper")

    def extract_batch(htmls: pa.Array, descriptions: pa.Array) -> list[list[str]]:
        encoded = descriptions.dictionary_encode()
        specs = (json.loads(description.as_py()) for description in encoded.dictionary)
        compiled = [
            _Wrapper(spec, rules) if spec["n_pages"] > 1 else None for spec in specs
        ]
        page_wrappers = (
            None if index is None else compiled[index]
            for index in encoded.indices.to_pylist()
        )
        return [
            [
                _extract_page_text(parse(page.as_py(), rules.use_markup), wrapper)
                for page, wrapper in zip(htmls, page_wrappers)
            ]
        ]

    joined = join_lookup(
        pages,
        _extract_host(url),
        wrappers.select("host", col("wrapper").alias(wrapper_col)),
    )
    return with_mapped_columns(
        joined,
        extract_batch,
        [clean_text_column(html), col(wrapper_col)],
        "text string",
    ).drop(wrapper_col)


class _Wrapper:
    """A compiled wrapper: the seed tree, the text hashes of its constant blocks (also in long runs), and its slots."""

    def __init__(self, description: dict, rules: TemplateThresholds) -> None:
        self.seed, self.runs = _build_seed_tree(description["seed"])
        nodes = list(self.seed.walk())
        in_article = {
            inner for node in nodes if node.tag == "article" for inner in node.walk()
        }
        varying_nodes = {
            nodes[slot["slot"]]
            for slot in description["slots"]
            if slot["chars"] > slot["top"]["chars"]
        }
        titles = {
            node
            for node in nodes
            if node.tag == "h1" and not varying_nodes.isdisjoint(node.children)
        }
        under_title = {
            inner
            for node in nodes[1:]
            if titles.intersection(node.children[:1])
            for inner in node.walk()
        }
        self.constants, varying_chars = {}, {}

        def is_constant(node: Node, n_pages: int) -> bool:
            min_pages = rules.min_pages
            min_share = rules.min_share
            if node in in_article:
                min_pages = rules.min_pages_in_article
                min_share = rules.min_share_in_article
            elif node in under_title:
                min_pages = rules.min_pages_under_title
                min_share = rules.min_share_in_article
            return n_pages >= max(min_pages, min_share * description["n_pages"])

        for slot in description["slots"]:
            node, top_value = nodes[slot["slot"]], slot["top"]
            varying_chars[node] = slot["chars"]
            if node.tag == TEXT_TAG and is_constant(node, top_value["n"]):
                self.constants[node] = top_value["key"]
                varying_chars[node] -= top_value["chars"]
        self.run_constants, seen_keys = defaultdict(set), set(self.constants.values())
        for block in description.get("runs", ()):
            if is_constant(node := nodes[block["slot"]], block["n"]):
                self.run_constants[node].add(block["key"])
                if block["key"] not in seen_keys:
                    seen_keys.add(block["key"])
                    varying_chars[node] = max(
                        varying_chars.get(node, 0) - block["chars"], 0
                    )
        self.slots = PageLayout(self.seed, varying_chars, compared=True)


def _extract_host(url: str) -> Column:
    return nullif(
        lower(regexp_extract(named(url).cast("string"), _HOST_PATTERN, 1)), lit("")
    )


def _serialize_tree(node: Node) -> list:
    if node.tag == TEXT_TAG:
        return [node.key, node.chars]
    return [
        node.tag,
        node.name,
        int(node.furniture),
        *map(_serialize_tree, node.children),
    ]


def _deserialize_tree(lists: list) -> Node:
    if isinstance(lists[0], int):
        return Node(TEXT_TAG, key=lists[0], chars=lists[1])
    tag, name, is_boilerplate, *children = lists
    return Node(tag, name, bool(is_boilerplate), list(map(_deserialize_tree, children)))


def _build_seed_tree(outline: str) -> tuple[Node, dict[Node, set[tuple]]]:
    """Build a seed tree, trimming long runs of same-label siblings to their ends to keep alignment linear in page size.

    Also returns the labels of those runs, keyed by parent. Their blocks are compared by text rather than position.
    """
    tree = _deserialize_tree(json.loads(outline))
    long_runs = {}
    for node in tree.walk():
        runs = defaultdict(list)
        for child in node.children:
            runs[child.label].append(child)
        pruned = {
            child
            for run in runs.values()
            for child in run[_RUN_END_LENGTH:-_RUN_END_LENGTH]
        }
        node.children = [child for child in node.children if child not in pruned]
        if pruned:
            long_runs[node] = {child.label for child in pruned}
    return tree, long_runs


def _iter_run_blocks(parent: Node, labels: set[tuple]) -> Iterator[Node]:
    """Yield the text blocks under children with these labels, skipping articles, which have their own thresholds."""
    runs = (
        child.walk(lambda node: node.tag != "article")
        for child in parent.children
        if child.label in labels
    )
    return (node for run in runs for node in run if node.tag == TEXT_TAG)


def _hash_layout(tree: Node) -> int:
    """Hash the page structure as its set of parent-child label pairs, ignoring how often each occurs."""
    return hash_text(
        repr(
            sorted(
                {
                    (node.label, child.label)
                    for node in tree.walk()
                    for child in node.children
                }
            )
        )
    )


def _infer_single_page_slots(tree: Node, template: set[Node]) -> PageLayout:
    """Infer slots without comparing pages. All text except ``template`` blocks and counters is treated as varying."""
    excluded = template | find_counter_blocks(tree)
    return PageLayout(
        tree,
        {node: node.chars for node in tree.walk() if node not in excluded},
        compared=False,
    )


def _hash_content(tree: Node) -> int:
    """Hash the article text for deduplication. Boilerplate is included only where it might contain the article."""
    layout = _infer_single_page_slots(tree, set())
    counter_blocks = find_counter_blocks(tree)

    def is_relevant(node: Node) -> bool:
        is_boilerplate = (
            node.furniture and layout.is_announced and node not in layout.spared
        )
        return not is_boilerplate or any(
            inner.tag in HEADING_TAGS for inner in node.walk()
        )

    blocks = (node for node in tree.walk(is_relevant) if node.text)
    return hash_text(
        "\n".join(
            re.sub(r"\d+", "", node.text) if node in counter_blocks else node.text
            for node in blocks
        )
    )


def _align_blocks(outlines: pa.Array, seeds: pa.Array, hosts: pa.Array) -> list:
    """Return one row per text block, keyed by the seed node aligned with it or its nearest matched ancestor.

    Each distinct text in a long run gets an additional row, keyed by ``-1 - slot`` of the run's parent.
    """
    encoded_seeds = seeds.dictionary_encode()
    seed_trees, long_runs = zip(
        *(_build_seed_tree(seed.as_py()) for seed in encoded_seeds.dictionary)
    )
    slot_ids = {
        node: slot_id for tree in seed_trees for slot_id, node in enumerate(tree.walk())
    }
    page_indices, slots, keys, chars = [], [], [], []
    for page_idx, (outline, seed_idx) in enumerate(
        zip(outlines.to_pylist(), encoded_seeds.indices.to_pylist())
    ):
        tree = _deserialize_tree(json.loads(outline))
        matches = dict(match_trees(tree, seed_trees[seed_idx]))
        stack = [(tree, 0)]
        while stack:
            node, slot = stack.pop()
            slot = slot_ids[matches[node]] if node in matches else slot
            stack += [(child, slot) for child in node.children]
            if node.tag == TEXT_TAG:
                page_indices.append(page_idx)
                slots.append(slot)
                keys.append(node.key)
                chars.append(node.chars)
        for node, seed_node in matches.items():
            if labels := long_runs[seed_idx].get(seed_node):
                blocks = {
                    block.key: block.chars for block in _iter_run_blocks(node, labels)
                }
                page_indices += [page_idx] * len(blocks)
                slots += [-1 - slot_ids[seed_node]] * len(blocks)
                keys += blocks.keys()
                chars += blocks.values()
    return [hosts.take(pa.array(page_indices, pa.int64())), slots, keys, chars]


def _extract_page_text(tree: Node, wrapper: _Wrapper | None) -> str:
    template = set()

    def get_subtree_text(root: Node, exempt_nodes: set[Node]) -> str:
        blocks = root.walk(lambda node: not node.furniture or node in exempt_nodes)
        return "\n".join(
            node.text for node in blocks if node.text and node not in template
        )

    if wrapper is not None:
        pairs = match_trees(tree, wrapper.seed)
        template.update(
            node for node, slot in pairs if wrapper.constants.get(slot) == node.key
        )
        for node, slot in pairs:
            if keys := wrapper.run_constants.get(slot):
                template.update(
                    block
                    for block in _iter_run_blocks(node, wrapper.runs[slot])
                    if block.key in keys
                )
        root = next((node for node, slot in pairs if slot is wrapper.slots.main), None)
        if root and (
            text := get_subtree_text(
                root, {node for node, slot in pairs if slot in wrapper.slots.spared}
            )
        ):
            return text
    layout = _infer_single_page_slots(tree, template)
    return get_subtree_text(layout.main, layout.spared)
