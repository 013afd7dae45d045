"""Parse HTML pages into trees of block elements, and align pairs of such trees."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article body center div main section table tbody td tr".split()
)
BLOCK_TAGS = (
    (CONTAINER_TAGS - {"body"})
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header"
        " hgroup legend li menu nav ol p pre summary tfoot th thead ul".split()
    )
)
NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
MAIN_CONTENT_TAGS = ("article", "main")
INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role that mark an element as boilerplate, and neutral layout keywords that may appear
# alongside them in the same name. Only the ad keywords apply to inline elements.
AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog footer login masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " related replies search share sharing sidebar signup social subscribe toolbar widget".split()
)
LAYOUT_KEYWORDS = frozenset(
    "area articles bar block bottom box buttons container form global item left links list main page panel post"
    " posts primary reader right secondary section site slot top unit user wrap wrapper".split()
)
TEXT_TAG = "#text"
# Deeper elements are flattened to this depth, so none of their text is lost.
MAX_DEPTH = 120

EQUAL_TEXT_WEIGHT, EQUAL_NAME_WEIGHT = 20, 10

_MENU_LINK_DENSITY = 0.8
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(NON_RENDERED_TAGS)})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/<>]*)([^"'<>]*(?:(?:"[^"]*"|'[^']*')[^"'<>]*){0,64}|[^<>]*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTR_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""",
    re.IGNORECASE,
)
_HIDDEN_ATTR_RE = re.compile(
    r"""(?:^|\s)hidden(?:\s*=|\s*/?$|\s+[\w-]+\s*=)|display\s*:\s*none""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element or a text block.

    For an element, ``name`` holds the words in its class, id and role, and ``furniture`` is true if the markup
    identifies it as boilerplate. For a text block, ``key`` is the text's hash and ``chars`` counts non-link characters.
    """

    tag: str
    name: str = ""
    furniture: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    key: int = 0
    chars: int = 0

    @property
    def label(self) -> tuple[str, str]:
        return self.tag, self.name

    def walk(self, predicate: Callable[[Node], bool] | None = None) -> Iterator[Node]:
        """Yield this node and its descendants in document order, pruning subtrees whose root fails ``predicate``."""
        stack = [self]
        while stack:
            node = stack.pop()
            if predicate is None or predicate(node):
                yield node
                stack += node.children[::-1]


def hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def parse(page: str, use_markup: bool = True) -> Node:
    """Parse any text as HTML with browser-like leniency. Inline elements are merged into their enclosing block.

    With ``use_markup``, boilerplate elements are flagged and the text of inline boilerplate is dropped.
    """
    builder = _TreeBuilder(use_markup)
    parts = _MARKUP_RE.split(page)
    for offset in range(0, len(parts) - 1, 5):
        text, _, closing, tag, attributes = parts[offset : offset + 5]
        if text:
            builder.add_text(text)
        if tag and closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(parts[-1])
    builder.end_block()
    if use_markup:
        _mark_menus(builder.open[0])
    return builder.open[0]


def _mark_menus(node: Node) -> tuple[int, int]:
    """Flag link-dense containers as boilerplate, except inside an ``article`` or after an ``h1``.

    Returns the subtree's total and non-link character counts.
    """
    total_chars = len(node.text)
    non_link_chars = node.chars
    is_prose = node.tag == "article"
    for child in node.children:
        is_prose = is_prose or child.tag == "h1"
        child_counts = (
            [(len(descendant.text), descendant.chars) for descendant in child.walk()]
            if is_prose
            else [_mark_menus(child)]
        )
        total_chars = total_chars + sum(n for n, _ in child_counts)
        non_link_chars = non_link_chars + sum(n for _, n in child_counts)
    if (
        node.tag in ("ul", "ol", "div", "table")
        and not is_prose
        and total_chars - non_link_chars > _MENU_LINK_DENSITY * total_chars
    ):
        node.furniture = True
    return (0, 0) if node.furniture else (total_chars, non_link_chars)


class _TreeBuilder:
    def __init__(self, use_markup: bool) -> None:
        self.open = [Node("body")]
        self._use_markup = use_markup
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Stack of open inline tags, starting at a boilerplate element. Text is dropped while it is non-empty.
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(text))
            self._link_chars += len(text) * self._in_link

    def end_block(self) -> None:
        self._muted = []
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                # Titles often link to their own page, so don't count them as link text.
                link_chars = (
                    0 if self.open[-1].tag == "h1" else min(self._link_chars, len(text))
                )
                self.open[-1].children.append(
                    Node(
                        TEXT_TAG,
                        text=text,
                        key=hash_text(text),
                        chars=len(text) - link_chars,
                    )
                )
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a"
            if tag in self._muted or (
                attributes
                and not self._muted
                and self._element(tag, attributes).furniture
            ):
                self._muted.append(tag)
        elif tag in BLOCK_TAGS or (
            tag in CONTROL_TAGS and not attributes.endswith("/")
        ):
            self.end_block()
            current_tag = self.open[-1].tag
            if tag in BLOCK_TAGS and (
                current_tag == "p"
                or (current_tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS))
            ):
                self.open.pop()
            if tag in IMPLIED_END_TAGS:
                self._close(*IMPLIED_END_TAGS[tag])
            if len(self.open) < MAX_DEPTH:
                node = self._element(tag, attributes)
                self.open[-1].children.append(node)
                self.open.append(node)
        elif tag in ("br", "hr"):
            self.end_block()

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            if tag in self._muted:
                self._muted.pop()
        elif tag in BLOCK_TAGS or tag in CONTROL_TAGS:
            self.end_block()
            self._in_link = False
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())

    def _close(self, tags, scope_tags) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in scope_tags:
                return

    def _element(self, tag: str, attributes: str) -> Node:
        names = (
            " ".join(map("".join, _NAME_ATTR_RE.findall(attributes))).split()
            if attributes
            else []
        )
        names = [
            {word.lower() for word in _NAME_WORD_RE.findall(name)} for name in names
        ]
        is_boilerplate = self._use_markup and self._is_furniture(tag, names, attributes)
        return Node(tag, " ".join(sorted(set().union(*names))), is_boilerplate)

    def _is_furniture(self, tag: str, names: list[set[str]], attributes: str) -> bool:
        """Return whether an element is boilerplate.

        Names must match as a whole: ``site-footer`` matches, but ``no-sidebar`` and ``binary-search`` don't.
        """
        if (
            tag in BOILERPLATE_TAGS
            or tag in CONTROL_TAGS
            or (attributes and _HIDDEN_ATTR_RE.search(attributes))
        ):
            return True
        word_sets = [
            non_layout_words
            for name in names
            if (non_layout_words := name - LAYOUT_KEYWORDS)
        ]
        if tag == "header" or ({"header"} in word_sets and tag == "div"):
            return not any(node.tag in MAIN_CONTENT_TAGS for node in self.open)
        if tag in HEADING_TAGS:
            return False
        keywords = (
            {"comment", "related"}
            if tag in MAIN_CONTENT_TAGS
            else AD_KEYWORDS if tag in INLINE_TAGS else BOILERPLATE_KEYWORDS
        )
        return any(word_set <= keywords for word_set in word_sets)


def match_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return the maximum-weight node matching that preserves tags, parents and sibling order.

    Implements simple tree matching (Yang, 1991). Boilerplate only matches boilerplate. Identical texts and names
    are weighted heavily, so they anchor the alignment.
    """
    return _match_subtrees(left, right)[1] if _nodes_compatible(left, right) else []


def _nodes_compatible(left: Node, right: Node) -> bool:
    return left.tag == right.tag and left.furniture == right.furniture


def _match_subtrees(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    if left.tag == TEXT_TAG:
        return EQUAL_TEXT_WEIGHT if left.key == right.key else 1, [(left, right)]
    root_weight = EQUAL_NAME_WEIGHT if left.name and left.name == right.name else 1
    if len(left.children) == 1 == len(right.children) and _nodes_compatible(
        left.children[0], right.children[0]
    ):
        weight, pairs = _match_subtrees(left.children[0], right.children[0])
        return weight + root_weight, [(left, right), *pairs]
    # Each DP cell holds the best weight for a pair of child-list prefixes, and a linked list of its matches.
    prev_row = [(0, None)] * (len(right.children) + 1)
    for left_child in left.children:
        row = [(0, None)]
        for column, right_child in enumerate(right.children):
            best = (
                prev_row[column + 1]
                if prev_row[column + 1][0] >= row[column][0]
                else row[column]
            )
            if _nodes_compatible(left_child, right_child):
                weight, pairs = _match_subtrees(left_child, right_child)
                if prev_row[column][0] + weight > best[0]:
                    best = prev_row[column][0] + weight, (pairs, prev_row[column][1])
            row.append(best)
        prev_row = row
    (weight, backpointer), matched = prev_row[-1], [(left, right)]
    while backpointer:
        matched += backpointer[0]
        backpointer = backpointer[1]
    return weight + root_weight, matched
