"""Locate the main content in a DOM tree, given the amount of variable (non-template) text in each node."""

from __future__ import annotations

import re

from dropmill.llm.dom import (
    CONTAINER_TAGS,
    MAIN_CONTENT_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    Node,
)

_MAIN_CONTENT_SHARE = 0.7
# An element marked as boilerplate is treated as content if its variable text exceeds the rest of the page's by this
# factor. The first applies when the rest has both a heading and body text, the second otherwise.
_ODDS_AGAINST_TITLED, _ODDS = 50, 4
_COUNTER_RE = re.compile(r"(?=.*\d).{1,24}")
_NO_HEADING = "h7"


def find_counter_blocks(tree: Node) -> set[Node]:
    """Return short top-level blocks that contain a digit, such as dates or visit counters."""
    top_level_nodes = (
        node
        for child in tree.children
        for node in (child.children if child.tag == "div" else [child])
    )
    return {node for node in top_level_nodes if _COUNTER_RE.fullmatch(node.text)}


class PageLayout:
    """The location of the article within a page.

    ``main`` is the element that encloses the article, and ``spared`` is the set of boilerplate elements retained
    because they contain article content. ``is_announced`` is true if the article has a heading or a main-content tag.
    ``compared`` indicates whether ``variable_text_sizes`` comes from comparing several pages or simply covers all
    the text of a single page.
    """

    def __init__(
        self, root: Node, variable_text_sizes: dict[Node, int], compared: bool
    ) -> None:
        self.spared: set[Node] = set()
        self._varying = variable_text_sizes
        self._compared = compared
        self._nodes = list(root.walk())[::-1]
        self._measure()
        while misclassified_node := self._overruled(root):
            self.spared.add(misclassified_node)
            self._measure()
        self.main, self.is_announced = (
            root,
            self._declared[root] or self._title[root] != _NO_HEADING,
        )
        while self.main.tag != "article" and (content_child := self._holder(self.main)):
            self.main = content_child

    def _counts(self, node: Node) -> bool:
        return not node.furniture or node in self.spared

    def _measure(self) -> None:
        """Compute each subtree's variable text size, highest heading and main-content flag, excluding boilerplate."""
        self._mass, self._title, self._declared = {}, {}, {}
        for node in self._nodes:
            text_size = self._varying.get(node, 0)
            top_heading = _NO_HEADING
            has_main_tag = node.tag in MAIN_CONTENT_TAGS
            for child in filter(self._counts, node.children):
                text_size = text_size + self._mass[child]
                top_heading = min(top_heading, self._title[child])
                has_main_tag = has_main_tag or self._declared[child]
            self._mass[node], self._declared[node] = text_size, has_main_tag
            self._title[node] = (
                node.tag if node.tag in HEADING_TAGS and text_size else top_heading
            )

    def _overruled(self, root: Node) -> Node | None:
        """Return an element that is marked as boilerplate but contains the article or its title, if any."""
        if self._declared[root]:
            return None
        content_nodes = list(root.walk(self._counts))
        boilerplate_nodes = [
            child
            for node in content_nodes
            for child in node.children
            if not self._counts(child)
        ]
        root_has_heading = self._title[root] != _NO_HEADING
        for node in boilerplate_nodes:
            has_higher_heading = self._title[node] < self._title[root]
            if self._declared[node] and (
                has_higher_heading
                or any(descendant.tag == "main" for descendant in node.walk())
            ):
                return node
            if (
                self._compared
                and has_higher_heading
                and "header" in f"{node.tag} {node.name}"
            ):
                return node
        heading_text_size = sum(
            self._mass[node] for node in content_nodes if node.tag in HEADING_TAGS
        )
        min_ratio = (
            _ODDS_AGAINST_TITLED
            if root_has_heading and self._mass[root] > heading_text_size
            else _ODDS
        )
        text_sizes = {
            node: sum(self._varying.get(descendant, 0) for descendant in node.walk())
            for node in boilerplate_nodes
        }
        largest = max(text_sizes, key=text_sizes.get, default=None)
        return (
            largest
            if largest and text_sizes[largest] > min_ratio * self._mass[root]
            else None
        )

    def _opening(self, node: Node) -> str:
        """Return the tag of the heading that starts the node's variable text, or ``_NO_HEADING``."""
        while node is not None and node.tag not in HEADING_TAGS:
            node = next(
                (
                    child
                    for child in node.children
                    if self._counts(child) and self._mass[child]
                ),
                None,
            )
        return _NO_HEADING if node is None else node.tag

    def _holder(self, node: Node) -> Node | None:
        """Return the child that contains the entire article, provided its siblings are clearly not part of it."""
        text_sizes = self._mass
        children = list(filter(self._counts, node.children))
        largest = max(children, key=text_sizes.get, default=None)
        if largest is None:
            return None
        tagged_children = [child for child in children if self._declared[child]]
        tagged_heading = (
            self._title[tagged_children[0]]
            if len(tagged_children) == 1
            else _NO_HEADING
        )
        is_dominant = text_sizes[largest] > _MAIN_CONTENT_SHARE * text_sizes[node]
        if is_dominant and (
            text_sizes[largest] == text_sizes[node]
            or self._opening(largest) < tagged_heading
        ):
            candidate = largest
        elif len(tagged_children) == 1:
            candidate = tagged_children[0]
        else:
            return None
        index = children.index(candidate)
        leading_heading = self._opening(candidate)
        preceding_heading = min(
            (self._title[sibling] for sibling in children[:index]), default=_NO_HEADING
        )
        title_is_outside = (
            preceding_heading != _NO_HEADING and preceding_heading <= leading_heading
        )
        if candidate in tagged_children and leading_heading != _NO_HEADING:
            # With no other pages to compare against, a heading before the article could just be the site title.
            title_is_outside = self._compared and preceding_heading < leading_heading
        if candidate.tag not in CONTAINER_TAGS or title_is_outside:
            return None
        siblings = [
            child for child in children if child is not candidate and text_sizes[child]
        ]
        has_continuation = any(
            text_sizes[sibling] and sibling.label == candidate.label
            for sibling in children[index + 1 :]
        )
        return (
            candidate
            if candidate in tagged_children
            or not (
                has_continuation
                or any(sibling.tag in (TEXT_TAG, "p") for sibling in siblings)
            )
            else None
        )
