"""Parse HTML pages into trees of block elements and text blocks, and extract features for boilerplate detection."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from zonewatt.llm.tree_model import Nodes, levels

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p blockquote pre".split())
_ITEM_TAGS = frozenset("li dt dd td th".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | _ITEM_TAGS
    | frozenset(
        "address article aside caption center details dialog div dl fieldset figcaption figure footer form header hgroup "
        "legend main menu nav ol section summary table tr ul".split()
    )
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# As in browsers, elements that would nest deeper than this become siblings. No text is lost.
_MAX_DEPTH = 512
# No code point needs this many digits, and Python's int() rejects strings with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_MARKUP_START = re.compile("<[A-Za-z!/?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_PHRASE = re.compile(
    r"©|cookie|privacy policy|terms of (?:use|service)|subscribe|sign (?:in|up)|advertisement"
)

HINT_FEATURES = ("in_chrome", "in_content", "outside_content")
FEATURES = (
    *HINT_FEATURES,
    *"text element prose heading title item links length share densest sentence stock_phrase".split(),
)


class _ElementRole(IntEnum):
    """An element's role, inferred from its tag and attributes. ``CHROME`` denotes boilerplate."""

    NONE = 0
    CHROME = 1
    NAMED_CONTENT = 2
    LANDMARK = 3


class _Node(NamedTuple):
    """An element or, if ``text`` is set, a text block whose ``tag`` is that of its parent element."""

    parent: int
    depth: int
    tag: str
    role: int = _ElementRole.NONE
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unread: bool = False


class _TreeBuilder(HTMLParser):
    """HTML parser that appends a page's nodes to ``nodes``, parents first. Tolerates missing and unmatched end tags."""

    def __init__(self, nodes: list[_Node]):
        super().__init__()
        self._nodes = nodes
        self._open = [_OpenElement("", len(nodes))]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._link_depth = 0
        self._after_break = False
        nodes.append(_Node(len(nodes), 0, "body"))

    def read(self, html: str) -> None:
        self.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
        # Skip close() if the page is truncated inside a tag or comment, which would otherwise be emitted as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. Some versions of ``HTMLParser`` fail on it."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
        if tag in _VOID_TAGS:
            self._separate(tag)
        elif (
            self._open[-1].unread
            or tag in _IGNORED_TAGS
            or (tag not in ("html", "body") and _is_hidden(attributes))
        ):
            self._open_element(_OpenElement(tag, self._open[-1].node, unread=True))
        elif tag in _BLOCK_TAGS:
            self._end_block()
            container = self._nodes[self._open[-1].node]
            parent = (
                self._open[-1].node
                if container.depth < _MAX_DEPTH
                else container.parent
            )
            self._add_node(parent, tag, role=self._role(tag, attributes))
            self._open_element(_OpenElement(tag, len(self._nodes) - 1))
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0
            self._after_break &= data.isspace()

    def _separate(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace. End the text block on a second consecutive ``<br>`` or an ``<hr>``."""
        if tag in ("br", "hr") and not self._open[-1].unread:
            if tag == "hr" or self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True

    def _role(self, tag: str, attributes: dict[str, str]) -> _ElementRole:
        is_main_content = (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        if tag in ("article", "main") or is_main_content:
            classes = attributes.get("class", "").split()
            return (
                _ElementRole.CHROME
                if "comment" in classes or "sponsored" in classes
                else _ElementRole.LANDMARK
            )
        attribute_text = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(attribute_text)}
        boilerplate_hints = (keywords & _BOILERPLATE_NAMES) | (
            {tag} & _BOILERPLATE_TAGS
        )
        # A header inside an article contains the title, so it does not indicate boilerplate.
        if boilerplate_hints - ({"header"} if self._open_tags["article"] else set()):
            return _ElementRole.CHROME
        return (
            _ElementRole.NAMED_CONTENT
            if keywords & _CONTENT_NAMES
            else _ElementRole.NONE
        )

    def _open_element(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close_element(self) -> str:
        if not self._open[-1].unread:
            self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _add_node(self, parent: int, tag: str, **fields) -> None:
        self._nodes.append(_Node(parent, self._nodes[parent].depth + 1, tag, **fields))

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1].node
            self._add_node(
                parent,
                self._nodes[parent].tag,
                text=text,
                link_chars=min(self._link_chars, len(text)),
            )
        self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


class PageTrees:
    """Parsed trees for a batch of pages, stored as flat arrays in page order. Elements have empty ``texts`` entries."""

    def __init__(self, pages: Iterable[str]):
        nodes: list[_Node] = []
        for html in pages:
            _TreeBuilder(nodes).read(html)
        parent, depth, self._tags, role, self.texts, link_chars = zip(*nodes)
        self._parent, self._depth, self._role, self._link_chars = map(
            np.array, (parent, depth, role, link_chars)
        )
        self._levels = levels(self._depth)
        self._chars = np.fromiter(map(len, self.texts), int)
        self.is_text = self._chars > 0
        self.roots = np.flatnonzero(self._depth == 0)
        self.page_of = np.cumsum(self._depth == 0) - 1

    def _summed_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(float)
        for level in reversed(self._levels):
            np.add.at(totals, self._parent[level], totals[level])
        return totals

    def _within(self, mask: np.ndarray) -> np.ndarray:
        """Extend ``mask`` to all descendants of the selected nodes."""
        subtree_mask = mask.copy()
        for level in self._levels:
            subtree_mask[level] |= subtree_mask[self._parent[level]]
        return subtree_mask

    def _page_total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.page_of, values)[self.page_of]

    def _tagged(self, tags: frozenset[str]) -> np.ndarray:
        return np.fromiter((tag in tags for tag in self._tags), bool)

    def _page_most(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.page_of]

    @cached_property
    def _is_title(self) -> np.ndarray:
        return self._tagged(frozenset(["h1"]))

    @cached_property
    def _in_chrome(self) -> np.ndarray:
        """Boilerplate mask. Exempts wrappers of ``<main>``, or of most of the text plus every title and landmark."""
        is_content_marker = self._is_title | (self._role == _ElementRole.LANDMARK)
        wraps_all_markers = self._summed_up(is_content_marker) >= np.maximum(
            self._page_total(is_content_marker), 1
        )
        wraps_most_text = 2 * self._summed_up(self._chars) > self._page_total(
            self._chars
        )
        wraps_main = self._summed_up(self._tagged(frozenset(["main"]))) > 0
        return self._within(
            (self._role == _ElementRole.CHROME)
            & ~(wraps_all_markers & wraps_most_text)
            & ~wraps_main
        )

    @cached_property
    def _plain_chars(self) -> np.ndarray:
        """Character count per text block, excluding link text and boilerplate."""
        return (self._chars - self._link_chars) * ~self._in_chrome

    def _in_article(self) -> np.ndarray:
        """Flag nodes in the innermost landmarks with a title and body text, or at least half the largest one's text."""
        is_landmark = (self._role == _ElementRole.LANDMARK) & ~self._in_chrome
        chars = self._summed_up(self._plain_chars * ~self._is_title) * is_landmark
        is_candidate = is_landmark & (
            (self._summed_up(self._is_title) > 0) & (chars > 0)
            | (2 * chars >= self._page_most(chars))
        )
        is_innermost = is_candidate & (self._summed_up(is_candidate) == 1)
        return (
            self._within(is_innermost) | self._within(is_landmark) & self._is_title
        ) & ~self._in_chrome

    def _in_densest(self) -> np.ndarray:
        """Flag nodes in the element whose direct paragraphs contain the most plain text on each page."""
        containers = np.where(
            self._tagged(_PROSE_TAGS | _HEADING_TAGS),
            self._parent[self._parent],
            self._parent,
        )
        container_chars = np.bincount(containers, self._plain_chars, len(containers))
        return self._within(
            container_chars == np.maximum(self._page_most(container_chars), 1)
        )

    def landmark_text(self) -> np.ndarray:
        """Return a mask of the text blocks that semantic markup identifies as the page's article."""
        return self.is_text & self._in_article()

    def nodes(self) -> Nodes:
        """Return the nodes with their feature matrix, with columns in ``FEATURES`` order."""
        in_article = self._in_article()
        plain_chars = self._plain_chars
        subtree_chars = self._summed_up(self._chars)
        has_landmark = self._page_total(in_article * plain_chars) > 0
        in_named_content = (
            self._within(self._role == _ElementRole.NAMED_CONTENT) & ~self._in_chrome
        )
        in_content = np.where(has_landmark, in_article, in_named_content)
        # A class name that covers little text is weak evidence about the rest of the page, so weight it by coverage.
        coverage = self._page_total(plain_chars * in_content) / np.maximum(
            self._page_total(plain_chars), 1
        )
        confidence = np.where(has_landmark, 1, coverage)
        features = {
            "in_chrome": self._in_chrome,
            "in_content": in_content,
            "outside_content": confidence * (self._summed_up(in_content) == 0),
            "text": self.is_text,
            "element": ~self.is_text,
            "prose": self._tagged(_PROSE_TAGS),
            "heading": self._tagged(_HEADING_TAGS),
            "title": self._is_title,
            "item": self._tagged(_ITEM_TAGS),
            "links": self._summed_up(self._link_chars) / np.maximum(subtree_chars, 1),
            "length": np.minimum(np.log1p(self._chars) / 5, 1.5),
            "share": subtree_chars / np.maximum(self._page_total(self._chars), 1),
            "densest": self._in_densest(),
            "sentence": [text.endswith((".", "!", "?", "。")) for text in self.texts],
            "stock_phrase": [
                len(text) < 300 and bool(_BOILERPLATE_PHRASE.search(text.lower()))
                for text in self.texts
            ],
        }
        feature_matrix = np.column_stack([features[name] for name in FEATURES])
        return Nodes(
            self._parent, self._depth, self.is_text.astype(int), feature_matrix
        )

    def joined(self, mask: np.ndarray) -> list[str]:
        """Return one string per page, joining the text blocks selected by ``mask`` with newlines."""
        lines = [[] for _ in self.roots]
        for node in np.flatnonzero(mask & self.is_text).tolist():
            lines[self.page_of[node]].append(self.texts[node])
        return ["\n".join(page) for page in lines]
