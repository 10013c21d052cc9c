"""Parse HTML pages into DOM trees of blocks and text runs, stored in flat arrays.

Like a browser, the parser tolerates missing or unmatched end tags and pages truncated at any point.
Non-visible content, such as scripts, styles, comments and hidden elements, is dropped, as are form controls.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from enum import IntEnum, IntFlag
from html import unescape
from typing import NamedTuple

import numpy as np

# HTML attribute that labels the main text in training pages.
MAIN_TEXT_ATTRIBUTE = "data-main-text"


class NodeKind(IntEnum):
    """DOM node type. Elements with no explicit mapping default to `BOX`."""

    BOX = 0
    CELL = 1
    GROUP = 2
    ITEM = 3
    PARAGRAPH = 4
    HEADING = 5
    TITLE = 6
    INLINE = 7
    TEXT = 8


class Hint(IntFlag):
    """Flags for an element's semantic role, inferred from its tag and attributes."""

    MENU = 1
    FRAME = 2
    SIDEBAR = 4
    NOTICE = 8
    ADVERT = 16
    COMMENTS = 32
    BOILERPLATE = 63
    CONTENT = 64
    ARTICLE = 128
    MARKED = 256
    HIDDEN = 512
    LINK = 1024


# Whitespace-separated tag names for each node kind.
_TAGS_BY_KIND = {
    NodeKind.CELL: "td th",
    NodeKind.GROUP: "ul ol dl table thead tbody tfoot tr blockquote figure hgroup",
    NodeKind.ITEM: "li dt dd",
    NodeKind.PARAGRAPH: "p pre caption figcaption address summary",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.TITLE: "h1",
    NodeKind.INLINE: """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture
        q rp rt ruby s samp select small span strike strong sub sup svg time tt u var""",
}
_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_IGNORED_TAGS = frozenset(
    "html head area base col embed img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary was opened after it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords for each hint, matched against tag names and words in the class, id, role and itemprop attributes.
HINT_WORDS = {
    Hint.MENU: "nav navi navigation navbar menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar",
    Hint.FRAME: "header hdr masthead banner footer foot ftr contentinfo copyright legal colophon byline meta",
    Hint.SIDEBAR: """aside sidebar side rail complementary widget related recommended popular trending teaser share
        sharing social tags""",
    Hint.NOTICE: """form dialog cookie cookies consent gdpr notice alert popup modal overlay disclaimer newsletter
        subscribe signup login search paywall""",
    Hint.ADVERT: "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    Hint.COMMENTS: "comment comments commentlist reply replies respond responses discussion feedback",
    Hint.CONTENT: "article main content post entry story body text prose",
}
_HINT_BY_WORD = {
    word: int(hint) for hint, words in HINT_WORDS.items() for word in words.split()
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _extract_hints(tag: str, attributes: str) -> int:
    hints = (
        _HINT_BY_WORD.get(tag, 0)
        | Hint.ARTICLE * (tag == "article")
        | Hint.HIDDEN * (tag in _NON_CONTENT_TAGS)
    )
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(value):
                hints |= _HINT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            hints |= Hint.HIDDEN
        elif name == "href":
            hints |= Hint.LINK
        elif name == MAIN_TEXT_ATTRIBUTE:
            hints |= Hint.MARKED
    # Keep only MARKED for <body>: its classes are site-wide, and scripts may hide it until the page has loaded.
    return int(hints & Hint.MARKED if tag == "body" else hints)


class _OpenElement(NamedTuple):
    """Parser stack entry. `node` receives the element's text; `block_place` is the stack index of its nearest block."""

    tag: str
    node: int
    block_place: int
    in_link: bool
    hidden: bool


class DomForest:
    """DOM nodes of multiple pages in document order, so each subtree spans from a node's index up to its `end`.

    Each page has a root that is its own parent. Inline elements become nodes only if they have a boilerplate hint.
    Text runs with the same `block` ID belong to the same block.
    """

    def __init__(self, pages: Iterable[str]):
        self._rows: list[tuple[int, int, int, int, bool, int]] = []
        self._block = 0
        self.text: list[str] = []
        self.roots = np.array([self._read(html) for html in pages], np.int64)
        columns = np.array(self._rows, np.int64).reshape(-1, 6).T.copy()
        self.parent, self.depth, self.kind, self.hints, self.in_link, self.block = (
            columns
        )
        self.page = np.cumsum(self.depth == 0) - 1
        self.levels = np.split(
            np.argsort(self.depth, kind="stable"), np.cumsum(np.bincount(self.depth))
        )[1:-1]
        self.end = self.up(np.arange(len(self.text)) + 1, np.maximum)

    def down(
        self,
        values: np.ndarray,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Propagate values top-down, combining each node's value with those of its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def up(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate values bottom-up, combining each node's value with those of its descendants."""
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def has(self, hint: Hint) -> np.ndarray:
        """Return a mask of the nodes that have any flag in `hint` set directly."""
        return self.hints & int(hint) > 0

    def under(self, hint: Hint) -> np.ndarray:
        """Return a mask of the nodes that have any flag in `hint` set directly or on an ancestor."""
        return self.down(self.has(hint), np.logical_or)

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's text selected by `mask`, one line per block, with whitespace collapsed and trimmed."""
        pages = [defaultdict(list) for _ in self.roots]
        text_nodes = np.flatnonzero(mask & (self.kind == NodeKind.TEXT))
        for node, page, block in zip(
            text_nodes.tolist(),
            self.page[text_nodes].tolist(),
            self.block[text_nodes].tolist(),
            strict=True,
        ):
            pages[page][block].append(self.text[node])
        page_lines = (
            (" ".join("".join(parts).split()) for parts in blocks.values())
            for blocks in pages
        )
        return ["\n".join(filter(None, lines)) for lines in page_lines]

    def _add(
        self,
        parent: int,
        kind: int,
        hints: int = 0,
        in_link: bool = False,
        text: str = "",
    ) -> int:
        depth = self._rows[parent][1] + 1 if parent < len(self._rows) else 0
        self._rows.append((parent, depth, kind, hints, in_link, self._block))
        self.text.append(text)
        return len(self.text) - 1

    def _read(self, html: str) -> int:
        """Parse one page, append its nodes and return the index of its root."""
        box = int(NodeKind.BOX)
        inline = int(NodeKind.INLINE)
        text_run = int(NodeKind.TEXT)
        boilerplate = int(Hint.BOILERPLATE)
        hidden = int(Hint.HIDDEN)
        link = int(Hint.LINK)
        root = self._add(len(self.text), box)
        stack = [_OpenElement("", root, 0, False, False)]
        indices_by_tag: dict[str, list[int]] = defaultdict(lambda: [0])

        def close_elements(stack_index: int) -> None:
            while len(stack) > stack_index:
                indices_by_tag[stack.pop().tag].pop()

        def append_text(text: str) -> None:
            top = stack[-1]
            continues_block = (
                self._rows[-1][2] == text_run and self._rows[-1][5] == self._block
            )
            if text and not top.hidden and (continues_block or not text.isspace()):
                self._add(top.node, text_run, 0, top.in_link, _decode_entities(text))

        def open_element(tag: str, kind: int, hints: int) -> None:
            if kind != inline and stack[stack[-1].block_place].tag == "p":
                close_elements(stack[-1].block_place)
            if tag in _IMPLIED_END_TAGS:
                close_index, scope_index = (
                    max(indices_by_tag[name][-1] for name in names)
                    for names in _IMPLIED_END_TAGS[tag]
                )
                if close_index > scope_index:
                    close_elements(close_index)
            top = stack[-1]
            is_hidden = top.hidden or hints & hidden > 0
            is_node = not is_hidden and (kind != inline or hints & boilerplate)
            node = self._add(top.node, kind, hints) if is_node else top.node
            block_index = top.block_place if kind == inline else len(stack)
            indices_by_tag[tag].append(len(stack))
            stack.append(
                _OpenElement(
                    tag, node, block_index, top.in_link or hints & link > 0, is_hidden
                )
            )

        leading_text, *tokens = _MARKUP.split(html.removeprefix("\ufeff"))
        append_text(leading_text)
        for closing_slash, tag, attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5], strict=True
        ):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                kind = _KIND_BY_TAG.get(tag, box)
                was_hidden = stack[-1].hidden
                if closing_slash:
                    scope_start = (
                        stack[-1].block_place
                        if kind == inline and not was_hidden
                        else 0
                    )
                    if indices_by_tag[tag][-1] > scope_start:
                        close_elements(indices_by_tag[tag][-1])
                elif tag not in ("br", "hr") and not (
                    kind == inline and attributes.endswith(('"/', "'/", " /"))
                ):
                    open_element(tag, kind, _extract_hints(tag, attributes))
                self._block += kind != inline and not (was_hidden and stack[-1].hidden)
            append_text(text)
        return root


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Returns `text` unchanged if a numeric reference exceeds Python's integer digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text
