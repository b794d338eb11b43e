"""Split an HTML page into leaf text blocks, each with features derived from its tag path."""

import enum
import functools
import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

PATH_BITS = 64


class Region(enum.IntEnum):
    """A block's page region, inferred from markup and ordered from boilerplate to likely main text."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A text block with its link density and a bitmask of the hashed tags and names on its path."""

    text: str
    path: int
    region: Region
    is_heading: bool
    link_share: float


# HTML element categories.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|template"
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset("audio button canvas object select svg video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dt": "dd",
    "dd": "dd",
    "td": "td",
    "th": "td",
    "tr": "tr",
}

# Keywords in class, id and role attributes. Layout keywords can also appear on article wrappers.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer modal newsletter notice pagination popup promo "
    "related replies reply share social sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "banner header masthead menu nav navbar navigation side sidebar toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = frozenset("content main".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_PATTERN = re.compile(
    r"(?:^|\s)hidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none", re.I
)


class _Element(NamedTuple):
    tag: str
    path: int = 0
    region: Region = Region.UNMARKED
    settled: bool = False
    in_article: bool = False
    in_heading: bool = False
    in_link: bool = False
    unread: bool = False


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return text blocks in document order, tolerating unclosed and unmatched tags as browsers do.

    Character references are decoded, and whitespace, including line breaks, is collapsed to one space.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.read(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.read(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Parser that tracks the stack of open elements and buffers the current block's text."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._holder: _Element | None = None

    def read(self, text: str) -> None:
        element = self._stack[-1]
        if not element.unread and (self._holder or text.strip()):
            self._texts.append(html.unescape(text))
            self._link_chars += len(self._texts[-1]) * element.in_link
            self._holder = self._holder or element

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.read(" ")
        elif tag == "hr":
            self.end_block()
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            return
        if self._is_block(tag):
            self.end_block()
            if self._open["p"]:
                self.close("p")
            if _CLOSED_BY_SIBLING.get(
                self._stack[-1].tag, ""
            ) == _CLOSED_BY_SIBLING.get(tag):
                self.close(self._stack[-1].tag)
        self._stack.append(
            _build_child_element(self._stack[-1], tag, "" if tag == "a" else attributes)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if self._is_block(tag):
            self.end_block()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if container := self._holder:
            raw_text = "".join(self._texts)
            if text := " ".join(raw_text.split()):
                link_density = self._link_chars / len(raw_text)
                block = Block(
                    text,
                    container.path,
                    container.region,
                    container.in_heading,
                    link_density,
                )
                self.blocks.append(block)
            self._texts, self._link_chars, self._holder = [], 0, None

    def _is_block(self, tag: str) -> bool:
        return not (
            tag in _INLINE_TAGS
            or tag in _IGNORED_TAGS
            or tag in _VOID_TAGS
            or self._open["svg"]
        )


@functools.lru_cache(maxsize=4096)
def _build_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attr_values = (
        ""
        if tag in ("html", "body")
        else " ".join(_SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes))
    )
    words = {
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_PATTERN.sub("", attr_values)
        )
    }
    path_mask = parent.path
    for name in (tag, *words):
        path_mask |= 1 << zlib.crc32(name.encode()) % PATH_BITS
    region = parent.region
    in_boilerplate = parent.settled
    if tag not in _INLINE_TAGS and not in_boilerplate:
        in_boilerplate = tag in _BOILERPLATE_TAGS or bool(words & _BOILERPLATE_WORDS)
        region = (
            Region.FURNITURE if in_boilerplate else _classify_region(parent, tag, words)
        )
    return _Element(
        tag,
        path_mask,
        region,
        in_boilerplate,
        in_article=parent.in_article or region == Region.ARTICLE,
        in_heading=parent.in_heading or tag in _HEADING_TAGS,
        in_link=parent.in_link or tag == "a",
        unread=parent.unread
        or tag in _IGNORED_TAGS
        or bool(_HIDDEN_PATTERN.search(attributes)),
    )


def _classify_region(parent: _Element, tag: str, words: set[str]) -> Region:
    if tag == "article" or (
        tag in _HEADING_TAGS and parent.tag == "header" and parent.in_article
    ):
        return Region.ARTICLE
    if tag == "main":
        return max(Region.MAIN, parent.region)
    if (
        tag in ("header", "form")
        or words & _LAYOUT_WORDS
        or parent.region == Region.FURNITURE
    ):
        return Region.FURNITURE
    if words & _ARTICLE_WORDS:
        return Region.ARTICLE
    return max(Region.MAIN, parent.region) if words & _MAIN_WORDS else parent.region
