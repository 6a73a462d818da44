"""Split an HTML page into text blocks and extract text and DOM features for each block.

Parsing is lenient, as in a browser: missing or unmatched end tags and truncated pages are tolerated.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|^advertisement$|^sponsored",
    re.IGNORECASE,
)

# HTML tags, grouped by their role in text extraction.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = frozenset("p pre blockquote".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_INVISIBLE = frozenset("audio button canvas object select svg template video".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_BLOCKS = (
    _HEADINGS
    | _PARAGRAPHS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article body caption center dd details div dl dt fieldset figcaption figure header hgroup legend li main "
        "ol section summary table tbody td tfoot th thead tr ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: group for group in ({"dd", "dt"}, {"td", "th"}, _HEADINGS) for tag in group
}

# Keywords that commonly identify page sections in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

# Bit flags that apply to an element and its descendants.
_BOILERPLATE, _HEADER, _ARTICLE, _CONTENT, _LINK, _HIDDEN = (
    1 << bit for bit in range(6)
)

_LONG_BLOCK = 300


class Features(NamedTuple):
    """Classifier features for a block, each in the range [0, 1]."""

    in_boilerplate: float
    in_article_header: float
    in_article: float
    outside_article: float
    in_content: float
    outside_content: float
    link_share: float
    length: float
    text_share: float
    is_paragraph: float
    is_title: float
    ends_sentence: float
    is_notice: float


class Block(NamedTuple):
    """A text block with its features, tree distance from the previous block, and previous sibling index (or -1)."""

    text: str
    features: Features
    distance: int
    sibling: int


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    marks: int
    plain_chars: int = 0
    has_title: bool = False
    has_main: bool = False


def _element_flags(tag: str, attribute_text: str) -> int:
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    if (
        tag in _INVISIBLE
        or "hidden" in attributes
        or _HIDING_STYLE.search(attributes.get("style", ""))
    ):
        return 0 if tag in ("html", "body") else _HIDDEN
    if tag not in _BLOCKS or tag == "body":
        return _LINK if tag == "a" and "href" in attributes else 0
    if tag in _HEADINGS:
        # Ignore heading ids, which are anchors generated from the heading text.
        attributes.pop("id", None)
    hint_text = " ".join(
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    )
    keywords = {part.lower() for part in _NAME_PART.findall(hint_text)}
    if tag == "header" or "header" in keywords:
        return _HEADER
    return (
        _BOILERPLATE
        * (tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(_BOILERPLATE_NAMES))
        | _ARTICLE * (tag == "article")
        | _CONTENT
        * (tag in ("article", "main") or not keywords.isdisjoint(_CONTENT_NAMES))
    )


class _Page:
    """A page parsed into elements and text runs. Each run is (element, text, link character count, tree distance)."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("", None, 0)]
        self.runs: list[tuple[_Element, str, int, int]] = []
        self._open = self.elements[:]
        self._blocks = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = self._last_depth = self._least_depth = 0
        self._after_break = False
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._text(html[position:])
        self._flush()

    def _text(self, raw_text: str) -> None:
        flags = self._open[-1].marks
        if not flags & _HIDDEN:
            text = unescape(raw_text)
            self._pending.append(text)
            self._linked += len(text.strip()) if flags & _LINK else 0
            self._after_break &= text.isspace()

    def _flush(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            depth = len(self._blocks)
            link_chars = min(self._linked, len(text))
            self.runs.append(
                (
                    self._blocks[-1],
                    text,
                    link_chars,
                    self._last_depth + depth - 2 * self._least_depth,
                )
            )
            self._blocks[-1].plain_chars += len(text) - link_chars
            self._last_depth = self._least_depth = depth
        self._pending, self._linked, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self._flush()
        elif tag == "br":
            self._text(" ")
            self._after_break = True
        elif tag in _BLOCKS:
            self._flush()
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(self._blocks[-1].tag)
            self._blocks.append(self._push(tag, _element_flags(tag, attributes)))
            self.elements.append(self._blocks[-1])
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            # Track other inline elements only if they are hidden, are links, or are needed to match end tags.
            if (flags := _element_flags(tag, attributes)) or self._open_tags[tag]:
                self._push(tag, flags)

    def _push(self, tag: str, flags: int) -> _Element:
        self._open.append(
            _Element(
                tag, self._blocks[-1], flags | self._open[-1].marks & (_LINK | _HIDDEN)
            )
        )
        self._open_tags[tag] += 1
        return self._open[-1]

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._flush()
        remaining_open = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining_open, 0):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._blocks[-1]:
                self._flush()
                self._blocks.pop()
                self._least_depth = min(self._least_depth, len(self._blocks))


def _propagate_flags(elements: list[_Element]) -> None:
    """Propagate flags to descendants, clearing the boilerplate and header flags on main content wrappers.

    Such a wrapper contains the main landmark, or most of the non-link text and either the title or the only article.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.has_title |= element.tag == "h1"
        element.has_main |= element.tag == "main"
        element.parent.plain_chars += element.plain_chars
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
    articles = [element for element in descendants if element.tag == "article"]
    for element in descendants:
        is_main_candidate = (
            element.has_title or not root.has_title and articles == [element]
        )
        if (
            element.has_main
            or is_main_candidate
            and 2 * element.plain_chars > root.plain_chars
        ):
            element.marks &= ~(_BOILERPLATE | _HEADER)
        if element.marks & _HEADER and not element.parent.marks & _CONTENT:
            element.marks |= _BOILERPLATE
        element.marks |= element.parent.marks


def read_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    page = _Page(html)
    _propagate_flags(page.elements)
    page_flags = plain_chars = 0
    for element, text, link_chars, _ in page.runs:
        if not element.marks & _BOILERPLATE:
            page_flags |= element.marks
            plain_chars += len(text) - link_chars
    blocks, last_block_by_parent = [], {}
    for element, text, link_chars, distance in page.runs:
        flags = element.marks
        features = Features(
            in_boilerplate=float(flags & _BOILERPLATE > 0),
            in_article_header=float(flags & _HEADER > 0 and element.tag != "h1"),
            in_article=float(flags & _ARTICLE > 0),
            outside_article=float(page_flags & ~flags & _ARTICLE > 0),
            in_content=float(flags & _CONTENT > 0),
            outside_content=float(page_flags & ~flags & _CONTENT > 0),
            link_share=link_chars / len(text),
            length=math.sqrt(min(len(text) / _LONG_BLOCK, 1)),
            text_share=min((len(text) - link_chars) / max(plain_chars, 1), 1),
            is_paragraph=float(element.tag in _PARAGRAPHS),
            is_title=float(element.tag == "h1"),
            ends_sentence=float(text.rstrip("\"')”»").endswith((".", "!", "?", "。"))),
            is_notice=float(
                len(text) < _LONG_BLOCK and _NOTICE.search(text) is not None
            ),
        )
        blocks.append(
            Block(
                text, features, distance, last_block_by_parent.get(element.parent, -1)
            )
        )
        last_block_by_parent[element.parent] = len(blocks) - 1
    return blocks
