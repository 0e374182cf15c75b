"""Parse an HTML page into block-level elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements with no end tag, and elements with no readable text content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
COMMENT_WORDS = frozenset(
    "comment comments discussion disqus feedback replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer form gdpr header legal "
    "login masthead menu menubar modal nav navbar navigation newsletter notice notification overlay pager pagination "
    "popup promo recommended related search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Boilerplate keywords that also match as substrings of compound names, such as "sitefooter".
_BOILERPLATE_STEM = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|cookie|footer|header|menu|nav\b|newsletter|sidebar"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. ``words`` holds the lowercase tokens of its tag, class, id, role and itemprop."""

    tag: str
    parent: Element | None
    classes: str = ""
    words: frozenset[str] = frozenset()


class Block(NamedTuple):
    """A text block with markup stripped and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    is_silent: bool
    is_link: bool


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements in pre-order (root first) and its non-empty text blocks in document order.

    Scripts, form controls, hidden elements and boilerplate tags produce no blocks.
    """
    parser = _PageParser()
    # HTMLParser fails on unknown marked sections (comments to browsers) and on references with thousands of digits.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<!_[")))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", None)]
        self.blocks = []
        self._open = [_OpenTag("", self.elements[0], is_silent=False, is_link=False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                innermost := self._open[-1].element.tag
            ) == "p" or innermost in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(innermost)
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag(tag)

        _, element, skip_text, is_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        # Ignore heading ids, which are usually anchors generated from the heading text.
        name_attrs = (
            ("class", "role")
            if tag in HEADINGS
            else ("class", "role", "id", "itemprop")
        )
        names = (
            " ".join(attributes.get(name, "") for name in name_attrs)
            if attributes
            else ""
        )
        words = frozenset(
            [
                tag,
                *map(str.lower, _WORD.findall(names)),
                *_BOILERPLATE_STEM.findall(names.lower()),
            ]
        )
        skip_text = (
            skip_text
            or tag in _IGNORED_TAGS
            or tag in _BOILERPLATE_TAGS
            or _is_hidden(attributes)
        )
        if is_block:
            element = Element(tag, element, attributes.get("class", ""), words)
            self.elements.append(element)
        elif element.tag != "pre":
            # Inside <pre>, names such as "comment" are syntax highlighting rather than boilerplate.
            skip_text = skip_text or not words.isdisjoint(BOILERPLATE_WORDS)
        self._open.append(
            _OpenTag(
                tag,
                element,
                skip_text,
                is_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p":
                self.end_block()
            return
        # A misnested inline end tag must not close block elements opened inside it.
        while (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if not innermost.is_silent:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if innermost.is_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        self._open[-1].element, text, min(self._link_chars, len(text))
                    )
                )
            self._parts, self._link_chars = [], 0
