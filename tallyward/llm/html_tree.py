"""Parse an HTML page into flat lists of elements and text blocks.

Tags are matched with a single non-backtracking regex, because the standard library's parser can raise or take
quadratic time on malformed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End patterns for raw text elements, in which "<" does not start a tag.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Maps a start tag to the open elements it implicitly closes, unless a list or table is nested between them.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# These character references are outside the Unicode range, and Python refuses to parse thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-cookies" describe an element's context or topic, not its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An HTML element. ``names`` holds its class, id and role tokens; ``block`` indexes the nearest block element, possibly itself."""

    tag: str
    parent: int
    block: int
    names: frozenset[str] = frozenset()
    is_muted: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with whitespace collapsed."""

    element: int
    text: str
    link_characters: int


class PageTree:
    """A parsed page, with ``elements`` in start tag order (parents first) and ``blocks`` in document order.

    Text is skipped in hidden elements, elements in ``excluded_tags``, and inline elements matching ``excluded_names``.
    """

    def __init__(
        self, html: str, excluded_tags: frozenset[str], excluded_names: frozenset[str]
    ) -> None:
        self.elements = [Element("#document", 0, 0)]
        self.blocks: list[Block] = []
        self._muted_tags = excluded_tags
        self._muted_names = excluded_names
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_characters = 0
        self._in_link = self._after_break = False
        self._read(html.removeprefix("\N{BYTE ORDER MARK}"))

    def _read(self, html: str) -> None:
        offset = 0
        while markup := _MARKUP.search(html, offset):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"] and tag != "br":
                self._end(tag)
            elif tag:
                attributes = _ATTRIBUTE.findall(markup["attributes"])
                self._start(
                    tag,
                    {name.lower(): value.strip("\"'") for name, value in attributes},
                )
                # In <a href=/news/> the trailing slash is part of the value, so the tag is not self-closing.
                if markup["attributes"].endswith("/") and not (
                    attributes and attributes[-1][1].endswith("/")
                ):
                    self._end(tag)
                elif tag in _RAW_TEXT_ENDS:
                    offset = _RAW_TEXT_ENDS[tag].search(html, offset).start()
        self._add_text(html[offset:])
        self._end_block()

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self._end("a")
            self._in_link = "href" in attrs
        elif tag in BLOCK_TAGS:
            self._end_implied(tag)
        if tag not in _VOID_TAGS:
            self._push(tag, attrs)

    def _end(self, tag: str) -> None:
        if tag in HEADINGS and self._current_block().tag in HEADINGS:
            tag = self._current_block().tag
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            # Browsers treat an unmatched </p> as an empty paragraph.
            self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self.elements[self._open[-1]].is_muted:
            text = unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._pieces.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._in_link:
                self._link_characters += len(" ".join(text.split()))

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive breaks as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        self._end_block()
        while (
            open_tag := self._current_block().tag
        ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._end(open_tag)

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self.elements[self._open[-1]]
        index = len(self.elements)
        element = Element(
            tag, self._open[-1], index if tag in BLOCK_TAGS else parent.block
        )
        element.is_muted = parent.is_muted or tag in self._muted_tags
        if attrs:
            element.names = _extract_names(tag, attrs)
            is_excluded_inline = tag not in BLOCK_TAGS and not element.names.isdisjoint(
                self._muted_names
            )
            element.is_muted = (
                element.is_muted or is_excluded_inline or _is_hidden(attrs)
            )
        self.elements.append(element)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.elements[self._open[-1]].tag
        if tag in BLOCK_TAGS:
            self._end_block()
        self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = self._in_link and tag != "a"
        return tag

    def _current_block(self) -> Element:
        return self.elements[self.elements[self._open[-1]].block]

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(self.elements[self._open[-1]].block, text, self._link_characters)
            )
        self._pieces, self._link_characters, self._after_break = [], 0, False


def _extract_names(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    """Extract the tokens that describe an element's role. Heading ids are ignored, as they only repeat the heading text."""
    attr_names = (
        ("class", "role", "itemprop")
        if tag in HEADINGS
        else ("class", "id", "role", "itemprop")
    )
    attr_text = _QUALIFIER.sub("", " ".join(attrs.get(name, "") for name in attr_names))
    return frozenset(map(str.lower, _NAME_PART.findall(attr_text)))


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
