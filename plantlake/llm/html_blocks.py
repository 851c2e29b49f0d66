"""Parse HTML into text blocks and their enclosing elements, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not rendered as text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``label`` is its class or id; ``hints`` joins class, id and role."""

    tag: str
    parent: Element | None
    label: str = ""
    hints: str = ""


class Block(NamedTuple):
    """The text between two block boundaries, with its count of link characters."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return all block-level elements (parents first) and all text blocks, in document order."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser may reject it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._unseen: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            if (
                tag == self._unseen[0]
                or tag in _BLOCK_TAGS
                and tag not in _IMPLIED_END_TAGS
            ):
                self._unseen.append(tag)
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif (
            tag in _SKIPPED_TAGS
            or attrs
            and tag not in ("html", "body")
            and _is_hidden(dict(attrs))
        ):
            self._unseen.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_element(tag, dict(attrs))
        elif tag == "a":
            self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[-1]:
                self._unseen.pop()
                return
            if tag == self._unseen[0]:
                self._unseen.clear()
                return
            if not self._open[tag] or tag in _IMPLIED_END_TAGS:
                return
            self._unseen.clear()
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._open[tag]:
                while self._close_element() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._link_chars, len(text)))
                )
                # Assume a link that started mid-block and is still open is missing its end tag.
                self._in_link &= self._link_chars >= len(text)
            self._pieces, self._link_chars = [], 0

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_block()
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_element()
        self._current = Element(tag, self._current)
        if attributes:
            values = [attributes.get(name) or "" for name in ("class", "id", "role")]
            self._current.label, self._current.hints = values[0] or values[1], " ".join(
                values
            )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close_element(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        self._in_link &= closed.tag in HEADING_TAGS or closed.tag == "p"
        return closed.tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
