"""Split a web page into text blocks annotated with their position in the DOM.

Tags are tokenized with a single non-backtracking regular expression. The standard library's parser is unsuitable
for crawled data: malformed markup can make it raise an exception or take quadratic time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Element names from the HTML standard, grouped by their effect on text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
# Maps a start tag to the open elements it implicitly closes (optional end tags). Any block tag also closes a "p".
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Separators between menu links, which do not count as text when computing link density.
_SEPARATORS = " \t\r\n\xa0|/,·•»›>-–—"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"(?<=&#)[0-9]{9,}")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element spanning the page's blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = field(repr=False)
    depth: int
    start: int
    end: int = 0

    def holds(self, block_index: int) -> bool:
        return self.start <= block_index < self.end


@dataclass(slots=True)
class Block:
    """A block of visible text. ``steps`` is the DOM path length from the previous block."""

    text: str
    link_share: float
    element: Element
    steps: int


def split_page(markup: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and block elements in document order. The first element is the page root."""
    builder = _PageBuilder()
    position = 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not match["rest"].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        elif tag:
            builder.open(tag, match["rest"])
    builder.add_text(markup[position:])
    builder.close("")
    return builder.blocks, builder.elements


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


class _PageBuilder:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._current = Element("", {}, None, 0, 0)
        self.elements = [self._current]
        self._open = Counter([""])
        self._pieces: list[tuple[str, bool]] = []
        self._in_link, self._link_depth = False, 0
        self._highest = 0
        # Set while inside a hidden element: (tag, nesting count of that tag, DOM depth on entry).
        self._unseen: tuple[str, int, int] | None = None

    def add_text(self, text: str) -> None:
        if text and not self._unseen:
            text = (
                _LONG_NUMBER.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
                if "&#" in text
                else text
            )
            self._pieces.append((html.unescape(text), self._in_link))

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        has_content = tag not in _VOID_TAGS and not (
            raw_attributes.endswith("/") and tag != "a"
        )
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self._end_block()
            auto_close = tag != "br" and not (
                self._unseen and self._unseen[0] in _HIDDEN_TAGS
            )
            while auto_close and (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self._current.tag)
            if has_content:
                self._current = Element(
                    tag,
                    attributes,
                    self._current,
                    self._current.depth + 1,
                    len(self.blocks),
                )
                self.elements.append(self._current)
                self._open[tag] += 1
        elif tag == "a":
            self._in_link, self._link_depth = "href" in attributes, self._current.depth
        if has_content and self._unseen:
            self._nest_unseen(tag, 1)
        elif (
            has_content and tag not in ("html", "body") and _is_hidden(tag, attributes)
        ):
            self._unseen = tag, 1, self._current.depth

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag] or tag in ("p", "br"):
            self._end_block()
        while self._open[tag]:
            closed_element = self._current
            closed_element.end = len(self.blocks)
            self._open[closed_element.tag] -= 1
            self._current = closed_element.parent or closed_element
            self._highest = min(self._highest, self._current.depth)
            self._in_link = self._in_link and self._current.depth >= self._link_depth
            if closed_element.tag == tag:
                break
        if self._unseen:
            self._nest_unseen(tag, -1)

    def _nest_unseen(self, tag: str, delta: int) -> None:
        hidden_tag, nesting, depth = self._unseen
        nesting += delta * (tag == hidden_tag)
        self._unseen = (
            (hidden_tag, nesting, depth)
            if nesting and self._current.depth >= depth
            else None
        )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            sizes = [
                (len(fragment.strip(_SEPARATORS)), in_link)
                for fragment, in_link in fragments
            ]
            link_density = sum(size for size, in_link in sizes if in_link) / max(
                sum(size for size, _ in sizes), 1
            )
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            dom_distance = previous_depth + self._current.depth - 2 * self._highest
            self.blocks.append(Block(text, link_density, self._current, dom_distance))
            self._highest = self._current.depth
