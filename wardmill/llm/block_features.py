"""Text, position and markup features for classifying the text blocks of a web page."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate

import numpy as np

from wardmill.llm.page_blocks import Block, Element

FEATURES = (
    "bias",
    "log_words",
    "link_share",
    "ends_sentence",
    "is_paragraph",
    "is_title",
    "in_main_region",
    "unlike_main_text",
    "marked_content",
    "marked_boilerplate",
)

# Tags, plus keywords and substrings of class, id and role attributes, that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense alert complementary consent contentinfo copyright dialog disclaimer discussion foot gdpr header
    legal login masthead modal notice pager pagination popup promo recommended related replies reply respond search
    share sharing side signup social subscribe toolbar topbar trending""".split()
)
_BOILERPLATE_PARTS = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|^nav|nav$|newsletter|sidebar|sponsor|widget"
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_APPENDIX_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|related (?:posts|stories))[\W\d]*",
    re.IGNORECASE,
)


def find_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its nearest multi-block, article, main or root ancestor, which may be itself."""
    containers = {}
    for element in elements:
        is_container = element.end - element.start > 1 or element.tag in (
            "",
            "article",
            "main",
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers


def extract_block_features(blocks: list[Block], elements: list[Element]) -> np.ndarray:
    """Return a feature matrix with one row per block and one column per entry in ``FEATURES``."""
    keywords = {element: _extract_markup_keywords(element) for element in elements}
    is_boilerplate = _flag_boilerplate_blocks(blocks, keywords)
    sizes = [
        0 if flagged else len(block.text) * (1 - block.link_share)
        for block, flagged in zip(blocks, is_boilerplate)
    ]
    text_length = _make_range_sum(sizes)
    title_count = _make_range_sum(
        size > 0 and block.element.tag == "h1" for block, size in zip(blocks, sizes)
    )

    ranks = {
        element: _content_rank(element, keywords[element])
        for element in elements
        if text_length(element) > 0
    }
    content = max(
        ranks,
        key=lambda element: (
            ranks[element],
            title_count(element) > 0,
            text_length(element),
        ),
        default=elements[0],
    )
    rank = ranks.get(content, 0.0)

    containers = find_containers(elements)
    density = Counter()
    for index, (block, size) in enumerate(zip(blocks, sizes)):
        density[containers[block.element]] += size * (
            1 if content.holds(index) else (1 - rank) ** 4
        )
    densest = max(
        elements,
        key=lambda element: density[element] * (3 if title_count(element) else 1),
    )
    title_index = _find_title_index(blocks, sizes, densest)
    region = _find_main_region(is_boilerplate, densest, title_index)
    div_text_length = _make_range_sum(
        size * (block.element.tag == "div") for block, size in zip(blocks, sizes)
    )
    is_mostly_divs = div_text_length(region) > 0.8 * text_length(region)

    features = [
        (
            1.0,
            math.log(2 + block.text.count(" ")),
            block.link_share**2,
            block.text.endswith((".", "!", "?", "。", '"', "”")),
            block.element.tag in ("p", "blockquote", "pre"),
            index == title_index,
            region.holds(index) or _are_sections(containers[block.element], region),
            block.element.tag == "div"
            and block.element is not densest
            and not is_mostly_divs,
            rank**2 if content.holds(index) or index == title_index else -rank,
            is_boilerplate[index],
        )
        for index, block in enumerate(blocks)
    ]
    return np.array(features, float).reshape(len(blocks), len(FEATURES))


def _make_range_sum(values: Iterable[float]) -> Callable[[Element], float]:
    """Return a function that sums per-block values over an element in constant time, using prefix sums."""
    prefix_sums = list(accumulate(values, initial=0))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.start]


def _extract_markup_keywords(element: Element) -> set[str]:
    if not element.attributes or element.tag in ("html", "body"):
        return set()
    attribute_text = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {word.lower() for word in _WORD.findall(_MODIFIER.sub("", attribute_text))}


def _content_rank(element: Element, keywords: set[str]) -> float:
    """Score, from 0 to 1, how strongly the markup identifies an element as the main content."""
    if element.tag == "article":
        return 1.0
    if element.tag == "main" or element.attributes.get("role") == "main":
        return 0.5
    return 0.25 if keywords & _CONTENT_WORDS else 0.0


def _flag_boilerplate_blocks(
    blocks: list[Block], keywords: dict[Element, set[str]]
) -> list[bool]:
    """Flag blocks inside a boilerplate element or under a comments or related-posts heading.

    Boilerplate markers are ignored on whole-page wrappers, and on the titled article itself and its header.
    """
    text_length = _make_range_sum(
        len(block.text) * (1 - block.link_share) for block in blocks
    )
    title_count = _make_range_sum(block.element.tag == "h1" for block in blocks)
    root = next(iter(keywords))
    main_candidates = (
        node
        for node in keywords
        if text_length(node)
        and (node.tag == "main" or node.tag == "article" and title_count(node))
    )
    main_element = next(main_candidates, None)
    boilerplate_elements = set()
    content_elements = set()
    for element, words in keywords.items():
        markers = {
            word
            for word in words
            if word in _BOILERPLATE_WORDS or _BOILERPLATE_PARTS.search(word)
        }
        markers |= {element.tag} & _BOILERPLATE_TAGS
        if element.parent in content_elements or _content_rank(element, words):
            content_elements.add(element)
            if title_count(element):
                markers.discard("header")
        contains_article = (
            title_count(element)
            and element.end - element.start > 2
            and text_length(element) > 0.7 * text_length(root)
        )
        contains_main = (
            main_element
            and element.holds(main_element.start)
            and element.depth <= main_element.depth
        )
        if element.parent in boilerplate_elements or (
            markers and not contains_article and not contains_main
        ):
            boilerplate_elements.add(element)

    flags, appendix_end = [], 0
    for index, block in enumerate(blocks):
        if block.element.tag in ("h2", "h3", "h4") and _APPENDIX_HEADING.fullmatch(
            block.text
        ):
            appendix_end = max(appendix_end, block.element.parent.end)
        flags.append(block.element in boilerplate_elements or index < appendix_end)
    return flags


def _find_title_index(
    blocks: list[Block], sizes: list[float], densest: Element
) -> int | None:
    """Return the index of the last block that is an h1 before the end of ``densest``, or an h2 at or just before its start."""
    for index in reversed(range(densest.end)):
        tag = blocks[index].element.tag
        if sizes[index] and (
            tag == "h1" or tag == "h2" and index in (densest.start, densest.start - 1)
        ):
            return index
    return None


def _find_main_region(
    is_boilerplate: list[bool], densest: Element, title_index: int | None
) -> Element:
    """Return the element that starts with the title and contains ``densest``, falling back to ``densest``."""
    region = densest
    while title_index is not None and not region.holds(title_index):
        region = region.parent
    starts_with_title = title_index is not None and all(
        is_boilerplate[region.start : title_index]
    )
    return (
        region
        if starts_with_title and region.tag not in ("", "html", "body")
        else densest
    )


def _are_sections(left: Element, right: Element) -> bool:
    """Return whether two elements are article sections with the same parent, tag and class."""
    signatures = [
        (element.parent, element.tag, element.attributes.get("class"))
        for element in (left, right)
    ]
    return signatures[0] == signatures[1] and (
        left.tag == "section" or _content_rank(left, _extract_markup_keywords(left)) > 0
    )
