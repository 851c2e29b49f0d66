"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

Article text shares a few root-to-leaf tag paths, which contain far more text and punctuation than
the paths of menus, teasers and comments. Each page goes through four steps, in one task and without
a shuffle:

1. *Aggregate.* Sum each path's non-link characters and punctuation marks per container element.
   The paragraphs of an article add up, while comments, each in its own container, do not.
2. *Smooth.* Propagate both ratios through the path tree, so that a subheading, list or table
   inherits the score of the surrounding paragraphs. Propagation is damped at container boundaries.
3. *Fuse.* Take the geometric mean of the two ratios.
4. *Threshold.* Keep the blocks whose path reaches a given fraction of the highest fused score.

Semantic markup is also used: text inside elements marked as navigation, comments or other
boilerplate is dropped, and paths near the headline are weighted higher.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from plantlake.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")
# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Elements that structure text without separating it from the surrounding content.
_TEXT_GROUP_TAGS = frozenset("blockquote dl figure hgroup ol tbody thead ul".split())
# Elements that may hold anything, so they inherit only part of their parent's score.
_GENERIC_CONTAINER_TAGS = frozenset("article center div main section".split())

# The fraction of a ratio propagated into a generic element and out of a container, respectively.
_INWARD, _OUTWARD = 0.25, 0.15
_NEAR_HEADLINE, _BEFORE_HEADLINE = 6.0, 0.25
# Paths whose mean block length is below this are down-weighted proportionally.
_MIN_PROSE_CHARS = 60
# Maximum expected length of the tagline under a site name.
_SLOGAN_CHARS = 150


def extract_main_text(pages: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty pages and pages without an article produce an empty string. Rows
    are processed independently, so duplicate rows and null IDs or URLs are preserved.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [extract_article(page.as_py() or "", threshold) for page in batch]
            yield pa.array(texts, pa.string())

    html = make_valid_utf8(col("html").cast("string"))
    return pages.select("page_id", "url", extract(html).alias("text"))


def extract_article(html: str, threshold: float = 0.45) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_blocks(html)
    blocks = [
        block for block in _remove_boilerplate(elements, blocks) if not _is_link(block)
    ]
    headline_idx, weights = _find_headline_and_weights(elements, blocks)
    element_paths, paths = _aggregate_by_path(elements, blocks, weights)
    text_ratios = _smooth_ratios(
        paths, {path: path.ratio(path.chars) for path in paths}
    )
    punct_ratios = _smooth_ratios(
        paths, {path: path.ratio(path.marks) for path in paths}
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punct_ratios[path])
        for path in paths
        if path.is_prose
    }
    cutoff = threshold * max(scores.values(), default=0)
    keep_mask = [
        0 < cutoff <= scores.get(element_paths[block.element], 0) for block in blocks
    ]

    # The headline is often outside the element that contains the article body.
    if headline_idx is not None and True in keep_mask[headline_idx:]:
        keep_mask[headline_idx] |= (
            blocks[headline_idx].element.tag == "h1"
            or True in keep_mask[headline_idx:][:2]
        )
    return "\n".join(
        block.text for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


@dataclass(eq=False)
class _TagPath:
    """A tag path and the totals over its blocks. ``is_box`` marks a standalone container."""

    parent: _TagPath | None
    inherits: float = 1.0
    is_box: bool = False
    blocks: int = 0
    length: int = 0
    link_chars: int = 0
    chars: float = 0.0
    marks: float = 0.0
    containers: set[Element] = field(default_factory=set)

    @property
    def is_prose(self) -> bool:
        return 2 * self.link_chars < self.length

    def ratio(self, total: float) -> float:
        if not self.is_prose:
            return 0.0
        return (
            total
            / len(self.containers)
            * min(self.length / self.blocks / _MIN_PROSE_CHARS, 1)
        )


def _is_link(block: Block) -> bool:
    """Check if a non-h1 block is mostly link text, and so does not belong on its siblings' path."""
    return block.element.tag != "h1" and 3 * block.link_chars > 2 * len(block.text)


def _subtree_sums(elements: list[Element], counts: Counter) -> Counter:
    for element in reversed(elements[1:]):
        counts[element.parent] += counts[element]
    return counts


def _subtree_prose_chars(elements: list[Element], blocks: list[Block]) -> Counter:
    char_counts = Counter()
    for block in blocks:
        if block.element.tag not in HEADING_TAGS:
            char_counts[block.element] += len(block.text) - block.link_chars
    return _subtree_sums(elements, char_counts)


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks in menus, comments and other boilerplate, except headings in article headers.

    An element that wraps ``<main>``, or a headline and most of the text, is not treated as
    boilerplate, regardless of its tag or attributes.
    """
    prose_chars = _subtree_prose_chars(elements, blocks)
    main_counts, h1_counts = (
        _subtree_sums(
            elements, Counter(element for element in elements if element.tag == tag)
        )
        for tag in ("main", "h1")
    )
    markers = {None: frozenset()}
    in_article = {None: False}
    for element in elements:
        own_markers = _BOILERPLATE_TAGS & {element.tag}
        if element.hints:
            own_markers |= _BOILERPLATE_WORDS.intersection(
                map(str.lower, _NAME_PART_PATTERN.findall(element.hints))
            )
        wraps_content = (
            main_counts[element]
            or h1_counts[element]
            and 2 * prose_chars[element] > prose_chars[elements[0]]
        )
        markers[element] = (
            markers[element.parent]
            if wraps_content
            else markers[element.parent] | own_markers
        )
        in_article[element] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )

    def should_keep(element: Element) -> bool:
        is_title = (
            element.tag in HEADING_TAGS
            and in_article[element]
            and markers[element] == {"header"}
        )
        return is_title or not markers[element]

    return [block for block in blocks if should_keep(block.element)]


def _find_headline_and_weights(
    elements: list[Element], blocks: list[Block]
) -> tuple[int | None, list[float]]:
    """Return the headline's block index and a weight for each block.

    The headline is the first top-ranked heading. One- or two-word headings with little text under
    them rank last, as they are likely to be the site name. Weights are lowest before the headline
    and highest within its nearest ancestor that contains prose.
    """
    prose_chars = _subtree_prose_chars(elements, blocks)
    prose_ancestors = {None: None}
    for element in elements:
        prose_ancestors[element] = (
            element if prose_chars[element] else prose_ancestors[element.parent]
        )
    heading_indices = [
        i for i, block in enumerate(blocks) if block.element.tag in ("h1", "h2")
    ]
    if not heading_indices:
        return None, [1.0] * len(blocks)

    def score_heading(index: int) -> tuple[bool, bool, int]:
        element, text, _ = blocks[index]
        is_page_level = prose_ancestors[element] is elements[0]
        body_chars = (
            _SLOGAN_CHARS
            if is_page_level
            else min(prose_chars[prose_ancestors[element]], 2 * _SLOGAN_CHARS)
        )
        return (
            body_chars > _SLOGAN_CHARS or text.count(" ") > 1,
            element.tag == "h1",
            body_chars,
        )

    headline_idx = max(heading_indices, key=score_heading)
    near_headline = {prose_ancestors[blocks[headline_idx].element]}
    near_headline.update(
        element for element in elements[1:] if element.parent in near_headline
    )
    return headline_idx, [
        (
            _BEFORE_HEADLINE
            if index < headline_idx
            else _NEAR_HEADLINE if block.element in near_headline else 1.0
        )
        for index, block in enumerate(blocks)
    ]


def _aggregate_by_path(
    elements: list[Element], blocks: list[Block], weights: list[float]
) -> tuple[dict[Element, _TagPath], list[_TagPath]]:
    """Aggregate blocks by tag path; return the element-to-path map and all paths, parents first."""
    block_counts = _subtree_sums(elements, Counter(block.element for block in blocks))
    root, first_tags = elements[0], {None: ""}
    for element, _, _ in blocks:
        tag = element.tag
        while element not in first_tags:
            first_tags[element], element = tag, element.parent
    paths = {}
    element_paths = {root: _TagPath(None, is_box=True)}
    containers = {root: root}
    for element in elements[1:]:
        if not block_counts[element]:
            continue
        parent_container = containers[element.parent]
        is_plain_section = element.tag == "section" and not element.label
        is_text_group = (
            is_plain_section
            or element.tag in _TEXT_GROUP_TAGS
            or parent_container.tag == "article"
        )
        is_container = (
            element.tag in ("article", "main")
            or block_counts[element] > 1
            and not is_text_group
        )
        # Containers with no class or id may be unrelated, so they share a path only if they start
        # with the same heading tag.
        group_key = (
            first_tags[element]
            if first_tags[element] in HEADING_TAGS - {"h1"}
            else element
        )
        path_key = (
            element_paths[element.parent],
            element.tag,
            element.label or is_container and group_key,
        )
        if path_key not in paths:
            is_damped = (
                element.tag in _GENERIC_CONTAINER_TAGS
                and not is_text_group
                or element.tag == "td"
                and is_container
            )
            paths[path_key] = _TagPath(
                element_paths[element.parent], _INWARD if is_damped else 1.0
            )
        element_paths[element], containers[element] = paths[path_key], (
            element if is_container else parent_container
        )
        paths[path_key].is_box |= is_container

    for block, weight in zip(blocks, weights, strict=True):
        path = element_paths[block.element]
        length = len(block.text)
        path.blocks += 1
        path.length += length
        path.link_chars += block.link_chars
        path.chars += weight * (length - block.link_chars)
        path.marks += weight * (
            len(_PUNCTUATION_PATTERN.findall(block.text)) + length / 200
        )
        path.containers.add(containers[block.element])
    return element_paths, [element_paths[root], *paths.values()]


def _smooth_ratios(
    paths: list[_TagPath], ratios: dict[_TagPath, float]
) -> dict[_TagPath, float]:
    """Accumulate ratios bottom-up, then propagate each container's total to its descendants."""
    smoothed = dict(ratios)
    max_child_ratios = defaultdict(float)
    for path in reversed(paths):
        smoothed[path] += _OUTWARD * max_child_ratios[path]
        if path.is_box:
            max_child_ratios[path.parent] = max(
                max_child_ratios[path.parent], smoothed[path]
            )
        else:
            smoothed[path.parent] += smoothed[path]
    for path in paths[1:]:
        ratio = smoothed[path]
        parent_ratio = smoothed[path.parent]
        smoothed[path] = min(
            ratio + path.inherits * parent_ratio, max(ratio, parent_ratio)
        )
    return smoothed
