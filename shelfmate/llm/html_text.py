"""Extract the main text of web pages using text-to-tag ratios.

Each line's ratio is smoothed with a Gaussian kernel, so that a short line among long ones counts
as content and an isolated long line among links does not. Clustering the smoothed values gives a
per-page threshold (content extraction via tag ratios; Weninger, Hsu and Han, 2010). Regions above
the threshold are content, whether or not they are inside ``<article>`` or ``<main>``. The article
is the highest-weighted region plus any that share its container or are adjacent to it. Ratios are
unreliable for short lines, so these are also kept if their markup matches the regions' text.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfmate.llm.columns import utf8
from shelfmate.llm.html_furniture import detect_boilerplate
from shelfmate.llm.html_lines import (
    GROUP_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Line,
    LineSplitter,
)
from shelfmate.llm.workers import map_values

# Weight multiplier for text inside an ``article`` or ``main`` element.
_MARKED_WEIGHT = 4
# Number of lines above the body's container to search for a headline.
_HEADLINE_LINES = 3
# A line is short up to this length or half the mean dense line length, whichever is greater.
_SHORT_CHARS = 80
# Maximum number of words in a UI label, such as button text.
_LABEL_WORDS = 4
# Page-level elements, which can contain unrelated content alongside the article.
_PAGE_TAGS = ("html", "body", "main")
_COPYRIGHT = re.compile(
    r"\A(©|\(c\) |copyright (©|\(c\)|\d))|all rights reserved\W*\Z", re.I
)


def extract_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract the article from ``html`` into a ``text`` column, replacing any existing one.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines in document order; ``<br>`` also ends a block. ``sigma`` is the
    standard deviation of the smoothing kernel, in lines.

    Each page is parsed in full and independently, without a shuffle, so duplicate rows are kept and
    empty input gives empty output. A page that is null, empty or has no article yields an empty
    string. Missing end tags are inferred, and invalid UTF-8 is replaced with U+FFFD.
    """
    return pages.withColumn("text", main_text_column(utf8("html"), sigma))


def main_text_column(html: Column, sigma: float = 1.0) -> Column:
    """Apply :func:`main_text` to a column of UTF-8 bytes, such as archive payloads."""
    return map_values(
        html, lambda page: main_text(page.decode(errors="replace"), sigma), "string"
    )


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    parser = LineSplitter()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    lines = parser.lines
    is_boilerplate = detect_boilerplate(parser)
    ratios = np.log1p([line.own_chars / max(line.tags, 1) for line in lines])
    ratios[is_boilerplate] = 0
    if not ratios.any():
        return ""
    smoothed = smooth(ratios, sigma)
    cutoff = threshold(smoothed[ratios > 0])
    is_dense = (smoothed >= cutoff) & (ratios > 0)
    if not is_dense.any():
        return ""
    container = _find_article_container(
        [line for line, dense in zip(lines, is_dense) if dense]
    )

    start, stop = container.start, container.stop
    if container.article is None:
        is_inline_boilerplate = np.zeros(len(lines), bool)
        for block in parser.flagged:
            is_inline_boilerplate[block.span] |= (
                block.cue.is_insert & is_boilerplate[block.span]
            )
        start, stop = _extend_to_adjacent_regions(
            lines, container, is_dense, is_boilerplate, is_inline_boilerplate
        )
    scope = range(
        min(
            _find_article_start(lines, start),
            _find_article_start(lines, container.start),
        ),
        stop,
    )
    regions = _DenseRegions(
        lines, scope, is_dense, (ratios >= cutoff) & (ratios > 0), is_boilerplate
    )
    return "\n".join(lines[index].text for index in regions.lines_within(container))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero.

    Fixing the centroid prevents a page that is all content from being split in two.
    """
    cutoff = 0.0
    while (next_cutoff := values[values >= cutoff].mean() / 2) > cutoff:
        cutoff = next_cutoff
    return cutoff


class _DenseRegions:
    """The text-dense regions within ``scope`` and the lines associated with them.

    ``is_dense_unsmoothed`` marks the lines whose ratio reaches the threshold before smoothing.
    """

    def __init__(
        self,
        lines: list[Line],
        scope: range,
        is_dense: np.ndarray,
        is_dense_unsmoothed: np.ndarray,
        is_boilerplate: np.ndarray,
    ):
        self._lines, self._scope = lines, scope
        self._is_dense = is_dense
        self._is_solid = is_dense_unsmoothed
        self._is_furniture = is_boilerplate
        dense_indices = [index for index in scope if is_dense[index]]
        core_lines = [
            lines[index]
            for index in [i for i in dense_indices if is_dense_unsmoothed[i]]
            or dense_indices
        ]
        self._styles = {line.block.style for line in core_lines}
        self._boxes = set(map(_nearest_container, core_lines))
        self._body_style = max(core_lines, key=lambda line: len(line.text)).block.style
        self._short_chars = max(
            _SHORT_CHARS,
            sum(len(line.text) for line in core_lines) / len(core_lines) / 2,
        )

    def lines_within(self, container: Block) -> list[int]:
        """Return the article's line indices, given the container of its highest-weighted region."""
        runs = [
            list(run)
            for is_content, run in groupby(self._scope, self._belongs)
            if is_content
        ]
        if container.tag in _PAGE_TAGS:
            runs = [run for run in runs if self._is_dense[run].any()]
        candidates = [index for run in runs for index in run]
        first = next(filter(self._may_be_outermost, candidates), 0)
        last = next(filter(self._may_be_outermost, reversed(candidates)), -1)
        return [index for index in candidates if first <= index <= last]

    def _belongs(self, index: int) -> bool:
        line = self._lines[index]
        if self._is_solid[index] or self._is_dense[max(index - 1, 0) : index + 2].all():
            return True
        is_short = line.own_chars <= self._short_chars and not self._is_furniture[index]
        return bool(is_short or self._is_dense[index]) and self._is_running_text(
            line.block
        )

    def _is_running_text(self, block: Block) -> bool:
        return (
            block.tag in PARAGRAPH_TAGS
            or block.style in self._styles
            or block in self._boxes
        )

    def _may_be_outermost(self, index: int) -> bool:
        """Return whether a line can start or end the article.

        Smoothing blurs region boundaries, so such a line must qualify without its neighbours.
        """
        line = self._lines[index]
        block = line.block
        container = _nearest_container(line)
        if block.article and block.article.tag == "article":
            return self._is_solid[index] or self._is_running_text(block)
        is_page_level = container.tag in _PAGE_TAGS
        if (is_page_level or block.style != self._body_style) and len(
            line.text
        ) <= self._short_chars:
            if _COPYRIGHT.search(line.text):
                return False
        if self._is_solid[index] or block.tag in HEADING_TAGS:
            return True
        is_phrase = not line.is_sentence and line.text.count(" ") < _LABEL_WORDS
        is_label = (
            is_page_level and is_phrase and block.tag in ("p", "div", *_PAGE_TAGS)
        )
        return (
            not is_label and container in self._boxes and self._is_running_text(block)
        )


def _find_article_container(dense_lines: list[Line]) -> Block:
    """Find the element enclosing the highest-weighted group of lines and all same-style groups."""
    weights: Counter[Block] = Counter()
    for line in dense_lines:
        container = _nearest_container(line)
        weights[container] += len(line.text) * (
            _MARKED_WEIGHT if container.article else 1
        )
    container = max(weights, key=weights.__getitem__)
    same_style = [other for other in weights if other.style == container.style]
    start = min(other.start for other in same_style)
    stop = max(other.stop for other in same_style)
    while container.start > start or container.stop < stop:
        container = container.parent
    return container.article or container


def _extend_to_adjacent_regions(
    lines: list[Line],
    container: Block,
    is_dense: np.ndarray,
    is_boilerplate: np.ndarray,
    is_inline_boilerplate: np.ndarray,
) -> tuple[int, int]:
    """Return the start and stop of ``container``, extended over dense regions on either side.

    Adding a region also adds the rest of its container. Regions may be separated by headings, short
    lines and inline boilerplate. Any other boilerplate ends the article, and the range is never
    extended above the headline.
    """

    def get_region_bounds(index: int) -> tuple[int, int]:
        region = _nearest_container(lines[index])
        is_disjoint = region.stop <= container.start or region.start >= container.stop
        return (region.start, region.stop) if is_disjoint else (index, index + 1)

    def is_body_text(index: int) -> bool:
        return bool(is_dense[index]) and lines[index].block.tag not in HEADING_TAGS

    is_boundary = is_boilerplate & ~is_inline_boilerplate
    headlines = (
        i
        for i in range(container.stop)
        if lines[i].block.tag == "h1" and not is_boilerplate[i]
    )
    start, stop = container.start, container.stop
    for index in reversed(range(max(headlines, default=0), container.start)):
        if index < start and is_boundary[index]:
            break
        if index < start and is_body_text(index):
            start = get_region_bounds(index)[0]
    for index in range(container.stop, len(lines)):
        if index >= stop and is_boundary[index]:
            break
        if index >= stop and is_body_text(index):
            stop = get_region_bounds(index)[1]
    return start, stop


def _nearest_container(line: Line) -> Block:
    """Return the nearest element enclosing a line, skipping text-level and single-line blocks."""
    container = line.block
    while (
        container.parent
        and container is not container.article
        and _is_part_of_text(container)
    ):
        container = container.parent
    return container


def _is_part_of_text(block: Block) -> bool:
    is_layout_cell = block.tag == "td"
    is_text = (
        block.tag in PARAGRAPH_TAGS or block.tag in GROUP_TAGS
    ) and not is_layout_cell
    return is_text or block.stop - block.start == 1


def _find_article_start(lines: list[Line], start: int) -> int:
    """Return ``start``, moved back to a nearby ``h1`` if the body doesn't begin with a heading."""
    if lines[start].block.tag in HEADING_TAGS:
        return start
    preceding = range(max(0, start - _HEADLINE_LINES), start)
    return max(
        (index for index in preceding if lines[index].block.tag == "h1"), default=start
    )
