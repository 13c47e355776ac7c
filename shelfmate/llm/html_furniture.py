"""Detect boilerplate lines in an HTML page, such as menus, notices, ads and comments.

Tags and element names only flag candidates. An element that contains the article is never removed,
and an ambiguous name counts only if the element's structure also indicates boilerplate.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import accumulate, groupby

import numpy as np

from shelfmate.llm.html_lines import (
    GROUP_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Line,
    LineSplitter,
)

# Consecutive lines form a menu if they have at least this many links and each meets the density.
_MIN_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.6
_MAX_BYLINE_CHARS = 80
_COMMENTS_TITLE = re.compile(
    r"(\w+ )?(comments|replies|responses)( \(\d+\))?:?", re.IGNORECASE
)
# Tags that sites commonly use to wrap an entire article.
_WRAPPER_TAGS = ("article", "div", "form", "section")


def detect_boilerplate(page: LineSplitter) -> np.ndarray:
    """Return a boolean mask of the boilerplate lines, which count as markup only."""
    lines = page.lines
    is_boilerplate = np.zeros(len(page.lines), bool)
    is_comment = np.zeros(len(lines), bool)
    for thread in _find_comment_threads(lines):
        is_comment[thread] = True
        if thread.start and _COMMENTS_TITLE.fullmatch(lines[thread.start - 1].text):
            is_boilerplate[thread.start - 1 : thread.stop] = True

    evidence = _ContentEvidence(page, is_comment)
    for block in page.flagged:
        if not (
            evidence.holds_article(block, is_boilerplate) or evidence.is_passage(block)
        ):
            is_boilerplate[block.span] = True

    def is_menu_item(index: int) -> bool:
        line = lines[index]
        return _is_link(line) and line.block.tag != "h1" and not is_boilerplate[index]

    for run in [
        list(run)
        for is_item, run in groupby(range(len(lines)), is_menu_item)
        if is_item
    ]:
        is_boilerplate[run] = (
            sum(lines[index].links for index in run) >= _MIN_MENU_LINKS
        )
    return is_boilerplate


class _ContentEvidence:
    """Structural features of a page, used to decide whether its flagged blocks are content."""

    def __init__(self, page: LineSplitter, is_comment: np.ndarray):
        self._lines = lines = page.lines
        self._chars = _make_range_sum(len(line.text) for line in lines)
        self._own_chars = _make_range_sum(line.own_chars for line in lines)
        self._prose = _make_range_sum(
            (~is_comment * [line.own_chars for line in lines]).tolist()
        )
        self._sentences = _make_range_sum(line.is_sentence for line in lines)
        self._headlines = _make_range_sum(line.block.tag == "h1" for line in lines)
        self._page_chars = sum(line.own_chars for line in lines)
        blocks_by_prose_length = sorted(
            filter(self._prose, page.marked), key=self._prose
        )
        self._heaviest = {block.tag: block for block in blocks_by_prose_length}

    def holds_article(self, block: Block, is_boilerplate: np.ndarray) -> bool:
        """Return whether the block wraps the marked-up article or most of the page's text."""
        contained_tags = {
            tag for tag, marked in self._heaviest.items() if block.holds(marked)
        }
        if "main" in contained_tags or block.tag not in _WRAPPER_TAGS:
            return "main" in contained_tags
        has_most_text = 2 * self._own_chars(block) > self._page_chars
        if not (contained_tags or has_most_text) or (
            has_most_text and self._headlines(block)
        ):
            return has_most_text
        preceding = zip(self._lines, ~is_boilerplate[: block.start])
        chars_before = sum(
            line.own_chars
            for line, is_content in preceding
            if is_content and line.is_sentence
        )
        if block.cue.is_plain:
            return bool(contained_tags) and has_most_text and not chars_before
        if contained_tags:
            return chars_before < self._prose(block)
        has_other_content = chars_before > 0 or not self._heaviest.get(
            "article", block
        ).holds(block)
        is_only_article = not has_other_content and self._sentences(block) > 1
        return self._reads_as_prose(block) and (
            is_only_article or not block.cue.is_jargon
        )

    def is_passage(self, block: Block) -> bool:
        """Return whether the block is article text flagged only for being named after its topic."""
        in_content = (
            block.article or block.tag == "section" or block.tag in PARAGRAPH_TAGS
        )
        has_topic_name = not (block.cue.is_plain or block.cue.is_jargon)
        return bool(in_content) and has_topic_name and self._reads_as_prose(block)

    def _reads_as_prose(self, block: Block) -> bool:
        is_body_text = block.tag in PARAGRAPH_TAGS or self._sentences(block) > 0
        return is_body_text and 2 * self._prose(block) > self._chars(block)


def _find_comment_threads(lines: list[Line]) -> list[slice]:
    """Return the line ranges of adjacent, same-style siblings that each start with a byline."""
    siblings: dict[tuple, list[Block]] = defaultdict(list)
    for index, line in enumerate(lines):
        block = line.block
        is_content = line.is_sentence or (
            block.tag in HEADING_TAGS and not _is_link(line)
        )
        if not is_content and len(line.text) <= _MAX_BYLINE_CHARS:
            while block.parent and block.stop - block.start == 1:
                block = block.parent
            if (
                block.start == index
                and block.tag not in GROUP_TAGS
                and block.tag != "section"
            ):
                siblings[block.parent, block.style].append(block)
    return [
        slice(posts[0].start, posts[-1].stop)
        for posts in siblings.values()
        if len(posts) > 1
        and all(prev.stop == curr.start for prev, curr in zip(posts, posts[1:]))
    ]


def _is_link(line: Line) -> bool:
    return not line.is_sentence and line.own_chars <= (1 - _MENU_LINK_DENSITY) * len(
        line.text
    )


def _make_range_sum(line_values: Iterable[int]) -> Callable[[Block], int]:
    """Return a function that sums ``line_values`` over any block's lines in constant time."""
    prefix_sums = list(accumulate(line_values, initial=0))
    return lambda block: prefix_sums[block.stop] - prefix_sums[block.start]
