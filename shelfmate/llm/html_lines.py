"""Split an HTML page into text lines using the standard library's event-based parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
GROUP_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset html main section".split()
)
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | GROUP_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | {"br", "hr", "legend", "summary"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate. The second set adds ambiguous words
# that could also describe the topic of an article section.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alertdialog breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright disqus footer "
    "gdpr login masthead menu menubar modal nav navbar newsletter pager pagination popup promo "
    "replies reply sidebar signup sponsor sponsored subscribe toolbar topbar widget".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "advertising alert aside banner dialog discussion foot header navigation notice recommended "
    "related search share sharing side social".split()
)
# A name made up entirely of these boilerplate keywords and layout terms is unambiguous.
_LAYOUT_WORDS = (_BOILERPLATE_WORDS - {"discussion"}) | frozenset(
    "area articles bar block bottom box buttons col column container global icons inner items left "
    "link links list main outer page panel post posts primary reader readers right row secondary "
    "section site slot stories this tools top unit user wrap wrapper".split()
)
# Keywords for boilerplate that can appear in the middle of an article.
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside newsletter promo "
    "recommended related share sharing signup social sponsor sponsored subscribe".split()
)
# Prefixes of names that describe a state or a topic, such as ``has-sidebar``.
_QUALIFIERS = frozenset("category has is no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)\]]*\Z")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Maximum number of preceding tags counted against a line. Further markup is unrelated to it.
_LEADING_TAGS = 6


class BoilerplateHint(NamedTuple):
    """Evidence from a block's tag, class, id and role that it is boilerplate.

    Attributes:
        is_plain: the match is unambiguous, like ``<nav>`` or ``comment-list`` but not
            ``related-work``.
        is_jargon: a name contains a strong boilerplate keyword rather than a possible topic.
        is_insert: the block interrupts an article without ending it, such as an ad.
    """

    is_plain: bool
    is_jargon: bool
    is_insert: bool


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning the page's lines from ``start`` to ``stop`` (exclusive).

    Attributes:
        style: a hash of the tags and classes on the path from the root.
        article: the nearest enclosing ``article`` or ``main`` element, which may be this block.
    """

    tag: str
    parent: Block | None
    style: int
    start: int
    stop: int = 0
    article: Block | None = None
    cue: BoilerplateHint | None = None

    @property
    def span(self) -> slice:
        """The slice of line indices covered by this block."""
        return slice(self.start, self.stop)

    def holds(self, other: Block) -> bool:
        """Return whether this block contains every line of ``other``."""
        return self.start <= other.start and other.stop <= self.stop


class Line(NamedTuple):
    """The text between two block boundaries.

    Attributes:
        tags: the number of preceding tags, plus inline tags unless the block is paragraph-like.
        own_chars: the number of characters outside links.
        is_sentence: the text ends with sentence punctuation and has a word outside links.
    """

    text: str
    tags: int
    links: int
    own_chars: int
    is_sentence: bool
    block: Block


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    is_unread: bool
    in_link: bool


class LineSplitter(HTMLParser):
    """Collects text ``lines``, ``flagged`` boilerplate candidates and ``marked`` article blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.flagged: list[Block] = []
        self.marked: list[Block] = []
        self._stack = [_OpenElement("", Block("html", None, 0, 0), False, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._leading_tags = self._inner_tags = self._links = self._linked_chars = 0
        self._has_own_word = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self._n_open["p"]:
                self._close_up_to("p")
            while self._stack[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_up_to(self._stack[-1].block.tag)
        self._count(tag)
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._count(tag)
        if self._n_open[tag]:
            self._close_up_to(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.is_unread:
            self._parts.append(data)
            if current.in_link:
                self._linked_chars += len(" ".join(data.split()))
            elif not self._has_own_word:
                self._has_own_word = any(map(str.isalpha, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1:
            self._close_up_to(self._stack[-1].tag)
        self._end_line()
        self._stack[0].block.stop = len(self.lines)

    def _count(self, tag: str) -> None:
        current = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._leading_tags += 1
        elif not current.is_unread and current.block.tag not in PARAGRAPH_TAGS:
            self._inner_tags += 1

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        """Push an element onto the stack.

        A boilerplate hint on an inline element never drops its text, which counts as link text.
        """
        _, block, is_skipped, in_link = self._stack[-1]
        names = (attrs.get("class", ""), attrs.get("role", ""), attrs.get("id", ""))
        hint = _get_boilerplate_hint(tag, *names, in_article=block.article is not None)
        if tag in _BLOCK_TAGS:
            semantic_tag = (
                attrs["role"] if attrs.get("role") in ("article", "main") else tag
            )
            style = hash((block.style, tag, attrs.get("class")))
            block = Block(
                semantic_tag,
                block,
                style,
                len(self.lines),
                article=block.article,
                cue=hint,
            )
            if semantic_tag in ("article", "main"):
                block.article = block
                self.marked.append(block)
            if hint:
                self.flagged.append(block)
        elif hint and not (self._n_open["pre"] or self._n_open["code"]):
            in_link = True
        if tag == "a" and "href" in attrs:
            in_link = True
            self._links += 1
        if tag in _SKIPPED_TAGS or (attrs and tag != "body" and _is_hidden(attrs)):
            is_skipped = True
        self._stack.append(_OpenElement(tag, block, is_skipped, in_link))
        self._n_open[tag] += 1

    def _close_up_to(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, _, _ = self._stack[-1]
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                block.stop = len(self.lines)
            self._stack.pop()
            self._n_open[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = self._stack[-1].block
            n_tags = min(self._leading_tags, _LEADING_TAGS) + self._inner_tags
            non_link_chars = len(text) - self._linked_chars
            is_sentence = self._has_own_word and bool(_SENTENCE_END.search(text[-8:]))
            self.lines.append(
                Line(text, n_tags, self._links, non_link_chars, is_sentence, block)
            )
            self._leading_tags = 0
        self._parts.clear()
        self._inner_tags = self._links = self._linked_chars = 0
        self._has_own_word = False


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


@lru_cache(maxsize=4096)
def _get_boilerplate_hint(
    tag: str, classes: str, role: str, anchor: str, in_article: bool
) -> BoilerplateHint | None:
    """Return the boilerplate hint for an element, or None if it has none.

    The id (``anchor``) of a heading or section is derived from its title and can contain any word.
    """
    matches = set(_BOILERPLATE_TAGS.intersection([tag]))
    is_unambiguous, is_strong = bool(matches), False
    for name in f"{classes} {role} {'' if tag in HEADING_TAGS else anchor}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _QUALIFIERS:
            matches |= _BOILERPLATE_WORDS.intersection(words)
            is_section_id = (tag, name) == ("section", anchor)
            has_strong_word = not _STRONG_BOILERPLATE_WORDS.isdisjoint(words)
            is_layout_only = _LAYOUT_WORDS.issuperset(words)
            is_unambiguous |= is_layout_only and (
                has_strong_word or not (is_section_id and in_article)
            )
            is_strong |= has_strong_word and not is_section_id
    is_headline = matches == {"header"} and (
        in_article or tag in PARAGRAPH_TAGS or tag in GROUP_TAGS
    )
    if not matches or is_headline or tag in ("html", "body", "main"):
        return None
    return BoilerplateHint(
        is_unambiguous, is_strong, not _INLINE_BOILERPLATE_WORDS.isdisjoint(matches)
    )
