"""Split a page into a flat list of text blocks in a single pass, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from typing import NamedTuple

import pyarrow as pa

BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        # Heading level from 1 to 6, or 0 outside a heading.
        "heading": pa.int32(),
        # In a paragraph, list, table or quotation rather than directly in a container.
        "structured": pa.bool_(),
        # In an element whose tag, role, class or id marks it as boilerplate or as an article.
        "in_furniture": pa.bool_(),
        "in_article": pa.bool_(),
        "page_has_article": pa.bool_(),
        # Fraction of the page's prose that is directly in the block's container.
        "sibling_share": pa.float64(),
        # Container depth below the article root, the smallest container with the headline and
        # some prose; -1 outside the article root, and -2 on a page without a headline.
        "depth_in_story": pa.int32(),
    }
)

# HTML tags grouped by their effect on text layout. Any other tag is a block container.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
INLINE_VOID_TAGS = frozenset(("img", "wbr"))
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
STRUCTURAL_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr
    ul""".split()
).union(HEADING_LEVELS)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_NAMES = frozenset(
    """ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion footer header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply search share sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Only these names mark inline boilerplate. The others also style links, search hits and code.
INLINE_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement copyright promo sponsored".split()
)
# In a section id, these are more likely to be the section's title than to indicate boilerplate.
TOPIC_NAMES = frozenset("consent copyright discussion notice search social".split())
# Affixes used in compound names, and the leading words of modifier classes such as "has-sidebar".
NAME_PREFIXES = "bottom left main page right site sub top user".split()
NAME_SUFFIXES = (
    "area bar block body box form links list section slot text unit wrap".split()
)
QUALIFIERS = "category has is no tag topic with without".split()

_MARKUP_PATTERN = re.compile(
    "|".join(
        (
            r"<!--(?:-?>|.*?(?:--!?>|\Z))",
            rf"<(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)",
            r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
            r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
            r"<[!?/][^>]*+>?",
        )
    ),
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMPOUND_NAME_PATTERN = re.compile(
    f"(?:{'|'.join(NAME_PREFIXES)})?({'|'.join(sorted(BOILERPLATE_NAMES | ARTICLE_NAMES))})"
    f"(?:{'|'.join(NAME_SUFFIXES)})?"
)
_QUALIFIED_NAME_PATTERN = re.compile(rf"(?<![\w-])(?:{'|'.join(QUALIFIERS)})[-_A-Z]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long decimal entities, which Python refuses to parse and are invalid code points anyway.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
# Scripts without spaces: Thai, kana and Han. Every two characters count as one word.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF]")
# Minimum word count of an article, excluding its headline. High enough to rule out a byline.
MIN_ARTICLE_WORDS = 12
# Sites repeat their start tags, so each task caches hints, up to this entry count and tag length.
REMEMBERED_TAGS, REMEMBERED_LENGTH = 4096, 200


class _TagHints(NamedTuple):
    """Boilerplate, article and visibility hints parsed from a start tag."""

    furniture: frozenset[str]
    article: bool
    hidden: bool


@dataclass(eq=False)
class _Element:
    """An element that affects block structure, with its aggregated text statistics."""

    tag: str
    parent: "_Element | None"
    furniture: bool = False
    article: bool = False
    unseen: bool = False
    # A header inside an article is boilerplate only if it does not contain the headline.
    inner_header: bool = False
    depth: int = 0
    container: "_Element | None" = None
    # The nearest boilerplate ancestor (including this element), or the root if there is none.
    zone: "_Element | None" = None
    has_headline: bool = False
    has_article_heading: bool = False
    zone_words: float = 0
    own_prose: float = 0
    prose: float = 0
    story_depth: int = -1


@dataclass
class _Block:
    element: _Element
    text: str
    link_density: float

    @cached_property
    def words(self) -> int:
        unspaced_chars = (
            0
            if self.text.isascii()
            else _UNSPACED_SCRIPT_PATTERN.subn("", self.text)[1]
        )
        return self.text.count(" ") + 1 + unspaced_chars // 2

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


def _extract_known_names(value: str) -> set[str]:
    """Extract boilerplate and article names from an attribute, including from compound words."""
    words = map(
        str.lower, _NAME_WORD_PATTERN.findall(_QUALIFIED_NAME_PATTERN.sub("", value))
    )
    return {match[1] for match in map(_COMPOUND_NAME_PATTERN.fullmatch, words) if match}


def _parse_tag_hints(tag: str, attributes: str) -> _TagHints:
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # A hyphenated tag is a custom element, so its name may also contain hints.
    names = _extract_known_names(tag) if "-" in tag else set()
    if tag not in ("html", "body"):
        names |= _extract_known_names(
            " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
        )
        # Heading ids are generated from the heading text, and section ids often are too.
        if tag not in HEADING_LEVELS:
            names |= _extract_known_names(values.get("id", "")) - (
                TOPIC_NAMES if tag == "section" else set()
            )
    return _TagHints(
        furniture=BOILERPLATE_NAMES & names | BOILERPLATE_TAGS & {tag},
        article=bool(ARTICLE_NAMES & {tag, *names}),
        hidden="hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
    )


# Use a plain dict: this module is pickled by value for executors, and ``lru_cache`` cannot be.
_tag_hints_cache: dict[tuple[str, str], _TagHints] = {}


def _get_tag_hints(tag: str, attributes: str) -> _TagHints:
    if hints := _tag_hints_cache.get((tag, attributes)):
        return hints
    hints = _parse_tag_hints(tag, attributes)
    if len(_tag_hints_cache) >= REMEMBERED_TAGS:
        _tag_hints_cache.clear()
    if len(tag) + len(attributes) <= REMEMBERED_LENGTH:
        _tag_hints_cache[tag, attributes] = hints
    return hints


def _unescape_entities(markup: str) -> str:
    return (
        unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", markup))
        if "&" in markup
        else markup
    )


class _BlockParser:
    """Streaming parser that collects visible ``blocks`` and all ``elements`` in document order."""

    def __init__(self):
        root = _Element("", None)
        root.container = root.zone = root
        self.blocks: list[_Block] = []
        self.elements = [root]
        self._current, self._open = root, Counter()
        self._pieces = []
        self._linked = []
        self._in_link = False
        # The open hidden or boilerplate inline element, and the nesting depth of its tag.
        self._aside: _Element | None = None
        self._aside_depth = 0

    def text(self, markup: str) -> None:
        """Buffer the text between two tags unless it is hidden."""
        if not (self._aside or self._current).unseen:
            self._pieces.append(_unescape_entities(markup))
            self._linked.extend(self._pieces[-1:] * self._in_link)

    def tag(self, tag: str, attributes: str, is_end: bool) -> None:
        """Handle a start or end tag. An end tag also closes any unclosed descendants."""
        if tag in VOID_TAGS:
            self._pieces.append(" ")
        elif tag in INLINE_TAGS:
            self._inline(tag, attributes, is_end)
        else:
            self.end_block()
            self._aside = None
            if is_end:
                self._end(tag)
            elif not (tag in NON_CONTENT_TAGS and attributes.endswith("/")):
                self._start(tag, _get_tag_hints(tag, attributes))

    def end_block(self) -> None:
        """Flush the buffered text, emitting a block unless it is blank."""
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_length = len("".join("".join(self._linked).split()))
            density = link_length / (len(text) - len(words) + 1)
            element = (
                self._aside if self._aside and not self._aside.unseen else self._current
            )
            self.blocks.append(_Block(element, text, density))
        self._pieces.clear()
        self._linked.clear()

    def _inline(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if self._aside:
            self._aside_depth += (tag == self._aside.tag) * (-1 if is_end else 1)
            if not self._aside_depth:
                self._set_aside(None)
        elif attributes and not is_end and tag not in INLINE_VOID_TAGS:
            hints = _get_tag_hints(tag, attributes)
            if hints.hidden or hints.furniture & INLINE_BOILERPLATE_NAMES:
                self._set_aside(self._added(tag, hints))

    def _set_aside(self, element: _Element | None) -> None:
        """Enter or exit an inline element. Boilerplate splits the block; hidden text does not."""
        if not (element or self._aside).unseen:
            self.end_block()
        self._aside, self._aside_depth = element, 1

    def _added(self, tag: str, hints: _TagHints) -> _Element:
        parent = self._current
        boilerplate_names = hints.furniture
        # An article's header contains its headline, and a nested article is treated as a comment.
        if hints.article or parent.tag == "article":
            boilerplate_names -= {"header"}
        is_boilerplate = bool(boilerplate_names) or (
            tag == "article" and self._open[tag] > 0
        )
        is_hidden = parent.unseen or hints.hidden or tag in NON_CONTENT_TAGS
        element = _Element(
            tag, parent, is_boilerplate, parent.article or hints.article, is_hidden
        )
        if boilerplate_names == {"header"}:
            element.inner_header = self._open["article"] + self._open["main"] > 0
        is_container = is_boilerplate or tag not in STRUCTURAL_TAGS
        element.depth = parent.depth + is_container
        element.container = element if is_container else parent.container
        element.zone = element if is_boilerplate else parent.zone
        self.elements.append(element)
        return element

    def _start(self, tag: str, hints: _TagHints) -> None:
        if self._current.tag == "p" or self._current.tag == tag in (
            "dd",
            "dt",
            "li",
            "td",
            "th",
        ):
            self._leave()
        self._current = self._added(tag, hints)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in HEADING_LEVELS and self._current.tag in HEADING_LEVELS:
            tag = self._current.tag
        should_close = self._open[tag] > 0
        while should_close:
            should_close = self._current.tag != tag
            self._leave()
        self._in_link = False

    def _leave(self) -> None:
        self._open[self._current.tag] -= 1
        self._current = self._current.parent


def _parse(html: str) -> tuple[list[_Block], list[_Element]]:
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        if match["tag"]:
            parser.tag(match["tag"].lower(), match["attributes"], bool(match["end"]))
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements


def _mark_boilerplate(blocks: list[_Block], elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, exempting the article's wrappers and header.

    A whole page may be wrapped in a form, or in a layout named after its sidebar. The flag is
    therefore cleared on the zone with a headline and the highest word count, and on its ancestors.
    """
    root = elements[0]
    for block in blocks:
        element, zone = block.element, block.element.zone
        zone.has_headline |= element.tag == "h1"
        zone.has_article_heading |= element.article and element.tag in HEADING_LEVELS
        zone.zone_words += block.plain_words * (element.tag not in HEADING_LEVELS)
    for element in elements[:0:-1]:
        element.parent.zone.has_headline |= (
            element.has_headline or element.tag == "main"
        )
    root_lacks_content = root.zone_words < MIN_ARTICLE_WORDS

    def is_wrapper_candidate(zone: _Element) -> bool:
        has_title = zone.has_headline or (
            root_lacks_content and zone.has_article_heading
        )
        return has_title and zone.zone_words > MIN_ARTICLE_WORDS

    wrapper = max(
        [root, *filter(is_wrapper_candidate, elements)],
        key=lambda zone: zone.zone_words,
    )
    while wrapper:
        wrapper.furniture, wrapper = False, wrapper.parent
    for element in elements[1:]:
        is_article_header = element.inner_header and element.has_headline
        element.furniture = element.parent.furniture or (
            element.furniture and not is_article_header
        )


def _headline_rank(heading: _Block) -> tuple:
    """Rank a headline candidate (lowest is best). Linked non-article headings are logos or teasers."""
    outside_article = not heading.element.article
    return (
        outside_article,
        outside_article and heading.link_density == 1,
        heading.element.tag,
    )


def _mark_article(blocks: list[_Block], elements: list[_Element]) -> bool:
    """Sum prose word counts, mark the article around the headline, and return whether one exists."""
    content = [block for block in blocks if not block.element.furniture]
    headings = [block for block in content if block.element.tag in HEADING_LEVELS]
    for block in content:
        if block.element.tag not in HEADING_LEVELS:
            block.element.container.own_prose += block.plain_words
            block.element.prose += block.plain_words
    for element in elements[:0:-1]:
        element.parent.prose += element.prose
    if not headings:
        return False
    article = min(headings, key=_headline_rank).element.container
    while (
        article.parent
        and article.prose < MIN_ARTICLE_WORDS
        and article.tag != "article"
    ):
        article = article.parent
    for element in elements:
        if element is article or element.parent and element.parent.story_depth >= 0:
            element.story_depth = element.depth - article.depth
    return True


def text_blocks(html: str) -> list[tuple]:
    """Return a ``BLOCK_TYPE`` tuple for each run of visible text between block-level tags."""
    blocks, elements = _parse(html)
    _mark_boilerplate(blocks, elements)
    has_headline = _mark_article(blocks, elements)
    has_article = any(
        block.element.article and not block.element.furniture for block in blocks
    )
    return [
        (
            block.text,
            block.words,
            block.link_density,
            HEADING_LEVELS.get(block.element.tag, 0),
            block.element.tag in STRUCTURAL_TAGS,
            block.element.furniture,
            block.element.article,
            has_article,
            block.element.container.own_prose / (elements[0].prose or 1),
            block.element.story_depth if has_headline else -2,
        )
        for block in blocks
    ]
