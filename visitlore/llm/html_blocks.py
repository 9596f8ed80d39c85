"""Parse an HTML page into text blocks, each with its tags and position in the page.

Scanning takes linear time and accepts any input, including unclosed, unmatched or truncated tags.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import groupby

BOX, OTHER = "box", "other"

# Container, block-level and inline elements.
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header hgroup html"
    " main menu nav search section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr legend li ol p pre summary"
    " table tbody td tfoot th thead tr ul".split()
)
_INLINE_TAGS = frozenset(
    "a b br code em i img small span strong sub sup time u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}
# Elements whose content is not rendered as page text. Raw text content is not parsed as markup.
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noscript|noembed|noframes"
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Tags, and class, id or role keywords, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond"
    " share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)
# Keywords that mark a heading as boilerplate, and stop words that do not indicate a topic.
_BOILERPLATE_TITLES = frozenset(
    "advertisement comments newsletter related replies reply".split()
)
_STOP_WORDS = frozenset(
    "a all and articles content for leave links more news our posts reader readers stories the this"
    " to us user".split()
)
# Keywords that mark the article container.
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_RE = re.compile("&#[0-9]{100,};?")

_MIN_MENU_LINKS = 3
_HEADING_WORDS = 30
# Maximum number of words in the author line that starts a user comment.
_SIGNATURE_WORDS = 8
_HEADINGS = frozenset({"h1", "h2", "h3"})
_SUBHEADINGS = frozenset({"h2", "h3", "h4", "h5", "h6"})
# Characters counted as one word in writing systems that do not separate words with spaces.
_MAX_WORD_LENGTH = 12


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the blocks in ``[start, stop)``.

    ``rank`` scores how likely it is to be the article: 3 for ``article``, 2 for ``main``, and 1 for
    a content keyword in its attributes. ``anchor`` holds the words of its id when the id could be a
    heading anchor and is the only reason the element is marked as boilerplate.
    """

    name: str
    parent: _Element | None
    start: int
    stop: int = 0
    rank: int = 0
    is_furniture: bool = False
    is_header: bool = False
    is_unseen: bool = False
    anchor: frozenset[str] | None = None

    def holds(self, other: _Element) -> bool:
        return self.start <= other.start and other.stop <= self.stop


@dataclass(slots=True)
class Block:
    """The text between two block tags, with the tags ``before`` it and those ``within`` it."""

    text: str = ""
    words: int = 0
    links: int = 0
    is_links: bool = False
    is_furniture: bool = False
    before: list[str] = field(default_factory=list)
    within: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Page:
    """A parsed page. ``container`` is the block range of the likely article element, if any.

    ``is_declared`` is true if the markup explicitly labels that element ``article`` or ``main``.
    """

    blocks: list[Block]
    container: range | None
    is_declared: bool


def parse_page(html: str) -> Page:
    """Parse HTML into ordered non-empty blocks, decoding entities and collapsing whitespace."""
    blocks, elements = _scan(html)
    _mark_menus(blocks)
    _apply_heading_overrides(blocks, elements)
    container = _find_article_container(blocks, elements)
    boilerplate = (
        element for element in elements if _is_boilerplate(element, container)
    )
    for i in _iter_covered_blocks(boilerplate):
        blocks[i].is_furniture = True
    if container is None or container.name != "article":
        _mark_comments(
            blocks, elements, container or _Element("", None, 0, len(blocks))
        )
    if container is None:
        return Page(blocks, None, False)
    return Page(blocks, range(container.start, container.stop), container.rank > 1)


def _scan(html: str) -> tuple[list[Block], list[_Element]]:
    """Return the text blocks and the non-empty block-level elements, in start tag order."""
    blocks, elements, stack, n_open = [], [], [], Counter()
    block, text_parts, link_parts, n_hidden, pos = Block(), [], [], 0, 0
    # Inline boilerplate, such as a share link, is dropped only if its block has no other text.
    inline_boilerplate, has_content = None, False

    def append_text(text: str) -> None:
        nonlocal has_content
        if text and not n_hidden:
            text_parts.append(text := _decode_entities(text))
            if n_open["a"]:
                link_parts.append(text)
            if (
                not inline_boilerplate
                or n_open["pre"]
                or n_open["code"]
                or n_open["h1"]
            ):
                has_content |= not text.isspace()

    def flush_block() -> None:
        nonlocal block, inline_boilerplate, has_content
        if words := "".join(text_parts).split():
            block.text, block.is_furniture = " ".join(words), not has_content
            block.words = max(len(words), len(block.text) // _MAX_WORD_LENGTH)
            if link_parts:
                block.is_links = _count_alphanumeric(
                    "".join(link_parts)
                ) >= 0.8 * _count_alphanumeric(block.text)
            blocks.append(block)
            block = Block()
        else:
            block.before += block.within
            block.within, block.links = [], 0
        text_parts.clear()
        link_parts.clear()
        inline_boilerplate, has_content = None, False

    def close_element(name: str) -> None:
        nonlocal n_hidden, inline_boilerplate
        while stack:
            closed = stack.pop()
            closed.stop, n_hidden = len(blocks), n_hidden - closed.is_unseen
            n_open[closed.name] -= 1
            if closed is inline_boilerplate:
                inline_boilerplate = None
            if closed.name == name:
                break

    for markup in _MARKUP_RE.finditer(html):
        append_text(html[pos : markup.start()])
        pos = markup.end()
        if not (name := (markup["name"] or "").lower()):
            continue
        # Classify custom elements by their tag name, e.g. <cookie-banner>.
        if "-" in name and not _words(name).isdisjoint(_BOILERPLATE_WORDS):
            name = "aside"
        if is_block := name in _BLOCK_TAGS:
            flush_block()
            block.before.append(
                markup["closing"] + (BOX if name in _CONTAINER_TAGS else name)
            )
        elif not n_hidden:
            block.within.append(name if name in _INLINE_TAGS else OTHER)
            append_text(" " if name == "br" else "")

        if markup["closing"]:
            if n_open[name]:
                close_element(name)
        elif name not in _VOID_TAGS and (
            is_block or not markup["attributes"].endswith("/")
        ):
            if name == "a" and n_open[name]:
                close_element(name)
            while stack and name in _IMPLICITLY_CLOSED_BY.get(stack[-1].name, ()):
                close_element(stack[-1].name)
            classification = _classify_element(name, markup["attributes"])
            stack.append(
                _Element(
                    name, stack[-1] if stack else None, len(blocks), 0, *classification
                )
            )
            n_open[name] += 1
            n_hidden += stack[-1].is_unseen
            block.links += name == "a"
            if is_block:
                elements.append(stack[-1])
            elif stack[-1].is_furniture:
                inline_boilerplate = inline_boilerplate or stack[-1]
    append_text(html[pos:])
    flush_block()
    close_element("")
    return blocks, [element for element in elements if element.start < element.stop]


@lru_cache(maxsize=1_024)
def _classify_element(name: str, attributes: str) -> tuple:
    """Classify a start tag, returning the ``_Element`` fields from ``rank`` onward."""
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    type_words = _words(
        " ".join(attrs.get(key, "") for key in ("class", "role", "itemprop"))
    )
    id_words = _words(attrs.get("id", ""))
    label_words = _words(attrs.get("aria-label", ""))
    if not _has_topic_words(label_words):
        type_words |= label_words & _BOILERPLATE_WORDS
    words = type_words | id_words
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    is_boilerplate_type = name in _BOILERPLATE_TAGS or not type_words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    is_boilerplate = is_boilerplate_type or not id_words.isdisjoint(_BOILERPLATE_WORDS)
    if name in ("html", "body"):
        return 0, False, False, False
    if name not in _BLOCK_TAGS:
        return 0, is_boilerplate, False, is_hidden or name in _NON_TEXT_TAGS
    rank = max(
        {"article": 3, "main": 2}.get(role, 0) for role in (name, attrs.get("role"))
    )
    if not rank and name in _CONTAINER_TAGS and not is_boilerplate:
        rank = int(not words.isdisjoint(_CONTENT_WORDS))
    anchor = (
        id_words
        if is_boilerplate and not is_boilerplate_type and _has_topic_words(id_words)
        else None
    )
    return (
        rank,
        is_boilerplate,
        name == "header" or "header" in words,
        is_hidden,
        anchor,
    )


def _words(text: str) -> frozenset[str]:
    return frozenset(
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", text).lower())
    )


def _has_topic_words(words: frozenset[str]) -> bool:
    return bool(words - _BOILERPLATE_WORDS - _STOP_WORDS)


def _apply_heading_overrides(blocks: list[Block], elements: list[_Element]) -> None:
    """Override a section's attribute-based classification using its opening heading.

    "3 Comments" marks it as boilerplate. "Side effects" keeps it if its id is just the heading slug.
    """
    for heading in elements:
        if (
            heading.name not in _SUBHEADINGS
            or blocks[heading.start].words > _HEADING_WORDS
        ):
            continue
        section = heading.parent
        words = _words(blocks[heading.start].text)
        starts_section = (
            section
            and section.start == heading.start
            and section.name in ("div", "section")
        )
        for element in (heading, section) if starts_section else (heading,):
            element.is_furniture &= element.anchor != words
        if (
            starts_section
            and not section.rank
            and words & _BOILERPLATE_TITLES
            and not _has_topic_words(words)
        ):
            section.is_furniture = True


def _find_article_container(
    blocks: list[Block], elements: list[_Element]
) -> _Element | None:
    """Find the element marked as the article, or else the one enclosing the headline and its text.

    Comments and teasers often use ``article`` too, so a candidate without the headline must contain
    enough of the page's prose. One inside boilerplate qualifies only if the page has little else.
    """
    boilerplate_indices = set(
        _iter_covered_blocks(element for element in elements if element.is_furniture)
    )
    headline_indices = {element.start for element in elements if element.name == "h1"}
    cum_prose = [0]
    cum_content = [0]
    cum_headlines = [0]
    for i, block in enumerate(blocks):
        n_words = 0 if block.is_links or i in headline_indices else block.words
        cum_prose.append(cum_prose[-1] + n_words)
        cum_content.append(
            cum_content[-1] + (0 if i in boilerplate_indices else n_words)
        )
        cum_headlines.append(cum_headlines[-1] + (i in headline_indices))

    def score_candidate(element: _Element) -> tuple | None:
        has_headline = cum_headlines[element.stop] > cum_headlines[element.start]
        content_words = cum_content[element.stop] - cum_content[element.start]
        prose_words = cum_prose[element.stop] - cum_prose[element.start]
        # A form or a misleadingly named element may wrap the article along with most of the page.
        if (
            has_headline
            and not content_words
            and (element.rank > 1 or 2 * prose_words > cum_prose[-1])
        ):
            content_words = prose_words
        if element.rank > 1 and (has_headline or 4 * content_words > cum_content[-1]):
            return element.rank, has_headline, content_words
        if element.rank and not content_words and prose_words > 4 * cum_content[-1]:
            return 0, element.rank, prose_words
        size = element.stop - element.start
        if (
            (element.name in _CONTAINER_TAGS or element.name == "td")
            and size < len(blocks)
            and not element.is_header
        ):
            if (
                has_headline
                and 8 * content_words > cum_content[-1]
                or element.rank
                and 2 * content_words > cum_content[-1]
            ):
                return 1, has_headline, -size
        return None

    candidates = (
        (score, element) for element in elements if (score := score_candidate(element))
    )
    return max(candidates, key=lambda pair: pair[0], default=(None, None))[1]


def _is_boilerplate(element: _Element, container: _Element | None) -> bool:
    """Return whether an element is boilerplate, given the article container.

    Elements enclosing the container never are. Inside it, a header counts as content, and an
    article nested in an article counts as a user comment.
    """
    if container and element.holds(container):
        return False
    if container and container.holds(element):
        return element.is_furniture or element.name == container.name == "article"
    return element.is_furniture or element.is_header


def _mark_menus(blocks: list[Block]) -> None:
    """Mark runs of consecutive links as menu boilerplate, regardless of their markup."""
    for is_links, run in groupby(blocks, lambda block: block.is_links):
        link_blocks = [block for block in run if block.links]
        if is_links and sum(block.links for block in link_blocks) >= _MIN_MENU_LINKS:
            for block in link_blocks:
                block.is_furniture = True


def _mark_comments(
    blocks: list[Block], elements: list[_Element], container: _Element
) -> None:
    """Mark user comments: same-tag siblings after the prose, each starting with an author line."""

    def is_prose(block: Block) -> bool:
        return block.words > _SIGNATURE_WORDS and not block.is_furniture

    siblings = defaultdict(list)
    for element in filter(container.holds, elements):
        first = blocks[element.start]
        has_author_line = first.words <= _SIGNATURE_WORDS and _HEADINGS.isdisjoint(
            first.before
        )
        if (
            has_author_line
            and element.stop - element.start > 1
            and element.name in ("div", "article", "li")
        ):
            siblings[element.parent, element.name].append(element)
    prose_indices = [
        i for i in range(container.start, container.stop) if is_prose(blocks[i])
    ]
    for first, *others in siblings.values() if prose_indices else ():
        if (
            others
            and prose_indices[0] < first.start <= prose_indices[-1] < others[-1].stop
        ):
            has_title = (
                first.parent
                and first.parent.start == first.start - 1 > prose_indices[0]
            )
            for block in blocks[first.start - bool(has_title) : container.stop]:
                block.is_furniture = True
            return


def _iter_covered_blocks(elements: Iterable[_Element]) -> Iterator[int]:
    """Yield the distinct block indices covered by ``elements``, which must be sorted by start."""
    max_stop = 0
    for element in elements:
        yield from range(max(max_stop, element.start), element.stop)
        max_stop = max(max_stop, element.stop)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing oversized numeric references with U+FFFD.

    Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
    """
    return unescape(_OVERSIZED_CHARREF_RE.sub("\ufffd", text)) if "&" in text else text


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))
