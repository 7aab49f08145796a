"""Tokenize HTML into tags and text runs, each labelled with its page zone.

The zones are ``article`` (inside the strongest content landmark), ``outside`` (outside that landmark),
``furniture`` (boilerplate such as menus, ads and comments) and ``inset`` (boilerplate within the
content). On pages without a landmark, the element whose direct paragraphs contain the most words is
``plain`` and the rest is ``margin``. Any input is accepted, including malformed HTML.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

WORDS, LINK_WORDS = "#words", "#link"
BOILERPLATE_ZONES = ("furniture", "inset")

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript noframes iframe template svg".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr picture source button input label".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select label object canvas".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar topbar skip "
    "header masthead footer foot contentinfo copyright legal sidebar side aside rail widget complementary "
    "comment comments reply replies respond discussion disqus related recommended popular trending teaser "
    "share sharing social tags cookie cookies consent gdpr notice alert popup modal dialog "
    "newsletter subscribe signup login search".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_QUALIFIERS = frozenset("has with without no is tag category".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_BODY_NAMES = frozenset("body content text".split())
_MAIN_NAMES = frozenset("main content primary".split())
_MAIN, _ARTICLE = 1, 2


class Token(NamedTuple):
    """A tag, or a run of ``weight`` words whose ``kind`` is ``WORDS`` or ``LINK_WORDS``."""

    zone: str
    kind: str
    weight: int
    block: int
    text: str


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: Self | None
    furniture: bool = False
    landmark: int = 0
    linked: bool = False
    words: int = 0
    prose: int = 0
    holds_title: bool = False
    holds_main: bool = False
    has_breaks: bool = False
    zone: str = "plain"


def tokenize(page: str) -> list[Token]:
    """Return the page's tokens in document order. Tokens with the same ``block`` form one line of text."""
    elements = [_Element("", None)]
    raw_tokens = list(_walk(page.removeprefix("\ufeff"), elements))
    _assign_zones(elements)
    return [Token(element.zone, *fields) for element, *fields in raw_tokens]


def _lex(page: str) -> Iterator[tuple[str, bool, str]]:
    """Yield ``(name, is_end_tag, attributes)`` for tags and ``("", False, text)`` for text nodes."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            yield "", False, page[pos : match.start()]
        pos = match.end()
        slash, name, attributes = match.groups("")
        name = name.lower()
        if name in _RAW_TEXT_END:
            pos = (
                pos
                if slash or attributes.endswith("/")
                else _RAW_TEXT_END[name].search(page, pos).end()
            )
        elif name:
            yield name, bool(slash), attributes
    if pos < len(page):
        yield "", False, page[pos:]


def _walk(
    page: str, elements: list[_Element]
) -> Iterator[tuple[_Element, str, int, int, str]]:
    """Yield each token with its element, appending new elements to ``elements`` and closing unclosed tags."""
    current = elements[0]
    open_tag_counts = Counter()
    block = 0
    for name, is_end_tag, content in _lex(page):
        if not name:
            text = _unescape_html(content)
            word_count = len(text.split())
            current.words += word_count
            current.prose += 0 if current.linked else word_count
            yield current, (
                LINK_WORDS if current.linked else WORDS
            ), word_count, block, text
            continue
        block += name not in _INLINE_TAGS
        if is_end_tag:
            while open_tag_counts[name]:
                closed, current = current, current.parent
                open_tag_counts[closed.name] -= 1
                if closed.name == name:
                    yield closed, name, 1, block, ""
                    break
            continue
        while _closes_implicitly(current, name, open_tag_counts):
            open_tag_counts[current.name] -= 1
            current = current.parent
        if name in _VOID_TAGS:
            current.has_breaks |= name == "br"
            yield current, name, 1, block, ""
        else:
            is_link = (
                name == "a"
                and "href" in content.lower()
                and current.name not in _HEADING_TAGS
            )
            current = _Element(
                name,
                current,
                *_get_content_hints(name, content),
                linked=current.linked or is_link,
            )
            elements.append(current)
            open_tag_counts[name] += 1
            yield current, name, 1, block, ""


def _closes_implicitly(
    current: _Element, start_tag: str, open_tag_counts: Counter
) -> bool:
    if start_tag in _INLINE_TAGS or start_tag in _VOID_TAGS:
        return False
    return open_tag_counts["p"] > 0 or current.name in _CLOSED_BY_SIBLING.get(
        start_tag, ()
    )


def _unescape_html(text: str) -> str:
    """Decode HTML entities. Return the text unchanged if a numeric reference exceeds the ``int`` digit limit."""
    try:
        return html.unescape(text)
    except ValueError:
        return text


def _get_content_hints(name: str, attributes: str) -> tuple[bool, int]:
    """Return a start tag's boilerplate flag and content landmark strength.

    Heading IDs are ignored because they are derived from the heading text, e.g. "related-work".
    """
    is_boilerplate = name in _BOILERPLATE_TAGS
    landmark = {"article": _ARTICLE, "main": _MAIN}.get(name, 0)
    if not attributes or name in ("html", "body"):
        return is_boilerplate, landmark
    for key, *value_groups in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key == "id" and name in _HEADING_TAGS:
            continue
        is_boilerplate |= (
            key == "hidden" or key == "style" and bool(_HIDDEN_STYLE.search(value))
        )
        for label in (
            value.split()
            if key in ("class", "id", "role", "itemprop") and name not in _INLINE_TAGS
            else ()
        ):
            parts = {part.lower() for part in _NAME_PARTS.findall(label)}
            if parts & _QUALIFIERS:
                continue
            is_boilerplate |= bool(parts & _BOILERPLATE_NAMES)
            if (
                parts & _ARTICLE_NAMES
                and parts <= _ARTICLE_NAMES | _BODY_NAMES | _MAIN_NAMES
            ):
                landmark = _ARTICLE
            elif parts and parts <= _MAIN_NAMES:
                landmark = max(landmark, _MAIN)
    return is_boilerplate, landmark


def _assign_zones(elements: list[_Element]) -> None:
    """Propagate content hints down the tree and assign each element a zone.

    An element's own boilerplate hint is ignored if it wraps the page's main content.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.holds_title |= element.holds_title or element.name == "h1"
        element.parent.holds_main |= element.holds_main or element.name == "main"
    for element in descendants:
        parent = element.parent
        is_page_wrapper = (
            element.holds_title
            and 2 * element.words > root.words
            and element.name != "header"
        )
        is_headline = (
            element.name == "h1" and parent.landmark and not parent.parent.furniture
        )
        element.furniture = (
            element.furniture
            and not (is_page_wrapper or element.holds_main)
            or parent.furniture
            and not is_headline
        )
        element.landmark = (
            parent.landmark
            if element.furniture
            else max(element.landmark, parent.landmark)
        )

    densest, paragraph_word_count = _find_densest_element(elements)
    _demote_secondary_articles(descendants, densest, paragraph_word_count)
    best_landmark = max(
        (
            element.landmark
            for element in descendants
            if element.words and not element.furniture
        ),
        default=0,
    )
    for element in elements:
        if best_landmark:
            in_content = (
                element.landmark == best_landmark
                or element.name == "h1"
                and element.landmark
            )
        else:
            in_content = (
                element is densest
                or element is not root
                and element.parent.zone in ("plain", "inset")
            )
        if in_content:
            element.zone = (
                "inset"
                if element.furniture
                else "article" if best_landmark else "plain"
            )
        else:
            element.zone = (
                "furniture"
                if element.furniture
                else "outside" if best_landmark else "margin"
            )


def _demote_secondary_articles(
    elements: list[_Element], densest: _Element, paragraph_word_count: int
) -> None:
    """Mark articles without a headline as boilerplate (teasers or comments) if the densest text has one.

    Articles at least twice as long as that text are kept, since it may be only their introduction.
    """
    ancestors, ancestor = set(), densest
    while ancestor:
        ancestors.add(ancestor)
        ancestor = ancestor.parent
    if not any(
        element.holds_title
        for element in ancestors
        if element is densest or element.name == "article"
    ):
        return
    demoted = set()
    for element in elements:
        is_secondary = (
            element.name == "article"
            and element not in ancestors
            and not element.holds_title
        )
        if (
            is_secondary
            and element.words < 2 * paragraph_word_count
            or element.parent in demoted
        ):
            demoted.add(element)
            element.furniture, element.landmark = True, element.parent.landmark


def _find_densest_element(elements: list[_Element]) -> tuple[_Element, int]:
    """Return the element with the most words in its direct paragraphs, and that word count.

    Elements containing the headline get double weight in the ranking.
    """
    paragraph_word_counts = Counter()
    for element in reversed(elements):
        if element.furniture:
            continue
        if element.name in _INLINE_TAGS:
            element.parent.prose += element.prose
        elif element.parent is None or element.has_breaks and element.name != "p":
            paragraph_word_counts[element] += element.prose
        else:
            paragraph_word_counts[element.parent] += element.prose
    densest = max(
        elements,
        key=lambda element: paragraph_word_counts[element] * (1 + element.holds_title),
    )
    return densest, paragraph_word_counts[densest]
