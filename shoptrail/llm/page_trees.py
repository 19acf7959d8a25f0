"""Parse HTML into a tree of block elements, each classified by its tag, role, class and id."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu
    nav ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords that indicate boilerplate, likely boilerplate, a header and content, respectively.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus gdpr newsletter pagination popup promo related replies reply share sponsor
    sponsored""".split()
)
_UNLIKELY_CONTENT_WORDS = frozenset(
    "aside foot footer menu modal nav navbar navigation notice pager sidebar social subscribe toolbar widget".split()
)
_HEADER_WORDS = frozenset("banner header masthead".split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Start tag -> (open tags it implicitly closes, other than <p>; scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}


class ElementCategory(Enum):
    """Heuristic classification of an element, from main content to boilerplate (``FURNITURE``)."""

    ARTICLE = auto()
    CONTENT = auto()
    PLAIN = auto()
    HEADER = auto()
    DOUBTFUL = auto()
    FURNITURE = auto()


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Once scored, its counts include those of its descendants."""

    tag: str
    parent: "Element | None"
    standing: ElementCategory = ElementCategory.PLAIN
    classes: str | None = None
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_share(self) -> float:
        return min(self.link_chars / max(self.chars, 1), 1.0)

    @property
    def is_suspect(self) -> bool:
        return self.standing in (
            ElementCategory.HEADER,
            ElementCategory.DOUBTFUL,
            ElementCategory.FURNITURE,
        )


class Block(NamedTuple):
    """Whitespace-normalized ``text`` directly inside an ``element``, with the innermost tag of each text fragment."""

    element: Element
    text: str
    tags: frozenset[str]


class PageTree(HTMLParser):
    """A parsed page: its ``title``, block ``elements`` (parents first) and text ``blocks`` in document order.

    Skips hidden elements and those with a boilerplate tag or role. Malformed HTML is repaired much as in a browser.
    """

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.elements = [Element("html", None)]
        self.blocks: list[Block] = []
        # Stack of open tags, each with the element that receives its text, or None inside boilerplate.
        self._open: list[tuple[str, Element | None]] = [("", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._text_tags: set[str] = set()
        self._anchor_is_link = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS:
            self.handle_data(" " * (tag == "br"))
            return
        if tag == "a":
            self._anchor_is_link = not attrs or any(
                name not in ("name", "id") for name, _ in attrs
            )
        self._open.append((tag, self._enter(tag, dict(attrs))))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        tag, element = self._open[-1]
        if element:
            self._text.append(data)
            self._text_tags.add(tag)
            if self._open_tags["a"] and self._anchor_is_link:
                element.link_chars += len(_normalize_whitespace(data))
        elif tag == "title" and not self.title and not self._open_tags["svg"]:
            self.title = _normalize_whitespace(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Flush the remaining text, discarding any truncated tag or comment at the end of the page."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> Element | None:
        parent = self._open[-1][1]
        if (
            parent is None
            or tag in _BOILERPLATE_TAGS
            or attrs
            and _is_hidden_or_boilerplate(attrs)
        ):
            return None
        # Ignore classes inside code blocks, where they are used for syntax highlighting.
        use_attrs = attrs and not self._open_tags["pre"] and not self._open_tags["code"]
        words = _extract_class_and_id_words(attrs) if use_attrs else frozenset()
        if tag not in _BLOCK_TAGS:
            return None if words & _BOILERPLATE_WORDS else parent
        effective_tag = (
            attrs["role"] if attrs.get("role") in ("article", "main") else tag
        )
        element = Element(
            effective_tag,
            parent,
            _classify_element(effective_tag, words),
            attrs.get("class"),
        )
        parent.children.append(element)
        self.elements.append(element)
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def _close_implied(self, tags_to_close: set[str], limits: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags_to_close):
            innermost_tag = next(
                tag
                for tag, _ in reversed(self._open)
                if tag in tags_to_close or tag in limits
            )
            if innermost_tag in tags_to_close:
                self._close(innermost_tag)

    def _end_block(self) -> None:
        if self._text and (text := _normalize_whitespace("".join(self._text))):
            element = next(element for _, element in reversed(self._open) if element)
            element.chars += len(text)
            self.blocks.append(Block(element, text, frozenset(self._text_tags)))
        self._text.clear()
        self._text_tags.clear()


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _classify_element(tag: str, words: frozenset[str]) -> ElementCategory:
    if words & _BOILERPLATE_WORDS:
        return ElementCategory.FURNITURE
    if tag in ("article", "main"):
        return ElementCategory.ARTICLE
    if tag == "header" or words & _HEADER_WORDS and tag not in HEADING_TAGS:
        return ElementCategory.HEADER
    if tag == "form" or words & _UNLIKELY_CONTENT_WORDS:
        return ElementCategory.DOUBTFUL
    return ElementCategory.CONTENT if words & _CONTENT_WORDS else ElementCategory.PLAIN


def _extract_class_and_id_words(attrs: dict[str, str | None]) -> frozenset[str]:
    """Split an element's class and id into words, skipping names like ``has-sidebar`` that describe its context."""
    if "class" not in attrs and "id" not in attrs:
        return frozenset()
    names = re.sub(
        r"(?<![A-Za-z])(?:has|with|no|category|tag)[-_]\S*",
        "",
        f"{attrs.get('class')} {attrs.get('id')}",
    )
    return frozenset(
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    )


def _is_hidden_or_boilerplate(attrs: dict[str, str | None]) -> bool:
    is_css_hidden = re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden",
        attrs.get("style") or "",
        re.IGNORECASE,
    )
    is_hidden = (
        "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(is_css_hidden)
    )
    return is_hidden or attrs.get("role") in _BOILERPLATE_ROLES
