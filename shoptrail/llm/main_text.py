"""Extract the main article from a web page by scoring its DOM tree.

Elements classified as boilerplate by tag, role, class or structure are excluded. Each remaining paragraph is scored by
length and comma count, and its score propagates to its ancestors with decreasing weight. Container scores are penalized
by link density. The article is the highest-scoring container plus any siblings that appear to continue it.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.page_trees import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    PageTree,
    ElementCategory,
)
from shoptrail.llm.tasks import apply_text_udf

# Body text elements propagate their scores but are not candidates for the article container.
_PROSE_TAGS = PARAGRAPH_TAGS | set("blockquote dl figure hgroup ol ul".split())
_TABLE_TAGS = frozenset("tbody td tfoot th thead tr".split())

# The fraction of a paragraph's score added to its container, to that container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_FACTOR, _DOUBTFUL_FACTOR = 3.0, 0.02
_SIBLING_SHARE, _PROSE_CHARS = 0.2, 80
_MAX_LINK_SHARE, _PROSE_LINK_SHARE = 0.5, 0.25

# Comment thread detection (English, German, Spanish and French): bylines, minimum number of similar posts, headings.
_BYLINE = re.compile(
    r"\d[-./]\d\d?[-./]\d|\d:\d\d|\b(?:ago|said|says|wrote|schrieb|sagt|dijo|dice|dit|écrit)\b"
)
_MIN_THREAD_POSTS = 3
_THREAD_HEADING = re.compile(
    r"[\d ]*(?:(?:reader |user )?comments?|responses|replies|leave a \w+|kommentare|comentarios|commentaires)[\d ():]*",
    re.IGNORECASE,
)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``extract_article_text`` to each full ``html`` document.

    Null pages, empty pages and pages without an article yield an empty string. Rows are processed independently, so
    duplicate rows get identical results and empty input produces empty output. An existing ``text`` column is
    replaced, and all other columns pass through.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html or "") for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages_df.withColumn("text", apply_text_udf(extract_batch, "string", "html"))


def extract_article_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed.

    Malformed HTML is repaired much as in a browser. If containers tie on score, the first one is selected.
    """
    page = PageTree(html)
    headline, matches_title = _find_headline(page)
    _unflag_article_wrappers(page, headline, matches_title)
    _mark_comment_threads(page, set(_iter_self_and_ancestors(headline)))
    scores = _scores(page, headline)
    best = max(scores, key=scores.get)
    if not scores[best]:
        return ""
    article_elements = _select_article_elements(best, scores, headline)
    for element in page.elements:
        if element.children and element in article_elements:
            article_elements.update(_remove_boilerplate(element.children))
    return "\n".join(
        block.text for block in page.blocks if block.element in article_elements
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element followed by its ancestors, up to the root."""
    while element:
        yield element
        element = element.parent


def _find_headline(page: PageTree) -> tuple[Element | None, bool]:
    """Return the headline element, if any, and whether it matches the page title.

    Prefer the longest ``h1`` or ``h2`` whose text appears in the title, and fall back to the last ``h1``.
    """
    headings = [
        block for block in reversed(page.blocks) if block.element.tag in ("h1", "h2")
    ]
    if title_matches := [block for block in headings if block.text in page.title]:
        return (
            max(
                title_matches,
                key=lambda block: (len(block.text), block.element.tag == "h1"),
            ).element,
            True,
        )
    return (
        next((block.element for block in headings if block.element.tag == "h1"), None),
        False,
    )


def _unflag_article_wrappers(
    page: PageTree, headline: Element | None, matches_title: bool
) -> None:
    """Reclassify article wrappers flagged as boilerplate because of names such as ``ad-free`` or ``entry-header``."""
    non_link_chars = {
        element: element.chars - element.link_chars for element in page.elements
    }
    for element in reversed(page.elements[1:]):
        non_link_chars[element.parent] += non_link_chars[element]
    headline_path = list(_iter_self_and_ancestors(headline))
    wrappers = [
        *_iter_self_and_ancestors(
            next((element for element in page.elements if element.tag == "main"), None)
        ),
        *_iter_self_and_ancestors(
            next(
                (element for element in headline_path if element.tag == "article"), None
            )
        ),
        *_iter_article_headers(page),
    ]
    for element in headline_path:
        if element.standing is ElementCategory.HEADER:
            is_wrapper = matches_title and element.parent.standing in (
                ElementCategory.ARTICLE,
                ElementCategory.CONTENT,
            )
        else:
            is_wrapper = 2 * non_link_chars[element] > non_link_chars[page.elements[0]]
        if is_wrapper:
            wrappers.append(element)
    for element in wrappers:
        if element.is_suspect:
            element.standing = (
                ElementCategory.ARTICLE
                if element.tag in ("article", "main")
                else ElementCategory.PLAIN
            )


def _iter_article_headers(page: PageTree) -> Iterator[Element]:
    """Yield headers nested in articles, which hold the article title rather than the site title."""
    article_elements = set()
    for element in page.elements:
        if element.tag == "article" or element.parent in article_elements:
            article_elements.add(element)
            if element.tag == "header" and element.standing is ElementCategory.HEADER:
                yield element


def _mark_comment_threads(page: PageTree, headline_path: set[Element]) -> None:
    """Flag comment threads that can't be identified by name, using their heading or similar siblings with bylines."""
    first_blocks: dict[Element, Block] = {}
    for block in page.blocks:
        for element in _iter_self_and_ancestors(block.element):
            if first_blocks.setdefault(element, block) is not block:
                break
    sibling_groups = defaultdict(list)
    for element, first_block in first_blocks.items():
        if (
            element.parent
            and element.children
            and element not in headline_path
            and element.tag not in _TABLE_TAGS
        ):
            sibling_groups[element.parent, element.tag, element.classes].append(element)
            if first_block.element.tag in HEADING_TAGS and _THREAD_HEADING.fullmatch(
                first_block.text
            ):
                element.standing = ElementCategory.FURNITURE
    for posts in sibling_groups.values():
        if len(posts) >= _MIN_THREAD_POSTS and all(
            _is_byline(first_blocks[post]) for post in posts
        ):
            for post in (post for post in posts if not post.is_suspect):
                post.standing = ElementCategory.DOUBTFUL


def _is_byline(block: Block) -> bool:
    is_label = (
        len(block.text) < _PROSE_CHARS
        and block.text[-1] not in ".!?"
        and block.element.tag not in HEADING_TAGS
    )
    return is_label and bool(
        block.tags & {"time", "cite"}
        or block.tags == {"a"}
        or _BYLINE.search(block.text)
    )


def _scores(page: PageTree, headline: Element | None) -> dict[Element, float]:
    """Propagate character counts and scores up the tree, then weight each score by category and link density."""
    for element in reversed(page.elements[1:]):
        if not element.is_suspect:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
    multipliers, containers = {None: 1.0}, {}
    for element in page.elements:
        multipliers[element] = _get_score_multiplier(
            element.standing, min(multipliers[element.parent], 1.0)
        )
        is_prose = element.tag in _PROSE_TAGS and not element.is_suspect
        containers[element] = containers[element.parent] if is_prose else element

    headline_container_score = 0.0
    for block in page.blocks:
        score = (
            min(len(block.text) / 25, 1)
            + min(len(block.text) / 100, 3)
            + sum(map(block.text.count, ",，、،"))
        )
        score *= 1 - block.element.link_share
        headline_container_score += score * (
            containers[block.element] is containers.get(headline)
        )
        for element, weight in zip(
            _iter_self_and_ancestors(containers[block.element]),
            _ANCESTOR_WEIGHTS,
            strict=False,
        ):
            element.points += score * weight
            if element.is_suspect:
                break
    weighted_scores = {
        element: element.points * multipliers[element] for element in page.elements
    }
    # Paragraphs in the headline's container get the same boost that a content class name would give them.
    if (
        headline
        and (headline_container := containers[headline]).standing
        is ElementCategory.PLAIN
    ):
        weighted_scores[headline_container] += (
            headline_container_score
            * multipliers[headline_container]
            * (_CONTENT_FACTOR - 1)
        )
    return {
        element: score and score * (1 - element.link_share)
        for element, score in weighted_scores.items()
    }


def _get_score_multiplier(category: ElementCategory, parent_multiplier: float) -> float:
    """Return an element's score multiplier. Descendants inherit penalties, but articles only inherit a zero."""
    match category:
        case ElementCategory.ARTICLE:
            return _CONTENT_FACTOR * (parent_multiplier > 0)
        case ElementCategory.CONTENT:
            return _CONTENT_FACTOR * parent_multiplier
        case ElementCategory.PLAIN:
            return parent_multiplier
        case ElementCategory.FURNITURE:
            return 0.0
    return _DOUBTFUL_FACTOR * parent_multiplier


def _select_article_elements(
    best: Element, scores: dict[Element, float], headline: Element | None
) -> set[Element]:
    """Select the best container, the siblings that continue it, and the body text and headings leading up to them."""
    selected, min_score = {best}, scores[best] * _SIBLING_SHARE
    if best.standing is ElementCategory.PLAIN:
        min_score = min(min_score, best.points * (1 - best.link_share) * _SIBLING_SHARE)
    for element in _iter_self_and_ancestors(best):
        if element.tag == "article":
            return selected | {element}
        if element.is_suspect:
            break
    # Move up through wrappers that add no text, since the relevant siblings are those of the outermost one.
    while (
        best.parent
        and best.parent.chars == best.chars
        and not best.is_suspect
        and best.tag != "main"
    ):
        best = best.parent
    if (
        not best.parent
        or best.tag == "main"
        or best not in (siblings := _remove_boilerplate(best.parent.children))
    ):
        return selected

    def is_continuation(sibling: Element) -> bool:
        is_prose = sibling.tag == "p" and sibling.link_share < _PROSE_LINK_SHARE
        is_similar = bool(best.classes) and (sibling.tag, sibling.classes) == (
            best.tag,
            best.classes,
        )
        return (
            sibling is best
            or is_similar
            or sibling.chars >= _PROSE_CHARS
            and (is_prose or scores[sibling] >= min_score)
        )

    match_indices = [
        i for i, sibling in enumerate(siblings) if is_continuation(sibling)
    ]
    start = (
        siblings.index(headline)
        if headline in siblings[: match_indices[0]]
        else match_indices[0]
    )
    while start and siblings[start - 1].tag in (*HEADING_TAGS, "header"):
        start -= 1
    intervening = (
        sibling
        for sibling in siblings[start : match_indices[-1]]
        if sibling.tag in (*_PROSE_TAGS, "table", "header")
    )
    return selected | {*intervening, *(siblings[i] for i in match_indices)}


def _remove_boilerplate(siblings: list[Element]) -> list[Element]:
    """Filter out empty elements, suspected boilerplate, and link lists along with their headings."""
    content_elements = []
    is_section_empty = True
    has_links = False
    for element in reversed(
        [sibling for sibling in siblings if sibling.chars and not sibling.is_suspect]
    ):
        is_cell = (
            element.tag == "tr"
            or element.tag in _TABLE_TAGS
            and element.chars < _PROSE_CHARS
        )
        if element.tag in HEADING_TAGS:
            content_elements += [element] * (
                element.tag == "h1" or not (is_section_empty and has_links)
            )
            is_section_empty, has_links = True, False
        elif (
            element.tag in PARAGRAPH_TAGS
            or element.link_share <= _MAX_LINK_SHARE
            or is_cell
            and _is_in_data_table(element)
        ):
            content_elements.append(element)
            is_section_empty = False
        else:
            has_links = True
    return content_elements[::-1]


def _is_in_data_table(element: Element) -> bool:
    """Return whether a row or cell belongs to a data table, whose rows have several plain-text cells."""
    cells = (element if element.tag == "tr" else element.parent).children
    return len(cells) > 1 and not any(
        cell.children or cell.chars >= _PROSE_CHARS for cell in (*cells[:2], cells[-1])
    )
