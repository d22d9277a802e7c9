"""Main text extraction from HTML pages using composite text density.

Implements Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An element's
density is its characters per tag, penalized by the share of them that are links. The container with
the highest sum of child densities is the main content container. The minimum density on the path
from that container to the body is the threshold for including other content.

Density alone cannot distinguish an article from an equally text-heavy ad or user comment, so
boilerplate identified by the markup is removed first, and an explicitly tagged article is kept whole.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from cellferry.llm.batches import with_computed_columns, to_valid_utf8
from cellferry.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, Page

# Tags and ARIA roles that never contain main text.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Keywords in a class or id that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar social sponsor sponsored subscribe widget".split()
)

# Classes with these prefixes describe the surrounding layout, not the element itself.
_LAYOUT_PREFIXES = frozenset("has no with without category tag".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Block tags that are part of the text itself rather than content containers.
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table thead tbody tfoot tr th".split()
)

# A block whose share of link characters exceeds this is treated as a link list.
_MAX_LINK_SHARE = 0.8


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, notices, ads and comments.

    Character references are decoded, blocks are concatenated in document order, and whitespace is
    collapsed to single spaces. An existing ``text`` column is replaced. The whole page is parsed,
    however long, deeply nested or malformed. Null or empty pages, and pages without main text, yield
    an empty string. The result depends only on the HTML, so null ids and duplicate rows need no
    special handling. Density ties resolve to the outer container. Empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": [main_text(html or "") for html in html_batch.to_pylist()]}

    return with_computed_columns(
        pages, to_valid_utf8(html_column), extract_batch, "text string"
    )


def main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = Page(html)
    elements = _remove_boilerplate(page.elements)
    _aggregate_subtree_stats(elements)
    selected = _select_content_roots(elements)
    for element in elements[1:]:
        if element.parent in selected and not _is_link_list(element):
            selected.add(element)
    return " ".join(
        "".join(
            text for parent, text in page.texts if parent is None or parent in selected
        ).split()
    )


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Return the elements outside boilerplate subtrees, in document order.

    Elements that enclose the page's explicitly tagged content are kept as wrappers, even if they
    are forms or have a boilerplate class or id.
    """
    wrappers, inside_content = set(), set()
    for element in elements:
        if element.tag in ("article", "main") or element.parent in inside_content:
            inside_content.add(element)
    for element in reversed(elements):
        if (
            element in wrappers
            or element.tag == "main"
            or (element.tag == "h1" and element in inside_content)
        ):
            wrappers.update((element, element.parent))
    headline = next(
        (element for element in elements if element.tag == "h1"), elements[0]
    )
    wrappers.update(element for element in headline.path() if element.tag == "form")

    retained = {elements[0]: None}
    for element in elements[1:]:
        if element.parent in retained and not _is_declared_boilerplate(element):
            if element in wrappers or not _looks_like_boilerplate(
                element, element in inside_content
            ):
                retained[element] = None
    return list(retained)


def _is_declared_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )


def _looks_like_boilerplate(element: Element, inside_content: bool) -> bool:
    """Return whether the element's tag, class or id suggests boilerplate.

    A header inside the article is exempt because it contains the headline.
    """
    names = {element.tag}
    for (
        name
    ) in f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if words and words[0] not in _LAYOUT_PREFIXES:
            names.update(words)
    is_page_header = "header" in names and not inside_content
    return (
        element.tag == "form"
        or is_page_header
        or not names.isdisjoint(_BOILERPLATE_NAMES)
    )


def _aggregate_subtree_stats(elements: list[Element]) -> None:
    """Update each element in place with its subtree counts, density and sum of child densities."""
    for element in reversed(elements[1:]):
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            element.link_chars = element.chars
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.link_tags += element.link_tags + is_link
    body = elements[0]
    for element in elements:
        element.density = composite_density(
            element, body.link_chars / max(body.chars, 1)
        )
        if element is not body:
            element.parent.density_sum += element.density


def composite_density(element: Element, page_link_share: float) -> float:
    """Return characters per tag, weighted to penalize link characters and link tags.

    Zero denominators are clamped to 1, which also keeps the result finite for pages without links.
    """
    if not element.chars:
        return 0.0
    chars, tags = element.chars, max(element.tags, 1)
    link_chars = max(element.link_chars, 1)
    link_tags = max(element.link_tags, 1)
    non_link_chars = max(chars - element.link_chars, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_share * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def _select_content_roots(elements: list[Element]) -> set[Element]:
    """Return the roots of the subtrees that make up the main text."""
    body = elements[0]
    densest = {
        element: element
        for element in elements
        if element.tag in BLOCK_TAGS - _TEXT_BLOCK_TAGS
    }
    for element in reversed(elements[1:]):
        current_best = densest.get(element.parent)
        if element in densest and (
            current_best is None
            or densest[element].density_sum > current_best.density_sum
        ):
            densest[element.parent] = densest[element]

    path = densest[body].path()
    for content_tag in ("article", "main"):
        if enclosing := [element for element in path if element.tag == content_tag]:
            return {enclosing[-1]}
    threshold = min(element.density for element in path)
    selected = {body}
    for element in elements[1:]:
        if (
            element.parent in selected
            and element.density >= threshold
            and not _is_link_list(element)
        ):
            selected.add(element)
    return {densest.get(element, element) for element in selected} | _find_headline(
        elements, densest[body]
    )


def _find_headline(elements: list[Element], main_container: Element) -> set[Element]:
    """Return the page's non-link ``h1`` if it is unique and precedes the content, else an empty set.

    Linked headings are ignored because they are typically logos. The headline belongs to the
    article but is too short to reach the density of its paragraphs.
    """
    indices = [
        i
        for i, element in enumerate(elements)
        if element.tag == "h1" and not element.link_chars
    ]
    return (
        {elements[indices[0]]}
        if len(indices) == 1 and indices[0] < elements.index(main_container)
        else set()
    )


def _is_link_list(element: Element) -> bool:
    is_container = (
        element.tag in BLOCK_TAGS
        and element.tag not in HEADING_TAGS
        and element.tag != "p"
    )
    return (
        is_container
        and element.link_tags > 1
        and element.link_chars > _MAX_LINK_SHARE * element.chars
    )
