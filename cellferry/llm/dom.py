"""Parse HTML into a DOM tree, tolerating malformed markup."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)

# Void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# These tags are often omitted or misplaced, so the root element represents all of them.
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Start tag -> (tags it implicitly closes, scope tags). A more recently opened scope tag prevents the close.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Tag of the synthetic element that wraps text located directly inside a container.
_TEXT_NODE_TAG = "#text"


@dataclass(eq=False)
class Element:
    """A DOM node. The parser sets ``chars`` from the node's direct text; callers compute the other metrics."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def path(self) -> list["Element"]:
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent is not None:
            path.append(path[-1].parent)
        return path


class Page(HTMLParser):
    """A parsed HTML page. Parsing is iterative, so nesting depth is unlimited.

    ``elements`` lists the body followed by the other elements in document order. ``texts`` lists
    ``(parent element, text)`` pairs in document order; the element is ``None`` for block separators.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self.texts: list[tuple[Element | None, str]] = []
        self._open = self.elements[:1]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._end(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        self._separate(tag)
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self._open[-1]
        )
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        self._separate(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        n_chars = len(data.strip())
        if n_chars and element.tag in BLOCK_TAGS and element.tag != "p":
            element = Element(_TEXT_NODE_TAG, {}, element)
            self.elements.append(element)
        element.chars += n_chars
        self.texts.append((element, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _separate(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.texts.append((None, " "))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless it has an open scope tag inside."""
        depth = self._innermost(tags)
        if depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
