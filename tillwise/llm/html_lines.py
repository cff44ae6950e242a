"""Streaming HTML parser that emits one line per text block, with counts of the markup before and inside it.

No DOM is built. The parser keeps only a stack of open elements, and each line references its innermost container.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        """address body br caption dd details dialog dl dt fieldset figcaption figure hr html li ol summary table th tr
    ul""".split()
    )
)

# Elements whose content is excluded from the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)

# Class name prefixes that describe an element's context or topic rather than its role, e.g. "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {*_CELLS, "tr"},
}

_NAME_PARTS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# int() rejects strings with thousands of digits, so truncate character references to eight (already out of range).
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The text of one block. ``n_tags`` counts tags since the previous line; ``n_linked`` counts link characters."""

    text: str
    n_tags: int
    n_linked: int
    element: Element

    @property
    def is_byline(self) -> bool:
        """Whether the line is non-heading text inside an article header."""
        return self.element.in_header and self.element.block not in _HEADING_TAGS

    @property
    def is_menu_item(self) -> bool:
        """Whether the line is mostly link text and is not a paragraph or heading."""
        return (
            2 * self.n_linked > len(self.text) and self.element.block not in _PROSE_TAGS
        )


@dataclass(eq=False)
class Container:
    """A structural element spanning ``lines[first:stop]``. If never closed, it extends to the end of the page."""

    parent: Container | None
    first: int
    stop: int | None = None


@dataclass(eq=False)
class BoilerplateBlock:
    """A block marked as boilerplate. ``depth`` is its nesting level among such blocks, starting at 1."""

    parent: BoilerplateBlock | None
    depth: int


class Element(NamedTuple):
    """An open element and the state its descendants inherit. ``article`` is the outermost enclosing article."""

    tag: str
    block: str
    container: Container
    main: Container | None = None
    article: Container | None = None
    unseen: bool = False
    mark: BoilerplateBlock | None = None
    in_header: bool = False
    linked: bool = False


def parse_html_lines(html: str) -> list[Line]:
    """Parse any string as HTML, decoding character references and collapsing whitespace within each line."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [Element("", "", Container(None, 0))]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_tags = self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            while tag != "br" and (
                self._open[-1].block == "p"
                or self._open[-1].block in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close(self._open[-1].block)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)
        self._n_tags += 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if self._open[-1].linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent, role = self._open[-1], attrs.get("role")
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        markers = (
            set()
            if tag in ("html", "body") or is_main
            else _find_boilerplate_markers(tag, attrs)
        )
        # An article header contains the title, so only its non-heading lines are boilerplate.
        is_article_header = markers == {"header"} and bool(
            parent.article or parent.main
        )
        is_hidden = "hidden" in attrs or bool(
            attrs.get("style") and _HIDDEN_STYLE.search(attrs["style"])
        )
        is_inline_boilerplate = (
            bool(markers) and tag not in _BLOCK_TAGS and parent.block != "pre"
        )
        container = (
            Container(parent.container, len(self.lines))
            if tag in _CONTAINER_TAGS
            else parent.container
        )
        boilerplate = None if is_main else parent.mark
        if markers and tag in _BLOCK_TAGS and not is_article_header:
            boilerplate = BoilerplateBlock(
                boilerplate, boilerplate.depth + 1 if boilerplate else 1
            )
        return Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            container,
            parent.main or (container if is_main else None),
            parent.article or (container if is_article else None),
            unseen=parent.unseen
            or is_hidden
            or tag in _IGNORED_TAGS
            or is_inline_boilerplate,
            mark=boilerplate,
            in_header=parent.in_header or (is_article_header and tag in _BLOCK_TAGS),
            linked=parent.linked or (tag == "a" and "href" in attrs),
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self._end_line()
            if element.tag in _CONTAINER_TAGS:
                element.container.stop = len(self.lines)
            self._n_open[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.lines.append(Line(text, self._n_tags, self._n_linked, self._open[-1]))
            self._n_tags = 0
        self._pieces, self._n_linked = [], 0


def _find_boilerplate_markers(tag: str, attrs: dict[str, str]) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    if attrs:
        markers |= {attrs.get("role")} & _BOILERPLATE_ROLES
        # Ignore heading ids: they are usually generated from the title and can contain any keyword.
        names = f"{attrs.get('class', '')} {'' if tag in _HEADING_TAGS else attrs.get('id', '')}"
        for name in names.split():
            parts = [
                part.lower().rstrip("0123456789") for part in _NAME_PARTS.findall(name)
            ]
            if _MODIFIER_WORDS.isdisjoint(parts[:1]):
                markers |= _BOILERPLATE_KEYWORDS.intersection(parts)
    return markers
