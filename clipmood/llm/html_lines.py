"""Strip HTML markup from a page, producing one line per block of visible text."""

import html
import re
from collections import Counter
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LAYOUT_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body div main td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_GROUP_TAGS = frozenset(
    "address caption center details dl figcaption figure hr ol section summary table ul".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _BOILERPLATE_TAGS | _PROSE_TAGS | _ITEM_TAGS | _GROUP_TAGS
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)


class Line(NamedTuple):
    """A block of visible text. ``container`` is the id of its enclosing layout box."""

    text: str
    container: int
    is_title: bool


class LayoutBox(NamedTuple):
    """A container element's line range, and whether it is an ``<article>`` or ``<main>``."""

    lines: range
    is_article: bool


class _Element(NamedTuple):
    tag: str
    first_line: int
    block: str
    container: int
    inner_container: int
    is_hidden: bool
    in_article: bool
    in_link: bool


def strip_markup(
    page: str, trust_names: bool = True
) -> tuple[list[Line], list[LayoutBox]]:
    """Parse a page into text lines and layout boxes, with inner boxes listed before their parents.

    Missing and unmatched end tags are tolerated. Scripts, styles, comments, controls, hidden
    elements, boilerplate identified by name, and blocks with high link density are dropped. If
    ``trust_names`` is false, forms are kept and attributes such as class names are ignored.
    """
    parser, offset = _LineParser(trust_names), 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            parser.text(page[offset : match.start()])
        offset = match.end()
        slash, tag, attributes = match.group("slash", "tag", "attributes")
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(page[offset:])
    parser.finish()
    return parser.lines, parser.boxes


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Return whether the element is boilerplate. An article's header is kept for its title."""
    markers = {tag} & (_BOILERPLATE_TAGS | _CONTROL_TAGS)
    for name, value in (
        _ATTRIBUTE.findall(attributes) if tag not in ("html", "body") else ()
    ):
        name = name.lower()
        if name in ("class", "id", "role"):
            parts = _NAME_PART.findall(_LAYOUT_CLASS.sub("", value))
            markers |= _BOILERPLATE_NAMES.intersection(map(str.lower, parts))
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            return True
    return bool(markers - {"header"} if in_article else markers)


class _LineParser:
    def __init__(self, trust_names: bool):
        self._trust_names = trust_names
        self.lines: list[Line] = []
        self.boxes: list[LayoutBox] = []
        self._open = [_Element("", 0, "", 0, 0, False, False, False)]
        self._depths = Counter()
        self._n_containers = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        if not self._open[-1].is_hidden:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) * self._open[-1].in_link
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        block = self._open[-1].block
        if block == "p" and tag in _BLOCK_TAGS or block == tag and tag in _ITEM_TAGS:
            self.close(block)
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
        if tag == "br":
            self.text(" ")
            self._after_break = True
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        self._n_containers += tag in _CONTAINER_TAGS
        if self._trust_names:
            is_boilerplate = _is_boilerplate(tag, attributes, parent.in_article)
        else:
            is_boilerplate = tag != "form" and _is_boilerplate(
                tag, "", parent.in_article
            )
        self._depths[tag] += 1
        self._open.append(
            _Element(
                tag=tag,
                first_line=len(self.lines),
                block=tag if is_block else parent.block,
                container=parent.inner_container if is_block else parent.container,
                inner_container=(
                    self._n_containers
                    if tag in _CONTAINER_TAGS
                    else parent.inner_container
                ),
                is_hidden=(parent.is_hidden or is_boilerplate) and tag != "main",
                in_article=parent.in_article or tag in ("article", "main"),
                in_link=parent.in_link or tag == "a",
            )
        )

    def close(self, tag: str) -> None:
        while self._depths[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed = self._open.pop()
            self._depths[closed.tag] -= 1
            if closed.tag in _CONTAINER_TAGS:
                line_range = range(closed.first_line, len(self.lines))
                self.boxes.append(
                    LayoutBox(line_range, closed.tag in ("article", "main"))
                )
            if closed.tag == tag:
                break

    def finish(self) -> None:
        self._end_line()
        while len(self._open) > 1:
            self.close(self._open[-1].tag)

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        is_prose = (
            element.block == "h1" or element.in_article and element.block in _PROSE_TAGS
        )
        if text and (is_prose or 3 * self._link_chars < 2 * len(text)):
            self.lines.append(Line(text, element.container, element.block == "h1"))
        self._pieces, self._link_chars, self._after_break = [], 0, False
