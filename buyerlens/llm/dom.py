"""A lenient HTML parser that keeps only block-level elements and their text."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags, grouped into prose, boilerplate and generic containers.
PROSE_TAGS = HEADING_TAGS | frozenset("""
    p ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr th td
    """.split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = (
    "div section article main center address details summary fieldset hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | frozenset(_CONTAINER_TAGS)
# Raw text elements (not parsed as markup), inline elements with non-prose text, and void elements.
_RAW_TEXT_TAGS = "script style title textarea noscript template iframe".split()
_NON_TEXT_TAGS = frozenset("button select svg object video audio canvas".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}} | {
    tag: group for group in ({"dt", "dd"}, {"td", "th"}, HEADING_TAGS) for tag in group
}
# Keywords in class names, ids and roles that indicate boilerplate, and ones that only describe layout.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    promotion related replies share sharing sidebar signup social sponsor sponsored subscribe topbar
    widget
    """.split())
_LAYOUT_KEYWORDS = frozenset(
    "area bar block bottom box container left list main page right section site top wrapper".split()
)

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    |!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+[0-9]*|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(reader )?(comments?|replies|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
# Elements beyond these depths still end a text block but get no node. Plain divs have the lowest
# limit, so unclosed ones leave room for other tags. Boilerplate has the highest, so it can always
# be removed.
_MAX_DIV_DEPTH = 100
_MAX_DEPTH = 150


class Block(NamedTuple):
    """Text between block-level tags, with its link count and link text length."""

    text: str
    links: int
    link_chars: int


@dataclass(eq=False)
class Element:
    """A block-level element. ``label`` is its tag and first class name, with numeric ids removed."""

    tag: str
    label: str
    parent: "Element | None" = None
    is_furniture: bool = False
    depth: int = 0
    content: list["Element | Block"] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def descendants(self) -> list["Element"]:
        """Return this element and its descendants in document order."""
        elements, stack = [], [self]
        while stack:
            elements.append(stack.pop())
            stack += reversed(elements[-1].children)
        return elements

    def ancestors(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


def parse(html: str) -> tuple[str, Element]:
    """Return the page title and root element, tolerating unclosed, unmatched or truncated tags."""
    builder, title, position = _TreeBuilder(), "", 0
    while tag_match := _TAG_PATTERN.search(html, position):
        if tag_match.start() > position:
            builder.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        is_end_tag, tag, attributes = tag_match.groups("")
        if is_end_tag:
            builder.close(tag.lower())
        elif (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS and not attributes.endswith(
            "/"
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            if tag == "title" and not title:
                title = html[position : end_match.start()]
            position = end_match.end()
        elif tag and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return title, builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body", "body")
        self._open = [("", self.root)]
        self._open_tags = Counter()
        self._parts = []
        self._links = 0
        self._link_chars = 0
        # Stack depths where the current link and text-suppressing element opened, or 0 if none.
        self._link_depth = self._silent_depth = 0
        self._silent_tags = []

    def add_text(self, text: str) -> None:
        if not self._silent_depth:
            self._parts.append(text := unescape(text))
            if self._link_depth:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = Block(text, self._links, min(self._link_chars, len(text)))
            self._open[-1][1].content.append(block)
            self._open[-1][1].blocks.append(block)
            self._links = 0
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self._open_block(tag, attributes)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self.end_block()
        elif self._silent_depth:
            self._silent_tags += [tag] * (tag == self._silent_tags[0])
        elif self._is_silent(tag, attributes):
            self._silent_depth, self._silent_tags = len(self._open), [tag]
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth, self._links = len(self._open), self._links + 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self.end_block()
            while self._open_tags[tag] and self._pop() != tag:
                pass
        elif self._silent_depth and tag == self._silent_tags[0]:
            self._silent_tags.pop()
            self._silent_depth *= bool(self._silent_tags)
        elif tag == "a":
            self._link_depth = 0

    def _is_silent(self, tag: str, attributes: str) -> bool:
        if attributes.endswith("/") or self._open_tags["pre"]:
            return False
        return tag in _NON_TEXT_TAGS or tag != "a" and _parse_attributes(attributes)[1]

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        element = parent = self._open[-1][1]
        class_suffix, has_boilerplate_attrs = _parse_attributes(attributes)
        is_boilerplate = has_boilerplate_attrs or tag in _BOILERPLATE_TAGS
        depth = parent.depth + 1
        max_depth = _MAX_DIV_DEPTH if tag == "div" else _MAX_DEPTH
        if depth < max_depth or is_boilerplate and depth <= _MAX_DEPTH:
            element = Element(tag, tag + class_suffix, parent, is_boilerplate, depth)
            parent.content.append(element)
            parent.children.append(element)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, element = self._open.pop()
        self._open_tags[tag] -= 1
        self._link_depth *= self._link_depth <= len(self._open)
        self._silent_depth *= self._silent_depth <= len(self._open)
        if tag in HEADING_TAGS and tag != "h1" and self._leads_open_element(element):
            if any(
                _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
                for block in element.blocks
            ):
                element.parent.is_furniture = True
        return tag

    def _leads_open_element(self, element: Element) -> bool:
        container = self._open[-1][1]
        has_own_node = container is self.root or container is not self._open[-2][1]
        return (
            has_own_node
            and element.parent is container
            and container.content[0] is element
        )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the label's class suffix and whether the element is hidden or marked as boilerplate."""
    if not attributes:
        return "", False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    class_words, role_words, id_words = (
        {
            word.lower()
            for word in _IDENTIFIER_WORD_PATTERN.findall(values.get(name, ""))
        }
        for name in ("class", "role", "id")
    )
    # Ids are often generated from heading text, so an id counts only if all its words are keywords.
    is_boilerplate = (
        _BOILERPLATE_KEYWORDS & (class_words | role_words)
        or _BOILERPLATE_KEYWORDS & id_words
        and id_words <= _BOILERPLATE_KEYWORDS | _LAYOUT_KEYWORDS
    )
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    first_class = "".join(f".{name}" for name in values.get("class", "").split()[:1])
    return re.sub(r"[-_]\d+|\d{3,}", "", first_class), bool(is_boilerplate or is_hidden)
