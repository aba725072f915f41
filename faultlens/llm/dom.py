"""Parse HTML into flattened trees of block elements and text blocks. Like a browser, the parser accepts any input."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable

# Elements that delimit text blocks, grouped by role. All other elements are treated as inline.
TAG_GROUPS = {
    "page": "html body",
    "text": "",
    "paragraph": "p blockquote pre address figcaption caption summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "box": "div section center figure details hgroup",
    "article": "article",
    "main": "main",
    "header": "header",
    "surround": "nav menu footer aside dialog",
    "form": "form fieldset search",
    "control": "button select option label legend",
}
# Common keywords in class, id and role attributes, grouped by the page section they indicate.
ATTRIBUTE_WORDS = {
    "content": "article content entry main post story text body prose",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar skip links",
    "header": "header head masthead logo brand top",
    "footer": "footer foot bottom copyright legal contentinfo colophon",
    "sidebar": "sidebar side aside rail widget related recommended popular trending teaser more complementary",
    "advert": "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer paywall",
    "form": "form search login signup subscribe subscription newsletter",
    "comment": "comment comments reply replies respond responses discussion thread feedback reviews",
    "social": "share sharing social follow tags meta byline author",
}
TAG_GROUP_IDS = {name: group_id for group_id, name in enumerate(TAG_GROUPS)}
HINT_BITS = {name: 1 << bit for bit, name in enumerate(ATTRIBUTE_WORDS)}

_TAG_TO_GROUP_ID = {
    tag: TAG_GROUP_IDS[name]
    for name, tags in TAG_GROUPS.items()
    for tag in tags.split()
}
_WORD_TO_HINT_BIT = {
    word: HINT_BITS[name]
    for name, words in ATTRIBUTE_WORDS.items()
    for word in words.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = {
    tag: re.compile(rf"<(/{'?' * can_nest}){tag}(?![^\s/>])([^>]*+)>?", re.IGNORECASE)
    for can_nest, tags in (
        (False, "script style title textarea noscript iframe"),
        (True, "template svg"),
    )
    for tag in tags.split()
}
_CELL_TAGS = {"td", "th"}
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!(?=--).*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HINT_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class DomForest:
    """The DOM trees of several pages, stored as parallel lists with one entry per node in document order.

    The descendants of node ``i`` are ``range(i + 1, ends[i])``. A root is its own parent. Text blocks are leaves:
    ``texts`` holds their content, with character references decoded and whitespace collapsed, and ``link_chars``
    counts their characters inside links. Text in scripts, styles, comments and hidden elements is excluded.
    """

    def __init__(self, pages: Iterable[str]):
        self.roots: list[int] = []
        self.parents = []
        self.ends = []
        self.depths = []
        self.groups = []
        self.hints = []
        self.texts, self.link_chars = [], []
        for page in pages:
            self._parse(page)

    def _parse(self, page: str) -> None:
        self.roots.append(len(self.parents))
        self._open, self._open_tags = [("", len(self.parents))], Counter()
        self._pieces, self._linked, self._inline_hints = [], 0, 0
        self._link_depth, self._hidden_depth = 0, 0
        self._add(TAG_GROUP_IDS["page"], 0)
        position = 0
        while match := _MARKUP_PATTERN.search(page, position):
            if match.start() > position:
                self._text(page[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _SKIPPED_TAGS and not attributes.endswith("/"):
                position = _find_skipped_element_end(page, tag, position)
            else:
                self._start_tag(tag, attributes)
        self._text(page[position:])
        self._end_block()
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        hints, is_hidden = _parse_attributes(attributes) if attributes else (0, False)
        group_id = _TAG_TO_GROUP_ID.get(tag)
        if group_id is not None:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._push(
                tag,
                self._add(group_id, 0 if group_id == TAG_GROUP_IDS["page"] else hints),
                is_hidden,
            )
        elif tag in ("br", "hr"):
            self._end_block()
        elif is_hidden and tag not in _VOID_TAGS:
            self._push(tag, self._open[-1][1], is_hidden)
        elif tag not in _VOID_TAGS:
            if tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            self._inline_hints |= hints

    def _end_tag(self, tag: str) -> None:
        if tag in _TAG_TO_GROUP_ID:
            self._end_block()
        if tag == "a":
            self._link_depth = 0
        self._inline_hints = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _push(self, tag: str, node: int, is_hidden: bool) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1
        if is_hidden and not self._hidden_depth:
            self._hidden_depth = len(self._open)

    def _close(self) -> str:
        if self._hidden_depth == len(self._open):
            self._hidden_depth = 0
        # End an unclosed link with its parent element, or the rest of the page would count as link text.
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self.ends[node] = len(self.parents)
        return tag

    def _text(self, text: str) -> None:
        if self._hidden_depth or not text:
            return
        if not text.isspace():
            # A block inherits the hints of inline elements only if they cover all of its text.
            self._block_hints = (
                self._block_hints & self._inline_hints
                if self._pieces
                else self._inline_hints
            )
        elif not self._pieces:
            return
        self._pieces.append(_decode_references(text) if "&" in text else text)
        self._linked += len(text.strip()) if self._link_depth else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    TAG_GROUP_IDS["text"],
                    self._block_hints,
                    text,
                    min(self._linked, len(text)),
                )
            self._pieces, self._linked = [], 0
        self._inline_hints = 0

    def _add(
        self, group_id: int, hints: int, text: str = "", link_chars: int = 0
    ) -> int:
        node = len(self.parents)
        parent = self._open[-1][1]
        self.depths.append(self.depths[parent] + 1 if parent < node else 0)
        self.parents.append(parent)
        self.ends.append(node + 1)
        self.groups.append(group_id)
        self.hints.append(hints)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return node


def _find_skipped_element_end(page: str, tag: str, position: int) -> int:
    """Return the end offset of the element opened before ``position``, or the page length if it is unclosed."""
    depth = 1
    for match in _SKIPPED_TAGS[tag].finditer(page, position):
        closing_slash, attributes = match.groups()
        depth += -1 if closing_slash else not attributes.endswith("/")
        if depth == 0:
            return match.end()
    return len(page)


def _decode_references(text: str) -> str:
    # Truncate decimal references to 8 digits, already beyond Unicode: Python refuses to parse thousands of digits.
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's ``HINT_BITS`` bitmask and whether it is hidden."""
    hints, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            for word in _WORD_PATTERN.findall(value):
                hints |= _WORD_TO_HINT_BIT.get(word.lower(), 0)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return hints, is_hidden
