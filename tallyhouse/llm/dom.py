"""Parse the block structure of HTML pages into flat node lists in document order.

Block elements become internal nodes. Each text run between them becomes a leaf, regardless of its
inline markup. The parser tolerates malformed HTML, takes linear time and does not recurse.
Runs on executors.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Block-level tags grouped by role. Text runs use the "text" kind.
NODE_KINDS = {
    "text": "",
    "paragraph": "p pre",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary caption legend",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "inset": "blockquote figure figcaption details",
    "article": "article",
    "main": "main",
    "box": "div section center address fieldset hgroup nav header footer aside form dialog hr",
}
# Keywords in tag names, classes, IDs and roles that hint at an element's purpose.
HINT_KEYWORDS = {
    "content": "article blog body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination tags",
    "header": "banner head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "aside": "aside complementary popular rail recommended related side sidebar teaser widget",
    "advert": "ad ads advert advertisement advertising adverts promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "tool": "byline form login meta newsletter search share sharing signup social subscribe toc",
    "comments": "comment comments discussion replies reply respond responses",
}
NODE_KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(NODE_KINDS)}

_TAG_TO_KIND_ID = {
    tag: NODE_KIND_IDS[kind]
    for kind, tags in NODE_KINDS.items()
    for tag in tags.split()
}
_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select"}
# Open blocks that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_HINT_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# An eight-digit character reference is already outside the Unicode range, so drop further digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


class _OpenElement(NamedTuple):
    """An unclosed element and its nearest block, which may be the element itself."""

    tag: str
    block: int
    block_level: int
    in_link: bool
    unseen: bool


class DomForest:
    """DOM nodes of several pages in preorder. Each subtree spans ``[node, end[node])``."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.roots: list[int] = []
        self.parent: list[int] = []
        self.end: list[int] = []
        self.kind: list[int] = []
        self.cues: list[int] = []
        self.text: list[str] = []
        self.link_chars: list[int] = []
        self.tags: list[int] = []
        self.controls: list[int] = []
        for html in pages:
            _PageParser(self).read(html or "")

    def add(
        self,
        parent: int,
        kind: int,
        hints: int = 0,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        node = len(self.parent)
        self.parent.append(parent)
        self.end.append(node + 1)
        self.kind.append(kind)
        self.cues.append(hints)
        self.text.append(text)
        self.link_chars.append(min(link_chars, len(text)))
        self.tags.append(0 if text else 1)
        self.controls.append(0)
        return node


class _PageParser:
    def __init__(self, forest: DomForest) -> None:
        self._forest = forest
        forest.roots.append(forest.add(len(forest.parent), NODE_KIND_IDS["box"]))
        self._stack = [_OpenElement("", forest.roots[-1], 0, False, False)]
        self._levels: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._run: list[str] = []
        self._run_cues = self._run_linked = 0

    def read(self, html: str) -> None:
        leading_text, *parts = _MARKUP_PATTERN.split(html)
        self._add_text(leading_text)
        for _, closing_slash, tag, attributes, text in zip(*[iter(parts)] * 5):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_run()
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.unseen and (self._run or text.strip()):
            self._run.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if top.in_link:
                self._run_linked += len(self._run[-1])

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            block = self._stack[-1].block
            self._forest.add(
                block, NODE_KIND_IDS["text"], self._run_cues, text, self._run_linked
            )
        self._run, self._run_cues, self._run_linked = [], 0, 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        stack, forest = self._stack, self._forest
        hints, is_hidden = _parse_attributes(attributes) if attributes else (0, False)
        kind = NODE_KIND_IDS["box"] if "-" in tag else _TAG_TO_KIND_ID.get(tag)
        if kind is not None:
            if not stack[-1].unseen:
                self._end_run()
            while stack[stack[-1].block_level].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._end_run()
                self._close_from(stack[-1].block_level)
        _, block, level, in_link, skip_text = stack[-1]
        if kind is None:
            forest.tags[block] += 1
            forest.controls[block] += tag in _FORM_CONTROL_TAGS
            if not self._run:
                self._run_cues |= hints
            elif tag == "br":
                self._run.append(" ")
        if tag in _VOID_TAGS or (
            kind is None and tag != "a" and attributes.endswith("/")
        ):
            return
        if kind is not None:
            tag_hints = _get_hint_mask(tag) if "-" in tag else _HINT_BITS.get(tag, 0)
            block = forest.add(block, kind, hints | tag_hints)
            level = len(stack)
        self._levels[tag].append(len(stack))
        skip_text = skip_text or is_hidden or tag in _SKIPPED_TAGS
        stack.append(_OpenElement(tag, block, level, in_link or tag == "a", skip_text))

    def _end_tag(self, tag: str) -> None:
        """Close the matching element, if any. An inline end tag never closes a block."""
        if levels := self._levels.get(tag):
            if self._stack[levels[-1]].block_level == levels[-1]:
                self._end_run()
                self._close_from(levels[-1])
            elif levels[-1] > self._stack[-1].block_level or tag in _SKIPPED_TAGS:
                self._close_from(levels[-1])

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            element = self._stack.pop()
            self._levels[element.tag].pop()
            self._forest.end[element.block] = len(self._forest.end)


def _get_hint_mask(name: str) -> int:
    return sum(
        {_HINT_BITS.get(part.lower(), 0) for part in _NAME_PART_PATTERN.findall(name)}
    )


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    hints, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            hints |= _get_hint_mask(value)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return hints, is_hidden
