"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves.

Parsing is iterative and never fails: missing end tags are inferred, unmatched ones are ignored, and
truncated pages are accepted. Runtime is linear in page size, regardless of nesting depth.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

from offblock.llm.extraction.cues import (
    BOILERPLATE_MASK,
    CONTENT_MASK,
    HIDDEN,
    LINK,
    extract_cues,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and elements represented by the root node.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
# Raw text elements, whose content is neither parsed as markup nor treated as visible text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')?+ )*+) >?
           | !(?=--) .*? (?:--!?>|\Z)
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in RAW_TAGS
}
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Node(NamedTuple):
    """An element or, if `text` is non-empty, a text block with its enclosing element's tag."""

    parent: int
    depth: int
    tag: str
    cues: int
    cues_above: int
    cues_within_content: (
        int  # boilerplate cues accumulated since the nearest content element
    )
    link_characters: int
    text: str


def parse_html(page: str) -> list[Node]:
    """Parse a page into nodes in document order. The first is the root, which is its own parent."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        slash, name, attributes = markup.groups()
        tag = (name or "").lower()
        if tag in CONTROL_TAGS and not slash:
            builder.add_node(tag, 0)
        if slash:
            builder.end(tag)
        elif tag in _RAW_END_PATTERNS:
            if not attributes.endswith("/"):
                raw_end = _RAW_END_PATTERNS[tag].search(page, position)
                position = raw_end.end() if raw_end else len(page)
        elif tag and tag not in IGNORED_TAGS:
            builder.start(tag, attributes)
    builder.add_text(page[position:])
    builder.finish_block()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An unclosed element, with the index of its own or enclosing block and the cues for its text."""

    tag: str
    block: int
    cues: int


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, 0, "body", 0, 0, 0, 0, "")]
        self._open = [_OpenElement("", 0, 0)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_characters = 0
        self._common_cues = BOILERPLATE_MASK
        self._after_line_break = False

    def start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_line_break):
            self.finish_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_line_break = True
        elif tag in BLOCK_TAGS or "-" in tag:
            self.finish_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.nodes[self._open[-1].block].tag
            ) == "p" or open_tag in tags_to_close:
                self.end(open_tag)
            cues = extract_cues(tag, attributes) | self._open[-1].cues
            self.add_node(tag, cues)
            self._push(_OpenElement(tag, len(self.nodes) - 1, cues & (HIDDEN | LINK)))
        else:
            cues = extract_cues(tag, attributes)
            if cues & LINK or not attributes.endswith("/"):
                self._push(
                    _OpenElement(tag, self._open[-1].block, self._open[-1].cues | cues)
                )

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or "-" in tag:
            self.finish_block()
        elif (
            self._places[tag]
            and self._open[self._places[tag][-1]].block != self._open[-1].block
        ):
            return  # An inline end tag does not close blocks opened inside the element.
        if self._places[tag]:
            stack_index = self._places[tag][-1]
            while len(self._open) > stack_index:
                self._places[self._open.pop().tag].pop()

    def add_text(self, text: str) -> None:
        cues = self._open[-1].cues
        if cues & HIDDEN:
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._parts.append(text)
        if visible_length := len(text.strip()):
            self._link_characters += visible_length if cues & LINK else 0
            self._common_cues &= cues
            self._after_line_break = False

    def finish_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            tag = self.nodes[self._open[-1].block].tag
            self.add_node(
                tag, self._common_cues, min(self._link_characters, len(text)), text
            )
        self._parts, self._link_characters, self._common_cues = [], 0, BOILERPLATE_MASK

    def add_node(
        self, tag: str, cues: int, link_characters: int = 0, text: str = ""
    ) -> None:
        parent_index = self._open[-1].block
        parent = self.nodes[parent_index]
        ancestor_cues = parent.cues_above | parent.cues
        boilerplate_cues = cues & BOILERPLATE_MASK | (
            0 if cues & CONTENT_MASK else parent.cues_within_content
        )
        node = Node(
            parent_index,
            parent.depth + 1,
            tag,
            cues,
            ancestor_cues,
            boilerplate_cues,
            link_characters,
            text,
        )
        self.nodes.append(node)

    def _push(self, element: _OpenElement) -> None:
        self._places[element.tag].append(len(self._open))
        self._open.append(element)
