"""Parse HTML into a tree of block elements with visible text blocks as leaves.

The parser accepts any input, runs in linear time and does not recurse. Unclosed elements are
closed with their parent, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from guildhall.llm.extraction import markup
from guildhall.llm.extraction.markup import Hints

_TOKEN_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.I) for tag in markup.RAW_TEXT
}
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
# Open elements that a start tag implicitly closes, innermost first. Any block also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NO_HINTS = Hints()


@dataclass(slots=True)
class Node:
    """An element, or a ``text`` leaf with its link count and number of link characters."""

    parent: int
    depth: int
    tag: str = ""
    hints: Hints = _NO_HINTS
    text: str = ""
    links: int = 0
    link_chars: int = 0


class Page(NamedTuple):
    """A page's title and nodes in document order. The first node is the root, with parent -1."""

    title: str
    nodes: list[Node]


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_link: bool
    is_unseen: bool


def parse(html: str) -> Page:
    """Parse HTML into a tree, decoding entities and collapsing whitespace within each block."""
    builder = _TreeBuilder()
    title = ""
    position = int(html.startswith("\ufeff"))
    while token := _TOKEN_PATTERN.search(html, position):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position, (slash, tag, attributes) = token.end(), token.groups("")
        if not tag or (tag := tag.lower()) in markup.IGNORED:
            continue
        if tag in markup.LINE_BREAKS:
            builder.break_line()
        elif slash:
            builder.close(tag)
        elif tag in markup.RAW_TEXT and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).start()
            if tag == "title" and not title:
                title = " ".join(_decode_entities(html[token.end() : position]).split())
        elif tag in markup.BLOCKS or tag == "a" or not attributes.endswith("/"):
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return Page(title, builder.nodes)


def strip_hints(page: Page) -> Page:
    """Return the page with markup hints removed and sectioning tags replaced by ``div``."""
    stripped_nodes = [
        (
            Node(n.parent, n.depth, "div" if n.tag in markup.SECTIONS else n.tag)
            if n.tag
            else n
        )
        for n in page.nodes
    ]
    return Page(page.title, stripped_nodes)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_NUMBER.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, "body")]
        self._stack = [_OpenElement("", 0, False, False)]
        self._open_tags = Counter()
        self._parts = []
        self._links = 0
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        context = self._stack[-1]
        if not context.is_unseen:
            self._parts.append(text := _decode_entities(raw_text))
            if context.is_link:
                self._links += 1
                self._link_chars += len(text.strip())

    def break_line(self) -> None:
        if not self._stack[-1].is_unseen:
            self.end_block()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                parent = self._stack[-1].block
                link_chars = min(self._link_chars, len(text))
                depth = self.nodes[parent].depth + 1
                self.nodes.append(
                    Node(parent, depth, "", _NO_HINTS, text, self._links, link_chars)
                )
            self._parts, self._links, self._link_chars = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        is_plain_link = tag == "a" and attributes.count("=") < 2
        hints = _NO_HINTS if is_plain_link else markup.read_hints(tag, attributes)
        is_block = tag in markup.BLOCKS or "-" in tag
        if is_block and not self._stack[-1].is_unseen:
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.nodes[self._stack[-1].block].tag == implied_tag:
                    self.close(implied_tag)
        _, block, is_link, is_hidden = self._stack[-1]
        is_hidden = is_hidden or hints.is_unseen
        if is_block and not is_hidden:
            self.end_block()
            self.nodes.append(Node(block, self.nodes[block].depth + 1, tag, hints))
            block = len(self.nodes) - 1
        self._stack.append(_OpenElement(tag, block, is_link or tag == "a", is_hidden))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].block != self._stack[-2].block:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return
