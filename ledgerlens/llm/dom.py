"""Block structure of HTML pages and numeric features of their elements.

Inline elements belong to the block around them. Text that stands beside
block elements in the same parent is an element of its own (``#text``), so it
can be judged apart from them. Scripts, styles and other elements that never
show text are left out while parsing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

HIDDEN = {"head", "iframe", "noscript", "object", "script", "style", "svg", "template", "title"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that can stand in a head. Any other one, or text, ends it, as ``</head>`` and ``<body>`` may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template",
           "title"}
#: Elements that end an open element of these kinds when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: Elements that an implied end doesn't reach through.
BARRIERS = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "html"}

_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMING = ("class", "id", "role", "itemprop")
_PUNCTUATION = re.compile(r"[.,;:!?]")


@dataclass
class Page:
    """Elements in page order (parents first) and the text blocks they hold."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    tokens: list[list[str]] = field(default_factory=lambda: [[]])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=lambda: [0])


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.names: list[str] = []
        #: Per element without inner ones: its text so far, as block, link characters and inline attribute tokens.
        self.alone: dict[int, list[tuple[int, int, list[str]]]] = {0: []}

    def add_element(self, tag: str, parent: int, tokens: list[str]) -> int:
        self.page.tags.append(tag)
        self.page.parents.append(parent)
        self.page.tokens.append(tokens)
        self.page.link_chars.append(0)
        return len(self.page.tags) - 1

    def set_apart(self, parent: int) -> None:
        """Give the text of an element that gets its first inner one elements of its own."""
        for block, linked, names in self.alone.pop(parent, ()):
            node = self.add_element("#text", parent, names)
            self.page.blocks[block] = (node, self.page.blocks[block][1])
            self.page.link_chars[parent] -= linked
            self.page.link_chars[node] = linked

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            owner = next(node for _, node in reversed(self.open) if node >= 0)
            if owner in self.alone:
                self.alone[owner].append((len(self.page.blocks), self.linked, self.names))
            else:
                owner = self.add_element("#text", owner, self.names)
            self.page.blocks.append((owner, text))
            self.page.link_chars[owner] += self.linked
        self.parts, self.linked, self.names = [], 0, []

    def pop(self, count: int) -> None:
        for tag, node in self.open[len(self.open) - count:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            if node >= 0 and self.parts:
                self.end_block()
        del self.open[len(self.open) - count:]

    def implied_end(self, kinds: set[str]) -> None:
        for depth, (tag, _) in enumerate(reversed(self.open), 1):
            if tag in kinds:
                self.pop(depth)
                return
            if tag in BARRIERS:
                return

    def end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.pop(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.parts.append(" ")
            return
        block = tag not in INLINE and tag not in HIDDEN
        if block:
            self.end_block()
            self.implied_end({"p"} | CLOSES.get(tag, set()))
        node = -1
        names = [t.lower() for k, v in attrs if k in _NAMING and v for t in _TOKEN.findall(v)]
        if block:
            parent = next(n for _, n in reversed(self.open) if n >= 0)
            self.set_apart(parent)
            node = self.add_element(tag, parent, names)
            self.alone[node] = []
        elif not self.hidden:
            self.names += names
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth, (name, node) in enumerate(reversed(self.open), 1):
            if name == tag and depth < len(self.open):
                self.pop(depth)
                return
            if node >= 0 and tag in INLINE:  # misnested: the block goes on
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def parse(html: str) -> Page:
    """Blocks and elements of a page; broken or unclosed markup never fails."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.page


FEATURES = ["depth", "siblings", "position", "same_tag_siblings", "text_chars", "text_share", "sibling_text_ratio",
            "largest_sibling_share", "chars_per_element", "link_share", "punctuation_per_word", "words_per_block",
            "tag_score", "lowest_tag_score", "attribute_score", "lowest_attribute_score", "highest_attribute_score"]


def features(page: Page, scores: dict[str, float]) -> np.ndarray:
    """One row per element. ``scores`` has the log-odds of tags (as ``<tag>``) and attribute tokens."""
    n = len(page.tags)
    parents = page.parents
    chars, links, words, marks, blocks, elements = (np.zeros(n) for _ in range(6))
    for owner, text in page.blocks:
        chars[owner] += len(text)
        words[owner] += text.count(" ") + 1
        marks[owner] += len(_PUNCTUATION.findall(text))
        blocks[owner] += 1
    links += page.link_chars
    elements += 1
    for column in (chars, links, words, marks, blocks, elements):
        total = column.tolist()
        for i in range(n - 1, 0, -1):
            total[parents[i]] += total[i]
        column[:] = total
    tag = [scores.get(f"<{t}>", 0.0) for t in page.tags]
    own = [sum(scores.get(t, 0.0) for t in some) for some in page.tokens]
    depth, low_tag, low, high = [0] * n, tag[:], own[:], own[:]
    children: list[list[int]] = [[] for _ in range(n)]
    for i in range(1, n):
        p = parents[i]
        children[p].append(i)
        depth[i] = depth[p] + 1
        low_tag[i], low[i], high[i] = min(tag[i], low_tag[p]), min(own[i], low[p]), max(own[i], high[p])
    siblings, position, same, ratio, largest = np.ones(n), np.zeros(n), np.ones(n), np.ones(n), np.ones(n)
    for parent, some in enumerate(children):
        if not some:
            continue
        mean = chars[some].mean()
        largest[some] = chars[some].max() / max(chars[parent], 1)
        kinds: dict[str, int] = {}
        for i in some:
            kinds[page.tags[i]] = kinds.get(page.tags[i], 0) + 1
        for k, i in enumerate(some):
            siblings[i], position[i] = len(some), k / len(some)
            same[i], ratio[i] = kinds[page.tags[i]] / len(some), chars[i] / mean if mean else 0.0
    return np.stack([depth, siblings, position, same, np.log1p(chars), chars / max(chars[0], 1), ratio,
                     largest, chars / elements, links / np.maximum(chars, 1), marks / np.maximum(words, 1),
                     words / np.maximum(blocks, 1), tag, low_tag, own, low, high], 1)
