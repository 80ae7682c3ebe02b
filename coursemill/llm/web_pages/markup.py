"""Tokenize HTML into a balanced stream of start-tag, text and end-tag tokens.

Only block-level elements produce tokens. Inline markup is stripped, unclosed elements are closed
as a browser would close them, and elements without text are omitted.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT, CLOSE = "#text", "/"
# Nesting levels that are always preserved, counted down from the root and up from the leaves.
OUTER_LEVELS, INNER_LEVELS = 64, 32

# Tag names and class, id or role keywords that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    button comment comments complementary consent contentinfo cookie cookies dialog disqus footer
    form hidden masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Tag names and keywords that indicate the main content.
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    """address blockquote button caption dd dl dt figcaption figure hgroup legend li ol p pre
    summary ul""".split(),
)
_SEMANTIC_KEYWORDS = BOILERPLATE_KEYWORDS | CONTENT_KEYWORDS | {"h1", "header"}
_INLINE_TAGS = frozenset("ins small span".split())
_SKIP_KEYWORDS = frozenset("ad ads advert advertisement hidden sponsored".split())
# End-tag patterns for elements whose content is never extracted as text.
_OPAQUE_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in """audio canvas iframe noscript object script select style svg template textarea
    title video""".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*+"|'[^']*+'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|(?<!\d)\d\d?(?!\d)")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """The text of one ``TEXT`` token and the number of its characters inside links."""

    text: str
    link_chars: int


def build_label(tag: str, attributes: str) -> str:
    """Build a dot-separated label from the tag and its class, id and role keywords.

    Short numbers are kept because they distinguish columns. Longer, page-specific ones are dropped.
    """
    keywords = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            keywords.update(map(str.lower, _NAME_PART_PATTERN.findall(value)))
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            keywords.add("hidden")
    return ".".join([tag, *sorted(keywords)])


def _collapse_deep_nesting(tokens: list[str]) -> list[str]:
    """Collapse nesting between the outer and inner levels to limit wrapper recursion depth.

    An element in that range is kept only if it adds a boilerplate or content keyword that its
    ancestors in the range lack. Every text block thus retains all enclosing keywords at any depth.
    """
    heights = [0] * (len(tokens) + 1)
    open_indices = [-1]
    for index, token in enumerate(tokens):
        if token == CLOSE:
            subtree_height = heights[open_indices.pop()] + 1
            heights[open_indices[-1]] = max(heights[open_indices[-1]], subtree_height)
        elif token != TEXT:
            open_indices.append(index)

    collapsed, ancestors = [], [(True, frozenset())]
    for index, token in enumerate(tokens):
        should_keep, keywords = True, ancestors[-1][1]
        if token == CLOSE:
            should_keep, _ = ancestors.pop()
        elif token != TEXT:
            if len(ancestors) > OUTER_LEVELS and heights[index] >= INNER_LEVELS:
                new_keywords = (
                    _SEMANTIC_KEYWORDS.intersection(token.split(".")) - keywords
                )
                should_keep = bool(new_keywords)
                keywords = keywords | new_keywords
            ancestors.append((should_keep, keywords))
        if should_keep:
            collapsed.append(token)
    return collapsed


class Page:
    """An HTML page parsed into ``tokens`` and text ``blocks``. Start tags are stored as labels."""

    def __init__(self, html: str):
        self.tokens: list[str] = []
        self.blocks: list[Block] = []
        self._open: list[str] = []
        self._open_counts: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._deep = False
        self._muted: list[str] = []
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS and closing:
                self._close(tag)
            elif tag in _BLOCK_TAGS:
                self._start(tag, attributes)
            elif tag == "hr":
                self._end_block()
            elif (
                tag in _OPAQUE_TAG_END_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                pos = _OPAQUE_TAG_END_PATTERNS[tag].search(html, pos).end()
            elif tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._add_text(" ")
            elif tag in _INLINE_TAGS:
                self._span(tag, closing, attributes)
        self._add_text(html[pos:])
        self._end_block()
        self._close_down_to(0)
        if self._deep:
            self.tokens = _collapse_deep_nesting(self.tokens)

    def _span(self, tag: str, closing: str, attributes: str) -> None:
        """Skip the text of hidden or advertising inline elements without ending the block."""
        if closing:
            del self._muted[-1:]
        elif self._muted or not _SKIP_KEYWORDS.isdisjoint(
            build_label(tag, attributes).split(".")
        ):
            self._muted.append(tag)

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._muted:
            self._pieces.append(text := unescape(raw_text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.tokens.append(TEXT)
            self.blocks.append(Block(text, min(self._link_chars, len(text))))
        self._pieces, self._muted, self._link_chars = [], [], 0

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open and self._open[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close_down_to(len(self._open) - 1)
        self._open.append(tag)
        self._open_counts[tag] += 1
        self._deep |= len(self._open) > OUTER_LEVELS
        self.tokens.append(build_label(tag, attributes) if attributes else tag)

    def _close(self, tag: str) -> None:
        self._end_block()
        if self._open_counts[tag]:
            depth = len(self._open) - 1
            while self._open[depth] != tag:
                depth -= 1
            self._close_down_to(depth)

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_counts[self._open.pop()] -= 1
            if self.tokens[-1] in (TEXT, CLOSE):
                self.tokens.append(CLOSE)
            else:
                self.tokens.pop()
