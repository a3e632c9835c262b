"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that do not interrupt a text block.
INLINE_TAGS = frozenset(
    "a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input ins kbd link mark "
    "meta nobr param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var "
    "wbr".split()
)

# Elements whose content is never rendered as text.
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

# Elements that only separate blocks.
BREAK_TAGS = frozenset("body br head hr html".split())

# Inline elements that have no content.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Block elements that are invalid inside SVG and therefore implicitly close an unclosed `<svg>`.
_SVG_BREAKOUT_TAGS = frozenset(
    "blockquote dd div dl dt h1 h2 h3 h4 h5 h6 li ol p pre table ul".split()
)

# Open elements that a start tag implicitly closes. Any block element closes a paragraph or a heading.
_CLOSED_BY_ANY_BLOCK = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """An element, or a `text` block with its parent element's tag. `end` is the exclusive end index of its subtree.

    An inset is an inline element promoted to its own node. The enclosing block excludes the inset's text from `text`
    but keeps all raw fragments in `pieces`, each paired with the index of its inset's text node or of the block itself.
    """

    parent: int
    tag: str
    tokens: frozenset[str] = frozenset()
    end: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    pieces: tuple[tuple[str, int], ...] = ()


def parse_page(
    html: str | None, inset_tokens: frozenset[str] = frozenset()
) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root that is its own parent.

    Character references are decoded, and whitespace in each block is collapsed and trimmed. Inline elements with any
    of the `inset_tokens` in their attributes become insets (see `Node`).
    """
    builder = _TreeBuilder(inset_tokens)
    builder.feed((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    return builder.nodes


def join_block_text(pieces: Iterable[str]) -> str:
    """Concatenate text fragments, then collapse and trim whitespace."""
    return " ".join("".join(pieces).split())


def _attribute_tokens(attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    tokens = []
    for name, value in attributes:
        if name in _NAMING_ATTRIBUTES:
            tokens += _TOKEN_PATTERN.findall(value or "")
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            tokens.append("hidden")
    return frozenset(map(str.lower, tokens))


class _TreeBuilder(HTMLParser):
    def __init__(self, inset_tokens: frozenset[str]) -> None:
        super().__init__()
        self.nodes = [Node(0, "html")]
        self._inset_tokens = inset_tokens
        self._open, self._open_tags = [0], Counter()
        # Stack holding the open non-text element and all elements open inside it.
        self._silent, self._silent_tags = [], Counter()
        # The current block's insets, as [node, start piece, exclusive end piece]. Only the last can be open.
        self._insets, self._inset_depth = [], 0
        self._pieces: list[str] = []
        self._link_depth = self._link_chars = self._inline_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self._silent[:1] == ["svg"]
            and tag in _SVG_BREAKOUT_TAGS
            and not self._silent_tags["foreignobject"]
        ):
            self._silent, self._silent_tags = [], Counter()
        if self._silent or tag in NON_TEXT_TAGS:
            self._silent.append(tag)
            self._silent_tags[tag] += 1
        elif tag in INLINE_TAGS:
            self._start_inline(tag, attrs)
        else:
            open_inset = self._insets[-1][0] if self._inset_depth else None
            self._end_block()
            if tag not in BREAK_TAGS:
                while (
                    top_tag := self.nodes[self._open[-1]].tag
                ) in _CLOSED_BY_ANY_BLOCK or top_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close_element()
                # An inset that contains block elements is reopened as their parent element.
                if open_inset and open_inset.parent == self._open[-1]:
                    self._open_element(open_inset.tag, open_inset.tokens)
                self._open_element(tag, _attribute_tokens(attrs))
            elif open_inset:
                self._start_inset(open_inset.tag, open_inset.tokens)

    def handle_endtag(self, tag: str) -> None:
        if self._silent_tags[tag]:
            target_count = self._silent_tags[tag] - 1
            while self._silent_tags[tag] > target_count:
                self._silent_tags[self._silent.pop()] -= 1
        elif self._silent and not self._open_tags[tag]:
            return
        elif self._inset_depth and tag == self._insets[-1][0].tag:
            self._inset_depth -= 1
            self._insets[-1][2] = len(self._pieces)
        elif self._open_tags[tag]:
            self._silent.clear()
            self._silent_tags.clear()
            self._end_block()
            while self._close_element() != tag:
                continue
        elif tag == "p" or tag in BREAK_TAGS:
            self._end_block()
        if tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._pieces.append(data)
            self._link_chars += (
                len(data) if self._link_depth and not self._inset_depth else 0
            )

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._close_element()

    def _start_inline(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._inline_tags += 1
        if tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._open)
        if self._inset_depth:
            self._inset_depth += tag == self._insets[-1][0].tag
        elif (
            attrs
            and tag not in _VOID_TAGS
            and self._inset_tokens & (tokens := _attribute_tokens(attrs))
        ):
            self._start_inset(tag, tokens)

    def _start_inset(self, tag: str, tokens: frozenset[str]) -> None:
        self._insets.append(
            [Node(self._open[-1], tag, tokens), len(self._pieces), None]
        )
        self._inset_depth = 1

    def _end_block(self) -> None:
        inset_ids = self._add_insets() if self._insets else None
        block_pieces = (
            [piece for i, piece in enumerate(self._pieces) if not inset_ids[i]]
            if inset_ids
            else self._pieces
        )
        if block_pieces and (text := join_block_text(block_pieces)):
            parent = self._open[-1]
            node_id = len(self.nodes)
            link_chars = min(self._link_chars, len(text))
            pieces = (
                tuple(
                    zip(
                        self._pieces,
                        (inset_id or node_id for inset_id in inset_ids),
                        strict=True,
                    )
                )
                if inset_ids
                else ()
            )
            tag, end = self.nodes[parent].tag, node_id + 1
            self.nodes.append(
                Node(
                    parent,
                    tag,
                    frozenset(),
                    end,
                    text,
                    link_chars,
                    self._inline_tags,
                    pieces,
                )
            )
        self._pieces, self._insets = [], []
        self._link_chars = self._inline_tags = self._inset_depth = 0

    def _add_insets(self) -> list[int]:
        """Append the block's inset nodes and return each piece's inset text node index, or 0 if it is not in one."""
        inset_ids = [0] * len(self._pieces)
        if self._inset_depth:
            self._insets[-1][2] = len(self._pieces)
        for inset, start, end in self._insets:
            if text := join_block_text(self._pieces[start:end]):
                inset.end = len(self.nodes) + 2
                self.nodes += [
                    inset,
                    Node(len(self.nodes), inset.tag, end=inset.end, text=text),
                ]
                inset_ids[start:end] = [inset.end - 1] * (end - start)
        return inset_ids

    def _open_element(self, tag: str, tokens: frozenset[str]) -> None:
        self.nodes.append(Node(self._open[-1], tag, tokens))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        node = self.nodes[self._open.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return node.tag
