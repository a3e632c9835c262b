"""Flat-array DOM trees for a batch of pages, with per-node feature extraction and tree-constrained decoding."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np

from millrace.llm.batches import counts_to_offsets
from millrace.llm.dom import join_block_text, parse_page

TAG_GROUPS = {
    "main": "article main",
    "furniture": "aside dialog footer header menu nav",
    "form": "button fieldset form label legend option select textarea",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "prose": "blockquote figcaption figure p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
}

# Tokens commonly found in class names, ids and roles, grouped by the kind of element they indicate.
TOKEN_GROUPS = {
    "content": "article body content entry main post prose story text",
    "layout": "bottom breadcrumb breadcrumbs complementary contentinfo foot footer head header masthead menu nav "
    "navbar navigation pager pagination rail side sidebar toolbar top topbar widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising hidden promo sponsor sponsored",
    "intrusion": "alert banner consent cookie cookies copyright disclaimer gdpr login modal newsletter notice paywall "
    "popup recommended share signup subscribe tags teaser trending",
    "discussion": "comment comments disqus replies reply respond thread",
    # These name article sections as often as boilerplate, so structural features have to disambiguate them.
    "topic": "discussion feedback legal related responses search social",
}

_BOILERPLATE_GROUPS = (
    "furniture",
    "form",
    "layout",
    "advert",
    "intrusion",
    "discussion",
)
_INSET_TOKENS = frozenset(TOKEN_GROUPS["advert"].split())
_TAG_TO_GROUP = {
    tag: group for group, tags in TAG_GROUPS.items() for tag in tags.split()
}


class Forest:
    """The DOM nodes of a batch of pages in document order. A node's subtree is the index range [node, `end`)."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        trees = [parse_page(html, _INSET_TOKENS) for html in pages]
        self.nodes = [node for tree in trees for node in tree]
        self.roots = counts_to_offsets([len(tree) for tree in trees])[:-1]
        self.page = np.repeat(np.arange(len(trees)), [len(tree) for tree in trees])
        self.index, self.root = np.arange(len(self.nodes)), self.roots[self.page]
        node_attrs = [
            (node.parent, node.end, len(node.text), node.link_chars, node.inline_tags)
            for node in self.nodes
        ]
        parent, end, self.own_chars, self.own_links, self.own_tags = (
            np.array(node_attrs, np.int64).reshape(-1, 5).T
        )
        self.parent, self.end, self.is_text = (
            parent + self.root,
            end + self.root,
            self.own_chars > 0,
        )

    @cached_property
    def marks(self) -> dict[str, np.ndarray]:
        """A boolean mask of the matching elements for each tag group and token group."""
        tag_groups = np.array([_TAG_TO_GROUP.get(node.tag, "") for node in self.nodes])
        masks = {group: (tag_groups == group) & ~self.is_text for group in TAG_GROUPS}
        for group, tokens in TOKEN_GROUPS.items():
            vocabulary = frozenset(tokens.split())
            masks[group] = ~np.array(
                [vocabulary.isdisjoint(node.tokens) for node in self.nodes], bool
            )
        return masks

    @property
    def is_chrome(self) -> np.ndarray:
        """A boolean mask of the elements whose tag or tokens indicate boilerplate."""
        return np.any([self.marks[group] for group in _BOILERPLATE_GROUPS], 0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def holds_best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first node with the highest positive score, and that node's ancestors."""
        is_best = (scores == np.maximum.reduceat(scores, self.roots)[self.page]) & (
            scores > 0
        )
        n_best_before = counts_to_offsets(is_best)
        return (
            self.below(is_best & (n_best_before[:-1] == n_best_before[self.root])) > 0
        )

    def texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return each page's selected text blocks, one per line.

        A selected inset (inline ad or hidden text) is restored to its position if its enclosing block is selected too.
        """
        page_lines = [{} for _ in self.roots]
        for node_id in np.flatnonzero(keep_mask & self.is_text).tolist():
            node, lines = self.nodes[node_id], page_lines[self.page[node_id]]
            pieces = [
                (text, self.root[node_id] + owner_id) for text, owner_id in node.pieces
            ]
            for _, owner_id in pieces:
                lines.pop(owner_id, None)
            lines[node_id] = (
                join_block_text(
                    text for text, owner_id in pieces if keep_mask[owner_id]
                )
                if pieces
                else node.text
            )
        return ["\n".join(lines.values()) for lines in page_lines]


def decode(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, such that no node is selected without its parent.

    A bottom-up pass adds each positive subtree score to the parent's score. A top-down pass then selects a node if
    its subtree score is positive and its parent is selected.
    """
    subtree_scores = scores.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    return forest.above(np.array(subtree_scores) <= 0) == 0


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix: one row per node with subtree, container, sibling, tag/token and position features.

    Wrappers that add no text are collapsed, so a node takes its container and siblings from its outermost wrapper.
    A text block inherits the tag and token groups of its parent element.
    """
    n_blocks = forest.below(forest.is_text)
    outermost = np.where(
        n_blocks[forest.parent] == n_blocks, forest.parent, forest.index
    )
    while (outermost[outermost] != outermost).any():
        outermost = outermost[outermost]
    container = forest.parent[outermost]
    element = np.where(forest.is_text, forest.parent, forest.index)
    n_children = np.bincount(
        forest.parent, (n_blocks > 0) & (forest.index != forest.root), len(n_blocks)
    )
    subtree_columns = _subtree_features(forest)
    columns = [
        forest.is_text,
        *subtree_columns,
        *(column[container] for column in subtree_columns),
        *(column[container[container]] for column in subtree_columns[:3]),
        *(
            column[outermost]
            for column in _sibling_features(forest, n_children, subtree_columns[:2])
        ),
        *(column[element] for column in forest.marks.values()),
        *_position_features(forest, container, forest.above(outermost == forest.index)),
    ]
    return np.array(columns, np.float32).T


def _subtree_features(forest: Forest) -> list[np.ndarray]:
    """Compute link density, share of the page's non-link text, mean block length, size, block count and text density."""
    n_chars = forest.below(forest.own_chars)
    link_chars = forest.below(forest.own_links)
    n_blocks = forest.below(forest.is_text)
    plain_chars = n_chars - link_chars
    n_tags = forest.below(forest.own_tags + ~forest.is_text)
    ratios = (
        (link_chars, n_chars),
        (plain_chars, plain_chars[forest.root]),
        (n_chars, n_blocks),
    )
    return [
        *(numer / np.maximum(denom, 1) for numer, denom in ratios),
        n_chars,
        n_blocks,
        n_chars / (n_tags + 1),
    ]


def _sibling_features(
    forest: Forest, n_children: np.ndarray, metrics: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute sibling count, nesting in repeated containers (e.g. comments), and the adjacent siblings' `metrics`."""
    has_next = forest.end < forest.end[forest.parent]
    next_sibling = np.where(has_next, forest.end, -1)
    prev_sibling = np.full(len(has_next), -1)
    prev_sibling[forest.end[has_next]] = forest.index[has_next]
    signature_to_id: dict[tuple, int] = {}
    signature_ids = np.array(
        [
            signature_to_id.setdefault((node.tag, node.tokens), len(signature_to_id))
            for node in forest.nodes
        ]
    )
    is_container = n_children > 1
    _, group_ids, group_sizes = np.unique(
        (forest.parent * len(signature_to_id) + signature_ids) * is_container,
        return_inverse=True,
        return_counts=True,
    )
    in_repeated_container = forest.above(
        is_container & (group_sizes[group_ids] > 1) & (forest.index != forest.root)
    )
    sibling_metrics = [
        np.append(metric, -1)[sibling]
        for metric in metrics
        for sibling in (prev_sibling, next_sibling)
    ]
    return [n_children[forest.parent], in_repeated_container, *sibling_metrics]


def _position_features(
    forest: Forest, container: np.ndarray, depth: np.ndarray
) -> list[np.ndarray]:
    """Compute depth, inherited tag/token groups, and tree distances to the headline and the core container.

    The core container is the one with the most non-link text, after down-weighting likely boilerplate.
    """
    masks = forest.marks
    plain_chars = forest.own_chars - forest.own_links
    is_article = masks["main"] & (forest.above(forest.is_chrome) == 0)
    is_disjoint_from_article = (forest.above(is_article) == 0) & (
        forest.below(is_article) == 0
    )
    is_outside_article = is_disjoint_from_article & (
        forest.below(is_article)[forest.root] > 0
    )
    discount = 0.02 ** (forest.above(forest.is_chrome) + is_outside_article)
    core_path = forest.holds_best(
        np.bincount(container, plain_chars * discount, len(plain_chars))
    )
    heading_weight = masks["headline"] + 0.1 * masks["heading"]
    headline_path = forest.holds_best(
        heading_weight
        * forest.above(core_path)
        * np.maximum(discount, forest.above(is_article))
    )

    is_outside_boilerplate = forest.above(forest.is_chrome) == 0
    has_content_hint = is_outside_boilerplate & (
        forest.above(masks["main"] | masks["content"]) > 0
    )
    columns = [
        depth,
        is_outside_article,
        is_outside_boilerplate,
        has_content_hint,
        forest.below(is_outside_boilerplate * plain_chars),
    ]
    columns += [
        forest.above(masks[group])
        for group in ("main", "content", "list", "table", "advert", "topic")
    ]
    for boilerplate_mask in (
        forest.is_chrome & ~core_path,
        forest.is_chrome & ~core_path & ~headline_path,
        masks["discussion"] & ~headline_path,
    ):
        columns.append(forest.above(boilerplate_mask))
    starts_level = (depth > depth[forest.parent]) | (forest.index == forest.root)
    for path in core_path, headline_path, core_path & headline_path:
        common_depth, path_length = (
            forest.above(path & starts_level),
            forest.below(path & starts_level)[forest.root],
        )
        is_after = (
            counts_to_offsets(path)[1:] - counts_to_offsets(path)[forest.root]
            == forest.below(path)[forest.root]
        )
        columns += [
            np.where(path_length > 0, feature, -1)
            for feature in (path_length - common_depth, depth - common_depth, is_after)
        ]
    return columns
