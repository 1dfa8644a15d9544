"""Feature extraction for DOM nodes, based on subtree, cues, siblings and page position."""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from offblock.llm.arrays import lengths_to_offsets
from offblock.llm.extraction.cues import (
    BOILERPLATE_MASK,
    CONTENT_MASK,
    CUES,
    BOILERPLATE_PHRASE,
)
from offblock.llm.extraction.dom import CONTROL_TAGS, HEADINGS, Node

TAG_GROUPS = {
    "paragraph": {"p"},
    "title": {"h1"},
    "heading": HEADINGS - {"h1"},
    "quotation": {"blockquote", "pre"},
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "table": {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    "figure": {"figure", "figcaption"},
    "article": {"article"},
    "control": CONTROL_TAGS,
}
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(TAG_GROUPS.values()) for tag in tags
}

# In longer blocks, a boilerplate phrase is more likely to be part of the actual content.
SHORT_BLOCK_CHARS = 200

# These cues appear on page-level wrappers as often as on boilerplate.
_WEAK_CUES = sum(
    1 << CUES.index(cue) for cue in ("form", "sidebar", "related", "byline")
)


class _NodeTable:
    """Columnar view of the nodes in a batch of pages. A node's subtree spans `[row, end)`."""

    def __init__(self, pages: Sequence[list[Node]]):
        columns = Node(*zip(*chain.from_iterable(pages), strict=True))
        page_sizes = np.array([len(page) for page in pages])
        self.row = np.arange(page_sizes.sum())
        self.root = np.repeat(lengths_to_offsets(page_sizes)[:-1], page_sizes)
        self.parent = self.root + np.array(columns.parent)
        self.end = _subtree_ends(self.parent.tolist())
        self.depth = np.array(columns.depth)
        self.cues = np.array(columns.cues)
        self.cues_above = np.array(columns.cues_above)
        self.cues_within_content = np.array(columns.cues_within_content)
        self.linked = np.array(columns.link_characters)
        self.characters = np.fromiter(map(len, columns.text), int)
        self.stock = np.fromiter(map(_is_boilerplate_text, columns.text), bool)
        group_ids = np.array([_TAG_TO_GROUP.get(tag, -1) for tag in columns.tag])
        self.is_a = {
            name: group_ids == group_id for group_id, name in enumerate(TAG_GROUPS)
        }

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def in_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def earlier_on_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, sum `values` over the nodes that start before it on the same page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def best_on_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the index of the first node with its page's maximum value."""
        return np.lexsort((-values, self.root))[self.root]


def extract_node_features(pages: Sequence[list[Node]]) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name, with one entry per node in input order."""
    nodes = _NodeTable(pages)
    is_text = nodes.characters > 0
    unlinked_chars = nodes.characters - nodes.linked
    all_cues = nodes.cues | nodes.cues_above
    likely_boilerplate = (
        nodes.cues_within_content | all_cues & BOILERPLATE_MASK & ~_WEAK_CUES
    ) > 0

    subtree_chars = nodes.in_subtree(nodes.characters)
    subtree_unlinked = nodes.in_subtree(unlinked_chars)
    trusted_chars = nodes.in_subtree(unlinked_chars * ~likely_boilerplate)
    num_blocks = nodes.in_subtree(is_text)
    link_density = _share(subtree_chars - subtree_unlinked, subtree_chars)
    is_paragraph = nodes.is_a["paragraph"] & ~is_text
    # Count text directly in a node or its child paragraphs. The page's core node has the most.
    direct_chars = nodes.in_children(
        trusted_chars * (is_paragraph | is_text & ~nodes.is_a["paragraph"])
    )
    core_node = nodes.best_on_page(direct_chars)
    is_title = nodes.is_a["title"] & (unlinked_chars > 0)
    is_article = nodes.is_a["article"] & ~is_text & ~likely_boilerplate
    parent = nodes.parent
    grandparent = nodes.parent[nodes.parent]
    num_siblings = nodes.in_children(np.ones(len(parent)))[parent]
    next_sibling = np.where(nodes.end < nodes.end[parent], nodes.end, -1)
    prev_sibling = np.full(len(parent), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = nodes.row[next_sibling >= 0]
    # Whether each subtree's first text block has a boilerplate phrase, e.g. a `Comments` heading.
    starts_with_boilerplate = (num_blocks > 0) & np.append(nodes.stock[is_text], False)[
        lengths_to_offsets(is_text)[:-1]
    ]

    features = {
        "is_text": is_text,
        "depth": nodes.depth,
        "place_on_page": _share(
            nodes.earlier_on_page(unlinked_chars), subtree_unlinked[nodes.root]
        ),
        "characters": subtree_chars,
        "blocks": num_blocks,
        "text_density": subtree_chars / (nodes.end - nodes.row),
        "link_density": link_density,
        "trusted_share": _share(trusted_chars, subtree_chars),
        "share_of_page": _share(subtree_unlinked, subtree_unlinked[nodes.root]),
        "share_of_trusted": _share(trusted_chars, trusted_chars[nodes.root]),
        "paragraph_share": _share(
            nodes.in_subtree(unlinked_chars * nodes.is_a["paragraph"]), subtree_unlinked
        ),
        "doubtful": likely_boilerplate,
        "stock_share": _share(nodes.in_subtree(nodes.stock), num_blocks),
        "stock_lead": starts_with_boilerplate,
        "controls_per_block": _share(
            nodes.in_subtree(nodes.is_a["control"]), num_blocks
        ),
        "content_below": nodes.in_subtree(nodes.cues & CONTENT_MASK > 0),
        "articles_below": nodes.in_subtree(is_article),
        "articles_on_page": nodes.in_subtree(is_article)[nodes.root],
        "titles_below": nodes.in_subtree(is_title),
        "titles_before": nodes.earlier_on_page(is_title),
        "titles_on_page": nodes.in_subtree(is_title)[nodes.root],
        "titles_beside": nodes.in_subtree(is_title)[parent],
        "holds_core": (nodes.row <= core_node) & (core_node < nodes.end),
        "in_core": (core_node <= nodes.row) & (nodes.row < nodes.end[core_node]),
        "nodes_to_core": np.maximum(core_node - nodes.end, -1),
        "nodes_from_core": np.maximum(nodes.row - nodes.end[core_node], -1),
        "depth_below_core": nodes.depth - nodes.depth[core_node],
        "siblings": num_siblings,
        "sibling_paragraphs": _share(
            nodes.in_children(is_paragraph)[parent], num_siblings
        ),
        "size_among_siblings": _share(
            subtree_chars * num_siblings, subtree_chars[parent]
        ),
    }
    for name, ancestor in (("parent", parent), ("grandparent", grandparent)):
        features[f"{name}_link_density"] = link_density[ancestor]
        features[f"{name}_share"] = features["share_of_trusted"][ancestor]
        features[f"{name}_stock_lead"] = starts_with_boilerplate[ancestor]
        features[f"{name}_holds"] = _share(
            direct_chars[ancestor], direct_chars[core_node]
        )
    for name, sibling in (("preceding", prev_sibling), ("following", next_sibling)):
        features[f"{name}_link_density"] = np.where(
            sibling >= 0, link_density[sibling], -1
        )
        features[f"{name}_is_paragraph"] = (sibling >= 0) & is_paragraph[sibling]
    for bit, cue in enumerate(CUES):
        # 3: on the node itself; 2: on an ancestor with no content cue in between; 1: further up.
        scopes = (nodes.cues, nodes.cues_within_content, all_cues)
        cue_in_scope = [cues >> bit & 1 > 0 for cues in scopes]
        features[f"cue_{cue}"] = np.select(cue_in_scope, [3, 2, 1])
    return features | {f"is_{group}": mask for group, mask in nodes.is_a.items()}


def _is_boilerplate_text(text: str) -> bool:
    return (
        0 < len(text) <= SHORT_BLOCK_CHARS
        and BOILERPLATE_PHRASE.search(text.lower()) is not None
    )


def _subtree_ends(parents: list[int]) -> np.ndarray:
    ends = list(range(1, len(parents) + 1))
    for row in reversed(range(len(parents))):
        ends[parents[row]] = max(ends[parents[row]], ends[row])
    return np.array(ends)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
