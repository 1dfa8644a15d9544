"""Extract a page's main text, removing menus, adverts, notices, forms and reader comments.

Boosted trees score each node on whether it contains main text. Decoding then finds the most likely
selection in which every selected node has a selected parent and every selected element has a
selected child. As a result, a well-written comment is dropped with its section, while a one-word
paragraph is kept with its article.

Extraction is a projection: it preserves all rows, including duplicates, and needs no shuffle. Null
pages and pages without main text produce an empty string. Malformed HTML is parsed best-effort.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from offblock.functions.columns import alias_columns
from offblock.llm.extraction.boosting import (
    BoostingSettings,
    Tree,
    fit_boosted_trees,
    predict_logits,
)
from offblock.llm.extraction.dom import Node, parse_html
from offblock.llm.extraction.features import extract_node_features
from offblock.llm.extraction.layouts import generate_synthetic_pages
from offblock.llm.tasks import map_column
from offblock.llm.text import to_valid_utf8

BLOCK_SEPARATOR = "\n\n"

# Keep slices small: a node with just ten bytes of markup expands to about 1 KB of features.
PAGE_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Extractor:
    """A main text extractor backed by a trained ensemble, tens of kilobytes in size."""

    trees: list[Tree]

    def main_text(self, html: Column) -> Column:
        """Return the main text blocks in document order, separated by blank lines.

        Character references are decoded, and whitespace within a block is collapsed to one space.
        """

        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(self.extract(pages.to_pylist()), pa.string())

        return map_column(
            to_valid_utf8(html), extract_batch, "string", PAGE_SLICE_BYTES
        )

    def extract(self, pages: Sequence[str]) -> list[str]:
        """Extract the main text from one or more in-memory pages."""
        parsed = [parse_html(page) for page in pages]
        logits = predict_logits(self.trees, _feature_matrix(parsed))
        logits_by_page = np.split(
            logits, np.cumsum([len(nodes) for nodes in parsed[:-1]], dtype=int)
        )
        return [
            BLOCK_SEPARATOR.join(
                node.text for node in decode(nodes, page_logits.tolist()) if node.text
            )
            for nodes, page_logits in zip(parsed, logits_by_page, strict=True)
        ]


def decode(nodes: list[Node], logits: list[float]) -> list[Node]:
    """Select the valid subtree with the highest total log-odds, in bottom-up and top-down passes."""
    gains = list(logits)
    child_gains = [0.0] * len(nodes)
    best_child: dict[int, int] = {}
    for index in reversed(range(len(nodes))):
        if index in best_child:
            gains[index] += child_gains[index] or gains[best_child[index]]
        elif not nodes[index].text:
            gains[index] = -np.inf
        if index:
            parent = nodes[index].parent
            child_gains[parent] += max(gains[index], 0)
            if gains[index] >= gains[best_child.setdefault(parent, index)]:
                best_child[parent] = index
    keep_mask = [gains[0] > 0]
    for index, node in enumerate(nodes[1:], 1):
        keep_mask.append(
            keep_mask[node.parent]
            and (gains[index] > 0 or best_child[node.parent] == index)
        )
    return [node for node, keep in zip(nodes, keep_mask, strict=True) if keep]


def fit_extractor(
    labelled_pages: Iterable[tuple[str, str]],
    settings: BoostingSettings = BoostingSettings(),
) -> Extractor:
    """Fit an extractor on (HTML, main text) pairs, with one main text block per line."""
    pages, labels = [], []
    for html, main_text in labelled_pages:
        nodes = parse_html(html)
        blocks = {" ".join(line.split()) for line in main_text.splitlines()} - {""}
        has_main_text = [node.text in blocks for node in nodes]
        for index in reversed(range(len(nodes))):
            has_main_text[nodes[index].parent] |= has_main_text[index]
        pages.append(nodes)
        labels += has_main_text
    return Extractor(
        fit_boosted_trees(_feature_matrix(pages), np.array(labels, float), settings)
    )


@cache
def default_extractor() -> Extractor:
    """Return an extractor for unlabelled corpora, trained on synthetic pages in seconds."""
    return fit_extractor(generate_synthetic_pages())


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    settings: BoostingSettings = BoostingSettings(),
) -> Extractor:
    """Train on synthetic pages plus up to `max_pages` sampled (`html`, `main_text`) rows.

    Rows with a null in either column are dropped, and the rest are deduplicated before sampling.
    """
    pairs = labelled_pages.dropna(subset=["html", "main_text"]).select(
        *alias_columns(html=to_valid_utf8("html"), main_text=to_valid_utf8("main_text"))
    )
    sample = (
        pairs.distinct()
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
        .collect()
    )
    return fit_extractor([*generate_synthetic_pages(), *sample], settings)


def _feature_matrix(pages: Sequence[list[Node]]) -> np.ndarray:
    return np.array(list(extract_node_features(pages).values()), np.float32)
