"""Decision tree representation for flight delay prediction.

Nodes are identified by path: `T` is the root, and a child appends `L` if its parent's split
condition is true or `R` if it is false.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, get
from pyspark.sql.types import ArrayType

from offblock.functions.columns import unique_column_name
from offblock.functions.flights import DELAYED, ON_TIME, is_delayed
from offblock.model.sql import array_literal
from offblock.model.walk import FeatureEncoding, TraversalStep, stop, traverse
from offblock.schemas import DOUBLE, FEATURES, INT, LONG, TEXT, build_schema
from offblock.sources.tables import create_small_dataframe

ROOT = "T"

NODE_SCHEMA = build_schema(
    node_path=TEXT,
    feature=TEXT,
    category=TEXT,
    categories=ArrayType(TEXT),
    threshold=DOUBLE,
    flights=LONG,
    delayed_flights=LONG,
    prediction=DOUBLE,
    delay_share=DOUBLE,
)
IMPORTANCE_SCHEMA = build_schema(feature=TEXT, splits=INT, importance=DOUBLE)


class NodeCounts(NamedTuple):
    """Total and delayed counts of the flights whose traversal ends at a node."""

    node_path: str
    flights: int
    delayed_flights: int


@dataclass(frozen=True)
class Split:
    """A split condition: `feature` is in `categories` or is at most `threshold`."""

    feature: str
    categories: tuple[str, ...] = ()
    threshold: float | None = None

    def __post_init__(self) -> None:
        if self.feature not in FEATURES:
            raise ValueError(
                f"a tree cannot test {self.feature!r}; its features are {FEATURES}"
            )


@dataclass(frozen=True)
class Node:
    """A tree node with its split (None for a leaf), prediction and flight counts."""

    split: Split | None
    prediction: float
    delay_share: float
    flights: int = 0
    delayed_flights: int = 0


@dataclass(frozen=True)
class Tree:
    """Nodes keyed by path. Predictions come from the last existing node on the decision path."""

    nodes: Mapping[str, Node]

    def __post_init__(self) -> None:
        if ROOT not in self.nodes:
            raise ValueError(f"the tree has no root node {ROOT}")

    @classmethod
    def from_splits(
        cls, splits: Mapping[str, Split | None], node_counts: Iterable[NodeCounts] = ()
    ) -> Self:
        """Build a tree whose nodes predict their majority class, or on time in a tie."""
        totals, delayed = _aggregate_node_counts(node_counts)
        nodes = {}
        for path, split in sorted(splits.items()):
            majority_class = DELAYED if 2 * delayed[path] > totals[path] else ON_TIME
            delay_share = delayed[path] / max(totals[path], 1)
            nodes[path] = Node(
                split, majority_class, delay_share, totals[path], delayed[path]
            )
        return cls(nodes)

    def apply(self, flights: DataFrame, **columns: str) -> DataFrame:
        """Add columns that describe each flight's terminal node.

        Each keyword maps an output column name to `prediction`, `delay_share` or `node_path`.
        """
        node_values = {
            "prediction": [node.prediction for node in self.nodes.values()],
            "delay_share": [node.delay_share for node in self.nodes.values()],
            "node_path": list(self.nodes),
        }
        node_col = unique_column_name(flights, "last_node")
        lookups = {
            name: get(expr(array_literal(node_values[field])), node_col)
            for name, field in columns.items()
        }
        return (
            traverse(flights, *self.steps(), node_col)
            .withColumns(lookups)
            .drop(node_col)
        )

    def cut(self, depth: int) -> Self:
        """Prune a fitted tree to `depth`, removing splits that do not change the prediction."""

        def prune_subtree(path: str) -> dict[str, Node]:
            node = self.nodes[path]
            if node.split and len(path) <= depth:
                left, right = map(prune_subtree, _children(path))
                descendants = left | right
                if any(
                    other.prediction != node.prediction
                    for other in descendants.values()
                ):
                    return {path: node} | descendants
            return {path: replace(node, split=None)}

        return replace(self, nodes=prune_subtree(ROOT))

    def recount(self, flights: DataFrame) -> Self:
        """Recompute node counts from the given usable flights, keeping splits and predictions."""
        grouped = self.apply(flights, node_path="node_path").groupBy("node_path")
        count_rows = grouped.agg(count("*"), count_if(is_delayed())).collect()
        totals, delayed = _aggregate_node_counts(NodeCounts(*row) for row in count_rows)
        nodes = {
            path: replace(node, flights=totals[path], delayed_flights=delayed[path])
            for path, node in self.nodes.items()
        }
        return replace(self, nodes=nodes)

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. `category` is set only for single-category splits."""
        rows = []
        for path, node in self.nodes.items():
            split_fields = (None, None, None, None)
            if split := node.split:
                category = split.categories[0] if len(split.categories) == 1 else None
                split_fields = (
                    split.feature,
                    category,
                    split.categories or None,
                    split.threshold,
                )
            counts = (node.flights, node.delayed_flights)
            rows.append(
                (path, *split_fields, *counts, node.prediction, node.delay_share)
            )
        return create_small_dataframe(spark, rows, NODE_SCHEMA)

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return the split count and normalized Gini importance per feature of a fitted tree."""
        split_counts, gains = Counter(), Counter()
        for path, node in self.nodes.items():
            if node.split:
                left, right = (self.nodes[child] for child in _children(path))
                # For two classes, this equals the Gini impurity decrease times the node's count.
                weight = 2 * left.flights * right.flights / max(node.flights, 1)
                gains[node.split.feature] += (
                    weight * (left.delay_share - right.delay_share) ** 2
                )
                split_counts[node.split.feature] += 1
        total_gain = gains.total() or 1.0
        return create_small_dataframe(
            spark,
            ((f, split_counts[f], gains[f] / total_gain) for f in FEATURES),
            IMPORTANCE_SCHEMA,
        )

    def steps(self, *other_trees: Self) -> tuple[list[TraversalStep], int]:
        """Return the traversal steps and start index. Step n is the terminal step for node n.

        Categorical encodings include the categories of `other_trees`, so the trees can share them.
        """
        feature_categories: defaultdict[str, set[str]] = defaultdict(set)
        for tree in (self, *other_trees):
            for split in (node.split for node in tree.nodes.values() if node.split):
                feature_categories[split.feature].update(split.categories)
        node_indices = {path: index for index, path in enumerate(self.nodes)}
        steps = [stop(index) for index in node_indices.values()]
        entry_indices = dict(node_indices)
        for path in sorted(self.nodes, key=len, reverse=True):
            if (split := self.nodes[path].split) is None:
                continue
            if_true, if_false = (
                entry_indices.get(child, node_indices[path])
                for child in _children(path)
            )
            if split.threshold is not None:
                steps.append(
                    TraversalStep(
                        FeatureEncoding(split.feature),
                        split.threshold,
                        [if_true, if_false],
                    )
                )
                if_false = len(steps) - 1
            if split.categories:
                encoding = FeatureEncoding(
                    split.feature, tuple(sorted(feature_categories[split.feature]))
                )
                targets = (
                    if_true if c in split.categories else if_false
                    for c in encoding.categories
                )
                steps.append(TraversalStep(encoding, None, [if_false, *targets]))
                if_false = len(steps) - 1
            entry_indices[path] = if_false
        return steps, entry_indices[ROOT]


def with_node_path(
    flights: DataFrame, trees: Iterable[Tree], tree_index_col: str
) -> DataFrame:
    """Add each flight's terminal `node_path` in the tree selected by `tree_index_col`."""
    steps, step_nodes = build_combined_steps(list(trees), tree_index_col)
    paths = expr(array_literal(path for _, path in step_nodes))
    traversed_df = traverse(flights, steps, len(steps) - 1, "node_path")
    return traversed_df.withColumn("node_path", get(paths, "node_path"))


def build_combined_steps(
    trees: Sequence[Tree], tree_index_col: str
) -> tuple[list[TraversalStep], list[tuple[int, str | None]]]:
    """Return all trees' steps, plus each step's tree index and node path (None if non-terminal).

    An extra step is appended as the entry point. It selects the tree using `tree_index_col`.
    """
    steps, start_indices, step_nodes = [], [], []
    for tree_index, tree in enumerate(trees):
        (tree_steps, start_index), offset = tree.steps(*trees), len(steps)
        steps += (
            step._replace(targets=[offset + n for n in step.targets])
            for step in tree_steps
        )
        start_indices.append(offset + start_index)
        step_nodes += (
            (tree_index, path)
            for path in [*tree.nodes, *[None] * (len(tree_steps) - len(tree.nodes))]
        )
    return [
        *steps,
        TraversalStep(FeatureEncoding(tree_index_col), None, start_indices),
    ], step_nodes


def _children(path: str) -> tuple[str, str]:
    return f"{path}L", f"{path}R"


def _aggregate_node_counts(
    node_counts: Iterable[NodeCounts],
) -> tuple[Counter, Counter]:
    """Return the total and delayed counts of flights that pass through each node."""
    totals, delayed = Counter(), Counter()
    for counts in node_counts:
        for length in range(1, len(counts.node_path) + 1):
            totals[counts.node_path[:length]] += counts.flights
            delayed[counts.node_path[:length]] += counts.delayed_flights
    return totals, delayed
