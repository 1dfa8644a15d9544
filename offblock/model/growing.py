"""Train one-hot Gini trees from histograms, at a per-example cost independent of cardinality.

MLlib stores and scans every slot of every vector, although at most nine are nonzero. Finding a
node's best split only requires its total and delayed flight counts per feature value, so a single
aggregation computes the next level of all trees and only the best splits are collected. Thresholds,
gains and tie-breaking match MLlib, so both produce the same trees.
"""

from collections.abc import Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    isnull,
    lag,
    lit,
    posexplode,
    rint,
    row_number,
    when,
)

from offblock.functions.columns import built_once, sum_columns
from offblock.functions.flights import DELAYED
from offblock.model.learner import FeatureSlot, with_finite_numbers
from offblock.model.sql import numeric_array_literal
from offblock.model.tree import ROOT, Split, NodeCounts, Tree, build_combined_steps
from offblock.model.walk import traverse
from offblock.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    INT,
    NUMERIC_FEATURES,
    TEXT,
    build_schema,
)
from offblock.sources.tables import scratch_tables, create_small_dataframe

# Node n has left child 2n, where the split condition is true, and right child 2n + 1.
_ROOT_NODE = 1

# Sentinel slot for a feature's least frequent category, which one-hot encoding drops.
_NO_SLOT = -1

# The histogram `value` column for each of the `FEATURES`: a category's slot or the numeric value.
_FEATURE_COLUMNS = (
    *(f"{feature}_slot" for feature in CATEGORICAL_FEATURES),
    *NUMERIC_FEATURES,
)


def grow_from_counts(
    examples: DataFrame,
    weights: Sequence[str],
    slots: Sequence[FeatureSlot],
    max_bins: int,
    depth: int,
) -> list[dict[str, Split | None]]:
    """Fit one tree per weight column of the labelled examples and return its splits by path."""
    splits: list[dict[str, Split | None]] = [{ROOT: None} for _ in weights]
    leaves: list[dict[str, NodeCounts]] = [{} for _ in weights]
    finite_df = with_finite_numbers(examples).select(*FEATURES, "label", *weights)
    tree_weight = posexplode(array(*weights)).alias("tree_no", "flights")
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_tables(df))[0]

        per_tree_df = (
            materialize(_with_slots(finite_df, slots))
            .select("*", tree_weight)
            .where("flights > 0")
        )
        histograms = materialize(
            _compute_histograms(per_tree_df.withColumn("node", lit(_ROOT_NODE)))
        )
        thresholds = materialize(_compute_thresholds(histograms, max_bins))
        for level in range(1, depth + 1):
            if not (
                best_splits := _find_best_splits(histograms, thresholds, len(slots))
            ):
                break
            for split in best_splits:
                _split_leaf(
                    splits[split.tree_no],
                    leaves[split.tree_no],
                    slots[split.slot],
                    split,
                )
            if level < depth:
                trees = [Tree.from_splits(tree_splits) for tree_splits in splits]
                histograms = materialize(
                    _compute_child_histograms(
                        per_tree_df, trees, best_splits, histograms
                    )
                )
    return [
        _prune_tree(nodes, counts.values(), depth)
        for nodes, counts in zip(splits, leaves, strict=True)
    ]


def _with_slots(examples: DataFrame, slots: Sequence[FeatureSlot]) -> DataFrame:
    for feature in CATEGORICAL_FEATURES:
        slot_col = f"{feature}_slot"
        rows = (
            (slot.category, i)
            for i, slot in enumerate(slots)
            if slot.feature == feature
        )
        lookup_df = create_small_dataframe(
            examples.sparkSession, rows, build_schema(category=TEXT, **{slot_col: INT})
        )
        join_condition = col(feature).cast("string") == col("category")
        joined_df = examples.join(broadcast(lookup_df), join_condition, "left")
        examples = joined_df.drop("category").fillna(_NO_SLOT, slot_col)
    return examples


def _compute_histograms(assigned_df: DataFrame) -> DataFrame:
    """Sum the `flights` and `delayed` counts per tree, node and feature value."""
    exploded_df = assigned_df.selectExpr(
        "tree_no",
        "node",
        "flights",
        f"if(label = {DELAYED}, flights, 0) AS delayed",
        f"posexplode(array({', '.join(_FEATURE_COLUMNS)})) AS (feature_no, value)",
    )
    groups = exploded_df.groupBy("tree_no", "node", "feature_no", "value")
    return groups.agg(*sum_columns("flights", "delayed"))


def _compute_child_histograms(
    per_tree_df: DataFrame,
    trees: Sequence[Tree],
    splits: Sequence[Row],
    parent_df: DataFrame,
) -> DataFrame:
    """Compute histograms for both children of each split using histogram subtraction.

    Only the smaller child is aggregated directly. The larger is its parent minus its sibling.
    """
    smaller_children = [
        (s.tree_no, 2 * s.node + (s.other_flights < s.flights)) for s in splits
    ]
    steps, stops = build_combined_steps(trees, "tree_no")
    node_ids = {(tree_no, _path(node)): node for tree_no, node in smaller_children}
    node_id = get(expr(numeric_array_literal(map(node_ids.get, stops), "INT")), "stop")
    assigned_df = traverse(per_tree_df, steps, len(steps) - 1, "stop").withColumn(
        "node", node_id
    )
    deltas_df = _compute_histograms(assigned_df.where("node IS NOT NULL")).selectExpr(
        "tree_no",
        "stack(2, node, flights, delayed, node ^ 1, -flights, -delayed)"
        " AS (node, flights, delayed)",
        "feature_no",
        "value",
    )
    larger_children = (
        (tree_no, node // 2, node ^ 1) for tree_no, node in smaller_children
    )
    lookup_df = create_small_dataframe(
        parent_df.sparkSession,
        larger_children,
        build_schema(tree_no=INT, node=INT, heir=INT),
    )
    base_counts_df = parent_df.join(broadcast(lookup_df), ["tree_no", "node"]).drop(
        "node"
    )
    return (
        deltas_df.unionByName(base_counts_df.withColumnRenamed("heir", "node"))
        .groupBy("tree_no", "node", "feature_no", "value")
        .agg(*sum_columns("flights", "delayed"))
        .where("flights > 0")
    )


def _compute_thresholds(root_histograms: DataFrame, max_bins: int) -> DataFrame:
    """Map each numeric feature value to the lowest `threshold` at or above it, per tree.

    Thresholds are midpoints between adjacent values. All midpoints are used if the values fit in
    `max_bins`; otherwise, only those that form equal-frequency bins.
    """
    feature_window = Window.partitionBy("tree_no", "feature_no")
    value_window = feature_window.orderBy("value")
    ranked_df = root_histograms.where(
        f"feature_no >= {len(CATEGORICAL_FEATURES)}"
    ).withColumns(
        {
            "place": row_number().over(value_window) - 1,
            "halfway": (lag("value").over(value_window) + col("value")) / 2,
            "middle": F.sum("flights").over(value_window) - col("flights") / 2,
            "bin_size": F.sum("flights").over(feature_window) / max_bins,
            "too_many": count("*").over(feature_window) > max_bins,
        }
    )
    # Each value starts at most one bin, so bins skipped by a frequent value start at the next ones.
    position = col("place")
    full_bins = _count_full_bins(col("middle"), col("bin_size"))
    bin_offset = when(col("too_many") & (position > 0), full_bins - position).otherwise(
        0
    )
    preceding_window = value_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_bin = col("lead") >= F.min("lead").over(preceding_window)
    binned_df = ranked_df.withColumn("lead", bin_offset).withColumn(
        "cut", when(starts_bin, col("halfway"))
    )
    points_df = binned_df.selectExpr(
        "tree_no", "feature_no", "stack(2, false, value, true, cut) AS (is_cut, value)"
    ).where("value IS NOT NULL")
    next_cut = F.min(expr("if(is_cut, value, NULL)")).over(
        feature_window.orderBy(desc("value"))
    )
    return (
        points_df.withColumn("threshold", next_cut).where("NOT is_cut").drop("is_cut")
    )


def _count_full_bins(cumulative_count: Column, bin_size: Column) -> Column:
    """Count the bins whose upper boundary is below `cumulative_count`.

    MLlib computes boundaries by repeated addition, so its floating-point rounding must be
    reproduced for counts that fall on a boundary.
    """
    nearest_bin = rint(cumulative_count / bin_size).cast("int")
    boundary = nearest_bin * bin_size
    mllib_boundary = aggregate(
        array_repeat(bin_size, nearest_bin), lit(0.0), lambda acc, x: acc + x
    )
    boundary = when(
        F.abs(boundary - cumulative_count) < 0.01, mllib_boundary
    ).otherwise(boundary)
    return nearest_bin - (boundary >= cumulative_count).cast("int")


def _find_best_splits(
    histograms: DataFrame, thresholds: DataFrame, num_slots: int
) -> list[Row]:
    """Return each node's best split and its child counts, if the gain is positive.

    Ties are broken by lowest slot, then lowest threshold. Numeric features occupy the last slots.
    """
    is_categorical = f"feature_no < {len(CATEGORICAL_FEATURES)}"
    slot = expr(
        f"if({is_categorical}, int(value), feature_no + {num_slots - len(FEATURES)}) AS slot"
    )
    rank_window = Window.partitionBy("tree_no", "node").orderBy(
        desc("gain"), "slot", "threshold"
    )
    return (
        histograms.join(thresholds, ["tree_no", "feature_no", "value"], "left")
        .groupBy("tree_no", "node", "feature_no", slot, "threshold")
        .agg(*sum_columns("flights", "delayed"))
        .withColumns(_split_counts())
        .where(f"slot != {_NO_SLOT} AND other_flights > 0")
        .withColumns(_impurities())
        .withColumn("gain", _gain())
        .withColumn("rank", row_number().over(rank_window))
        # Filtering on gain before ranking would duplicate all of its subexpressions.
        .where("rank = 1 AND gain > 0")
        .collect()
    )


@built_once
def _split_counts() -> dict[str, Column]:
    """Build the `flights` and `delayed` counts for both sides of each candidate split."""
    feature_window = Window.partitionBy("tree_no", "node", "feature_no")
    cumulative_window = feature_window.orderBy(asc_nulls_last("threshold"))
    counts = {}
    for name in ("flights", "delayed"):
        counts[name] = when(isnull("threshold"), col(name)).otherwise(
            F.sum(name).over(cumulative_window)
        )
        counts[f"other_{name}"] = F.sum(name).over(feature_window) - counts[name]
    # Numeric values above the highest threshold are not split candidates.
    is_candidate = f"feature_no < {len(CATEGORICAL_FEATURES)} OR threshold IS NOT NULL"
    return counts | {"slot": expr(f"if({is_candidate}, slot, {_NO_SLOT})")}


@built_once
def _impurities() -> dict[str, Column]:
    """Build the parent's Gini impurity and each child's, weighted by its share of the flights."""

    def gini(flights: Column, delayed: Column) -> Column:
        p_on_time = (flights - delayed) / flights
        p_delayed = delayed / flights
        return 1 - p_on_time * p_on_time - p_delayed * p_delayed

    left_count = col("flights")
    right_count = col("other_flights")
    return {
        "before": gini(left_count + right_count, col("delayed") + col("other_delayed")),
        "passing": left_count
        / (left_count + right_count)
        * gini(left_count, col("delayed")),
        "failing": right_count
        / (left_count + right_count)
        * gini(right_count, col("other_delayed")),
    }


def _gain() -> Column:
    """Compute the Gini gain using MLlib's order of operations.

    For categorical splits, MLlib subtracts the side with fewer delays first, which affects the last
    bit of the floating-point result.
    """
    is_swapped = "threshold IS NULL AND other_delayed <= delayed"
    return expr(
        f"if({is_swapped}, before - failing - passing, before - passing - failing)"
    )


def _split_leaf(
    splits: dict[str, Split | None],
    leaves: dict[str, NodeCounts],
    slot: FeatureSlot,
    split: Row,
) -> None:
    """Replace a leaf with a split and two child leaves, updating `splits` and `leaves` in place."""
    path = _path(split.node)
    categories = () if slot.category is None else (slot.category,)
    splits[path] = Split(slot.feature, categories, split.threshold)
    leaves.pop(path, None)
    for leaf in (
        NodeCounts(f"{path}L", split.flights, split.delayed),
        NodeCounts(f"{path}R", split.other_flights, split.other_delayed),
    ):
        splits[leaf.node_path], leaves[leaf.node_path] = None, leaf


def _path(node: int) -> str:
    return ROOT if node == _ROOT_NODE else _path(node // 2) + "LR"[node % 2]


def _prune_tree(
    splits: dict[str, Split | None], leaves: Iterable[NodeCounts], depth: int
) -> dict[str, Split | None]:
    tree = Tree.from_splits(splits, leaves).cut(depth)
    return {path: node.split for path, node in tree.nodes.items()}
