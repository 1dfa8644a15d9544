"""Aggregate flights into weighted training examples shared by multiple trees.

Schedules repeat weekly, so flights with identical features and label become one example. This
yields the same trees from far fewer rows and collapses heavily duplicated flights into one row.
Each tree has its own weight column, which counts the example's flights in that tree's training set.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit, posexplode, struct, when

from offblock.actions import cached, observe_metrics, run_concurrently
from offblock.functions.columns import alias_columns
from offblock.functions.flights import DELAYED, delay_class, is_trainable
from offblock.model.categories import Categories, fit_categories
from offblock.model.growing import grow_from_counts
from offblock.model.learner import TreeLearner
from offblock.model.tree import ROOT, Split, NodeCounts, Tree, with_node_path
from offblock.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LONG,
    NUMERIC_FEATURES,
    TEXT,
    build_schema,
)
from offblock.sources.tables import scratch_tables

# MLlib caches four bytes per vector slot per row. Cap that at 128 MB per task, while giving each
# task enough work to justify its scheduling overhead.
MAX_SLOTS_PER_TASK = 32_000_000
MIN_SLOTS_PER_TASK = 1_000_000

# MLlib scans every slot of every example. Histogram-based training avoids that but runs more jobs,
# so it pays off only when both the vector width and the total slot count exceed these thresholds.
# Both methods produce the same trees.
WIDE_VECTOR_SLOTS = 100
LARGE_FIT_SLOTS = 250_000_000

# A weight column's name and its flight count for one example.
_COUNT = build_schema(weight=TEXT, n=LONG)


@dataclass(frozen=True)
class FitResult:
    """A fitted tree and the per-leaf counts of its held-out flights."""

    tree: Tree
    held_out: Sequence[NodeCounts]

    def accuracy(self, depth: int) -> float:
        """Return the held-out accuracy of the tree truncated to `depth`."""
        correct = 0
        for path, flights, delayed in self.held_out:
            prediction = self.tree.nodes[path[: depth + 1]].prediction
            correct += delayed if prediction == DELAYED else flights - delayed
        return correct / sum(leaf.flights for leaf in self.held_out)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized examples, their cached vectors, and the example count per weight column.

    `usable_flights` is the number of trainable flights before sampling. The vectors are computed
    lazily, only when training with MLlib.
    """

    table: DataFrame
    vectors: DataFrame
    sizes: Mapping[str, int]
    usable_flights: int
    learner: TreeLearner

    def fit_all(self, depth: int) -> dict[str, FitResult]:
        """Fit one tree per weight column concurrently, each limited to `depth`."""
        tree_splits = dict(zip(self.sizes, self._grow_all(depth), strict=True))
        leaf_counts = self._tally(
            {name: Tree.from_splits(splits) for name, splits in tree_splits.items()}
        )
        results = {}
        for weight, splits in tree_splits.items():
            leaves = [leaf for leaf in leaf_counts if leaf.weight == weight]
            training_counts = (
                NodeCounts(leaf.node_path, *leaf.seen) for leaf in leaves
            )
            held_out = [
                NodeCounts(leaf.node_path, *leaf.unseen)
                for leaf in leaves
                if any(leaf.unseen)
            ]
            results[weight] = FitResult(
                Tree.from_splits(splits, training_counts), held_out
            )
        return results

    def fit_pipeline(self, weight: str, depth: int) -> PipelineModel:
        """Fit the tree for one weight column and return it as a standard MLlib pipeline."""
        tree_model = self.learner.fit(self.vectors, weight, self.sizes[weight], depth)
        return self.learner.as_pipeline(tree_model, self.table)

    def _grow_all(self, depth: int) -> list[dict[str, Split | None]]:
        weights, learner = list(self.sizes), self.learner
        width = len(learner.slots)
        if (
            width > WIDE_VECTOR_SLOTS
            and width * max(self.sizes.values()) > LARGE_FIT_SLOTS
        ):
            return grow_from_counts(
                self.table, weights, learner.slots, learner.max_bins, depth
            )
        fit_jobs = [partial(self._grow, weight, depth) for weight in weights]
        return run_concurrently(self.table.sparkSession, fit_jobs)

    def _grow(self, weight: str, depth: int) -> dict[str, Split | None]:
        if not self.sizes[weight]:
            return {ROOT: None}
        tree_model = self.learner.fit(self.vectors, weight, self.sizes[weight], depth)
        return self.learner.read_splits(tree_model)

    def _tally(self, trees: Mapping[str, Tree]) -> list[Row]:
        """Count the training and held-out flights per tree and leaf in a single scan."""

        def sum_total_and_delayed(flights: Column) -> Column:
            delayed = when(F.col("label") == DELAYED, flights).otherwise(0)
            return array(F.sum(flights), F.sum(delayed))

        counts = array(*(struct(lit(weight), weight).cast(_COUNT) for weight in trees))
        per_tree_df = self.table.select(
            "*", posexplode(counts).alias("tree_no", "count")
        )
        training = F.col("count.n")
        held_out = F.col("flights") - F.col("count.n")
        return (
            with_node_path(per_tree_df, trees.values(), "tree_no")
            .groupBy("count.weight", "node_path")
            .agg(
                *alias_columns(
                    seen=sum_total_and_delayed(training),
                    unseen=sum_total_and_delayed(held_out),
                )
            )
            .collect()
        )


@contextmanager
def condensed(
    flights: DataFrame,
    drawn: Column,
    weights: Mapping[str, Column],
    make_learner: Callable[[Categories], TreeLearner],
) -> Iterator[TrainingSet]:
    """Yield a temporary training set of the trainable `flights` that match the `drawn` predicate.

    Scans the flights once. `weights` maps each weight column name to a predicate selecting the
    flights it counts.
    """
    grouped_df, observation = observe_metrics(
        _group_flights(flights, drawn, weights),
        usable=F.sum("usable"),
        **{name: count_if(F.col(name) > 0) for name in weights},
    )
    with scratch_tables(grouped_df) as (materialized_df,):
        learner = make_learner(fit_categories(materialized_df, weight="flights"))
        examples = materialized_df.where("label IS NOT NULL")
        metrics = observation.get
        sizes = {name: metrics[name] for name in weights}
        num_cores = flights.sparkSession.sparkContext.defaultParallelism
        num_partitions = _task_count(
            max(sizes.values()) * len(learner.slots), num_cores
        )
        with cached(
            learner.vectorize(examples.repartition(num_partitions, *FEATURES), *weights)
        ) as vectors:
            yield TrainingSet(examples, vectors, sizes, metrics["usable"] or 0, learner)


def _group_flights(
    flights: DataFrame, drawn: Column, weights: Mapping[str, Column]
) -> DataFrame:
    """Group all flights by features and label, and compute each group's weights.

    Flights excluded from training still contribute to category counts. Their numeric features and
    `label` are set to null so that they collapse into few groups.
    """
    flagged_df = flights.withColumn("usable", is_trainable())
    flagged_df = flagged_df.withColumn("is_example", F.col("usable") & drawn)
    is_example = F.col("is_example")
    example_cols = {name: F.col(name) for name in NUMERIC_FEATURES} | {
        "label": delay_class()
    }
    keys = alias_columns(
        **{name: when(is_example, col) for name, col in example_cols.items()}
    )
    counts = {
        name: count_if(is_example & condition) for name, condition in weights.items()
    }
    groups = flagged_df.groupBy(*CATEGORICAL_FEATURES, *keys)
    return groups.agg(
        *alias_columns(flights=count("*"), usable=count_if("usable"), **counts)
    )


def _task_count(total_slots: int, num_cores: int) -> int:
    target_parallelism = min(num_cores, math.ceil(total_slots / MIN_SLOTS_PER_TASK))
    return max(1, target_parallelism, math.ceil(total_slots / MAX_SLOTS_PER_TASK))
