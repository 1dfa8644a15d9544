"""Fit decision trees with MLlib and decode their splits into feature and category names."""

import math
import re
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, lit

from offblock.model.categories import Categories, index_column
from offblock.model.tree import ROOT, Split
from offblock.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# PySpark only exposes a fitted tree's structure through `toDebugString`. It lists the nodes
# depth first and prints thresholds at full precision.
_DEBUG_NODE_PATTERN = re.compile(
    r"If \(feature (?P<slot>\d+) (?:<= (?P<threshold>[^)]+)|in \{(?P<numbers>[^}]*)\})\)|Predict:"
)

# MLlib rejects infinite values. The finite extremes fall on the same side of every split.
_INFINITY_REPLACEMENTS = {math.inf: sys.float_info.max, -math.inf: -sys.float_info.max}


class FeatureSlot(NamedTuple):
    """One position in a feature vector. `category` is set only for one-hot slots."""

    feature: str
    category: str | None = None


class TreeLearner:
    """Fits Gini decision trees to weighted, labelled flights.

    Categorical features are one-hot encoded, so a split isolates a single category. With
    `category_sets`, they are passed as indices and a split can use any subset of categories.
    """

    def __init__(
        self, categories: Categories, category_sets: bool, max_bins: int, seed: int
    ):
        self.categories = categories
        self._category_sets = category_sets
        self._seed = seed
        # Skip constant features: they carry no information and MLlib cannot encode them.
        self._varied = [
            f for f in CATEGORICAL_FEATURES if len(categories.values[f]) > 1
        ]
        if category_sets:
            self._arity = max(2, *map(len, categories.values.values()))
            self.slots = [FeatureSlot(feature) for feature in self._varied]
        else:
            self._arity = 2
            self.slots = [
                FeatureSlot(f, c)
                for f in self._varied
                for c in categories.values[f][:-1]
            ]
        self.slots += map(FeatureSlot, NUMERIC_FEATURES)
        self.max_bins = max(max_bins, self._arity)

    def vectorize(self, examples: DataFrame, *extra_cols: str) -> DataFrame:
        """Return `extra_cols`, `label` and the assembled `features` vector for each example."""
        indexed_df = self._numbered(examples, *extra_cols)
        return (
            self._encoder(indexed_df)
            .transform(indexed_df)
            .select(*extra_cols, "label", "features")
        )

    def fit(
        self, vectors: DataFrame, weight: str, num_rows: int, depth: int
    ) -> DecisionTreeClassificationModel:
        """Fit a tree to the vectors with a positive `weight`. `num_rows` is their count."""
        if num_rows == 0:
            raise ValueError("there are no usable flights to fit a tree to")
        vectors = vectors.where(col(weight) > 0)
        if num_rows < self._arity:
            # MLlib needs as many rows as categories. Uniform replication does not change the tree.
            copies = array_repeat(lit(0), math.ceil(self._arity / num_rows))
            vectors = vectors.withColumn("copy", explode(copies))
        classifier = DecisionTreeClassifier(
            impurity="gini",
            maxDepth=depth,
            maxBins=self.max_bins,
            weightCol=weight,
            seed=self._seed,
        )
        return classifier.fit(vectors)

    def read_splits(
        self, tree_model: DecisionTreeClassificationModel
    ) -> dict[str, Split | None]:
        """Return the splits of a tree fitted to this learner's vectors, keyed by node path."""
        return read_splits(tree_model, self.slots, self.categories)

    def as_pipeline(
        self, tree_model: DecisionTreeClassificationModel, examples: DataFrame
    ) -> PipelineModel:
        """Build a pipeline of the feature encoding stages and the tree fitted to `examples`."""
        indexers = [
            StringIndexerModel.from_labels(list(values), feature, index_column(feature))
            for feature, values in self.categories.values.items()
        ]
        return PipelineModel(
            [*indexers, *self._encoder(self._numbered(examples)).stages, tree_model]
        )

    def _numbered(self, examples: DataFrame, *extra_cols: str) -> DataFrame:
        index_cols = (
            _as_nominal(
                self.categories.number(f),
                index_column(f),
                len(self.categories.values[f]),
            )
            for f in self._varied
        )
        label = _as_nominal(col("label"), "label", 2)
        return with_finite_numbers(
            examples.select(*extra_cols, *NUMERIC_FEATURES, label, *index_cols)
        )

    def _encoder(self, indexed_df: DataFrame) -> PipelineModel:
        input_cols = [index_column(feature) for feature in self._varied]
        stages = []
        if input_cols and not self._category_sets:
            encoded_cols = [f"{feature}_enc" for feature in self._varied]
            input_cols, stages = encoded_cols, [
                OneHotEncoder(inputCols=input_cols, outputCols=encoded_cols)
            ]
        assembler = VectorAssembler(
            inputCols=[*input_cols, *NUMERIC_FEATURES], outputCol="features"
        )
        return Pipeline(stages=[*stages, assembler]).fit(indexed_df)


def with_finite_numbers(examples: DataFrame) -> DataFrame:
    """Cast numeric features to double and clamp infinities to the finite range."""
    cast_df = examples.withColumns(
        {name: col(name).cast("double") for name in NUMERIC_FEATURES}
    )
    return cast_df.replace(_INFINITY_REPLACEMENTS, subset=list(NUMERIC_FEATURES))


def read_splits(
    tree_model: DecisionTreeClassificationModel,
    slots: Sequence[FeatureSlot],
    categories: Categories,
) -> dict[str, Split | None]:
    """Decode an MLlib tree's splits using `slots`, keyed by node path in MLlib's node order."""
    node_matches = _DEBUG_NODE_PATTERN.finditer(tree_model.toDebugString)

    def parse_subtree(path: str) -> Iterator[tuple[str, Split | None]]:
        node = next(node_matches)
        if node["slot"] is None:
            yield path, None
            return
        feature, category = slots[int(node["slot"])]
        child_order = "LR"
        if node["threshold"]:
            yield path, Split(feature, threshold=float(node["threshold"]))
        elif category is None:
            indices = set(map(float, node["numbers"].split(",")))
            names = (
                name
                for i, name in enumerate(categories.values[feature])
                if i in indices
            )
            yield path, Split(feature, tuple(sorted(names)))
        else:
            yield path, Split(feature, (category,))
            # If MLlib splits on the one-hot slot being 0, it lists the non-matching child first.
            child_order = "LR" if float(node["numbers"]) else "RL"
        for side in child_order:
            yield from parse_subtree(path + side)

    return dict(parse_subtree(ROOT))


def _as_nominal(column: Column, name: str, cardinality: int) -> Column:
    """Attach nominal attribute metadata so that MLlib skips the scan to infer cardinality."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    return column.cast("double").alias(name, metadata=metadata)
