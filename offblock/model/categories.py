"""Vocabularies and indices for a model's categorical features: carriers, airports and weekdays."""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, expr, isnotnull

from offblock.functions.columns import all_of
from offblock.functions.flights import has_all_features
from offblock.model.limits import collect_model_rows
from offblock.model.sql import array_literal, string_in_predicate
from offblock.operators.reports import category_counts
from offblock.schemas import CATEGORICAL_FEATURES
from offblock.sources.folders import new_work_dir_path
from offblock.sources.tables import write_table


@dataclass(frozen=True)
class Categories:
    """The known string values of each categorical feature. A value's position is its index."""

    values: Mapping[str, tuple[str, ...]]

    @classmethod
    def from_pairs(cls, pairs: Iterable[tuple[str, str]]) -> Self:
        """Deduplicate `(feature, category)` pairs and index them in input order."""
        distinct_pairs = dict.fromkeys(pairs)
        return cls(
            {
                feature: tuple(
                    category for name, category in distinct_pairs if name == feature
                )
                for feature in CATEGORICAL_FEATURES
            }
        )

    def knows(self, feature: str) -> Column:
        """Check whether the value of `feature` is in the vocabulary."""
        return expr(string_in_predicate(feature, self.values[feature]))

    def knows_all(self) -> Column:
        """Check whether all four categorical values are in the vocabulary."""
        return all_of(map(self.knows, CATEGORICAL_FEATURES))

    def can_encode(self) -> Column:
        """Check whether a flight has all nine features and no unknown categories."""
        return has_all_features() & self.knows_all()

    def number(self, feature: str) -> Column:
        """Return the category index for `feature`. The value must be in the vocabulary."""
        vocabulary = expr(array_literal(self.values[feature])).cast("array<string>")
        return (array_position(vocabulary, col(feature).cast("string")) - 1).cast("int")


def fit_categories(training_df: DataFrame, weight: str | None = None) -> Categories:
    """Index each feature's values by descending `category_counts`, breaking ties alphabetically."""
    counts = collect_model_rows(category_counts(training_df, weight), "categories")
    counts.sort(key=lambda row: (-row.flights, row.category))
    return Categories.from_pairs((row.feature, row.category) for row in counts)


@dataclass(frozen=True)
class CategoryIndex:
    """The `fit_categories` indices as a lookup table with counts, supporting any cardinality."""

    table: DataFrame
    sizes: Mapping[str, int]

    def attach(self, flights: DataFrame) -> DataFrame:
        """Add each feature's `index_column`, which is null for unknown categories.

        If the lookup table's files are small, Spark broadcasts it once for all four joins.
        """
        indexed_df = flights
        for feature in CATEGORICAL_FEATURES:
            lookup_df = self.table.selectExpr(
                f"concat(feature, category) AS {feature}_key",
                f"category_index AS {index_column(feature)}",
            )
            join_condition = expr(
                f"concat('{feature}', CAST({feature} AS STRING)) = {feature}_key"
            )
            indexed_df = indexed_df.join(lookup_df, join_condition, "left")
        return indexed_df.drop(*(f"{feature}_key" for feature in CATEGORICAL_FEATURES))

    def knows(self, feature: str) -> Column:
        """Check whether the value of `feature` has an index. Call `attach` first."""
        return isnotnull(index_column(feature))


def index_column(feature: str) -> str:
    """Return the name of a feature's category index column."""
    return f"{feature}_index"


def build_category_index(training_df: DataFrame) -> CategoryIndex:
    """Index the training categories without moving them to the driver or a single partition.

    A window partitioned by feature would put all of a feature's values in one task. Instead, they
    are sorted across partitions and indexed within each. Only the partition sizes are collected,
    to compute each partition's index offset.
    """
    sorted_df = (
        category_counts(training_df)
        .orderBy("feature", desc("flights"), "category")
        .selectExpr(
            "*",
            "concat(feature, spark_partition_id()) AS block",
            "monotonically_increasing_id() AS place",
        )
    )
    # Materialize the sort, because recomputing it could change the partition boundaries.
    sorted_df = write_table(
        sorted_df, new_work_dir_path(training_df.sparkSession, "categories")
    )
    blocks = (
        sorted_df.groupBy("feature", "block").agg(F.min("place"), count("*")).collect()
    )
    sizes, offsets = Counter(), []
    for feature, block, first_row_id, size in sorted(blocks, key=lambda row: row[2]):
        offsets.append(f"'{block}', {sizes[feature] - first_row_id}L")
        sizes[feature] += size
    offset_expr = f"CAST(map({', '.join(offsets)}) AS MAP<STRING, LONG>)[block]"
    index_expr = f"int(place + {offset_expr}) AS category_index"
    return CategoryIndex(
        sorted_df.selectExpr("feature", "category", "flights", index_expr), sizes
    )
