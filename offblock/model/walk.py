"""Level-by-level decision tree traversal using constant lookup arrays.

Nested conditions would make Spark generate code for every node, and beyond about 60 nodes the
method is too large for the JVM to compile. With the tree in arrays, code size depends only on depth.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from offblock.functions.columns import unique_column_name
from offblock.model.sql import array_literal, numeric_array_literal


class FeatureEncoding(NamedTuple):
    """A feature's numeric encoding: its value, or its 1-based `categories` index (0 if absent)."""

    feature: str
    categories: tuple[str, ...] = ()

    def sql(self) -> str:
        """Return SQL for the encoded double. Null or invalid numbers become NaN, above any threshold."""
        if not self.categories:
            return f"coalesce(try_cast({self.feature} AS DOUBLE), double('NaN'))"
        position = f"array_position({array_literal(self.categories)}, CAST({self.feature} AS STRING))"
        return f"double(coalesce({position}, 0))"


class TraversalStep(NamedTuple):
    """A step that indexes `targets` by `value > threshold`, or by value if `threshold` is None."""

    reading: FeatureEncoding | None
    threshold: float | None
    targets: Sequence[int]


def stop(index: int) -> TraversalStep:
    """Create a terminal step that loops back to its own `index`."""
    return TraversalStep(None, math.nan, [index])


def traverse(
    flights: DataFrame,
    steps: Sequence[TraversalStep],
    start_index: int,
    output_col: str,
) -> DataFrame:
    """Add each flight's terminal step index. Non-terminal steps must only target earlier steps."""
    encodings = list(dict.fromkeys(step.reading for step in steps if step.reading))
    feature_indices = numeric_array_literal(
        (encodings.index(s.reading) if s.reading else 0 for s in steps), "INT"
    )
    thresholds = numeric_array_literal((step.threshold for step in steps), "DOUBLE")
    offsets = numeric_array_literal(
        accumulate((len(step.targets) for step in steps), initial=0), "INT"
    )
    targets = numeric_array_literal(
        (target for step in steps for target in step.targets), "INT"
    )

    features_col = unique_column_name(flights, "readings")
    step_col = unique_column_name(flights, "step")
    value = f"get({features_col}, get({feature_indices}, {step_col}))"
    branch_index = (
        f"coalesce(int({value} > get({thresholds}, {step_col})), int({value}))"
    )
    next_step_sql = f"get({targets}, get({offsets}, {step_col}) + {branch_index})"
    # Spark extracts a repeated subexpression into its own method, keeping methods small at any depth.
    next_step = expr(f"greatest({next_step_sql}, {next_step_sql})")

    encoded_features = expr(f"array({', '.join(map(FeatureEncoding.sql, encodings))})")
    df = flights.withColumns(
        {features_col: encoded_features, step_col: lit(start_index)}
    )
    for _ in range(_compute_step_heights(steps)[start_index]):
        df = df.withColumn(step_col, next_step)
    # The generator blocks predicate pushdown on the output, which would re-evaluate every level.
    return df.withColumn(output_col, explode(array(step_col))).drop(
        features_col, step_col
    )


def _compute_step_heights(steps: Sequence[TraversalStep]) -> list[int]:
    """Return the maximum distance from each step to a terminal step."""
    heights: list[int] = []
    for step in steps:
        heights.append(
            1 + max(heights[target] for target in step.targets) if step.reading else 0
        )
    return heights
