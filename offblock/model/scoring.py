"""Batch and streaming scoring of flights.

The model is compiled to a column expression, so scoring needs no join, shuffle, feature vector or
Python worker.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import BooleanType

from offblock.functions.flights import delay_class, has_valid_delay, is_delayed
from offblock.model.categories import Categories
from offblock.model.tree import Tree
from offblock.schemas import DOUBLE, INT, LONG, build_schema
from offblock.sources.tables import create_small_dataframe

DEPTH_TRIAL_SCHEMA = build_schema(
    max_depth=INT,
    mean_accuracy=DOUBLE,
    chosen=BooleanType(),
    usable_rows=LONG,
    sample_rows=LONG,
)


class DepthTrial(NamedTuple):
    """Cross-validation result for one maximum depth, with row counts before and after sampling."""

    max_depth: int
    mean_accuracy: float | None
    chosen: bool
    usable_rows: int | None
    sample_rows: int


@dataclass(frozen=True)
class DelayModel:
    """A decision tree and its vocabularies. Flights with unknown categories are not scored."""

    tree: Tree
    categories: Categories
    trials: tuple[DepthTrial, ...] = ()

    def trial_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per depth trial, with the actual `tree_depth` set on the chosen one."""
        tree_depth = when(col("chosen"), max(map(len, self.tree.nodes)) - 1)
        return create_small_dataframe(
            spark, self.trials, DEPTH_TRIAL_SCHEMA
        ).withColumn("tree_depth", tree_depth)


def predict(
    flights: DataFrame, model: DelayModel, prediction_col: str = "prediction"
) -> DataFrame:
    """Return the scorable flights with predictions. Only the nine feature columns are required."""
    scorable_df = flights.where(model.categories.can_encode())
    return model.tree.apply(scorable_df, **{prediction_col: "prediction"})


def score(
    flights: DataFrame, model: DelayModel, prediction_col: str = "prediction"
) -> DataFrame:
    """Run `predict` on departed flights and add their actual class as `label`."""
    return predict(flights.withColumn("label", delay_class()), model, prediction_col)


def score_in_detail(flights: DataFrame, model: DelayModel) -> DataFrame:
    """Like `score`, but also add the predicting node's `delay_share` and `node_path`."""
    scorable_df = flights.where(model.categories.can_encode()).withColumn(
        "label", delay_class()
    )
    output_cols = {name: name for name in ("prediction", "delay_share", "node_path")}
    return model.tree.apply(scorable_df, **output_cols)


def quality_by_leaf(flights: DataFrame, model: DelayModel) -> DataFrame:
    """Return the expected and observed delay rates for each leaf reached by labelled flights.

    A model trained on balanced classes overestimates the delay rate in every leaf, so compare the
    ranking of the leaves instead. A leaf whose rank changes indicates drift.
    """
    return (
        score_in_detail(flights.where(has_valid_delay()), model)
        .groupBy("node_path", "prediction", "delay_share")
        .agg(
            count("*").alias("flights"), count_if(is_delayed()).alias("delayed_flights")
        )
        .withColumn("observed_share", col("delayed_flights") / col("flights"))
    )


def compare_models(
    flights: DataFrame, saved_model: DelayModel, new_model: DelayModel
) -> DataFrame:
    """Return a one-row comparison of two models on the labelled flights that both can score."""
    labelled_df = flights.where(has_valid_delay())
    return predict(
        score(labelled_df, saved_model, "by_saved"), new_model, "by_new"
    ).selectExpr(
        "count(*) AS flights",
        "count_if(label = 1) AS delayed_flights",
        "count_if(by_saved = label) AS saved_correct",
        "count_if(by_saved = 1 AND label = 1) AS saved_caught",
        "count_if(by_new = label) AS new_correct",
        "count_if(by_new = 1 AND label = 1) AS new_caught",
        "count_if(by_saved <> by_new) AS disagreements",
    )
