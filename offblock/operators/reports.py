"""Grouped reports on delays and predictions.

All reports use additive aggregates that are combined map-side. Shuffle size depends on the number
of groups rather than the number of flights, so skew in airports or carriers adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit

from offblock.functions.flights import (
    DELAYED,
    delay_class,
    is_delayed,
    is_long_delay,
    delay_or_null,
)
from offblock.schemas import CATEGORICAL_FEATURES


def count_by(df: DataFrame, keys: Sequence[str], count_col: str = "*") -> DataFrame:
    """Count rows, or non-null values of `count_col`, per group as `n`."""
    return df.groupBy(*keys).agg(count(count_col).alias("n"))


def average_delay(flights: DataFrame, *keys: str) -> DataFrame:
    """Return the mean departure delay per group in descending order, ignoring nulls and NaNs."""
    averages_df = flights.groupBy(*keys).agg(avg(delay_or_null()).alias("avgdelay"))
    return averages_df.orderBy(desc("avgdelay"), *keys)


def long_delay_ranking(flights: DataFrame, *keys: str) -> DataFrame:
    """Rank groups by descending count of departures strictly more than 40 minutes late."""
    return count_by(flights.where(is_long_delay()), keys).orderBy(desc("n"), *keys)


def class_balance(flights: DataFrame) -> DataFrame:
    """Count flights per delay class. Flights without a class form the null group."""
    return count_by(flights.withColumn("delayed", delay_class()), ["delayed"])


def class_counts(flights: DataFrame, *keys: str) -> DataFrame:
    """Count flights per group and delay class. The null class always has a count of 0."""
    group_cols = [*keys, "delayed"]
    return count_by(
        flights.withColumn("delayed", delay_class()), group_cols, "delayed"
    ).orderBy(group_cols)


def delayed_counts(flights: DataFrame, *keys: str) -> DataFrame:
    """Count delayed flights per group. Filtering on the delay column enables predicate pushdown."""
    counts_df = count_by(flights.where(is_delayed()), keys)
    return counts_df.select(*keys, lit(DELAYED).alias("delayed"), "n").orderBy(*keys)


def top_delayed_groups(flights: DataFrame, *keys: str, top: int = 20) -> DataFrame:
    """Return the `top` groups with the most delayed flights, breaking ties by key."""
    return (
        count_by(flights.where(is_delayed()), keys).orderBy(desc("n"), *keys).limit(top)
    )


def prediction_counts(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Count flights per group and prediction."""
    group_cols = [*keys, "prediction"]
    return count_by(scored_df, group_cols).orderBy(group_cols)


def category_counts(flights: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count `flights` per `feature` and non-null `category` for all four features in one scan.

    Each row counts as one flight unless `weight_col` is given.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    return (
        flights.withColumns({"dofw": col("dofw").cast("string"), "flights": row_weight})
        .unpivot("flights", list(CATEGORICAL_FEATURES), "feature", "category")
        .where("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(F.sum("flights").alias("flights"))
    )
