"""Stratified sampling. Rows that already have a row key are sampled without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from offblock.functions.draws import uniform, with_row_key
from offblock.functions.flights import DELAYED, ON_TIME, delay_class, has_valid_delay

# Downsampling on-time flights to this fraction roughly balances the two classes.
ON_TIME_FRACTION = 0.29
SEED = 36

# Sampling fraction for each value of the stratum column.
Fractions = Mapping[str | float | None, float]


def stratified_sample(
    df: DataFrame, stratum: Column, fractions: Fractions, seed: int = SEED
) -> DataFrame:
    """Sample each stratum at the rate given in `fractions`, dropping unlisted strata.

    Unlike `DataFrame.sampleBy`, the sample is independent of partitioning if `df` has a row key.
    """
    return (
        with_row_key(df).where(_is_sampled(stratum, fractions, seed)).select(df.columns)
    )


def balanced_sample(
    flights: DataFrame, on_time_share: float = ON_TIME_FRACTION, seed: int = SEED
) -> DataFrame:
    """Keep all delayed flights, downsample on-time flights and drop unlabelled flights."""
    return stratified_sample(
        flights, delay_class(), _class_fractions(on_time_share), seed
    )


def is_in_balanced_sample(
    on_time_share: float = ON_TIME_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate matching the flights in `balanced_sample`. Requires a row key."""
    return _is_sampled(delay_class(), _class_fractions(on_time_share), seed)


def sample_counts(
    flights: DataFrame, on_time_share: float = ON_TIME_FRACTION, seed: int = SEED
) -> DataFrame:
    """Count the rows in each class before and after `balanced_sample`, in a single scan."""
    is_sampled = is_in_balanced_sample(on_time_share, seed)
    return (
        with_row_key(flights)
        .where(has_valid_delay())
        .groupBy(delay_class().alias("delayed"))
        .agg(count("*").alias("input_rows"), count_if(is_sampled).alias("sampled_rows"))
    )


def estimate_delay_rates(
    flights: DataFrame,
    *group_cols: str,
    on_time_share: float = ON_TIME_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate delay rates from the balanced sample for groups with at least one delayed flight."""
    delayed = col("delayed_flights")
    estimated_on_time = col("sampled_on_time") / on_time_share
    return (
        balanced_sample(flights, on_time_share, seed)
        .groupBy(*group_cols)
        .agg(
            count_if(delay_class() == DELAYED).alias("delayed_flights"),
            count_if(delay_class() == ON_TIME).alias("sampled_on_time"),
        )
        .where(delayed > 0)
        .withColumn("estimated_rate", delayed / (delayed + estimated_on_time))
    )


def _class_fractions(on_time_share: float) -> Fractions:
    return {ON_TIME: on_time_share, DELAYED: 1.0}


def _is_sampled(stratum: Column, fractions: Fractions, seed: int) -> Column:
    if not all(0 <= frac <= 1 for frac in fractions.values()):
        raise ValueError(f"shares must lie between 0 and 1: {dict(fractions)}")
    cases = (
        when(stratum.eqNullSafe(value), float(frac))
        for value, frac in fractions.items()
    )
    return uniform(seed, "sample") < coalesce(*cases, lit(0.0))
