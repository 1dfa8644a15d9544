"""Queries that build and validate the class-balanced training sample."""

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.draws import ROW_KEY
from offblock.operators.sampling import (
    balanced_sample,
    estimate_delay_rates,
    sample_counts,
)
from offblock.sources.tables import read_table_with_row_key


def balanced_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delayed training flights and 29% of on-time ones, without the arrival delay."""
    flights = read_table_with_row_key(spark, data_dir, "train_flights")
    return balanced_sample(flights).drop("arrdelay", ROW_KEY)


def balanced_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each class before and after balanced sampling."""
    return sample_counts(read_table_with_row_key(spark, data_dir, "train_flights"))


def sampled_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each origin's delay rate from the balanced sample to check for sampling bias."""
    return estimate_delay_rates(
        read_table_with_row_key(spark, data_dir, "train_flights"), "origin"
    )
