"""Tests that Bloom filtering and salted lookups preserve the results of a regular join."""

import pytest
from pyspark.sql.functions import col, expr

from offblock.operators.joins import KeyBloomFilter, salted_lookup_join


@pytest.mark.parametrize("index_bits", [0, 4, 20])
def test_bloom_filter_splits_rows_without_false_negatives(spark, index_bits):
    keys_df = spark.range(0, 5000, 10)
    join_key = col("id")
    candidates, non_matches = KeyBloomFilter(keys_df, join_key, index_bits).split(
        spark.range(5000), join_key
    )
    candidates, non_matches = (
        [row.id for row in df.collect()] for df in (candidates, non_matches)
    )
    assert sorted(candidates + non_matches) == list(range(5000))
    assert set(candidates) >= set(range(0, 5000, 10))


def test_bloom_filter_has_low_false_positive_rate_at_ten_keys_per_word(spark):
    keys_df = spark.range(10 * 2**8)
    absent_keys_df = spark.range(10**6, 10**6 + 10_000)
    candidates_df, _ = KeyBloomFilter(keys_df, col("id"), index_bits=8).split(
        absent_keys_df, col("id")
    )
    assert candidates_df.count() < 800


def test_bloom_filter_handles_null_keys_and_preserves_columns(spark):
    df = spark.sql("VALUES (NULL, 'a', 1), (7, 'b', 2) AS t(hash, WORD, bits)")
    candidates_df, non_matches_df = KeyBloomFilter(
        df.where("bits = 1"), col("hash")
    ).split(df, col("hash"))
    assert candidates_df.columns == non_matches_df.columns == df.columns
    assert (candidates_df.collect(), non_matches_df.collect()) == (
        [(None, "a", 1)],
        [(7, "b", 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_regular_join(spark, how):
    skewed_df = spark.range(3000).withColumn("key", expr("IF(id % 3 > 0, id % 50, 0)"))
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_lookup_join(skewed_df, lookup_df, "key", how=how)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", how).collect()
    )
