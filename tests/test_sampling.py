"""Tests that balanced samples are correctly sized, unbiased and reproducible."""

import math
from collections import Counter

import pytest

from offblock.functions import draws
from offblock.operators.sampling import balanced_sample, stratified_sample
from offblock.plans.sampling import (
    balanced_sample_counts,
    balanced_training_sample,
    sampled_delay_rates,
)
from offblock.schemas import FLIGHT_SCHEMA
from tests.helpers import (
    to_multiset,
    collect_as_dicts,
    flight,
    make_df,
    label_of,
    random_flights,
    read_table_rows,
    session_settings,
    write_parquet,
)


def assert_binomial(sampled_count, total_count, fraction=0.29):
    assert abs(sampled_count - fraction * total_count) <= 5 * math.sqrt(
        total_count * fraction * (1 - fraction)
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_sample_keeps_all_delayed_flights_and_downsamples_on_time_flights(
    spark, tables
):
    flights = read_table_rows(tables, "train_flights")
    for row in flights:
        del row["arrdelay"]
    sample = collect_as_dicts(balanced_training_sample(spark, tables))

    def filter_by_label(rows, label):
        return to_multiset(row for row in rows if label_of(row) == label)

    assert filter_by_label(sample, 1.0) == filter_by_label(flights, 1.0)
    assert filter_by_label(sample, 0.0) <= filter_by_label(flights, 0.0)
    assert not filter_by_label(sample, None)
    assert_binomial(
        filter_by_label(sample, 0.0).total(), filter_by_label(flights, 0.0).total()
    )


def test_reported_counts_and_rates_match_sample(spark, tables):
    sample = collect_as_dicts(balanced_training_sample(spark, tables))
    source_counts = Counter(map(label_of, read_table_rows(tables, "train_flights")))
    sample_counts = Counter(map(label_of, sample))
    assert sorted(balanced_sample_counts(spark, tables).collect()) == [
        (label, source_counts[label], sample_counts[label]) for label in (0.0, 1.0)
    ]

    origin_label_counts = Counter((row["origin"], label_of(row)) for row in sample)
    expected = [
        {
            "origin": origin,
            "delayed_flights": delayed_count,
            "sampled_on_time": origin_label_counts[origin, 0.0],
            "estimated_rate": delayed_count
            / (delayed_count + origin_label_counts[origin, 0.0] / 0.29),
        }
        for (origin, label), delayed_count in origin_label_counts.items()
        if label == 1.0
    ]
    assert to_multiset(
        collect_as_dicts(sampled_delay_rates(spark, tables))
    ) == to_multiset(expected)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    duplicates = [flight()] * 6000
    assert_binomial(balanced_sample(make_df(spark, duplicates)).count(), 6000)
    for part in range(30):
        write_parquet(
            tmp_path / "train_flights.parquet" / f"{part}.parquet",
            duplicates[:200],
            FLIGHT_SCHEMA,
        )
    assert_binomial(balanced_training_sample(spark, str(tmp_path)).count(), 6000)


def test_stored_table_sample_does_not_depend_on_partitioning(spark, tmp_path):
    table_path = tmp_path / "train_flights.parquet"
    write_parquet(table_path, random_flights(2000), FLIGHT_SCHEMA, row_group_size=100)
    single_partition_rows = collect_as_dicts(
        balanced_training_sample(spark, str(tmp_path))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        multi_partition_df = balanced_training_sample(spark, str(tmp_path))
        assert multi_partition_df.rdd.getNumPartitions() > 4
        assert to_multiset(collect_as_dicts(multi_partition_df)) == to_multiset(
            single_partition_rows
        )


def test_generated_row_keys_are_unique_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(draws, "COPIES_PER_TASK", 7)
    rows = [
        *random_flights(50),
        *[flight()] * 22,
        {"origin": "DEN"},
        {"dest": "DEN"},
        {},
        {},
    ]
    flights_df = make_df(spark, rows)
    keyed_df = draws.with_row_key(flights_df)
    assert to_multiset(collect_as_dicts(keyed_df.drop(draws.ROW_KEY))) == to_multiset(
        collect_as_dicts(flights_df)
    )
    assert keyed_df.select(draws.ROW_KEY).distinct().count() == len(rows)
    assert to_multiset(
        collect_as_dicts(draws.with_row_key(flights_df.repartition(5)))
    ) == to_multiset(collect_as_dicts(keyed_df))


def test_seed_determines_sample(spark):
    flights_df = make_df(spark, random_flights(300))
    sample, same_seed_sample, other_seed_sample = (
        to_multiset(collect_as_dicts(balanced_sample(flights_df, seed=seed)))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample


def test_stratified_sample_drops_unlisted_strata(spark):
    flights_df = make_df(
        spark, [flight(carrier=code) for code in ("AA", "DL", "UA", None)] * 5
    )
    sample_df = stratified_sample(
        flights_df, flights_df.carrier, {"AA": 1, "DL": 0, None: 1}
    )
    assert sample_df.columns == flights_df.columns
    assert Counter(row.carrier for row in sample_df.collect()) == {"AA": 5, None: 5}


def test_balanced_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        balanced_sample(make_df(spark, []), on_time_share=29)
