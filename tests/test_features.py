"""Test category indexing, feature vectors and flight rejection reasons."""

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler

from offblock.functions.flights import delay_class
from offblock.model.categories import fit_categories, build_category_index
from offblock.model.encoding import with_feature_array, with_one_hot
from offblock.model.learner import TreeLearner
from offblock.model.limits import MODEL_ROWS_SETTING
from offblock.model.screening import with_rejection_reason
from tests.helpers import (
    CATEGORY_COLUMNS,
    NAN,
    NUMERIC_COLUMNS,
    flight,
    make_df,
    random_flights,
    session_settings,
)


def test_categories_are_ordered_by_descending_frequency_then_code_point(spark):
    codes = ["b", "a", "c", "c", "B", "🛫", "￮", None]
    flights = [
        flight(carrier=code, dofw=10 if code else 9, dist=None) for code in codes
    ]
    categories = fit_categories(make_df(spark, flights))
    assert categories.values["carrier"] == ("c", "B", "a", "b", "￮", "🛫")
    assert categories.values["dofw"] == ("10", "9")


def test_one_hot_encoding_drops_last_category(spark):
    flights_df = make_df(spark, [flight(carrier=code) for code in "bacc"])
    encoded_rows = with_one_hot(flights_df, build_category_index(flights_df)).collect()
    vectors_by_carrier = {row.carrier: row.carrier_enc for row in encoded_rows}
    assert vectors_by_carrier == {"c": [1, 0], "a": [0, 1], "b": [0, 0]}
    assert all(row.origin_enc == [] for row in encoded_rows)


def test_category_index_is_consistent_across_partitions(spark):
    rng = random.Random(3)
    flights_df = make_df(
        spark, [flight(origin=f"A{rng.randrange(900)}") for _ in range(3000)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index_rows = build_category_index(flights_df).table.collect()
    assert {(row.feature, row.category, row.category_index) for row in index_rows} == {
        (feature, category, index)
        for feature, values in fit_categories(flights_df).values.items()
        for index, category in enumerate(values)
    }


def test_category_limit_applies_to_model_but_not_encoding(spark):
    flights_df = make_df(spark, random_flights(100))
    settings = {MODEL_ROWS_SETTING: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        with pytest.raises(ValueError, match="more than 10 categories"):
            fit_categories(flights_df)
        encoded_rows = with_feature_array(
            flights_df, build_category_index(flights_df)
        ).collect()
    assert [len(row.features) for row in encoded_rows] == [2 + 4 + 4 + 6 + 5] * 100


def test_labels_and_feature_vectors_match_mllib_pipeline(spark):
    flights_df = make_df(spark, random_flights(200))
    index_cols, one_hot_cols = (
        [f"{c}_{suffix}" for c in CATEGORY_COLUMNS] for suffix in ("number", "slots")
    )
    stages = [
        StringIndexer(inputCols=CATEGORY_COLUMNS, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        Bucketizer(
            inputCol="depdelay", outputCol="label", splits=[0, 40, float("inf")]
        ),
        VectorAssembler(
            inputCols=[*one_hot_cols, *NUMERIC_COLUMNS], outputCol="features"
        ),
    ]

    def collect_by_id(df):
        return {row["_id"]: (row.label, list(row.features)) for row in df.collect()}

    expected = collect_by_id(
        Pipeline(stages=stages).fit(flights_df).transform(flights_df)
    )
    categories = fit_categories(flights_df)
    labelled_df = flights_df.withColumn("label", delay_class())
    learner = TreeLearner(categories, category_sets=False, max_bins=7000, seed=0)
    assert (
        collect_by_id(with_feature_array(labelled_df, build_category_index(flights_df)))
        == expected
    )
    assert collect_by_id(learner.vectorize(labelled_df, "_id")) == expected


def test_rejection_reason_reports_first_failed_check(spark):
    categories = fit_categories(make_df(spark, [flight()]))
    cases = [
        (flight(_id=None, arrdelay=None), (None, None)),
        ({}, ("unreadable", None)),
        ({"_id": "x"}, ("missing_feature", "carrier")),
        (flight(dest=None, origin=None), ("missing_feature", "origin")),
        (flight(carrier="ZZ", dist=NAN), ("missing_feature", "dist")),
        (flight(dest="XYZ", origin="den"), ("unknown_category", "origin")),
        (flight(dofw=9, depdelay=-1.0), ("unknown_category", "dofw")),
        (flight(depdelay=None), ("bad_delay", None)),
    ]
    validated_df = with_rejection_reason(
        make_df(spark, [row for row, _ in cases]), categories, need_delay=True
    )
    assert validated_df.select("reason", "bad_feature").collect() == [
        expected for _, expected in cases
    ]
