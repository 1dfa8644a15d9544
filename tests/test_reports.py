"""Tests for report sort order and metric definitions."""

from collections import Counter

import pytest

from offblock.functions.flights import delay_class
from offblock.operators import reports
from offblock.operators.evaluation import (
    compute_confusion_metrics,
    evaluate_predictions,
)
from offblock.plans.catalog import get_all_queries
from offblock.schemas import DOUBLE, build_schema
from tests.helpers import NAN, collect_as_dicts, flight, make_df

PREDICTION_SCHEMA = build_schema(label=DOUBLE, prediction=DOUBLE)


def test_exactly_forty_minutes_is_delayed_but_not_a_long_delay(spark):
    flights_df = make_df(
        spark, [flight(depdelay=d) for d in (0.0, 39.9, 40.0, 40.1, -1.0, NAN, None)]
    )
    labels = [label for (label,) in flights_df.select(delay_class()).collect()]
    assert labels == [0.0, 0.0, 1.0, 1.0, None, None, None]
    assert reports.delayed_counts(flights_df, "origin").first().n == 2
    assert reports.long_delay_ranking(flights_df, "origin").first().n == 1


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("delay_classes_by_origin", ["origin"]),
        ("delayed_by_route", ["origin", "dest"]),
        ("delayed_by_hour", ["crsdephour"]),
        ("predictions_by_route", ["origin", "dest"]),
    ],
)
def test_reports_are_sorted_by_grouping_keys(spark, data_dir, name, keys):
    rows = get_all_queries()[name](spark, data_dir).collect()
    sort_keys = [[(row[key] is not None, row[key]) for key in keys] for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_rankings_sort_descending_with_nulls_last(spark):
    delays = [
        ("A", NAN),
        ("B", 50.0),
        ("B", 60.0),
        ("C", 300.0),
        ("C", None),
        ("D", -5.0),
    ]
    flights_df = make_df(
        spark, [flight(origin=code, depdelay=delay) for code, delay in delays]
    )
    assert reports.average_delay(flights_df, "origin").collect() == [
        ("C", 300.0),
        ("B", 55.0),
        ("D", -5.0),
        ("A", None),
    ]
    assert reports.long_delay_ranking(flights_df, "origin").collect() == [
        ("B", 2),
        ("C", 1),
    ]


def test_top_n_breaks_ties_by_key(spark):
    flights_df = make_df(
        spark, [flight(origin=code, depdelay=40.0) for code in "dcbaZd"]
    )
    top_df = reports.top_delayed_groups(flights_df, "origin", top=3)
    assert top_df.collect() == [("d", 2), ("Z", 1), ("a", 1)]


@pytest.fixture
def verdicts(spark):
    counts = {
        (0.0, 0.0): 4,
        (1.0, 1.0): 3,
        (1.0, 0.0): 2,
        (0.0, 1.0): 1,
        (None, 1.0): 5,
    }
    rows = [
        dict(zip(PREDICTION_SCHEMA.names, pair, strict=True))
        for pair in Counter(counts).elements()
    ]
    return make_df(spark, rows, PREDICTION_SCHEMA)


def test_on_time_is_the_positive_class(verdicts):
    metrics = compute_confusion_metrics(verdicts).first()
    assert (metrics.truep, metrics.truen, metrics.falsep, metrics.falsen) == (
        0.4,
        0.3,
        0.2,
        0.1,
    )
    assert (metrics.counttotal, metrics.skipped, metrics.ratio_correct) == (10, 5, 0.7)


def test_balanced_accuracy_weights_classes_equally(verdicts):
    assert collect_as_dicts(evaluate_predictions(verdicts)) == [
        {
            "flights": 10,
            "delayed_flights": 5,
            "predicted_delayed": 4,
            "caught": 3,
            "accuracy": 0.7,
            "delayed_recall": 0.6,
            "balanced_accuracy": pytest.approx((3 / 5 + 4 / 5) / 2),
            "majority_share": 0.5,
        }
    ]
