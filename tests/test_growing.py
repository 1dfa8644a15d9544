"""Parity tests for count-based tree training and MLlib. All flight data is synthetic."""

import math
import random
from functools import partial

import pytest
from pyspark.sql.functions import expr

from offblock.model import examples
from offblock.model.learner import TreeLearner
from offblock.model.training import TreeSettings, grow, train
from offblock.model.tree import ROOT, Split
from tests.helpers import flight, make_df, random_flights


def train_with_counts_and_mllib(monkeypatch, train_fn):
    """Run `train_fn` with count-based training, then with MLlib, and return both results."""
    results = []
    for slot_limit in (0, math.inf):
        monkeypatch.setattr(examples, "WIDE_VECTOR_SLOTS", slot_limit)
        monkeypatch.setattr(examples, "LARGE_FIT_SLOTS", slot_limit)
        results.append(train_fn())
    return results


def test_high_cardinality_training_avoids_wide_vectors(spark, monkeypatch):
    def fail_on_fit(*args):
        raise AssertionError("a vector with a slot for every airport was fitted")

    monkeypatch.setattr(TreeLearner, "fit", fail_on_fit)
    column_overrides = {
        "origin": expr("concat('A', id % 3000)"),
        "dist": expr("double(id DIV 3000)"),
        "depdelay": expr("if(id % 3000 = 123, 60D, 0D)"),
    }
    flights_df = (
        spark.range(360_000)
        .crossJoin(make_df(spark, [flight()]))
        .withColumns(column_overrides)
    )
    tree = train(flights_df).model.tree
    splits = {path: node.split for path, node in tree.nodes.items()}
    assert splits == {"T": Split("origin", ("A123",)), "TL": None, "TR": None}
    assert (tree.nodes["TL"].flights, tree.nodes["TL"].prediction) == (120, 1.0)


def test_high_cardinality_cross_validation_matches_mllib(spark, monkeypatch):
    rng = random.Random(5)
    codes = ["", " ", "atl", *(f"A{n}" for n in range(120))]
    rows = [row | {"dest": rng.choice(codes)} for row in random_flights(2000)]
    count_based_result, mllib_result = train_with_counts_and_mllib(
        monkeypatch, partial(train, make_df(spark, rows + rows[:300] * 3))
    )
    assert count_based_result == mllib_result
    assert any(
        node.split and node.split.feature == "dest"
        for node in count_based_result.model.tree.nodes.values()
    )


def test_deep_tree_tie_breaking_matches_mllib(spark, monkeypatch):
    flights_df = make_df(spark, random_flights(3000))
    count_based_model, mllib_model = train_with_counts_and_mllib(
        monkeypatch, partial(grow, flights_df, TreeSettings(depths=(12,)))
    )
    assert count_based_model == mllib_model
    assert len(count_based_model.tree.nodes) > 255


@pytest.mark.parametrize("max_bins", [14, 90])
def test_thresholds_match_mllib_when_distinct_values_exceed_max_bins(
    spark, monkeypatch, max_bins
):
    rng = random.Random(max_bins)
    rows = [
        row
        | {
            "crsarrtime": n / 2,
            "dist": rng.choice([0.0, 700.0, rng.uniform(-50, 2600)]),
        }
        for n, row in enumerate(random_flights(1005))
    ]
    settings = TreeSettings(depths=(6,), max_bins=max_bins)
    count_based_model, mllib_model = train_with_counts_and_mllib(
        monkeypatch, partial(grow, make_df(spark, rows), settings)
    )
    assert count_based_model == mllib_model


def test_thresholds_match_mllib_for_infinite_values(spark, monkeypatch):
    delays = [
        (-math.inf, 60.0),
        (-0.0, 0.0),
        (0.0, 0.0),
        (500.0, 0.0),
        (math.inf, 60.0),
    ]
    flights_df = make_df(
        spark, [flight(dist=miles, depdelay=delay) for miles, delay in delays]
    )
    count_based_model, mllib_model = train_with_counts_and_mllib(
        monkeypatch, partial(grow, flights_df)
    )
    assert count_based_model == mllib_model
    assert len(count_based_model.tree.nodes) == 5


def test_empty_fold_handling_matches_mllib(spark, monkeypatch):
    flights_df = make_df(
        spark, [flight(origin=f"A{n}", depdelay=None if n else 50.0) for n in range(9)]
    )
    count_based_result, mllib_result = train_with_counts_and_mllib(
        monkeypatch, partial(train, flights_df)
    )
    assert count_based_result == mllib_result
    assert {
        path: node.prediction
        for path, node in count_based_result.model.tree.nodes.items()
    } == {ROOT: 1.0}
