"""Test queries on a small synthetic dataset against hand-calculated results."""

from datetime import timedelta

import pytest

from offblock.plans.catalog import get_all_queries
from offblock.schemas import RAW_SCHEMA
from offblock.sources.tables import TABLE_SCHEMAS
from tests.data_folders import write_model
from tests.helpers import (
    NAN,
    START_TIME,
    as_json,
    to_multiset,
    collect_as_dicts,
    flight,
    message,
    report,
    scored_flight,
    write_parquet,
)

FIRST = START_TIME
SECOND = START_TIME + timedelta(seconds=2)
DELAYED_FLIGHT_FEATURES = {
    "origin": "ATL",
    "dest": "BOS",
    "carrier": "DL",
    "dofw": 5,
    "crsdephour": 19,
}

ROWS = {
    "ontime_flights": [
        report(),
        report(),
        report(dep_delay_new=NAN),
        report(fl_num="7", dep_delay_new=None, arr_delay_new=None),
        report(origin="PHX", carrier="NK"),
        report(dest="PHX", carrier="NK"),
        report(carrier="NK"),
        report(carrier="NK"),
    ],
    "train_flights": [flight(), flight(dofw=5, dist=None), flight(depdelay=-1.0)],
    "test_flights": [
        flight(),
        flight(depdelay=40.0),
        flight(depdelay=None),
        flight(dofw=5, depdelay=90.0),
        flight(origin="XYZ"),
        flight(origin="XYZ", carrier=None),
    ],
    "flight_messages": [
        message(1, flight(), 0),
        message(2, flight(), 1.9),
        message(3, flight(origin="ATL", crsdeptime=1900.0, depdelay=55.0), 2),
        message(4, flight(origin="XYZ"), 4),
    ],
    "scored_messages": [
        message(1, scored_flight(), 0),
        message(
            2, scored_flight(**DELAYED_FLIGHT_FEATURES, label=None, pred_dtree=1.0), 2
        ),
        message(3, "feed resumed", 3.9),
        message(4, scored_flight(label=1.0), 1),
    ],
}


def forecasts(on_time_keys, delayed_keys):
    """Return expected `scored_messages` counts by window, grouping keys and prediction."""
    null_keys = [None] * len(on_time_keys)
    return [
        (FIRST, *on_time_keys, 0.0, 2),
        (SECOND, *delayed_keys, 1.0, 1),
        (SECOND, *null_keys, None, 0),
    ]


FLIGHT_ID = flight()["_id"]
DELAYED_SCORED_FLIGHT = scored_flight(
    origin="ATL", crsdeptime=1900.0, label=1.0, pred_dtree=1.0
)
MISSING_VALUE_COUNTS = {"dep_delay_new": (2, 1), "arr_delay_new": (1, 0)}
EXPECTED = {
    "cleaning_losses_by_origin": [("DEN", 7, 2, 0, 1, 2, 2), ("PHX", 1, 0, 1, 0, 0, 0)],
    "missing_value_counts": [
        (name, *MISSING_VALUE_COUNTS.get(name, (0, 0)), 8) for name in RAW_SCHEMA.names
    ],
    "repeated_flight_ids": [(FLIGHT_ID, 3, 2), ("NK_2023-02-06_DEN_ORD_212", 2, 1)],
    "model_input_counts": [("train", 3, 1, 1, 1), ("test", 6, 1, 1, 4)],
    "unseen_categories": [("origin", "XYZ", 2)],
    "model_quality_by_leaf": [
        ("TLR", 0.0, 0.1, 2, 1, 0.5),
        ("TLL", 1.0, 0.6, 1, 1, 1.0),
    ],
    "batch_scores_by_origin": [(FIRST, "DEN", 0.0, 2), (SECOND, "ATL", 1.0, 1)],
    "batch_scored_flights": [
        (FIRST, 1, FLIGHT_ID, 0.0, 0.1, 0.0, as_json(scored_flight())),
        (FIRST, 2, FLIGHT_ID, 0.0, 0.1, 0.0, as_json(scored_flight())),
        (SECOND, 3, FLIGHT_ID, 1.0, 0.8, 1.0, as_json(DELAYED_SCORED_FLIGHT)),
    ],
    "batch_prediction_counts": [(FIRST, 0.0, 2), (SECOND, 1.0, 1), (SECOND, None, 1)],
    "batch_predicted_and_actual": [
        (FIRST, "DEN", 0.0, 0.0, 1, 1),
        (FIRST, "DEN", 1.0, 0.0, 1, 1),
        (SECOND, "ATL", None, 1.0, 1, 0),
        (SECOND, None, None, None, 0, 0),
    ],
    "batch_predictions_by_hour": forecasts([10], [19]),
    "batch_predictions_by_origin": forecasts(["DEN"], ["ATL"]),
    "batch_predictions_by_dest": forecasts(["ORD"], ["BOS"]),
    "batch_predictions_by_route": forecasts(["DEN", "ORD"], ["ATL", "BOS"]),
    "batch_predictions_by_weekday": forecasts([1], [5]),
    "batch_predictions_by_carrier": forecasts(["UA"], ["DL"]),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("worked")
    for name, rows in ROWS.items():
        write_parquet(tables_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return write_model(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    result_df = get_all_queries()[name](spark, tables)
    expected = (
        dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]
    )
    assert to_multiset(collect_as_dicts(result_df)) == to_multiset(expected)
