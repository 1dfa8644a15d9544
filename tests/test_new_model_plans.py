"""Tests for model training queries, using pure-Python reference predictions and holdout accuracy."""

from collections import Counter
from types import SimpleNamespace

import pytest

from offblock.model.store import load_model
from offblock.model.training import train
from offblock.plans import new_model, preparation, streams
from offblock.plans.sampling import balanced_training_sample
from offblock.schemas import FLIGHT_SCHEMA
from offblock.sources.json_lines import parse_json_lines
from offblock.sources.tables import read_table_with_row_key, read_table
from tests.helpers import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    to_multiset,
    balanced_accuracy,
    collect_as_dicts,
    has_all_features,
    label_of,
    read_table_rows,
    usable,
)


def last_node(model, row):
    """Traverse the tree in pure Python and return the last node that `row` reaches."""
    path, nodes = "T", model.tree.nodes
    while split := nodes[path].split:
        value = row[split.feature]
        within_threshold = split.threshold is not None and value <= split.threshold
        child_path = path + (
            "L" if within_threshold or str(value) in split.categories else "R"
        )
        if child_path not in nodes:
            break
        path = child_path
    return nodes[path]


def scorable(rows, training_rows):
    known_categories = {
        name: {row[name] for row in training_rows} for name in CATEGORY_COLUMNS
    }
    return [
        r
        for r in rows
        if has_all_features(r)
        and all(r[name] in known_categories[name] for name in known_categories)
    ]


def evaluate_evening_baseline(rows):
    """Return the balanced accuracy of predicting a delay for every departure at or after 18:00."""
    return balanced_accuracy(
        (label_of(row), float(row["crsdephour"] >= 18)) for row in rows
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def case(spark, request):
    """Provide a data directory with its training rows, expected model and scorable test flights."""
    tables_dir = request.getfixturevalue(request.param)
    training_rows = read_table_rows(tables_dir, "train_flights")
    return SimpleNamespace(
        tables=tables_dir,
        training_rows=training_rows,
        model=new_model.train_default_model(spark, tables_dir),
        scorable=scorable(read_table_rows(tables_dir, "test_flights"), training_rows),
    )


def test_each_scorable_flight_gets_its_leaf_prediction(spark, case):
    expected = [
        {
            "_id": row["_id"],
            "label": label_of(row),
            "probability": (probability := last_node(case.model, row).delay_share),
            "prediction": float(probability > 0.5),
        }
        for row in case.scorable
    ]
    assert to_multiset(
        collect_as_dicts(new_model.score_test_flights(spark, case.tables))
    ) == to_multiset(expected)


def count_expected_forecasts(model, rows):
    predictions = ((row["_id"], last_node(model, row).prediction) for row in rows)
    return Counter(
        (flight_id, prediction, prediction) for flight_id, prediction in predictions
    )


def test_save_and_reload_preserves_predictions(spark, case):
    result = new_model.model_save_and_reload(spark, case.tables).collect()
    assert Counter(result) == count_expected_forecasts(case.model, case.scorable)


def test_mllib_model_matches_default_model_with_empty_codes_as_null(spark, case):
    flights_df = read_table_with_row_key(spark, case.tables, "train_flights")
    model = train(flights_df.replace("", None, ["carrier", "origin", "dest"])).model
    rows_with_codes = [
        row
        for row in case.scorable
        if all(row[name] != "" for name in CATEGORY_COLUMNS)
    ]
    result = new_model.mllib_model_save_and_reload(spark, case.tables).collect()
    assert Counter(result) == count_expected_forecasts(model, rows_with_codes)


def test_streaming_predictions_match_batch_predictions(spark, case):
    flights = scorable(
        collect_as_dicts(streams.parse_flight_messages(spark, case.tables)),
        case.training_rows,
    )
    assert sorted(
        streams.train_then_score_stream(spark, case.tables).collect()
    ) == sorted(
        (
            row["message_id"],
            row["_id"],
            label_of(row),
            last_node(case.model, row).prediction,
        )
        for row in flights
    )


def test_prediction_reports_count_each_flight_once_per_dimension(spark, case):
    counts = Counter()
    for row in case.scorable:
        dimensions = {
            "hour": row["crsdephour"],
            "origin": row["origin"],
            "dest": row["dest"],
            "route": f"{row['origin']}-{row['dest']}",
            "weekday": row["dofw"],
            "carrier": row["carrier"],
        }
        prediction = last_node(case.model, row).prediction
        counts.update(
            (report, str(value), prediction) for report, value in dimensions.items()
        )
    expected = {
        (
            *group,
            counts[*group, 1] + counts[*group, 0],
            counts[*group, 1],
            counts[*group, 0],
        )
        for *group, _ in counts
    }
    result = new_model.holdout_prediction_reports(spark, case.tables).collect()
    assert sorted(result) == sorted(expected)


def test_model_comparison_uses_flights_scorable_by_both_models(spark, case):
    saved_model = load_model(spark, case.tables)
    labeled_predictions = [
        (
            label_of(row),
            last_node(saved_model, row).prediction,
            last_node(case.model, row).prediction,
        )
        for row in usable(case.scorable)
        if all(
            str(row[name]) in saved_model.categories.values[name]
            for name in CATEGORY_COLUMNS
        )
    ]
    assert collect_as_dicts(
        new_model.compare_new_and_saved_model(spark, case.tables)
    ) == [
        {
            "flights": len(labeled_predictions),
            "delayed_flights": sum(label for label, _, _ in labeled_predictions),
            "saved_correct": sum(
                label == saved_pred for label, saved_pred, _ in labeled_predictions
            ),
            "saved_caught": sum(
                label * saved_pred for label, saved_pred, _ in labeled_predictions
            ),
            "new_correct": sum(
                label == new_pred for label, _, new_pred in labeled_predictions
            ),
            "new_caught": sum(
                label * new_pred for label, _, new_pred in labeled_predictions
            ),
            "disagreements": sum(
                saved_pred != new_pred
                for _, saved_pred, new_pred in labeled_predictions
            ),
        }
    ]


def test_cross_validation_selects_most_accurate_depth(spark, case):
    trials = new_model.cross_validate_tree_depth(spark, case.tables).collect()
    best_trial = min(trials, key=lambda trial: (-trial.mean_accuracy, trial.max_depth))
    sample = usable(collect_as_dicts(balanced_training_sample(spark, case.tables)))
    assert [trial.max_depth for trial in trials] == [4, 5, 6]
    assert [trial for trial in trials if trial.chosen] == [best_trial]
    assert (best_trial.usable_rows, best_trial.sample_rows) == (
        len(usable(case.training_rows)),
        len(sample),
    )


def test_saved_model_retains_depth_trials(spark, case):
    tree_depth = max(map(len, case.model.tree.nodes)) - 1
    assert sorted(new_model.saved_model_depth_trials(spark, case.tables).collect()) == [
        (
            max_depth,
            mean_accuracy,
            mean_accuracy,
            chosen,
            tree_depth if chosen else None,
            *row_counts,
        )
        for max_depth, mean_accuracy, chosen, *row_counts in case.model.trials
    ]


def test_feature_importances_cover_all_features_and_sum_to_one(spark, case):
    rows = new_model.feature_importances(spark, case.tables).collect()
    split_counts = Counter(
        node.split.feature for node in case.model.tree.nodes.values() if node.split
    )
    assert [row[:2] for row in rows] == [
        (f, split_counts[f]) for f in CATEGORY_COLUMNS + NUMERIC_COLUMNS
    ]
    assert all((row.importance > 0) == (row.splits > 0) for row in rows)
    assert sum(row.importance for row in rows) == pytest.approx(1)


def test_model_beats_baseline_on_holdout_months(spark, data_dir):
    predictions_df = new_model.score_test_flights(spark, data_dir).select(
        "label", "prediction"
    )
    baseline_accuracy = evaluate_evening_baseline(
        usable(read_table_rows(data_dir, "test_flights"))
    )
    assert balanced_accuracy(predictions_df.collect()) > baseline_accuracy


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_training_from_json_lines_evaluates_usable_flights_with_known_categories(
    spark, request, folder
):
    tables_dir = request.getfixturevalue(folder)
    lines_df = read_table(spark, tables_dir, "flight_lines")
    training_rows, test_rows = (
        collect_as_dicts(
            parse_json_lines(lines_df.where(f"file_set = '{name}'"), FLIGHT_SCHEMA)
        )
        for name in ("train", "test")
    )
    eval_rows = usable(scorable(test_rows, training_rows))
    (result,) = new_model.train_and_evaluate_model(spark, tables_dir).collect()

    assert (
        result.counttotal == len(eval_rows) == result.label0count + result.label1count
    )
    assert result.label1count == sum(map(label_of, eval_rows))
    assert result.truen + result.falsep == pytest.approx(
        result.label1count / len(eval_rows)
    )
    assert result.truep + result.truen == pytest.approx(result.ratio_correct)
    if folder == "large_dir":
        scaled_recall_sum = (
            result.truep / result.label0count + result.truen / result.label1count
        )
        assert scaled_recall_sum * len(eval_rows) / 2 > evaluate_evening_baseline(
            eval_rows
        )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_training_from_csv_splits_by_flight_date(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    flights = usable(collect_as_dicts(preparation.clean_ontime_csv(spark, tables_dir)))
    training_rows = [row for row in flights if row["fldate"] < "2023-03-01"]
    test_rows = [row for row in flights if row["fldate"] >= "2023-03-01"]
    eval_rows = scorable(test_rows, training_rows)
    (result,) = new_model.csv_to_evaluated_model(spark, tables_dir).collect()

    assert result[:4] == (
        len(training_rows),
        len(test_rows),
        len(eval_rows),
        sum(map(label_of, eval_rows)),
    )
    if folder == "large_dir":
        assert result.balanced_accuracy > evaluate_evening_baseline(eval_rows) - 0.08


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_network_model_is_evaluated_per_known_carrier(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    flights = usable(
        collect_as_dicts(preparation.clean_whole_network(spark, tables_dir))
    )
    training_rows = [row for row in flights if row["fldate"] < "2022-07-01"]
    eval_rows = scorable(
        [row for row in flights if row["fldate"] >= "2022-07-01"], training_rows
    )
    result = new_model.network_delay_model(spark, tables_dir).collect()

    assert {row.carrier: row.flights for row in result} == Counter(
        r["carrier"] for r in eval_rows
    )
    total, delayed, predicted_delayed, detected_delays = (
        sum(row[n] for row in result) for n in range(1, 5)
    )
    assert delayed == sum(map(label_of, eval_rows))
    if folder == "large_dir":
        false_alarm_rate = (predicted_delayed - detected_delays) / (total - delayed)
        assert (
            detected_delays / delayed + 1 - false_alarm_rate
        ) / 2 > evaluate_evening_baseline(eval_rows)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_network_model_recovers_scorable_quarantined_flights(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    quarantined_df = streams.quarantine_flight_messages(spark, tables_dir)
    reasons = dict(quarantined_df.select("message_id", "reason").collect())
    network_rows = usable(
        collect_as_dicts(preparation.clean_whole_network(spark, tables_dir))
    )
    scorable_rows = scorable(
        collect_as_dicts(streams.parse_flight_messages(spark, tables_dir)), network_rows
    )
    labels = {row["message_id"]: label_of(row) for row in scorable_rows}
    result = streams.rescore_quarantined_messages(spark, tables_dir).collect()

    expected = [
        (message_id, reason, message_id in labels, labels.get(message_id))
        for message_id, reason in reasons.items()
    ]
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert all((row.pred_dtree in (0.0, 1.0)) == row.recovered for row in result)
