"""Tests that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import sys

import pytest

from offblock.plans.catalog import get_all_queries
from offblock.schemas import FEATURES
from tests.helpers import assert_matches_sql, session_settings

QUERIES = get_all_queries()
SQL = {
    name: text
    for name, query in QUERIES.items()
    if (text := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, tables_dir), SQL[name], tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "assign_flight_ids",
        "batch_scores_by_origin",
        "csv_to_model_input",
        "flights_to_messages",
        "holdout_feature_vectors",
        "replay_score_report",
    ],
)
def test_result_does_not_depend_on_session_settings(spark, odd_dir, name):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.jsonGenerator.ignoreNullFields": "false",
        "spark.sql.parser.escapedStringLiterals": "true",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with session_settings(spark, conf_overrides):
        assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "batch_predicted_and_actual",
        "evaluate_scored_stream",
        "parse_scored_messages",
        "replay_score_report",
        "subscribed_topic_positions",
    ],
)
def test_result_does_not_depend_on_batch_boundaries(spark, odd_dir, name, monkeypatch):
    monkeypatch.setattr("offblock.sources.tables.BATCH_BYTES_PER_CORE", 1)
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*SQL, "mllib_model_save_and_reload"})
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    root_only_tree = [("T", None, None, None, 0, 0, 0.0)]
    expected = {
        "compare_new_and_saved_model": [(0,) * 7],
        "cross_validate_tree_depth": [
            (depth, None, depth == 4, 0, 0) for depth in (4, 5, 6)
        ],
        "csv_to_evaluated_model": [(0, 0, 0, 0, None, None)],
        "feature_importances": [(feature, 0, 0.0) for feature in FEATURES],
        "grow_delay_tree": root_only_tree,
        "readable_delay_tree": root_only_tree,
        "saved_model_depth_trials": [
            (depth, None, None, depth == 4, 0 if depth == 4 else None, 0, 0)
            for depth in (4, 5, 6)
        ],
        "train_and_evaluate_model": [(0, 0, 0, *[None] * 5)],
    }
    assert sorted(QUERIES[name](spark, empty_dir).collect()) == sorted(
        expected.get(name, [])
    )


def test_mllib_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable flights"):
        QUERIES["mllib_model_save_and_reload"](spark, empty_dir)
