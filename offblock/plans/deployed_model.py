"""Predictions and evaluation metrics for the deployed model on the test set."""

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs.modelling import score_files
from offblock.model.scoring import quality_by_leaf, score, score_in_detail
from offblock.model.screening import set_aside
from offblock.model.store import load_model
from offblock.operators.evaluation import (
    compute_confusion_metrics,
    evaluate_predictions,
)
from offblock.operators.reports import prediction_counts
from offblock.plans import shared_sql as sql
from offblock.schemas import SCORED_SCHEMA
from offblock.sources.folders import new_work_dir_path
from offblock.sources.json_lines import read_json_folder
from offblock.sources.tables import read_table, table_path

_SCORED_TEST_FLIGHTS = sql.scored("test_flights")


def _score_test_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        read_table(spark, data_dir, "test_flights"), load_model(spark, data_dir)
    )


def _predictions_by_sql(group_cols: str) -> str:
    return f"SELECT {group_cols}, prediction, count(*) AS n FROM {_SCORED_TEST_FLIGHTS} GROUP BY ALL"


def score_with_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test flight's prediction and node path, quarantining unscorable flights."""
    model = load_model(spark, data_dir)
    flights = read_table(spark, data_dir, "test_flights")
    set_aside(flights, model.categories, new_work_dir_path(spark, "unscorable"))
    scored = score_in_detail(flights, model)
    return scored.select("_id", "label", "prediction", "delay_share", "node_path")


SCORE_WITH_SAVED_TREE_SQL = (
    f"SELECT _id, label, prediction, delay_share, node_path FROM {_SCORED_TEST_FLIGHTS}"
)


def score_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the JSON flight files and read back the written predictions."""
    output_dir = new_work_dir_path(spark, "forecasts")
    score_files(spark, data_dir, table_path(data_dir, "flight_lines"), output_dir)
    return read_json_folder(spark, f"{output_dir}/scored", SCORED_SCHEMA)


SCORE_FLIGHT_FILES_SQL = (
    f"SELECT {sql.SCORED_COLUMNS} FROM {sql.scored(sql.FLIGHT_LINES)}"
)


def predictions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time predictions per scheduled departure hour."""
    return prediction_counts(_score_test_flights(spark, data_dir), "crsdephour")


PREDICTIONS_BY_HOUR_SQL = _predictions_by_sql("crsdephour")


def predictions_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time predictions per origin."""
    return prediction_counts(_score_test_flights(spark, data_dir), "origin")


PREDICTIONS_BY_ORIGIN_SQL = _predictions_by_sql("origin")


def predictions_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time predictions per destination."""
    return prediction_counts(_score_test_flights(spark, data_dir), "dest")


PREDICTIONS_BY_DEST_SQL = _predictions_by_sql("dest")


def predictions_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time predictions per route, treating each direction separately."""
    return prediction_counts(_score_test_flights(spark, data_dir), "origin", "dest")


PREDICTIONS_BY_ROUTE_SQL = _predictions_by_sql("origin, dest")


def predictions_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time predictions per day of the week."""
    return prediction_counts(_score_test_flights(spark, data_dir), "dofw")


PREDICTIONS_BY_WEEKDAY_SQL = _predictions_by_sql("dofw")


def predictions_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time predictions per carrier."""
    return prediction_counts(_score_test_flights(spark, data_dir), "carrier")


PREDICTIONS_BY_CARRIER_SQL = _predictions_by_sql("carrier")


def evaluate_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and confusion matrix ratios over the scorable, labelled test flights."""
    return compute_confusion_metrics(_score_test_flights(spark, data_dir)).drop(
        "skipped"
    )


EVALUATE_SAVED_TREE_SQL = (
    f"SELECT * EXCLUDE (skipped) FROM {sql.confusion_metrics(_SCORED_TEST_FLIGHTS)}"
)


def model_quality_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, delayed-class recall and the majority-class baseline per route."""
    metrics = evaluate_predictions(
        _score_test_flights(spark, data_dir), "origin", "dest"
    )
    return metrics.drop("predicted_delayed", "caught", "balanced_accuracy")


MODEL_QUALITY_BY_ROUTE_SQL = f"""
    SELECT origin, dest, count(*) AS flights, count(*) FILTER (label = 1) AS delayed_flights,
        avg(CAST(prediction = label AS DOUBLE)) AS accuracy,
        avg(prediction) FILTER (label = 1) AS delayed_recall,
        greatest(avg(label), avg(1 - label)) AS majority_share
    FROM {_SCORED_TEST_FLIGHTS} WHERE label IS NOT NULL GROUP BY origin, dest"""


def model_quality_by_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and observed delay rates for each leaf of the tree."""
    return quality_by_leaf(
        read_table(spark, data_dir, "test_flights"), load_model(spark, data_dir)
    )


MODEL_QUALITY_BY_LEAF_SQL = f"""
    SELECT node_path, prediction, delay_share, count(*) AS flights,
        count(*) FILTER (label = 1) AS delayed_flights, avg(label) AS observed_share
    FROM {_SCORED_TEST_FLIGHTS} WHERE label IS NOT NULL GROUP BY ALL"""
