"""Model training, inspection and evaluation. Every query trains a new model from scratch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.flights import is_trainable
from offblock.jobs.modelling import (
    evaluate_network_model,
    train_from_csv,
    train_from_lines,
)
from offblock.model.scoring import (
    DelayModel,
    compare_models,
    predict,
    score,
    score_in_detail,
)
from offblock.model.screening import set_aside
from offblock.model.store import load_model, save_model, save_pipeline
from offblock.model.training import TreeSettings, grow, train, train_pipeline
from offblock.operators.evaluation import CONFUSION_MATRIX_CELLS
from offblock.operators.rollups import prediction_reports
from offblock.plans.preparation import CSV_SPLIT_DATE
from offblock.sources.folders import new_work_dir_path
from offblock.sources.tables import read_table_with_row_key, read_table, table_path

# The network dataset covers one year: the first half for training and the second for testing.
NETWORK_SPLIT_DATE = date(2022, 7, 1)


def train_default_model(spark: SparkSession, data_dir: str) -> DelayModel:
    """Train a cross-validated model on the training flights."""
    return train(read_table_with_row_key(spark, data_dir, "train_flights")).model


def grow_delay_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 6 on all usable training flights and return its nodes."""
    tree = grow(read_table(spark, data_dir, "train_flights")).tree
    return tree.node_table(spark).drop("categories", "delay_share")


def readable_delay_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a cross-validated tree that splits on airport, carrier and weekday sets.

    Predictions are based on the balanced sample, while counts cover all usable flights.
    """
    flights = read_table_with_row_key(spark, data_dir, "train_flights")
    tree = train(flights, TreeSettings(category_sets=True)).model.tree
    nodes = tree.recount(flights.where(is_trainable())).node_table(spark)
    return nodes.drop("category", "delay_share")


def cross_validate_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean validation accuracy for depths 4, 5 and 6, flagging the selected depth."""
    return train_default_model(spark, data_dir).trial_table(spark).drop("tree_depth")


def saved_model_depth_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model's depth tuning results before and after saving and reloading it."""
    model = train_default_model(spark, data_dir)
    path = new_work_dir_path(spark, "model")
    save_model(spark, model, path)
    trained = model.trial_table(spark).selectExpr(
        "max_depth", "mean_accuracy AS trained_accuracy"
    )
    joined = trained.join(load_model(spark, path).trial_table(spark), "max_depth")
    saved_cols = ("mean_accuracy", "chosen", "tree_depth", "usable_rows", "sample_rows")
    return joined.select(*trained.columns, *saved_cols)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the nine features in the selected tree."""
    return train_default_model(spark, data_dir).tree.importance_table(spark)


def score_test_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new model's prediction and delay probability for each scorable test flight."""
    model = train_default_model(spark, data_dir)
    flights = read_table(spark, data_dir, "test_flights")
    set_aside(flights, model.categories, new_work_dir_path(spark, "unscorable"))
    scored = score_in_detail(flights, model)
    return scored.selectExpr("_id", "label", "delay_share AS probability", "prediction")


def holdout_prediction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a new model's test predictions by hour, origin, dest, route, weekday and carrier."""
    model = train_default_model(spark, data_dir)
    return prediction_reports(score(read_table(spark, data_dir, "test_flights"), model))


def model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new model's test predictions before and after saving and reloading it."""
    model = train_default_model(spark, data_dir)
    path = new_work_dir_path(spark, "model")
    save_model(spark, model, path)
    scored = predict(read_table(spark, data_dir, "test_flights"), model)
    rescored = predict(scored, load_model(spark, path), "reloaded_prediction")
    return rescored.select("_id", "prediction", "reloaded_prediction")


def mllib_model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test predictions from a new MLlib pipeline and its copy read by `load_model`."""
    pipeline = train_pipeline(read_table_with_row_key(spark, data_dir, "train_flights"))
    reloaded = load_model(
        spark, save_pipeline(spark, pipeline, new_work_dir_path(spark, "model"))
    )
    scored = predict(
        read_table(spark, data_dir, "test_flights"), reloaded, "reloaded_prediction"
    )
    return pipeline.transform(scored).select("_id", "prediction", "reloaded_prediction")


def compare_new_and_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a candidate replacement model with the deployed model on the same test flights."""
    saved_model = load_model(spark, data_dir)
    new_model = train_default_model(spark, data_dir)
    return compare_models(
        read_table(spark, data_dir, "test_flights"), saved_model, new_model
    )


def train_and_evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the JSON files and return accuracy and confusion matrix ratios."""
    lines = read_table(spark, data_dir, "flight_lines")
    work_dir = new_work_dir_path(spark, "training")
    train_df = lines.where("file_set = 'train'")
    test_df = lines.where("file_set = 'test'")
    reports = train_from_lines(
        train_df, test_df, f"{work_dir}/model", f"{work_dir}/reports"
    )
    metric_cols = (
        "counttotal",
        "label0count",
        "label1count",
        "ratio_correct",
        *CONFUSION_MATRIX_CELLS,
    )
    return reports["evaluation"].select(*metric_cols)


def csv_to_evaluated_model(
    spark: SparkSession, data_dir: str, split_date: date = CSV_SPLIT_DATE
) -> DataFrame:
    """Train and save a model from the raw CSV files and return its accuracy on the test period."""
    csv_path = table_path(data_dir, "ontime_lines")
    summary = train_from_csv(
        spark, csv_path, split_date, new_work_dir_path(spark, "model")
    )
    count_exprs = ("train_rows", "test_rows", "flights AS scored", "delayed_flights")
    return summary.selectExpr(*count_exprs, "accuracy", "balanced_accuracy")


def network_delay_model(
    spark: SparkSession, data_dir: str, split_date: date = NETWORK_SPLIT_DATE
) -> DataFrame:
    """Count a network-wide model's predicted delays and true positives per test set carrier."""
    raw = read_table_with_row_key(spark, data_dir, "ontime_flights")
    metrics = evaluate_network_model(
        raw, split_date, new_work_dir_path(spark, "unseen")
    )
    return metrics.select(
        "carrier", "flights", "delayed_flights", "predicted_delayed", "caught"
    )
