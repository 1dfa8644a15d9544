"""Jobs that train, save and evaluate a model using a time-based train/test split."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from offblock.actions import observe_metrics, run_concurrently
from offblock.functions.columns import alias_columns
from offblock.functions.draws import (
    ROW_KEY,
    with_line_key,
    with_row_key,
    with_parquet_row_key,
)
from offblock.functions.flights import is_trainable
from offblock.model.categories import Categories
from offblock.model.scoring import DelayModel, score
from offblock.model.screening import set_aside
from offblock.model.store import load_model, save_model, save_pipeline
from offblock.model.training import (
    DEFAULT_SETTINGS,
    TreeSettings,
    train,
    train_pipeline,
)
from offblock.model.tree import ROOT
from offblock.operators import cleaning
from offblock.operators.evaluation import (
    compute_confusion_metrics,
    evaluate_predictions,
)
from offblock.operators.rollups import delay_reports, prediction_reports
from offblock.operators.sampling import sample_counts
from offblock.schemas import FLIGHT_SCHEMA, SCORED_SCHEMA
from offblock.sources.folders import fail_if_exists, new_work_dir_path
from offblock.sources.json_lines import parse_json_lines, read_lines, write_json_folder
from offblock.sources.ontime_csv import read_keyed_ontime
from offblock.sources.tables import read_parquet, scratch_tables, write_table

log = logging.getLogger(__name__)


def train_and_report(
    train_df: DataFrame,
    test_df: DataFrame,
    model_path: str,
    report_path: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Profile `train_df`, train and save a model, and evaluate it on `test_df`.

    Returns these reports, which are also written as tables to the new folder `report_path`:

    - `delays`: delayed counts and average delay by hour, origin, dest, route, weekday and carrier
    - `classes`: class counts before and after sampling
    - `depths`: validation accuracy for each maximum depth, and which depth was selected
    - `predictions`: test set predictions by the same six dimensions
    - `evaluation`: accuracy and confusion matrix proportions

    Rejected flights are written to `unusable_train` and `unusable_test` in the same folder.
    """
    spark = train_df.sparkSession
    fail_if_exists(spark, report_path)
    reports: dict[str, DataFrame] = {}

    def write_report(name: str, df: DataFrame) -> None:
        reports[name] = write_table(df, f"{report_path}/{name}")

    def write_rejected(
        name: str, df: DataFrame, categories: Categories | None = None
    ) -> None:
        set_aside(
            df.drop(ROW_KEY), categories, f"{report_path}/{name}", need_delay=True
        )

    trainable_df = with_row_key(train_df).where(is_trainable())
    training_actions = [
        partial(train, train_df, settings),
        partial(write_rejected, "unusable_train", train_df),
        partial(write_report, "delays", delay_reports(train_df)),
        partial(
            write_report,
            "classes",
            sample_counts(trainable_df, settings.on_time_share, settings.seed),
        ),
    ]
    model = run_concurrently(spark, training_actions)[0].model
    scored_df = score(test_df, model)
    post_training_actions = [
        partial(_deploy_model, spark, model, model_path),
        partial(write_rejected, "unusable_test", test_df, model.categories),
        partial(write_report, "depths", model.trial_table(spark)),
        partial(write_report, "predictions", prediction_reports(scored_df)),
        partial(write_report, "evaluation", compute_confusion_metrics(scored_df)),
    ]
    run_concurrently(spark, post_training_actions)
    return dict(sorted(reports.items()))


def train_from_lines(
    train_lines: DataFrame,
    test_lines: DataFrame,
    model_path: str,
    report_path: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Run `train_and_report` on JSON lines, staging the parsed rows to avoid reparsing."""
    fail_if_exists(train_lines.sparkSession, report_path)
    with scratch_tables(
        with_row_key(_parse_flights(train_lines)), _parse_flights(test_lines)
    ) as (train_df, test_df):
        return train_and_report(train_df, test_df, model_path, report_path, settings)


def train_from_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    report_path: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Run `train_and_report` on training and test JSON-lines files."""
    train_lines = read_lines(spark, train_path)
    test_lines = read_lines(spark, test_path)
    return train_from_lines(train_lines, test_lines, model_path, report_path, settings)


def train_from_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    report_path: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Run `train_and_report` on training and test Parquet tables, which need no parsing."""
    train_df = read_parquet(spark, train_path, FLIGHT_SCHEMA)
    test_df = read_parquet(spark, test_path, FLIGHT_SCHEMA)
    return train_and_report(
        with_parquet_row_key(train_df), test_df, model_path, report_path, settings
    )


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    split_date: date,
    model_path: str,
    flights_path: str | None = None,
    settings: TreeSettings = DEFAULT_SETTINGS,
    airports: cleaning.Codes = cleaning.AIRPORTS,
    carriers: cleaning.Codes = cleaning.CARRIERS,
) -> DataFrame:
    """Clean CSV downloads, train a model on the flights before `split_date`, and save it.

    The cleaned flights and their ids are written to the new table `flights_path`, by default in the
    shared folder. Returns one row with the usable row counts (`train_rows` and `test_rows`) and
    the test set metrics from `evaluate_predictions`.
    """
    raw_df = read_keyed_ontime(spark, csv_path)
    cleaned_df = cleaning.clean_flights(
        raw_df, airports, carriers, _get_key_columns(raw_df)
    )
    is_train, is_test = (
        is_trainable() & (col("dataset") == dataset)
        for dataset in (cleaning.TRAIN, cleaning.TEST)
    )
    flights_df, observation = observe_metrics(
        cleaning.split_by_date(cleaned_df, split_date, _get_key_columns(raw_df)),
        train_rows=count_if(is_train),
        test_rows=count_if(is_test),
    )
    flights_df = write_table(
        flights_df, flights_path or new_work_dir_path(spark, "model-input")
    )
    model = train(flights_df.where(is_train), settings).model
    _deploy_model(spark, model, model_path)

    row_counts = {
        name: lit(n).cast("long")
        for name, n in observation.get.items()
        if name != "rows"
    }
    return evaluate_predictions(score(flights_df.where(is_test), model)).select(
        *alias_columns(**row_counts), "*"
    )


def export_pipeline(
    spark: SparkSession,
    train_path: str,
    model_path: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> str:
    """Train on JSON-lines files, save a standard MLlib pipeline, and return its path."""
    flights_df = _parse_flights(read_lines(spark, train_path))
    return save_pipeline(spark, train_pipeline(flights_df, settings), model_path)


def train_network_model(
    raw_df: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> DelayModel:
    """Train a model on the usable flights in `raw_df`, across all airports and carriers."""
    return train(_get_trainable_flights(raw_df), settings).model


def evaluate_network_model(
    raw_df: DataFrame,
    split_date: date,
    unseen_path: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on all airports and carriers before `split_date`, then evaluate the rest by carrier.

    Test flights with categories unseen in training are quarantined in the new folder `unseen_path`.
    """
    model = train_network_model(raw_df.where(col("fl_date") < split_date), settings)
    test_df = _get_trainable_flights(
        raw_df.where(col("fl_date") >= split_date).drop(ROW_KEY)
    )
    set_aside(test_df, model.categories, unseen_path)
    return evaluate_predictions(score(test_df, model), "carrier")


def score_files(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> dict[str, int]:
    """Score JSON-lines files with a saved model and return unscorable line counts by reason.

    Writes the JSON-lines folder `scored` and the table `unscorable` to the new folder `output_path`.
    """
    fail_if_exists(spark, output_path)
    model = load_model(spark, model_path)
    with scratch_tables(_parse_flights(read_lines(spark, input_path))) as (flights_df,):
        scored_df = score(flights_df, model, "pred_dtree").select(SCORED_SCHEMA.names)
        write_actions = [
            partial(
                set_aside, flights_df, model.categories, f"{output_path}/unscorable"
            ),
            partial(write_json_folder, scored_df, f"{output_path}/scored"),
        ]
        return run_concurrently(spark, write_actions)[0]


def _deploy_model(spark: SparkSession, model: DelayModel, path: str) -> None:
    """Save the model only if it had training rows, so bad input cannot replace a good model."""
    if model.tree.nodes[ROOT].flights:
        log.info("saved the model in %s", save_model(spark, model, path))
    else:
        log.warning("no flight was usable for training, so %s is left as it was", path)


def _get_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns to pass through: `[ROW_KEY]` if present, otherwise an empty list."""
    return [ROW_KEY] if ROW_KEY in df.columns else []


def _get_trainable_flights(raw_df: DataFrame) -> DataFrame:
    cleaned_df = cleaning.clean_network(raw_df, _get_key_columns(raw_df))
    return cleaning.with_flight_id(cleaned_df, _get_key_columns(raw_df)).where(
        is_trainable()
    )


def _parse_flights(lines_df: DataFrame) -> DataFrame:
    """Parse flights, adding a row key if `line_no` exists. Only unusable rows retain `line_text`."""
    lines_df = with_line_key(lines_df) if "line_no" in lines_df.columns else lines_df
    flights_df = parse_json_lines(
        lines_df, FLIGHT_SCHEMA, keep=[*_get_key_columns(lines_df), "line_text"]
    )
    return flights_df.withColumn(
        "line_text", when(is_trainable(), None).otherwise(col("line_text"))
    )
