"""Jobs that convert CSV downloads into JSON-lines datasets for training and replay.

Each job makes a single pass over its input and fails if the output folder already exists.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from offblock.actions import observe_metrics, run_concurrently
from offblock.operators.cleaning import (
    AIRPORTS,
    CARRIERS,
    TEST,
    TRAIN,
    Codes,
    clean_flights,
    funnel_aggregates,
    with_flight_id,
    split_by_date,
)
from offblock.schemas import CLEANED_SCHEMA, FLIGHT_SCHEMA, INT, build_schema
from offblock.sources.folders import make_folder
from offblock.sources.json_lines import (
    check_json_folder,
    read_json_lines,
    write_json_folder,
)
from offblock.sources.ontime_csv import read_ontime
from offblock.sources.tables import read_parquet

log = logging.getLogger(__name__)


def clean_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    airports: Codes = AIRPORTS,
    carriers: Codes = CARRIERS,
) -> dict[str, int]:
    """Write the cleaned flights as JSON lines and return the raw, complete and kept row counts."""
    funnel_metrics = funnel_aggregates(airports, carriers)
    raw_df, observation = observe_metrics(
        read_ontime(spark, input_path), **funnel_metrics
    )
    write_json_folder(clean_flights(raw_df, airports, carriers), output_path)
    counts = {name: n for name, n in observation.get.items() if name in funnel_metrics}
    log.info("cleaned %s into %s: %s", input_path, output_path, counts)
    return counts


def assign_ids(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Rewrite cleaned JSON lines with an `_id` in place of each flight's date and number."""
    cleaned_df = read_json_lines(
        spark, input_path, build_schema(*CLEANED_SCHEMA, crsdephour=INT)
    )
    write_json_folder(with_flight_id(cleaned_df), output_path)


def export_flights(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Export a Parquet table of model input to JSON lines without data loss."""
    write_json_folder(read_parquet(spark, input_path, FLIGHT_SCHEMA), output_path)


def prepare_model_input(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    split_date: date,
    airports: Codes = AIRPORTS,
    carriers: Codes = CARRIERS,
) -> dict[str, str]:
    """Clean flights, add ids, and split them into training (before `split_date`) and test sets.

    Returns the paths of the `train` and `test` JSON-lines folders, after validating both against
    the model input schema.
    """
    cleaned_df = clean_flights(read_ontime(spark, csv_path), airports, carriers)
    write_json_folder(
        split_by_date(cleaned_df, split_date), output_path, split_by="dataset"
    )

    dataset_paths = {
        name: f"{output_path.rstrip('/')}/dataset={name}" for name in (TRAIN, TEST)
    }
    for path in dataset_paths.values():
        make_folder(spark, path)
    checks = [
        partial(check_json_folder, spark, path, FLIGHT_SCHEMA)
        for path in dataset_paths.values()
    ]
    log.info("wrote %d training and %d test flights", *run_concurrently(spark, checks))
    return dataset_paths
