"""Queries that read, clean and export flight data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.jobs.preparing import (
    assign_ids,
    clean_csv,
    export_flights,
    prepare_model_input,
)
from offblock.operators.cleaning import clean_network
from offblock.plans import shared_sql as sql
from offblock.schemas import CLEANED_SCHEMA, FLIGHT_SCHEMA, FLIGHT_WITH_ID_SCHEMA
from offblock.sources.folders import new_work_dir_path
from offblock.sources.json_lines import read_json_folder, read_json_lines
from offblock.sources.ontime_csv import read_ontime
from offblock.sources.tables import read_table, table_path

# The raw CSV files cover January to April: two months for training and two for testing.
CSV_SPLIT_DATE = date(2023, 3, 1)


def read_ontime_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV files into typed records, replacing invalid values with null."""
    return read_ontime(spark, table_path(data_dir, "ontime_lines"))


READ_ONTIME_CSV_SQL = f"SELECT * EXCLUDE (file_name) FROM {sql.CSV_REPORTS}"


def read_flight_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model input files with the flight schema. Malformed lines become all-null rows."""
    return read_json_lines(spark, table_path(data_dir, "flight_lines"), FLIGHT_SCHEMA)


READ_FLIGHT_JSON_SQL = f"SELECT {sql.FLIGHT_COLUMNS} FROM {sql.FLIGHT_LINES}"


def clean_ontime_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV files, write the result as JSON and read it back."""
    output_dir = new_work_dir_path(spark, "cleaned")
    clean_csv(spark, table_path(data_dir, "ontime_lines"), output_dir)
    return read_json_folder(spark, output_dir, CLEANED_SCHEMA)


CLEAN_ONTIME_CSV_SQL = (
    f"SELECT * FROM {sql.cleaned(sql.CSV_REPORTS)} WHERE {sql.IN_SCOPE}"
)


def clean_whole_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the flights of all airports and carriers, dropping incomplete records."""
    return clean_network(read_table(spark, data_dir, "ontime_flights"))


CLEAN_WHOLE_NETWORK_SQL = f"SELECT * FROM {sql.cleaned('ontime_flights')}"


def assign_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the cleaned flights, write the result as JSON and read it back."""
    output_dir = new_work_dir_path(spark, "identified")
    assign_ids(spark, table_path(data_dir, "cleaned_lines"), output_dir)
    return read_json_folder(spark, output_dir, FLIGHT_WITH_ID_SCHEMA)


_CLEANED_LINES = sql.with_json_fields(
    sql.non_blank_lines("cleaned_lines"),
    "line_text",
    texts="fldate flnum carrier origin dest",
    integers="dofW crsdephour crsdeptime crsarrtime",
    doubles="depdelay arrdelay crselapsedtime dist",
)
ASSIGN_FLIGHT_IDS_SQL = f"""
    SELECT {sql.FLIGHT_COLUMNS} FROM (
        SELECT *, array_to_string(
            [coalesce(piece, 'null') FOR piece IN [carrier, fldate, origin, dest, flnum]], '_'
        ) AS _id
        FROM {_CLEANED_LINES}
    )"""


def csv_to_model_input(
    spark: SparkSession, data_dir: str, split_date: date = CSV_SPLIT_DATE
) -> DataFrame:
    """Write train and test sets from the raw CSV files and return both, tagged by `dataset`."""
    csv_path = table_path(data_dir, "ontime_lines")
    output_dir = new_work_dir_path(spark, "model-input")
    train_df, test_df = (
        read_json_folder(spark, path, FLIGHT_SCHEMA).select(
            lit(dataset).alias("dataset"), "*"
        )
        for dataset, path in prepare_model_input(
            spark, csv_path, output_dir, split_date
        ).items()
    )
    return train_df.union(test_df)


CSV_TO_MODEL_INPUT_SQL = f"""
    SELECT CASE WHEN fldate < '2023-03-01' THEN 'train' ELSE 'test' END AS dataset,
        concat_ws('_', carrier, fldate, origin, dest, flnum) AS _id, dofw, carrier, origin, dest,
        CAST(crsdephour AS INTEGER) AS crsdephour, CAST(crsdeptime AS DOUBLE) AS crsdeptime,
        depdelay, CAST(crsarrtime AS DOUBLE) AS crsarrtime, arrdelay, crselapsedtime, dist
    FROM ({CLEAN_ONTIME_CSV_SQL})"""


def export_flights_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training flights as JSON Lines and read them back (a lossless round trip)."""
    output_dir = new_work_dir_path(spark, "export")
    export_flights(spark, table_path(data_dir, "train_flights"), output_dir)
    return read_json_folder(spark, output_dir, FLIGHT_SCHEMA)


EXPORT_FLIGHTS_JSON_SQL = f"SELECT {sql.FLIGHT_COLUMNS} FROM train_flights"
