"""Incrementally clean monthly downloads as they arrive in the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, substring_index
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.flights import is_delayed
from offblock.operators.cleaning import AIRPORTS, CARRIERS, Codes, clean_flights
from offblock.schemas import CLEANED_SCHEMA, TEXT, build_schema
from offblock.sources.ontime_csv import stream_ontime
from offblock.streaming.job import StreamJob

MONTHLY_FLIGHT_SCHEMA = build_schema(*CLEANED_SCHEMA, file_name=TEXT, flight_month=TEXT)


def start_cleaning(
    spark: SparkSession,
    landing_path: str,
    job: StreamJob,
    airports: Codes = AIRPORTS,
    carriers: Codes = CARRIERS,
) -> StreamingQuery:
    """Clean each new file exactly once and append it to a table partitioned by flight month.

    Each row retains its source file name but is partitioned by its own flight date, so
    late-arriving records are appended to the partitions written by earlier downloads.
    """
    raw_df = stream_ontime(spark, landing_path)
    flights = clean_flights(raw_df, airports, carriers, keep=["file_name"])
    flights_with_month = flights.withColumn(
        "flight_month", substring_index("fldate", "-", 2)
    )
    return job.append(flights_with_month, "flights", split_by="flight_month")


def read_monthly_flights(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the flights written by `start_cleaning`."""
    return job.read(spark, "flights", MONTHLY_FLIGHT_SCHEMA)


def download_counts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Count total and delayed flights by source file and flight month."""
    return (
        read_monthly_flights(spark, job)
        .groupBy("file_name", "flight_month")
        .agg(
            count("*").alias("flights"), count_if(is_delayed()).alias("delayed_flights")
        )
    )
