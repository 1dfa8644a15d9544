"""Cleaning of raw on-time records. Every step is a filter or projection, so there is no shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, count, count_if, lit, when

from offblock.functions.columns import all_of
from offblock.functions.flights import departure_hour, flight_id, is_complete
from offblock.schemas import (
    CLEANED_SCHEMA,
    FLIGHT_SCHEMA,
    FLIGHT_WITH_ID_SCHEMA,
    RAW_SCHEMA,
    conform_to_schema,
)

# Default airports and carriers for the delay model. Do not correct JKF here: it matches the
# spelling in the established list, so existing results exclude JFK.
AIRPORTS = ("ORD", "JKF", "LGA", "EWR", "BOS", "IAH", "ATL", "DEN", "SFO", "MIA")
CARRIERS = ("AA", "UA", "DL", "WN")

# Values of the `dataset` column.
TRAIN, TEST = "train", "test"

# Allowlist of codes, matched exactly. None allows every code.
Codes = Sequence[str] | None

# Mapping from raw to cleaned column names.
_COLUMN_RENAMES = {
    "day_of_month": "dofm",
    "day_of_week": "dofw",
    "fl_date": "fldate",
    "fl_num": "flnum",
    "crs_dep_time": "crsdeptime",
    "dep_delay_new": "depdelay",
    "crs_arr_time": "crsarrtime",
    "arr_delay_new": "arrdelay",
    "crs_elapsed_time": "crselapsedtime",
    "distance": "dist",
}


def cleaning_rules(
    airports: Codes = AIRPORTS, carriers: Codes = CARRIERS
) -> dict[str, Column]:
    """Return the ordered predicates a raw record must satisfy, keyed by drop reason."""
    return {
        "incomplete": is_complete(RAW_SCHEMA),
        "other_origin": _is_in_allowlist("origin", airports),
        "other_dest": _is_in_allowlist("dest", airports),
        "other_carrier": _is_in_allowlist("carrier", carriers),
    }


def clean_flights(
    raw_df: DataFrame,
    airports: Codes = AIRPORTS,
    carriers: Codes = CARRIERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return complete records for the given airports and carriers, conformed to `CLEANED_SCHEMA`.

    Cancelled and diverted flights lack a delay and are dropped. `keep` lists passthrough columns.
    """
    flights = (
        raw_df.where(_passes_cleaning_rules(airports, carriers))
        .withColumnsRenamed(_COLUMN_RENAMES)
        .withColumn("crsdephour", departure_hour("crsdeptime"))
    )
    return conform_to_schema(flights, CLEANED_SCHEMA, keep)


def clean_network(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply `clean_flights` without filtering by airport or carrier."""
    return clean_flights(raw_df, airports=None, carriers=None, keep=keep)


def funnel_aggregates(
    airports: Codes = AIRPORTS, carriers: Codes = CARRIERS
) -> dict[str, Column]:
    """Build aggregates that count the records remaining after each stage of `clean_flights`."""
    return {
        "raw_rows": count("*"),
        "complete_rows": count_if(is_complete(RAW_SCHEMA)),
        "kept_rows": count_if(_passes_cleaning_rules(airports, carriers)),
    }


def with_flight_id(cleaned_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each flight's date and number with its composite `_id`."""
    return conform_to_schema(
        cleaned_df.withColumn("_id", flight_id("fldate", "flnum")),
        FLIGHT_WITH_ID_SCHEMA,
        keep,
    )


def split_by_date(
    cleaned_df: DataFrame, split_date: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Build model input with `dataset` set to `train` before `split_date` and `test` otherwise."""
    dataset = when(col("fldate") < split_date.isoformat(), TRAIN).otherwise(TEST)
    flights = cleaned_df.withColumns(
        {"dataset": dataset, "_id": flight_id("fldate", "flnum")}
    )
    return conform_to_schema(flights, FLIGHT_SCHEMA, [*keep, "dataset"])


def _passes_cleaning_rules(airports: Codes, carriers: Codes) -> Column:
    # Check the allowlists first: they reject most CSV rows before any numeric field is parsed.
    return all_of(reversed(cleaning_rules(airports, carriers).values()))


def _is_in_allowlist(column: str, codes: Codes) -> Column:
    if codes is None:
        return lit(True)
    if not codes:
        # An empty `isin` would make Spark skip the scan, along with any metrics observed on it.
        return array_contains(array(), col(column))
    return col(column).isin(*codes)
