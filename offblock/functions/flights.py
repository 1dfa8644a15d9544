"""Column expressions for flights: departure hours, ids, delay classes and missing-value checks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    isnan,
    isnotnull,
    isnull,
    lit,
    nanvl,
    when,
)
from pyspark.sql.types import StructField, StructType

from offblock.functions.columns import all_of, built_once
from offblock.schemas import DOUBLE, FEATURES, FLIGHT_SCHEMA, select_fields

# Minimum departure delay for a flight to count as delayed.
DELAY_THRESHOLD_MINUTES = 40

# Class values, used for both labels and predictions.
ON_TIME, DELAYED = 0.0, 1.0


def departure_hour(hhmm_col: str) -> Column:
    """Divide an HHMM time by 100 and round half up: 949 -> 9, 950 -> 10, 2350 -> 24."""
    return floor(col(hhmm_col) / 100 + 0.5)


def flight_id(date_col: str, number_col: str) -> Column:
    """Build a `carrier_date_origin_dest_number` id, using the string `null` for missing parts."""
    parts = ("carrier", col(date_col).cast("string"), "origin", "dest", number_col)
    return concat_ws("_", *(coalesce(part, lit("null")) for part in parts))


def has_valid_delay() -> Column:
    """Check that the departure delay is not null, NaN or negative."""
    return _exclude_nan_delay(col("depdelay") >= 0)


def is_delayed() -> Column:
    """Check that the departure delay is at least `DELAY_THRESHOLD_MINUTES`."""
    return _exclude_nan_delay(col("depdelay") >= DELAY_THRESHOLD_MINUTES)


def is_long_delay() -> Column:
    """Check that the departure delay is strictly greater than `DELAY_THRESHOLD_MINUTES`."""
    return _exclude_nan_delay(col("depdelay") > DELAY_THRESHOLD_MINUTES)


def delay_or_null() -> Column:
    """Return the departure delay, replacing NaN with null so that aggregates skip it."""
    return nanvl("depdelay", lit(None))


@built_once
def delay_class() -> Column:
    """Return `DELAYED` or `ON_TIME`, or null if the delay is null, NaN or negative."""
    return when(is_delayed(), DELAYED).when(has_valid_delay(), ON_TIME)


def is_present(field: StructField) -> Column:
    """Check that the field is neither null nor NaN. Empty strings count as present."""
    is_not_null = isnotnull(field.name)
    return is_not_null & ~isnan(field.name) if field.dataType == DOUBLE else is_not_null


@built_once
def is_complete(schema: StructType) -> Column:
    """Check that no field in the schema is null or NaN."""
    return all_of(map(is_present, schema))


@built_once
def is_all_null(schema: StructType) -> Column:
    """Check that every field in the schema is null, as happens with unparseable input."""
    return all_of(map(isnull, schema.names))


def has_all_features() -> Column:
    """Check that all nine model features are present."""
    return is_complete(select_fields(FLIGHT_SCHEMA, FEATURES))


def is_trainable() -> Column:
    """Check that the flight has all features and a valid label for training."""
    return has_all_features() & has_valid_delay()


def _exclude_nan_delay(condition: Column) -> Column:
    """Exclude NaN from a delay comparison, since Spark orders NaN above every number."""
    return condition & ~isnan("depdelay")
