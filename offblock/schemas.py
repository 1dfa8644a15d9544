"""Explicit schemas for every record type. The library never relies on schema inference."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from `fields`. Keyword arguments add columns or override their types."""
    column_types = {field.name: field.dataType for field in fields} | types
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# A raw on-time report, in the column order of the monthly CSV downloads.
RAW_SCHEMA = build_schema(
    day_of_month=INT,
    day_of_week=INT,
    fl_date=DateType(),
    carrier=TEXT,
    fl_num=TEXT,
    origin=TEXT,
    dest=TEXT,
    crs_dep_time=INT,
    dep_delay_new=DOUBLE,
    crs_arr_time=INT,
    arr_delay_new=DOUBLE,
    crs_elapsed_time=DOUBLE,
    distance=DOUBLE,
)

# A complete report with abbreviated column names and a derived departure hour.
CLEANED_SCHEMA = build_schema(
    dofm=INT,
    dofw=INT,
    carrier=TEXT,
    fldate=TEXT,
    flnum=TEXT,
    origin=TEXT,
    dest=TEXT,
    crsdephour=LONG,
    crsdeptime=INT,
    depdelay=DOUBLE,
    crsarrtime=INT,
    arrdelay=DOUBLE,
    crselapsedtime=DOUBLE,
    dist=DOUBLE,
)

# A cleaned flight with `_id` replacing the date and flight number columns.
FLIGHT_WITH_ID_SCHEMA = build_schema(
    _id=TEXT,
    dofw=INT,
    carrier=TEXT,
    origin=TEXT,
    dest=TEXT,
    crsdephour=INT,
    crsdeptime=INT,
    depdelay=DOUBLE,
    crsarrtime=INT,
    arrdelay=DOUBLE,
    crselapsedtime=DOUBLE,
    dist=DOUBLE,
)

# Model input: scheduled times are doubles, for use as continuous features.
FLIGHT_SCHEMA = build_schema(
    *FLIGHT_WITH_ID_SCHEMA, crsdeptime=DOUBLE, crsarrtime=DOUBLE
)

# Model features, in vector order. Both delay columns are excluded to avoid target leakage.
CATEGORICAL_FEATURES = ("carrier", "dest", "origin", "dofw")
NUMERIC_FEATURES = ("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Scoring job output: `label` is the actual outcome and `pred_dtree` is the prediction.
SCORED_SCHEMA = build_schema(
    *(
        field
        for field in FLIGHT_SCHEMA
        if field.name not in ("depdelay", "arrdelay", "dist")
    ),
    label=DOUBLE,
    pred_dtree=DOUBLE,
)

# A topic message; `message_id` is its offset in the log.
MESSAGE_SCHEMA = build_schema(
    message_id=LONG,
    topic=TEXT,
    partition_no=INT,
    sent_at=TimestampType(),
    message_key=TEXT,
    payload=TEXT,
)

# A line of a text file, stored as a table row; `line_no` is 1-based.
LINE_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

# Maps column names to the field names in JSON files and messages, where they differ.
JSON_FIELD_NAMES = {"dofm": "dofM", "dofw": "dofW"}


def json_schema(schema: StructType) -> StructType:
    """Return `schema` with its columns renamed to their JSON field names."""
    return build_schema(
        **{
            JSON_FIELD_NAMES.get(field.name, field.name): field.dataType
            for field in schema
        }
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return build_schema(*(schema[name] for name in names))


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Iterable[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the `schema` columns by name, cast to the schema's types."""
    target_schema = build_schema(*select_fields(df.schema, keep), *schema)
    # `to` alone would fill a missing column with nulls; selecting first makes that an error.
    return df.select(target_schema.names).to(target_schema)
