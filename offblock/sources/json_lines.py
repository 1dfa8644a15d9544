"""Readers and writers for JSON Lines files with one flight per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, json_object_keys, lit, when
from pyspark.sql.types import StructType

from offblock.functions.flights import is_complete
from offblock.functions.text import (
    ADDED_FIELDS,
    decode_json,
    expand_struct,
    is_blank,
    is_valid_json_object,
)
from offblock.schemas import LINE_SCHEMA, json_schema, select_fields
from offblock.sources.tables import is_table, read_parquet, stream_files

_LINE_TEXT_SCHEMA = select_fields(LINE_SCHEMA, ["line_text"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The `line_text` of text files, or of a table of lines if the path ends in `.parquet`."""
    if is_table(path):
        return read_parquet(spark, path, LINE_SCHEMA)
    return spark.read.schema(_LINE_TEXT_SCHEMA).text(path)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream `line_text` from text files or a Parquet table of lines."""
    return stream_files(
        spark, path, "parquet" if is_table(path) else "text", _LINE_TEXT_SCHEMA
    )


def parse_json(
    rows: DataFrame, column: str, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON in `column` into the schema's fields, passing through the `keep` columns.

    All parsed fields are null unless the text is exactly one valid JSON object.
    """
    decoded_df = rows.withColumn("decoded", decode_json(column, schema))
    valid_struct = when(is_valid_json_object(column, col("decoded")), col("decoded"))
    fields = expand_struct(col("decoded")).alias(*schema.names, *ADDED_FIELDS)
    return (
        decoded_df.withColumn("decoded", valid_struct)
        .select(*keep, fields)
        .drop(*ADDED_FIELDS)
    )


def parse_json_lines(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line. A line that is not a valid JSON object yields all-null fields."""
    return parse_json(lines_df.where(~is_blank("line_text")), "line_text", schema, keep)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files from any source, tolerating malformed lines."""
    return parse_json_lines(read_lines(spark, path), schema)


def write_json_folder(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write one JSON object per row, omitting null fields. Fails if `path` exists.

    If `split_by` is set, partition the output by that column into `<column>=<value>` directories.
    """
    renamed_df = rows.toDF(*json_schema(rows.schema).names)
    renamed_df.write.save(
        path, "json", "errorifexists", split_by, ignoreNullFields=True
    )


def read_json_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_json_folder`. Spark parses only the columns a query needs."""
    return spark.read.json(path, json_schema(schema), mode="FAILFAST").toDF(
        *schema.names
    )


def check_json_folder(spark: SparkSession, path: str, schema: StructType) -> int:
    """Validate the JSON files against `schema` and return the line count.

    Raises `ValueError` unless every line has exactly the schema's fields, all correctly typed.
    """
    has_expected_fields = json_object_keys("line_text") == lit(
        json_schema(schema).names
    )
    parsed_df = parse_json(
        read_lines(spark, path), "line_text", schema, keep=["line_text"]
    )
    line_count, valid_count = parsed_df.agg(
        count("*"), count_if(is_complete(schema) & has_expected_fields)
    ).first()
    if valid_count != line_count:
        raise ValueError(
            f"{line_count - valid_count} of {line_count} lines in {path} do not fit the schema"
        )
    return line_count
