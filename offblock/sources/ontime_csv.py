"""Readers for the monthly on-time CSV downloads, stored as files or as a table of lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.functions.draws import ROW_KEY, with_line_key
from offblock.functions.text import expand_struct, is_blank, split_csv, strict_casts
from offblock.schemas import LINE_SCHEMA, RAW_SCHEMA, select_fields
from offblock.sources.tables import is_table, read_parquet, stream_files

# Only Spark's CSV reader can skip a file's header. Disabling quoting and using Unicode
# noncharacters as the delimiter makes it return each remaining line unsplit.
_WHOLE_LINE_CSV_OPTIONS = {"header": "true", "quote": "", "sep": "\uffff\ufdd0\uffff"}
_LINE_TEXT_SCHEMA = select_fields(LINE_SCHEMA, ["line_text"])


def read_ontime(spark: SparkSession, path: str) -> DataFrame:
    """Read one typed on-time report per line, skipping file headers and blank lines.

    Fields are mapped by position. Missing, empty or wrongly typed values become null.
    A path ending in `.parquet` is read as a table of lines, and any other path as CSV files.
    """
    return read_keyed_ontime(spark, path).drop(ROW_KEY)


def read_keyed_ontime(spark: SparkSession, path: str) -> DataFrame:
    """Read reports like `read_ontime`, adding a row key if the source has line numbers."""
    if is_table(path):
        return parse_ontime_lines(
            with_line_key(read_parquet(spark, path, LINE_SCHEMA)), [ROW_KEY]
        )
    return _parse_and_cast(
        spark.read.load(path, "csv", _LINE_TEXT_SCHEMA, **_WHOLE_LINE_CSV_OPTIONS)
    )


def stream_ontime(spark: SparkSession, path: str) -> DataFrame:
    """Stream reports from incoming files, parsed as in `read_ontime`, with their `file_name`."""
    if is_table(path):
        return parse_ontime_lines(
            stream_files(spark, path, "parquet", LINE_SCHEMA), ["file_name"]
        )
    lines_df = stream_files(
        spark, path, "csv", _LINE_TEXT_SCHEMA, **_WHOLE_LINE_CSV_OPTIONS
    )
    return _parse_and_cast(
        lines_df.select("_metadata.file_name", "line_text"), ["file_name"]
    )


def parse_ontime_lines(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed reports in a table of lines, after the `keep` columns."""
    return _parse_and_cast(lines_df.where(col("line_no") != 1), keep)


def _parse_and_cast(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    non_blank_df = lines_df.where(~is_blank("line_text"))
    parsed_df = non_blank_df.select(
        *keep, expand_struct(split_csv("line_text", RAW_SCHEMA))
    )
    return parsed_df.select(*keep, *strict_casts(RAW_SCHEMA))
