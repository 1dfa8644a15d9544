"""CSV and JSON parsing and serialization. Malformed input yields nulls instead of errors."""

from collections.abc import Iterable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    from_json,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from offblock.functions.columns import built_once
from offblock.schemas import (
    DOUBLE,
    INT,
    JSON_FIELD_NAMES,
    TEXT,
    json_schema,
    build_schema,
)

# Quotes are escaped by doubling them rather than with a backslash.
CSV_OPTIONS = {"escape": '"'}
_CSV_FIELD = r'(?:"[^"]*+")*+[^,]*+'

# Internal fields added by `decode_json`. The names are random so that input cannot spoof them.
_READ_TO_END, _HAD_ERROR = ADDED_FIELDS = (f"_{token_hex(8)}", f"_{token_hex(8)}")
JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _HAD_ERROR}

# Required CSV format for each type. A plain cast would also accept `NaN` and `12d` as
# doubles, and `2023` as a date.
_TYPE_PATTERNS = {
    INT: r"\A[+-]?[0-9]+\z",
    DOUBLE: r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z",
    DateType(): r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def is_blank(column: str) -> Column:
    """Check that the column is empty or contains only spaces."""
    return trim(column) == ""


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.names, TEXT))


def split_csv(column: str, schema: StructType) -> Column:
    """Parse a CSV line's leading fields into a struct of strings. Missing or empty fields are null.

    The parser fails on lines with too many fields, so only the required fields are passed to it.
    """
    leading_fields = regexp_extract(
        column, rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{0,{len(schema) - 1}}}+", 0
    )
    return from_csv(
        leading_fields, to_string_schema(schema).simpleString(), CSV_OPTIONS
    )


@built_once
def strict_casts(schema: StructType) -> tuple[Column, ...]:
    """Cast string columns to their types in `schema`. Malformed values become null."""

    def cast_field(field: StructField) -> Column:
        raw_value = col(field.name)
        if field.dataType == TEXT:
            return raw_value
        is_well_formed = raw_value.rlike(_TYPE_PATTERNS[field.dataType])
        return when(is_well_formed, raw_value.try_cast(field.dataType)).alias(
            field.name
        )

    return tuple(map(cast_field, schema))


def decode_json(column: str, schema: StructType) -> Column:
    """Parse JSON into a struct of `schema` plus `ADDED_FIELDS`. Missing or mistyped fields are null.

    Spark's JSON functions stop at the object's closing brace and ignore trailing content, such as
    a second object after a missing newline. To detect this, a sentinel field is inserted before
    the last brace in the string. It is parsed only if that brace closes the first object.
    """
    text = col(column)
    sentinel_suffix = f',"{_READ_TO_END}":true}}'
    # Slice by bytes to avoid the cost of counting characters.
    prefix = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    regex_fallback = regexp_replace(text, r"\}[ \t\r\n]+\z", sentinel_suffix)
    with_sentinel = when(
        text.endswith("}"), concat(prefix, lit(sentinel_suffix))
    ).otherwise(regex_fallback)
    parse_schema = (
        json_schema(schema).add(_READ_TO_END, BooleanType()).add(_HAD_ERROR, TEXT)
    )
    return from_json(with_sentinel, parse_schema, JSON_OPTIONS)


def is_valid_json_object(column: str, decoded: Column) -> Column:
    """Check that `column` holds exactly one valid JSON object, given its `decode_json` result.

    Spark keeps parsing after a type or syntax error in a requested field. Only those records are
    parsed again, with an empty schema, so that any syntax error aborts the parse.
    """
    has_valid_syntax = decode_json(column, build_schema())[_READ_TO_END]
    return decoded[_READ_TO_END] & (decoded[_HAD_ERROR].isNull() | has_valid_syntax)


def encode_json(columns: Iterable[str]) -> Column:
    """Serialize the columns as a compact JSON object, preserving order and omitting nulls."""
    fields = [
        col(c).alias(JSON_FIELD_NAMES[c]) if c in JSON_FIELD_NAMES else c
        for c in columns
    ]
    return to_json(struct(fields), {"ignoreNullFields": "true"})


def expand_struct(parsed: Column) -> Column:
    """Expand a parsed struct into top-level columns, producing one row per input row.

    This blocks predicate pushdown, so the text is parsed only once. With `parsed.*`, it
    would be parsed again for every condition in a downstream filter.
    """
    return inline(array(parsed))
