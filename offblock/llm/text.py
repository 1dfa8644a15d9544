"""Text and row column expressions shared by several operators."""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    replace,
    struct,
    transform,
    xxhash64,
)


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), string.whitespace, text)


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return `expression(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element of an array that the expression iterates
    over.
    """
    return transform(array(value), expression)[0]


def id_sort_key(doc_id: Column | str = "doc_id") -> Column:
    """Build an ascending, nulls-last sort key whose `id` field holds the original ID."""
    return struct(isnull(doc_id).alias("missing"), coalesce(doc_id).alias("id"))


def first_row(row: Column, *order_by: Column) -> Column:
    """Aggregate a group to its first row, breaking ties deterministically by content hash."""
    return min_by(row, struct(*order_by, xxhash64(row.cast("string"))))
