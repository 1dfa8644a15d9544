"""Helpers for rendering model contents as Spark SQL expressions.

A model has hundreds of splits and categories. Building each one as a `Column` takes several JVM
calls, which adds up to seconds. A SQL string sends the whole model in a single call.
"""

import math
import re
from collections.abc import Iterable

from offblock.schemas import FLIGHT_SCHEMA, INT

Scalar = str | int | float | bool | None

_SAFE_STRING_PATTERN = re.compile(r"[A-Za-z0-9_ .-]*")
_CANONICAL_INT_PATTERN = re.compile(r"0|[1-9][0-9]{0,8}")


def literal(value: Scalar) -> str:
    """Render `value` as a SQL literal. Safe for untrusted strings."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    if _SAFE_STRING_PATTERN.fullmatch(value):
        return f"'{value}'"
    # Hex literals are unaffected by escaping and variable substitution settings.
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array_literal(values: Iterable[Scalar]) -> str:
    """Render `values` as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def numeric_array_literal(values: Iterable[float | None], element_type: str) -> str:
    """Render a constant numeric array whose expression tree stays small regardless of length."""
    return (
        f"try_cast(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"
    )


def string_in_predicate(feature: str, values: Iterable[str]) -> str:
    """Build a predicate that checks whether `feature`, cast to a string, is in `values`."""
    values = tuple(values)
    if not values:
        return "false"
    if FLIGHT_SCHEMA[feature].dataType == INT and all(
        map(_CANONICAL_INT_PATTERN.fullmatch, values)
    ):
        return f"{feature} IN ({', '.join(values)})"
    return f"CAST({feature} AS STRING) IN ({', '.join(map(literal, values))})"
