"""Validate flights and report why they are rejected for training or scoring."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from offblock.actions import observe_metrics
from offblock.functions.columns import built_once
from offblock.functions.flights import delay_class, is_all_null, is_present
from offblock.model.categories import Categories, CategoryIndex
from offblock.schemas import FLIGHT_SCHEMA, NUMERIC_FEATURES

log = logging.getLogger(__name__)

REJECTION_REASONS = ("unreadable", "missing_feature", "unknown_category", "bad_delay")

# Categorical features in the order that failures are reported. Numeric features come after them.
_CATEGORY_COLUMNS = ("carrier", "origin", "dest", "dofw")


def with_rejection_reason(
    flights: DataFrame,
    categories: Categories | CategoryIndex | None = None,
    need_delay: bool = False,
) -> DataFrame:
    """Add each flight's first rejection `reason` and the `bad_feature` that caused it.

    The reasons are `unreadable` (every field is null), `missing_feature`, `unknown_category`
    (only with `categories`) and `bad_delay` (only with `need_delay`). Both columns are null for
    valid flights. When passing a `CategoryIndex`, attach it to the flights first.
    """
    category_checks = (
        {name: categories.knows(name) for name in _CATEGORY_COLUMNS}
        if categories
        else {}
    )
    failures = {
        "_missing": _first_missing_feature(),
        "_unknown": _first_failed_check(category_checks),
    }
    reason = (
        when(is_all_null(FLIGHT_SCHEMA), "unreadable")
        .when(isnotnull("_missing"), "missing_feature")
        .when(isnotnull("_unknown"), "unknown_category")
    )
    if need_delay:
        reason = reason.when(delay_class().isNull(), "bad_delay")
    return (
        flights.withColumns(failures)
        .withColumn("reason", reason)
        .withColumn(
            "bad_feature", when(col("reason") != "unreadable", coalesce(*failures))
        )
        .drop(*failures)
    )


def set_aside(
    flights: DataFrame,
    categories: Categories | CategoryIndex | None,
    path: str,
    need_delay: bool = False,
) -> dict[str, int]:
    """Quarantine rejected flights in a new directory and return their counts by reason.

    See `with_rejection_reason` for the validation rules.
    """
    rejected_df = with_rejection_reason(flights, categories, need_delay).where(
        "reason IS NOT NULL"
    )
    metrics = {
        reason: count_if(col("reason") == reason) for reason in REJECTION_REASONS
    }
    rejected_df, observation = observe_metrics(rejected_df, **metrics)
    rejected_df.write.parquet(path, mode="errorifexists")
    counts = {
        reason: n
        for reason, n in observation.get.items()
        if reason in REJECTION_REASONS
    }
    log.info("set aside %d flights in %s: %s", sum(counts.values()), path, counts)
    return counts


@built_once
def _first_missing_feature() -> Column:
    features = _CATEGORY_COLUMNS + NUMERIC_FEATURES
    return _first_failed_check(
        {name: is_present(FLIGHT_SCHEMA[name]) for name in features}
    )


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failed check, or null if none fails."""
    return coalesce(*(when(~check, name) for name, check in checks.items()), lit(None))
