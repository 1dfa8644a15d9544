"""Rollups that compute several reports as one table in a single scan.

One grouping set per report would update six or eight groups per row. Instead, rows are
pre-aggregated by route and by carrier and time, and all reports roll up from those two sets.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from offblock.functions.columns import built_once, alias_columns, sum_columns
from offblock.functions.flights import (
    DELAYED,
    ON_TIME,
    delay_class,
    is_delayed,
    is_long_delay,
    delay_or_null,
)

# The six report dimensions and their grouping columns.
DIMENSIONS = {
    "hour": ("crsdephour",),
    "origin": ("origin",),
    "dest": ("dest",),
    "route": ("origin", "dest"),
    "weekday": ("dofw",),
    "carrier": ("carrier",),
}

# The eight reports on scored messages. All group by prediction, and `origin_label` also by label.
MESSAGE_REPORTS = {"total": (), **DIMENSIONS, "origin_label": ("origin",)}
MESSAGE_REPORT_INPUTS = (
    "crsdephour",
    "origin",
    "dest",
    "dofw",
    "carrier",
    "label",
    "pred_dtree",
)

_ROUTE_COLUMNS = ("origin", "dest")
_SCHEDULE_COLUMNS = ("carrier", "dofw", "crsdephour")

# Builds a report's group key struct from its name and grouping columns.
GroupKeyBuilder = Callable[[str, tuple[str, ...]], Column]


def delay_reports(flights: DataFrame) -> DataFrame:
    """Compute delay counts, rates and averages per `report` and `group_value`."""
    aggregates = {
        "flights": count("*"),
        "delayed_flights": count_if(is_delayed()),
        "on_time_flights": count_if(delay_class() == ON_TIME),
        "long_delays": count_if(is_long_delay()),
        "minutes": F.sum(delay_or_null()),
        "timed_flights": count(delay_or_null()),
    }
    return _roll_up(
        flights, DIMENSIONS, _build_dimension_group_key, aggregates
    ).selectExpr(
        "* EXCEPT (minutes, timed_flights)",
        "delayed_flights / flights AS delay_rate",
        "try_divide(minutes, timed_flights) AS avgdelay",
    )


def prediction_reports(scored_df: DataFrame) -> DataFrame:
    """Count delayed and on-time predictions per `report` and `group_value`."""
    aggregates = {
        "flights": count("*"),
        "predicted_delayed": count_if(col("prediction") == DELAYED),
        "predicted_on_time": count_if(col("prediction") == ON_TIME),
    }
    return _roll_up(scored_df, DIMENSIONS, _build_dimension_group_key, aggregates)


def message_reports(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Build `MESSAGE_REPORTS` per `keys`, `report`, `group_1`, `group_2`, `label` and `pred_dtree`.

    `messages` counts a group's messages. `n` counts those with a prediction, except in `total`,
    where it counts all. `n_label` counts those with a label and is set only for `origin_label`.
    """
    aggregates = {"messages": count("*")}
    class_cols = ("label", "pred_dtree")
    return _roll_up(
        scored_df,
        MESSAGE_REPORTS,
        _build_message_group_key,
        aggregates,
        class_cols,
        keys,
    ).selectExpr(
        "*",
        "IF(report = 'total' OR pred_dtree IS NOT NULL, messages, 0) AS n",
        "CASE WHEN report = 'origin_label' THEN IF(label IS NULL, 0, messages) END AS n_label",
    )


def _roll_up(
    df: DataFrame,
    reports: Mapping[str, tuple[str, ...]],
    build_group_key: GroupKeyBuilder,
    aggregates: Mapping[str, Column],
    extra_group_cols: Sequence[str] = (),
    outer_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum `aggregates` by `outer_keys` and each report's key, which may use `extra_group_cols`."""
    extra_group_cols = [*outer_keys, *extra_group_cols]
    route_keys, schedule_keys = [], []
    for report, columns in reports.items():
        target_keys = (
            route_keys if set(columns) <= set(_ROUTE_COLUMNS) else schedule_keys
        )
        target_keys.append(build_group_key(report, columns))
    report_keys = when(grouping("origin") == 0, array(route_keys)).otherwise(
        array(schedule_keys)
    )

    grouping_sets = [
        [*_ROUTE_COLUMNS, *extra_group_cols],
        [*_SCHEDULE_COLUMNS, *extra_group_cols],
    ]
    grouped = df.groupingSets(
        grouping_sets, *_ROUTE_COLUMNS, *_SCHEDULE_COLUMNS, *extra_group_cols
    )
    subtotals_df = grouped.agg(*alias_columns(headings=report_keys, **aggregates))
    subtotals_df = subtotals_df.select(*outer_keys, inline("headings"), *aggregates)
    group_cols = [name for name in subtotals_df.columns if name not in aggregates]
    return subtotals_df.groupBy(group_cols).agg(*sum_columns(*aggregates))


@built_once
def _build_dimension_group_key(report: str, columns: tuple[str, ...]) -> Column:
    """Build the group key struct. Routes are formatted as `origin-dest`, or null if either is null."""
    group_value, *rest = _cast_to_strings(columns)
    for part in rest:
        group_value = concat(group_value, lit("-"), part)
    return struct(alias_columns(report=lit(report), group_value=group_value))


@built_once
def _build_message_group_key(report: str, columns: tuple[str, ...]) -> Column:
    null_string = lit(None).cast("string")
    group_1, group_2, *_ = *_cast_to_strings(columns), null_string, null_string
    label = col("label") if report == "origin_label" else lit(None).cast("double")
    keys = alias_columns(
        report=lit(report), group_1=group_1, group_2=group_2, label=label
    )
    return struct(*keys, "pred_dtree")


def _cast_to_strings(columns: Iterable[str]) -> list[Column]:
    return [col(name).cast("string") for name in columns]
