"""Departure delay queries by time, airport, route and carrier."""

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.flights import delay_class
from offblock.operators import reports, rollups
from offblock.plans import shared_sql as sql
from offblock.plans.preparation import clean_whole_network
from offblock.sources.tables import read_table


def _read_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_flights")


def _delayed_by_sql(group_cols: str) -> str:
    return f"""
        SELECT {group_cols}, {sql.LABEL} AS delayed, count(*) AS n
        FROM train_flights WHERE {sql.LABEL} = 1 GROUP BY ALL"""


def flag_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `label` to the training flights and drop the arrival delay to avoid target leakage."""
    return (
        _read_training_flights(spark, data_dir)
        .withColumn("label", delay_class())
        .drop("arrdelay")
    )


FLAG_DELAYED_FLIGHTS_SQL = (
    f"SELECT * EXCLUDE (arrdelay), {sql.LABEL} AS label FROM train_flights"
)


def avg_delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average departure delay per day of the week, in descending order."""
    return reports.average_delay(_read_training_flights(spark, data_dir), "dofw")


AVG_DELAY_BY_WEEKDAY_SQL = """
    SELECT dofw, avg(depdelay) FILTER (NOT isnan(depdelay)) AS avgdelay
    FROM train_flights GROUP BY dofw"""


def long_delays_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origins by the number of departures delayed by more than 40 minutes."""
    return reports.long_delay_ranking(_read_training_flights(spark, data_dir), "origin")


LONG_DELAYS_BY_ORIGIN_SQL = """
    SELECT origin, count(*) AS n
    FROM train_flights WHERE depdelay > 40 AND NOT isnan(depdelay) GROUP BY origin"""


def delay_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training flights per delay class."""
    return reports.class_balance(_read_training_flights(spark, data_dir))


DELAY_CLASS_COUNTS_SQL = f"""
    SELECT {sql.LABEL} AS delayed, count(*) AS n FROM train_flights GROUP BY ALL"""


def delay_classes_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time departures per origin."""
    return reports.class_counts(_read_training_flights(spark, data_dir), "origin")


DELAY_CLASSES_BY_ORIGIN_SQL = f"""
    SELECT origin, {sql.LABEL} AS delayed, count({sql.LABEL}) AS n
    FROM train_flights GROUP BY ALL"""


def delayed_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights per destination."""
    return reports.delayed_counts(_read_training_flights(spark, data_dir), "dest")


DELAYED_BY_DEST_SQL = _delayed_by_sql("dest")


def delayed_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights per route, treating each direction separately."""
    return reports.delayed_counts(
        _read_training_flights(spark, data_dir), "origin", "dest"
    )


DELAYED_BY_ROUTE_SQL = _delayed_by_sql("origin, dest")


def delayed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights per day of the week (Monday = 1)."""
    return reports.delayed_counts(_read_training_flights(spark, data_dir), "dofw")


DELAYED_BY_WEEKDAY_SQL = _delayed_by_sql("dofw")


def delayed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights per scheduled departure hour (0 to 24)."""
    return reports.delayed_counts(_read_training_flights(spark, data_dir), "crsdephour")


DELAYED_BY_HOUR_SQL = _delayed_by_sql("crsdephour")


def delayed_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed flights per carrier."""
    return reports.delayed_counts(_read_training_flights(spark, data_dir), "carrier")


DELAYED_BY_CARRIER_SQL = _delayed_by_sql("carrier")


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 routes with the most delayed flights across the whole network."""
    return reports.top_delayed_groups(
        clean_whole_network(spark, data_dir), "origin", "dest"
    )


TOP_DELAYED_ROUTES_SQL = f"""
    SELECT origin, dest, count(*) AS n
    FROM ontime_flights WHERE NOT {sql.INCOMPLETE} AND dep_delay_new >= 40
    GROUP BY ALL ORDER BY n DESC, origin, dest LIMIT 20"""


def network_delay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide delay counts, rates and averages for all six dimensions."""
    metrics = rollups.delay_reports(clean_whole_network(spark, data_dir))
    return metrics.drop("on_time_flights", "long_delays")


NETWORK_DELAY_REPORTS_SQL = f"""
    SELECT report, group_value, count(*) AS flights,
        count(*) FILTER (depdelay >= 40) AS delayed_flights,
        count(*) FILTER (depdelay >= 40) / count(*) AS delay_rate, avg(depdelay) AS avgdelay
    FROM (
        SELECT depdelay,
            unnest(['origin', 'dest', 'route', 'carrier', 'weekday', 'hour']) AS report,
            unnest([origin, dest, origin || '-' || dest, carrier,
                CAST(dofw AS VARCHAR), CAST(crsdephour AS VARCHAR)]) AS group_value
        FROM {sql.cleaned("ontime_flights")}
    )
    GROUP BY report, group_value"""
