"""Data quality queries that show where and why flight records are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.operators import quality
from offblock.plans import shared_sql as sql
from offblock.sources.ontime_csv import read_ontime
from offblock.sources.tables import read_table, table_path


def cleaning_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV records at each cleaning stage: raw, complete and retained."""
    return quality.funnel_counts(
        read_ontime(spark, table_path(data_dir, "ontime_lines"))
    )


CLEANING_FUNNEL_COUNTS_SQL = f"""
    SELECT count(*) AS raw_rows, count(*) FILTER (NOT {sql.INCOMPLETE}) AS complete_rows,
        count(*) FILTER (NOT {sql.INCOMPLETE} AND {sql.IN_SCOPE}) AS kept_rows
    FROM {sql.CSV_REPORTS}"""


def cleaning_losses_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped flights per origin and cleaning rule, which helps detect mistyped codes."""
    return quality.count_dropped_by_origin(
        read_table(spark, data_dir, "ontime_flights")
    )


CLEANING_LOSSES_BY_ORIGIN_SQL = f"""
    SELECT origin, count(*) AS raw_rows, count(*) FILTER (stage = 1) AS incomplete,
        count(*) FILTER (stage = 2) AS other_origin, count(*) FILTER (stage = 3) AS other_dest,
        count(*) FILTER (stage = 4) AS other_carrier, count(*) FILTER (stage = 5) AS kept
    FROM (
        SELECT origin, CASE WHEN {sql.INCOMPLETE} THEN 1
            WHEN origin NOT IN {sql.AIRPORT_LIST} THEN 2 WHEN dest NOT IN {sql.AIRPORT_LIST} THEN 3
            WHEN carrier NOT IN {sql.CARRIER_LIST} THEN 4 ELSE 5 END AS stage
        FROM ontime_flights
    )
    GROUP BY origin"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column, and the records where only that column is missing."""
    return quality.count_missing_values(read_table(spark, data_dir, "ontime_flights"))


_MISSING_COUNT_EXPR = " + ".join(
    f"CAST({missing} AS INTEGER)" for missing in sql.MISSING_PREDICATES.values()
)
MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({missing}) AS missing,
        count(*) FILTER ({missing} AND {_MISSING_COUNT_EXPR} = 1) AS only_missing, count(*) AS total_rows
    FROM ontime_flights""" for name, missing in sql.MISSING_PREDICATES.items()
)


def repeated_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight IDs. `versions` is 1 for exact duplicates and higher for conflicts."""
    return quality.find_duplicate_ids(read_table(spark, data_dir, "ontime_flights"))


REPEATED_FLIGHT_IDS_SQL = """
    SELECT array_to_string([
            coalesce(piece, 'null')
            FOR piece IN [carrier, strftime(fl_date, '%Y-%m-%d'), origin, dest, fl_num]
        ], '_') AS _id,
        count(*) AS copies, count(DISTINCT report) AS versions
    FROM ontime_flights AS report GROUP BY 1 HAVING count(*) > 1"""


def model_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable and unusable flights in the training and test sets."""

    def get_counts(dataset: str) -> DataFrame:
        flights = read_table(spark, data_dir, f"{dataset}_flights")
        return quality.completeness_counts(flights).select(
            lit(dataset).alias("dataset"), "*"
        )

    return get_counts("train").union(get_counts("test"))


MODEL_INPUT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS total_rows,
        count(*) FILTER ({sql.MISSING_FEATURE}) AS missing_feature,
        count(*) FILTER (NOT {sql.MISSING_FEATURE} AND {sql.LABEL} IS NULL) AS bad_delay,
        count(*) FILTER (NOT {sql.MISSING_FEATURE} AND {sql.LABEL} IS NOT NULL) AS usable
    FROM {dataset}_flights""" for dataset in ("train", "test")
)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test set categories that are absent from the training set and cannot be encoded."""
    train_df = read_table(spark, data_dir, "train_flights")
    return quality.find_unseen_categories(
        read_table(spark, data_dir, "test_flights"), train_df
    )


UNSEEN_CATEGORIES_SQL = f"""
    SELECT * FROM {sql.category_counts("test_flights")}
    ANTI JOIN {sql.category_counts("train_flights")} USING (feature, category)"""
