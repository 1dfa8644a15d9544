"""Category indexes, one-hot encodings and feature vectors as plain DataFrame columns."""

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.flights import delay_class
from offblock.model.categories import CategoryIndex, build_category_index
from offblock.model.encoding import with_feature_array, with_one_hot
from offblock.model.screening import set_aside
from offblock.plans import shared_sql as sql
from offblock.sources.folders import new_work_dir_path
from offblock.sources.tables import read_table


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the carriers, airports and weekdays in the training set by descending frequency."""
    return build_category_index(read_table(spark, data_dir, "train_flights")).table


CATEGORY_INDEXES_SQL = f"""
    SELECT *, CAST(
        row_number() OVER (PARTITION BY feature ORDER BY flights DESC, category) - 1 AS INTEGER
    ) AS category_index
    FROM {sql.category_counts("train_flights")}"""


def _encoded_sql(table: str) -> str:
    return f"""(
        WITH slots AS (
            SELECT feature, category,
                [CAST(slot = category_index AS DOUBLE) FOR slot IN range(size - 1)] AS enc
            FROM (
                SELECT *, count(*) OVER (PARTITION BY feature) AS size FROM ({CATEGORY_INDEXES_SQL})
            )
        )
        SELECT f.*, c.enc AS carrier_enc, o.enc AS origin_enc, d.enc AS dest_enc, w.enc AS dofw_enc
        FROM {table} AS f
        JOIN slots AS c ON c.feature = 'carrier' AND c.category = carrier
        JOIN slots AS o ON o.feature = 'origin' AND o.category = origin
        JOIN slots AS d ON d.feature = 'dest' AND d.category = dest
        JOIN slots AS w ON w.feature = 'dofw' AND w.category = CAST(dofw AS VARCHAR)
    )"""


def _vectors_sql(table: str) -> str:
    return f"""
        SELECT _id, {sql.LABEL} AS label, carrier_enc || dest_enc || origin_enc || dofw_enc
            || [crsdephour, crselapsedtime, crsarrtime, crsdeptime, dist] AS features
        FROM {_encoded_sql(table)} WHERE NOT {sql.MISSING_FEATURE}"""


def _build_labelled_vectors(
    flights: DataFrame, category_index: CategoryIndex
) -> DataFrame:
    encoded = with_feature_array(flights, category_index)
    return encoded.select("_id", delay_class().alias("label"), "features")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the training flights that have all four categorical features."""
    flights = read_table(spark, data_dir, "train_flights")
    encoded = with_one_hot(flights, build_category_index(flights))
    return encoded.select("_id", "carrier_enc", "origin_enc", "dest_enc", "dofw_enc")


ONE_HOT_CATEGORIES_SQL = f"""
    SELECT _id, carrier_enc, origin_enc, dest_enc, dofw_enc FROM {_encoded_sql("train_flights")}"""


def training_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature vector of each training flight that has all nine features."""
    flights = read_table(spark, data_dir, "train_flights")
    return _build_labelled_vectors(flights, build_category_index(flights))


TRAINING_FEATURE_VECTORS_SQL = _vectors_sql("train_flights")


def holdout_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test flights with the training category index, quarantining unencodable rows."""
    index = build_category_index(read_table(spark, data_dir, "train_flights"))
    flights = read_table(spark, data_dir, "test_flights")
    set_aside(index.attach(flights), index, new_work_dir_path(spark, "unencodable"))
    return _build_labelled_vectors(flights, index)


HOLDOUT_FEATURE_VECTORS_SQL = _vectors_sql("test_flights")
