"""Data quality checks that explain why records are dropped between the raw data and the model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from offblock.functions.columns import alias_columns
from offblock.functions.flights import (
    delay_class,
    flight_id,
    has_all_features,
    is_present,
)
from offblock.operators.cleaning import (
    AIRPORTS,
    CARRIERS,
    Codes,
    cleaning_rules,
    funnel_aggregates,
)
from offblock.operators.joins import KeyBloomFilter
from offblock.operators.reports import category_counts
from offblock.schemas import RAW_SCHEMA


def funnel_counts(
    raw_df: DataFrame, airports: Codes = AIRPORTS, carriers: Codes = CARRIERS
) -> DataFrame:
    """Return one row counting all records, complete records, and records that pass cleaning."""
    return raw_df.agg(*alias_columns(**funnel_aggregates(airports, carriers)))


def count_dropped_by_origin(
    raw_df: DataFrame, airports: Codes = AIRPORTS, carriers: Codes = CARRIERS
) -> DataFrame:
    """Count kept and dropped records per origin, attributing each drop to the first failed rule."""
    rules = cleaning_rules(airports, carriers)
    first_failed_rule = coalesce(*(when(~rule, name) for name, rule in rules.items()))
    return (
        raw_df.select("origin", first_failed_rule.alias("loss"))
        .groupBy("origin")
        .agg(
            count("*").alias("raw_rows"),
            *(count_if(col("loss") == name).alias(name) for name in rules),
            count_if(isnull("loss")).alias("kept"),
        )
    )


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """For each raw column, count the records missing it and those missing only that column."""
    flags_df = raw_df.select([~is_present(field) for field in RAW_SCHEMA]).toDF(
        *RAW_SCHEMA.names
    )
    missing_flags = {name: flags_df[name] for name in RAW_SCHEMA.names}
    flags_df = flags_df.withColumn(
        "alone", sum(flag.cast("int") for flag in missing_flags.values()) == 1
    )
    only_one_missing = flags_df["alone"]
    total = count("*")
    column_stats = [
        struct(lit(name), count_if(flag), count_if(flag & only_one_missing), total)
        for name, flag in missing_flags.items()
    ]
    stats_df = flags_df.agg(array(column_stats).alias("figures")).select(
        inline("figures")
    )
    return stats_df.toDF("column_name", "missing", "only_missing", "total_rows")


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate flight IDs with total (`copies`) and distinct (`versions`) record counts.

    Duplicates are rare, so a first pass counts ID hashes and only candidate duplicates are
    shuffled as full rows. Every aggregation combines map-side before the shuffle, so a heavily
    duplicated ID does not cause skew.
    """
    id_hash = xxhash64(flight_id("fl_date", "fl_num"))
    duplicate_hashes_df = (
        raw_df.groupBy(id_hash.alias("id_hash")).count().where("count > 1")
    )
    candidates_df, _ = KeyBloomFilter(duplicate_hashes_df, col("id_hash")).split(
        raw_df, id_hash
    )
    return (
        candidates_df.groupBy(RAW_SCHEMA.names)
        .count()
        .groupBy(flight_id("fl_date", "fl_num").alias("_id"))
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .where("copies > 1")
    )


def completeness_counts(flights: DataFrame) -> DataFrame:
    """Return one row counting flights that lack a feature, lack a valid delay, or are usable."""
    checks_df = flights.select(
        *alias_columns(complete=has_all_features(), label=delay_class())
    )
    return checks_df.selectExpr(
        "count(*) AS total_rows",
        "count_if(NOT complete) AS missing_feature",
        "count_if(complete AND label IS NULL) AS bad_delay",
        "count_if(complete AND label IS NOT NULL) AS usable",
    )


def find_unseen_categories(flights: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return categories in `flights` but not in `training_df`. Only distinct values are joined."""
    return category_counts(flights).join(
        category_counts(training_df), ["feature", "category"], "anti"
    )
