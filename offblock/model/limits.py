"""Size limit for models, which, unlike the flight data, must fit in driver memory."""

from pyspark.sql import DataFrame, Row

# Session config key for the maximum size of a model, applied separately to nodes and categories.
MODEL_ROWS_SETTING = "spark.offblock.maxModelRows"
DEFAULT_MODEL_ROWS = 1_000_000


def collect_model_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect all rows of a model component, raising rather than truncating above the limit."""
    limit = int(df.sparkSession.conf.get(MODEL_ROWS_SETTING, str(DEFAULT_MODEL_ROWS)))
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"there are more than {limit} {description}; see {MODEL_ROWS_SETTING}"
        )
    return rows
