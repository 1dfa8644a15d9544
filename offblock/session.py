"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every Column makes building a query several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A cached batch is read twice and then unpersisted, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# By default, Spark splits a mid-sized scan into slightly more tasks than there are cores,
# leaving most cores idle during the last wave of tasks.
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
SCAN_TASKS_PER_CORE = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is left to `spark-submit`.

    The library works with any session: no result depends on these settings.
    """
    builder = SparkSession.builder.appName("offblock").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(SCAN_TASKS_SETTING, None) is None:
        num_cores = spark.sparkContext.defaultParallelism
        spark.conf.set(SCAN_TASKS_SETTING, SCAN_TASKS_PER_CORE * num_cores)
    return spark
