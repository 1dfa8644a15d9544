"""Readers and writers for Parquet tables, and streaming file sources."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.actions import observe_metrics, run_concurrently
from offblock.functions.draws import with_parquet_row_key
from offblock.schemas import (
    FLIGHT_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
    TEXT,
    conform_to_schema,
    build_schema,
)
from offblock.sources.folders import StagingDir, exists, is_file, shared_folder

# Schemas of the tables in a data directory. Each table is stored as `<name>.parquet`.
TABLE_SCHEMAS = {
    "ontime_flights": RAW_SCHEMA,
    "ontime_lines": LINE_SCHEMA,
    "cleaned_lines": LINE_SCHEMA,
    "flight_lines": build_schema(*LINE_SCHEMA, file_set=TEXT),
    "train_flights": FLIGHT_SCHEMA,
    "test_flights": FLIGHT_SCHEMA,
    "flight_messages": MESSAGE_SCHEMA,
    "scored_messages": MESSAGE_SCHEMA,
}

# Limit micro-batch input per core so that a backlog is processed in restartable increments.
BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether `path` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_with_row_key(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table with a row key that makes sampling reproducible on any cluster."""
    return with_parquet_row_key(read_table(spark, data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and conform it to `schema`. Fails if a column is missing."""
    return conform_to_schema(spark.read.parquet(path), schema)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.load(path, "parquet", schema, **options)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(rows: DataFrame, path: str, **metrics: Column) -> dict[str, int]:
    """Write `rows` to a new Parquet directory; return the row count and `metrics` (0 if null)."""
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.parquet(path)
    return {name: value or 0 for name, value in observation.get.items()}


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def scratch_tables(*tables: DataFrame) -> Iterator[list[DataFrame]]:
    """Materialize each DataFrame as a temporary table in the shared directory, deleted on exit."""
    spark = tables[0].sparkSession
    with StagingDir(spark, shared_folder(spark)) as staging_dir:
        write_tasks = [
            partial(write_table, df, f"{staging_dir.path}/{i}")
            for i, df in enumerate(tables)
        ]
        yield run_concurrently(spark, write_tasks)


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream existing and new files at `path`, reading each once regardless of its age."""
    if is_file(spark, path):
        # The streaming file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {
        "maxBytesPerTrigger": str(max_batch_bytes),
        "maxFileAge": "36500d",
    } | options
    return spark.readStream.load(path, file_format, schema, **options)
