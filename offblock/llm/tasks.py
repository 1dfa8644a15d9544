"""Run vectorised functions inside Spark tasks on size-bounded slices of Arrow batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import offblock
from offblock.sources.folders import new_work_dir_path, write_file

# The vectorised functions need roughly 20x the size of their input text as working memory.
SLICE_BYTES = 4 * 2**20

# The JVM and the Python worker each hold several copies of a batch. Spark's default is 9x this.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 2**20


def iter_slices[T: (pa.Array, pa.RecordBatch)](
    batch: T, max_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Yield consecutive slices of at most `max_bytes`. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        step = math.ceil(len(batch) / math.ceil(1.1 * batch.nbytes / max_bytes))
        for start in range(0, len(batch), step):
            yield from iter_slices(batch.slice(start, step), max_bytes)
    elif len(batch):
        yield batch


def map_column(
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function`, which returns one value per row, to slices of `column`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _apply_in_slices(function, batches, max_bytes)

    _prepare_session(SparkSession.active())
    return arrow_udf(apply, result_type)(column)


def map_rows(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `function`, which returns any number of rows, to slices of `df`."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_in_slices(function, batches, max_bytes)

    _prepare_session(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _apply_in_slices[T: (pa.Array, pa.RecordBatch)](
    function: Callable[[T], T], batches: Iterator[T], max_bytes: int
) -> Iterator[T]:
    for batch in batches:
        yield from map(function, iter_slices(batch, max_bytes))
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship the package to the executors, unless it was loaded from a `--py-files` archive."""
    package = Path(offblock.__file__).parent
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_work_dir_path(spark, package.name)}.zip"
    write_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
