"""Deterministic per-row random values.

Each value is a hash of the row key, which is independent of partitioning and row order. Duplicate
rows have different keys and therefore get independent values. A retried task produces the same
values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from offblock.functions.columns import unique_column_name

ROW_KEY = "row_key"

# Maximum number of duplicates of a single row that one task expands.
COPIES_PER_TASK = 2**20

# A double represents integers of up to this many bits exactly.
_EXACT_BITS = 53


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add a row key hashed from the column values and duplicate index, unless one already exists.

    This shuffles the distinct rows. Keys assigned at read time avoid the shuffle.
    """
    if ROW_KEY in rows.columns:
        return rows
    count_col, start_col, index_col = (
        unique_column_name(rows, name) for name in ("copies", "first_copy", "copy")
    )
    counts_df = rows.groupBy(rows.columns).agg(count("*").alias(count_col))
    chunks_df = counts_df.withColumn(
        start_col, expr(f"explode(sequence(1, {count_col}, {COPIES_PER_TASK}))")
    )
    chunks_df = chunks_df.where(f"{start_col} = 1").union(
        chunks_df.where(f"{start_col} > 1").repartition(start_col)
    )
    end_index = least(col(start_col) + (COPIES_PER_TASK - 1), count_col)
    indexed_df = chunks_df.withColumn(
        index_col, explode(sequence(start_col, end_index))
    )
    # xxhash64 skips nulls, so (x, null) and (null, x) would collide without a null mask.
    null_mask = array(*map(isnull, rows.columns))
    return indexed_df.select(
        *rows.columns, xxhash64(*rows.columns, null_mask, index_col).alias(ROW_KEY)
    )


def with_line_key(lines_df: DataFrame) -> DataFrame:
    """Key the rows of a table of lines by their file and line number."""
    return lines_df.withColumn(ROW_KEY, xxhash64("file_name", "line_no"))


def with_parquet_row_key(table: DataFrame) -> DataFrame:
    """Add a row key hashed from the Parquet file name, file size and row index."""
    row_key = xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return table.withColumn(ROW_KEY, row_key)


def uniform(seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1). Different salts give independent values."""
    hash_value = xxhash64(lit(salt), lit(seed).cast("long"), ROW_KEY)
    return shiftrightunsigned(hash_value, 64 - _EXACT_BITS) / 2.0**_EXACT_BITS
