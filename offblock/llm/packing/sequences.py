"""Split documents into pieces, assign the pieces to sequences, and assemble the sequences.

The corpus is packed globally, so no space is wasted at partition boundaries. Only the histogram of
piece lengths is collected to the driver, and only the plan is broadcast back.

A null or empty text yields one piece containing just the end id. Every row is packed, even if its
id is null or duplicated. Pieces of equal length are assigned in an order determined by their ids,
independent of partitioning. Empty input produces an empty result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from offblock.functions.columns import alias_columns
from offblock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from offblock.llm.bpe.tokenizer import Tokenizer
from offblock.llm.packing.best_fit import Placement, best_fit_decreasing
from offblock.llm.tasks import map_rows
from offblock.llm.text import to_valid_utf8
from offblock.sources.folders import new_work_dir_path
from offblock.sources.tables import create_small_dataframe, write_table

SEQUENCE_LENGTH = 1024
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLAN_SCHEMA = StructType([StructField(name, LongType()) for name in Placement._fields])

# Salt buckets per length when numbering pieces. Mitigates skew, since most pieces may be
# full-length.
NUM_SALTS = 1024


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces of up to `capacity` tokens.

    Only a document's first piece may be shorter than `capacity`. Each row has `doc_id`, a 0-based
    `piece` index, its token offset `start`, its `length`, and its `ids` as little-endian uint32.
    """
    if capacity < 1 or end_id not in range(tokenizer.size):
        raise ValueError(
            "the capacity must be positive, and the end id one of the tokenizer's"
        )

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = tokenizer.codec.encode(batch["text"])
        doc_sizes = pc.list_value_length(encoded).to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy().view(np.uint32), np.cumsum(doc_sizes), end_id
        )
        piece_counts = doc_sizes // capacity + 1
        doc_indices = segment_ids(piece_counts)
        piece_indices = segment_positions(piece_counts)
        ends = (doc_sizes % capacity + 1)[doc_indices] + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        data = ids.astype(ID_TYPE, copy=False)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    data, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }
        )

    texts = documents.select(
        *alias_columns(doc_id=col("doc_id").cast("long"), text=to_valid_utf8())
    )
    return map_rows(texts, chunk_batch, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` using best-fit decreasing.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. It is materialised
    once in the shared work directory. All input columns are preserved, except that existing
    `sequence_id` and `offset` columns are replaced.
    """
    spark = pieces.sparkSession
    staged = write_table(
        pieces.drop("sequence_id", "offset"), new_work_dir_path(spark, "pieces")
    )
    length_counts = dict(staged.groupBy("length").count().limit(capacity + 1).collect())
    plan = create_small_dataframe(
        spark, best_fit_decreasing(length_counts, capacity), PLAN_SCHEMA
    )

    item_idx = col("number") - col("first_item")
    bin_offset = call_function("div", item_idx, col("per_bin"))
    return (
        _numbered(staged)
        .join(broadcast(plan), "length")
        .where((item_idx >= 0) & (item_idx < col("items")))
        .select(
            "row.*",
            (col("first_bin") + bin_offset).alias("sequence_id"),
            (col("first_offset") + item_idx % col("per_bin") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with unpadded `ids` and piece `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            *alias_columns(doc_ids=col("parts.doc_id"), offsets=col("parts.offset")),
        )
    )


def _numbered(pieces: DataFrame) -> DataFrame:
    """Return each piece as a `row` struct with its `length` and 0-based `number` per length."""
    salt = pmod(xxhash64("doc_id", "piece"), lit(NUM_SALTS))
    salted = pieces.select("length", *alias_columns(salt=salt, row=struct("*")))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets = salted.groupBy("length", "salt").count()
    buckets = buckets.select(
        "length", "salt", (running_count - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    number = col("before") + row_number().over(bucket_window) - 1
    return salted.join(buckets, ["length", "salt"]).select(
        "row", "length", number.alias("number")
    )
