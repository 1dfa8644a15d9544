"""SimHash near-duplicate detection. Groups are connected components of similar fingerprints.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Null texts and
texts without words have fingerprint 0 and are matched like any other. Identical rows belong to the
same group. Null ids sort last, so `component_id` is null only if every id in the group is null.
Empty input produces an empty result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from offblock.functions.columns import alias_columns
from offblock.llm.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
    split_words,
)
from offblock.llm.dedup.components import connected_components
from offblock.llm.dedup.pivots import BITS, find_near_duplicate_edges
from offblock.llm.tasks import map_column
from offblock.llm.text import first_row, id_sort_key, null_to_empty
from offblock.operators.joins import KeyBloomFilter, salted_lookup_join
from offblock.sources.tables import checkpoint_dataframe

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# A slice's hashes are scanned once per bit and should fit in the CPU cache.
HASH_SLICE_BYTES = 2**19


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long: the bits set in over half of the text's XXH64 shingle hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased; every occurrence counts.
    A text shorter than `shingle_words` forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words)))

    return map_column(
        null_to_empty(text), compute_fingerprints, "long", HASH_SLICE_BYTES
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` (the group's min id) and `group_size` per row."""
    return _assign_groups(documents, shingle_words, max_distance).select(
        col("key.doc.id").alias("doc_id"),
        "fingerprint",
        col("leader.doc.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
    key = col("key")
    memberships = _assign_groups(documents, shingle_words, max_distance)
    duplicate_keys = checkpoint_dataframe(
        memberships.where(col("group_size") > 1).select(
            key, (key != col("leader")).alias("goes")
        )
    )
    rows = documents.select(*alias_columns(key=_row_key(), row=struct("*")))
    candidates, unique_rows = KeyBloomFilter(duplicate_keys, key).split(rows, key)
    canonical_rows = (
        candidates.groupBy(key)
        .agg(first_row(col("row")).alias("row"))
        .join(duplicate_keys.where("goes").distinct(), "key", "left_anti")
    )
    return unique_rows.select("row.*").union(canonical_rows.select("row.*"))


def _row_key() -> Column:
    """Return a key that sorts by id and distinguishes different texts with the same id."""
    return struct(
        *alias_columns(doc=id_sort_key(), text_hash=xxhash64(null_to_empty()))
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `key`, `fingerprint`, `leader` (the group's min key) and `group_size` per row."""
    fingerprint = simhash(col("text"), shingle_words)
    rows = checkpoint_dataframe(
        documents.select(*alias_columns(key=_row_key(), fingerprint=fingerprint))
    )
    fingerprint_stats = checkpoint_dataframe(
        rows.groupBy("fingerprint").agg(
            *alias_columns(first=F.min("key"), size=count("*"))
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprint_stats.select("fingerprint"), max_distance)
    )
    with_roots = fingerprint_stats.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = checkpoint_dataframe(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        *alias_columns(leader=F.min("first"), group_size=F.sum("size"))
    )
    group_lookup = salted_lookup_join(
        with_roots.select("fingerprint", "root"), groups, "root"
    )
    return salted_lookup_join(rows, group_lookup.drop("root"), "fingerprint")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count of each text."""
    words = split_words(pc.ascii_lower(texts))
    padded_words = pc.binary_join_element_wise(
        words.distinct.cast(pa.binary()), b"", b" "
    )
    data, offsets = get_string_buffers(padded_words.take(words.indices))
    widths = np.minimum(words.per_text, shingle_words)
    counts = words.per_text - np.maximum(widths - 1, 0)
    first_word_indices = np.repeat(
        lengths_to_offsets(words.per_text)[:-1], counts
    ) + segment_positions(counts)
    starts = offsets[first_word_indices]
    ends = offsets[first_word_indices + np.repeat(widths, counts)] - 1
    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = [xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans]
    return np.array(hashes, np.uint64).view(np.int64), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(BITS):
        votes = segment_sums((hashes >> bit) & 1, counts)
        fingerprints |= (2 * votes > counts).astype(np.int64) << bit
    return fingerprints
