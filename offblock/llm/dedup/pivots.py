"""Hamming distance search over 64-bit fingerprints using pivot distance tables.

Each fingerprint gets a vector of distances to fixed reference fingerprints, the pivots. By the
triangle inequality, the largest coordinate difference between two vectors is a lower bound on the
Hamming distance. Pairs whose bound exceeds the threshold are pruned, and the remaining candidates
are verified.

A single table of all fingerprints would not fit in a task, so there is one per *bucket* (or cell):
the fingerprints that agree on the bits of a mask. The masks guarantee that every matching pair
shares a bucket, and oversized buckets are split recursively. The search is exact, and no task holds
more than `cell_limit` fingerprints from one bucket.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    getbit,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from offblock.functions.columns import alias_columns
from offblock.llm.arrays import segment_ids
from offblock.llm.dedup.components import EDGE_SCHEMA, UnionFind, build_star_edges
from offblock.llm.tasks import map_rows
from offblock.operators.joins import KeyBloomFilter, salted_lookup_join, single_bit
from offblock.sources.tables import checkpoint_dataframe

BITS = 64
MAX_BUCKET_SIZE = 2048

# Rows of a Hadamard matrix. Any two differ in half their bits, so their distances are uncorrelated.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() % 2) << bit for bit in range(BITS))
        for row in range(32)
    ],
    np.uint64,
)

# Masks use enough bits that a bucket holds at most roughly this many unrelated fingerprints.
COLLISIONS_PER_BUCKET = 64

# A slice's pivot tables are four times its size and should fit in the CPU cache.
SEARCH_BYTES = 2**18


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that transitively connect all fingerprints within `max_distance` bits.

    `fingerprints` must have one column of distinct longs, and is scanned several times. A bucket of
    n fingerprints produces fewer than n edges, regardless of how many pairs match.
    """
    if not 0 <= max_distance < math.log2(cell_limit):
        raise ValueError(
            "the distance must be at least 0, and 2**distance below the cell limit"
        )
    masks = covering_masks(max_distance, fingerprints.count())
    members = fingerprints.toDF("fingerprint").withColumn(
        "mask", explode(lit(np.array(masks, np.uint64).view(np.int64)))
    )
    buckets = reduce(
        DataFrame.union, _split_large_buckets(members, max_distance, cell_limit)
    )
    return map_rows(
        buckets,
        partial(_search_buckets, max_distance=max_distance),
        EDGE_SCHEMA,
        SEARCH_BYTES,
    )


def covering_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return masks such that any pair within `max_distance` agrees on all bits of at least one.

    Bits are assigned to blocks round-robin. A matching pair differs in at most `max_distance`
    blocks, so there is one mask for each combination of the remaining blocks. More blocks mean more
    masks but smaller buckets.
    """
    required_bits = math.log2(max(num_fingerprints / COLLISIONS_PER_BUCKET, 1))
    num_blocks = max(
        max_distance + 1, math.ceil(BITS * max_distance / (BITS - required_bits))
    )
    blocks = [
        sum(1 << bit for bit in range(start, BITS, num_blocks))
        for start in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances to all pivots, with one row per fingerprint."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)


def _split_large_buckets(
    members: DataFrame, max_distance: int, max_size: int
) -> Iterator[DataFrame]:
    """Split buckets into rows of 2 to `max_size` `fingerprints`, preserving all matching pairs."""
    bucket_key = struct("mask", "value")
    while True:
        members = members.withColumn(
            "value", col("fingerprint").bitwiseAND(col("mask"))
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = members.groupBy("mask", "value").agg(
            *alias_columns(size=count("*"), varying=varying_bits)
        )
        refined_masks = _refine_masks(col("varying"), max_distance + 1).alias("finer")
        oversized = checkpoint_dataframe(
            bucket_stats.where(col("size") > max_size).select(
                "mask", "value", refined_masks
            )
        )
        if oversized.isEmpty():
            yield _group_into_buckets(members)
            return
        candidates, within_limit = KeyBloomFilter(oversized, bucket_key).split(
            members, bucket_key
        )
        candidates = salted_lookup_join(
            candidates, oversized, "mask", "value", how="left"
        )
        yield _group_into_buckets(
            within_limit.unionByName(candidates.where(isnull("finer")).drop("finer"))
        )
        members = checkpoint_dataframe(
            candidates.select("fingerprint", explode("finer").alias("mask")).distinct()
        )


def _refine_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Return masks that each add one block of varying bits; a matching pair agrees on some block."""
    all_positions = sequence(lit(0), lit(BITS - 1))
    positions = F.filter(all_positions, lambda pos: getbit(varying_bits, pos) == 1)

    def build_mask(block: Column) -> Column:
        block_positions = F.filter(
            positions, lambda _, index: index % num_blocks == block
        )
        constant_bits = bitwise_not(varying_bits)
        return aggregate(
            block_positions,
            constant_bits,
            lambda acc, pos: acc.bitwiseOR(single_bit(pos)),
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _group_into_buckets(members: DataFrame) -> DataFrame:
    fingerprints = collect_list("fingerprint").alias("fingerprints")
    buckets = members.groupBy("mask", "value").agg(fingerprints)
    return buckets.where(size("fingerprints") > 1).select("fingerprints")


def _search_buckets(cells: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find near-duplicate edges in a batch of buckets, scanning by distance to the first pivot."""
    buckets = cells["fingerprints"]
    fingerprints = buckets.flatten().to_numpy().view(np.uint64)
    table = compute_pivot_distances(fingerprints)
    sort_keys = (
        segment_ids(pc.list_value_length(buckets).to_numpy()) * 2 * BITS + table[:, 0]
    )
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    table = table[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

    union_find = UnionFind(len(fingerprints))
    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        unmerged = rows[union_find.roots[rows] != union_find.roots[rows + offset]]
        candidates = unmerged[
            np.abs(table[unmerged] - table[unmerged + offset]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        union_find.unite(matches, matches + offset)
        offset += 1
    nodes = fingerprints.view(np.int64)
    return build_star_edges(nodes, nodes[union_find.roots])
