"""Exact deduplication using a 128-bit content hash, verified by byte comparison.

The first pass shuffles only hashes. Candidate duplicates are then grouped by their full content,
so a hash collision never merges different texts. Duplicates are combined map-side before any
shuffle, regardless of group size.

Each group keeps the text with the most code points before normalisation, with ties broken by the
smallest id. Null text is treated as empty, null ids sort last, and identical rows are reduced to
one. Empty input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from offblock.functions.columns import alias_columns
from offblock.llm.text import first_row, id_sort_key, null_to_empty, without_whitespace
from offblock.operators.joins import KeyBloomFilter, salted_lookup_join
from offblock.sources.tables import checkpoint_dataframe

TextFunction = Callable[[Column], Column]


def md5_digest(content: Column) -> Column:
    """Return the 128-bit MD5 digest as 16 bytes."""
    return unhex(md5(content))


def duplicate_groups(
    documents: DataFrame,
    normalise: TextFunction = without_whitespace,
    digest: TextFunction = md5_digest,
) -> DataFrame:
    """Return `doc_id`, the group's `keep_id` and `group_size`, `kept` and `text_sha256` per row.

    Texts are compared after applying `normalise`. `text_sha256` is the hash of the normalised text
    and identifies the group.
    """
    hashed = _add_content_digests(documents, normalise, digest)
    group_key = sha2("content", 256).alias("text_sha256")
    row_id = monotonically_increasing_id().alias("serial")
    hash_index = checkpoint_dataframe(
        hashed.select("digest", "rank", group_key, row_id)
    )
    duplicate_filter = _build_duplicate_filter(hash_index)
    candidate_index, unique_index = duplicate_filter.split(hash_index, col("digest"))
    candidates, _ = duplicate_filter.split(hashed, col("digest"))

    groups = (
        candidates.groupBy("digest", "content")
        .agg(*alias_columns(best=F.min("rank"), group_size=count("*")))
        .select(group_key, col("best.doc.id").alias("keep_id"), "group_size")
    )
    canonical_ids = candidate_index.groupBy("text_sha256").agg(
        min_by("serial", struct("rank", "serial")).alias("keep_serial")
    )
    grouped = salted_lookup_join(
        candidate_index, groups.join(canonical_ids, "text_sha256"), "text_sha256"
    )
    doc_id = col("rank.doc.id")
    singletons = unique_index.withColumns(
        {"keep_id": doc_id, "group_size": lit(1), "keep_serial": col("serial")}
    )
    return grouped.unionByName(singletons).select(
        doc_id.alias("doc_id"),
        "keep_id",
        "group_size",
        (col("serial") == col("keep_serial")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: TextFunction = without_whitespace,
    digest: TextFunction = md5_digest,
) -> DataFrame:
    """Deduplicate by normalised text, keeping all columns. Known-unique rows are not shuffled."""
    hashed = _add_content_digests(documents, normalise, digest)
    candidates, unique_rows = _build_duplicate_filter(hashed).split(
        hashed, col("digest")
    )
    canonical_rows = candidates.groupBy("digest", "content").agg(
        first_row(col("row"), col("rank")).alias("row")
    )
    return unique_rows.select("row.*").union(canonical_rows.select("row.*"))


def _add_content_digests(
    documents: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    """Return each input `row` as a struct, with its normalised `content`, `digest` and `rank`."""
    rank = struct(*alias_columns(shortness=-length(null_to_empty()), doc=id_sort_key()))
    normalised = documents.select(
        *alias_columns(row=struct("*"), content=normalise(null_to_empty()), rank=rank)
    )
    return normalised.withColumn("digest", digest(col("content")))


def _build_duplicate_filter(df: DataFrame) -> KeyBloomFilter:
    duplicate_digests = (
        df.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    return KeyBloomFilter(checkpoint_dataframe(duplicate_digests), col("digest"))
