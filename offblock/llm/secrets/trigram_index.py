"""An inverted index from trigrams to documents, and Boolean queries over it.

Posting lists are split into segments of 64 consecutive ids, each stored as one bitmap. This spreads
the list of a very common trigram across all tasks, and turns intersection and union into bitwise
operations. Rows with the same id share their postings, and a null id is treated as 0; both can
cause false positives but never false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
)

from offblock.functions.columns import alias_columns
from offblock.llm.secrets.trigram_query import Query
from offblock.llm.text import null_to_empty
from offblock.operators.joins import single_bit

SEGMENT_BITS = 6


def doc_id_to_slot(doc_id: Column) -> Column:
    """Convert a document id to its key in the index, mapping null to 0."""
    return coalesce(doc_id.cast("long"), lit(0))


def build_index(documents: DataFrame) -> DataFrame:
    """Build an index of `trigram` (three bytes of lowercase text), `segment` and `members` bitmap.

    Persist the index to run many patterns against one corpus. If it is queried directly, Spark
    pushes the trigram filter below the shuffle, so only the postings the queries need are built.
    """
    texts = documents.select(
        *alias_columns(
            slot=doc_id_to_slot(col("doc_id")),
            data=lower(null_to_empty()).cast("binary"),
        )
    )
    starts = sequence(lit(1), greatest(length("data") - 2, lit(1)))
    trigram = substring("data", col("start"), 3).cast("string")
    return (
        texts.withColumn("start", explode(starts))
        .groupBy(
            *alias_columns(trigram=trigram, segment=shiftright("slot", SEGMENT_BITS))
        )
        .agg(bit_or(single_bit(col("slot"))).alias("members"))
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each matching `slot`, with the indices of the `queries` it satisfies in `meets`.

    Every query must contain a trigram; the index cannot evaluate a match-all query.
    """
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "members")))
    bitmaps = array(*(_evaluate_query(query, col("postings")) for query in queries))
    segments = (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(postings.alias("postings"))
        .select(
            "segment", posexplode(bitmaps.cast("array<long>")).alias("query", "members")
        )
        .where(col("members") != 0)
    )
    bit_positions = sequence(lit(0), lit(2**SEGMENT_BITS - 1))
    return (
        segments.withColumn("place", explode(bit_positions))
        .where(getbit("members", "place") == 1)
        .groupBy((shiftleft("segment", SEGMENT_BITS) + col("place")).alias("slot"))
        .agg(collect_list("query").alias("meets"))
    )


def _evaluate_query(query: Query | str, postings: Column) -> Column:
    """Return the bitmap of the documents in a segment that match the query."""
    if isinstance(query, str):
        return coalesce(postings[query], lit(0))
    bitmaps = [_evaluate_query(term, postings) for term in query.terms]
    if query.needs_all:
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)
