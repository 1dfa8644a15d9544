"""Count all n-grams in a corpus and write them to trie shards, scaling shard count with its size.

The first pass counts words and the second counts windows, both with map-side aggregation before the
shuffle. Only the lexicon and a histogram of word counts are collected to the driver.

Null text is treated as empty and consists of only the end token. Rows are not deduplicated. An
empty input produces a model with an empty vocabulary.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offblock.actions import dropping_shuffles
from offblock.llm.ngram.model import LanguageModel, ModelMetadata, shard_uri
from offblock.llm.ngram.routing import (
    BLOCK_BYTES,
    FAN_OUT,
    MESSAGE_SCHEMA,
    ShuffleStage,
)
from offblock.llm.ngram.storage import write_arrays
from offblock.llm.ngram.trie import build_trie, quantise
from offblock.llm.ngram.windows import (
    BEGIN,
    END,
    FIRST_WORD,
    MIN_RARE_CODE,
    Lexicon,
    distinct_windows,
    hash_words,
    pack_windows,
    unpack_windows,
    sliding_windows,
)
from offblock.llm.tasks import map_rows
from offblock.llm.text import null_to_empty
from offblock.sources.folders import qualify_path, fail_if_exists
from offblock.sources.tables import scratch_tables


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram order and discount, plus sizing options that bound memory but don't affect scores.

    A task needs about 200 bytes per token in a shard, or 30 times a block's text size. The
    broadcast lexicon takes 21 bytes per word.
    """

    order: int = 3
    discount: float = 0.8
    lexicon_size: int = 2**20
    tokens_per_shard: int = 2**20
    block_bytes: int = BLOCK_BYTES
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.order < 2 or not 0 < self.discount < 1:
            raise ValueError(
                "the order must be at least 2, and the discount between 0 and 1"
            )


def train_language_model(
    documents_df: DataFrame, path: str, settings: NgramSettings = NgramSettings()
) -> LanguageModel:
    """Train on all documents and save the model to a new directory accessible to all executors."""
    spark = documents_df.sparkSession
    fail_if_exists(spark, path)
    uri = qualify_path(spark, path)
    texts_df = documents_df.select(null_to_empty().alias("text"))
    with dropping_shuffles(spark):
        lexicon, num_tokens, vocab_size = _fit_lexicon(texts_df, settings.lexicon_size)
        parallelism = spark.sparkContext.defaultParallelism
        num_shards = max(math.ceil(num_tokens / settings.tokens_per_shard), parallelism)
        successor_counts = _build_shards(texts_df, uri, num_shards, lexicon, settings)
    backoffs = settings.discount * successor_counts / np.maximum(lexicon.counts, 1)
    metadata = ModelMetadata(settings.order, num_shards, num_tokens, vocab_size)
    model = LanguageModel(
        uri, metadata, lexicon, quantise(np.where(successor_counts > 0, backoffs, 1))
    )
    model.save()
    return model


def _fit_lexicon(texts_df: DataFrame, lexicon_size: int) -> tuple[Lexicon, int, int]:
    """Return the lexicon of frequent words, the total token count and the distinct token count."""
    partial_counts_df = map_rows(
        texts_df, _count_words, "word long, count long", BLOCK_BYTES
    )
    with scratch_tables(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("n"))
    ) as (word_counts_df,):
        # Safe to collect: N tokens yield fewer than sqrt(2 * N) distinct counts.
        histogram = (
            word_counts_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        counts = histogram["n"].to_numpy()
        words_per_count = histogram["count"].to_numpy()
        count_cutoff = counts[np.cumsum(words_per_count) > lexicon_size].max(initial=0)
        frequent_words = word_counts_df.where(
            (col("n") > int(count_cutoff)) | (col("word") == END)
        ).toArrow()
    return (
        _build_lexicon(frequent_words),
        int(counts @ words_per_count),
        int(words_per_count.sum()),
    )


def _count_words(rows: pa.RecordBatch) -> pa.RecordBatch:
    words, hashes = hash_words(rows["text"])
    counts = np.bincount(words.indices, minlength=len(hashes))
    return pa.record_batch(
        {"word": np.append(hashes, END), "count": np.append(counts, len(rows))}
    )


def _build_lexicon(frequent_words: pa.Table) -> Lexicon:
    ranked = frequent_words.sort_by([("n", "descending"), ("word", "ascending")])
    words = ranked["word"].to_numpy()
    counts = ranked["n"].to_numpy()
    counts_by_code = np.concatenate(
        [np.zeros(FIRST_WORD, np.int64), counts[words != END]]
    )
    counts_by_code[[BEGIN, END]] = counts[words == END].sum()
    hashes = words[words != END]
    ranks = np.argsort(hashes).astype(np.int32)
    return Lexicon(hashes[ranks], FIRST_WORD + ranks, counts_by_code)


def _build_shards(
    texts_df: DataFrame,
    uri: str,
    num_shards: int,
    lexicon: Lexicon,
    settings: NgramSettings,
) -> np.ndarray:
    """Write each shard's trie and return the number of distinct successors per frequent word."""
    spark = texts_df.sparkSession
    lexicon_bc = spark.sparkContext.broadcast(lexicon)
    first_stage = ShuffleStage.first(num_shards, settings.fan_out)

    def count_windows(rows: pa.RecordBatch) -> pa.RecordBatch:
        tokens = lexicon_bc.value.encode(rows["text"])
        windows, inverse = distinct_windows(sliding_windows(tokens, settings.order))
        # Use the partition ID as the sender so retries are safe even if block boundaries change.
        sender_id = TaskContext.get().partitionId()
        return first_stage.send(
            np.vstack([windows, np.bincount(inverse)]), lexicon_bc.value, sender_id
        )

    def make_forwarder(next_stage: ShuffleStage) -> Callable[[pa.Table], pa.Table]:
        return lambda messages: pa.table(
            next_stage.send(
                _aggregate_window_counts(messages),
                lexicon_bc.value,
                messages["inbox"][0].as_py(),
            )
        )

    def build_shard(messages: pa.Table) -> pa.Table:
        window_counts = _aggregate_window_counts(messages)
        trie = build_trie(
            window_counts[:-1],
            window_counts[-1],
            lexicon_bc.value.counts,
            settings.discount,
        )
        write_arrays(shard_uri(uri, messages["target"][0].as_py()), trie)
        bigram_contexts = window_counts[
            0, np.diff(window_counts[:2], prepend=-1).any(axis=0)
        ]
        codes, successor_counts = np.unique(
            bigram_contexts[bigram_contexts < MIN_RARE_CODE], return_counts=True
        )
        return pa.table({"code": codes, "followers": successor_counts})

    stage = first_stage
    messages_df = map_rows(
        texts_df, count_windows, MESSAGE_SCHEMA, settings.block_bytes
    )
    while next_stage := stage.following():
        messages_df = stage.deliver(messages_df, num_shards).applyInArrow(
            make_forwarder(next_stage), MESSAGE_SCHEMA
        )
        stage = next_stage
    empty_message = lit(pack_windows(np.empty((settings.order + 1, 0), np.int64)))
    placeholders_df = spark.range(num_shards, numPartitions=1).select(
        col("id").cast("int"), "id", empty_message
    )
    totals = (
        stage.deliver(messages_df.union(placeholders_df), num_shards)
        .applyInArrow(build_shard, "code long, followers long")
        .groupBy("code")
        .agg(F.sum("followers").alias("followers"))
        .toArrow()
    )
    lexicon_bc.destroy()
    successor_counts = np.zeros_like(lexicon.counts)
    successor_counts[totals["code"].to_numpy()] = totals["followers"].to_numpy()
    return successor_counts


def _aggregate_window_counts(messages: pa.Table) -> np.ndarray:
    """Return the distinct windows in `messages`, with their summed counts as the last row."""
    partial_counts, _ = unpack_windows(messages["message"])
    windows, inverse = distinct_windows(partial_counts[:-1])
    counts = np.zeros(windows.shape[1], np.int64)
    np.add.at(counts, inverse, partial_counts[-1])
    return np.vstack([windows, counts])
