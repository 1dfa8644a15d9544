"""Score documents with a sharded model without loading the full model on any executor.

Texts are encoded as blocks of token codes. Each block sends its distinct windows to their shards,
each shard looks them up in its memory-mapped trie, and the responses return along the same route.
The number of tasks per shard scales with request volume, so a small model can score a large corpus.

Each row is scored independently, even if its ID is null or duplicated. Null or empty text consists
of only the end token. An empty input produces an empty result.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from offblock.functions.columns import alias_columns
from offblock.llm.arrays import lengths_to_offsets, segment_positions, segment_sums
from offblock.llm.ngram.model import LanguageModel, shard_uri
from offblock.llm.ngram.routing import (
    BLOCK_BYTES,
    FAN_OUT,
    MESSAGE_SCHEMA,
    ShuffleStage,
)
from offblock.llm.ngram.storage import deserialize_matrix, load_arrays, serialize_matrix
from offblock.llm.ngram.trie import PROBABILITY_CODEBOOK, Trie
from offblock.llm.ngram.windows import (
    END,
    MIN_RARE_CODE,
    distinct_windows,
    unpack_windows,
    sliding_windows,
)
from offblock.llm.tasks import map_rows
from offblock.llm.text import null_to_empty
from offblock.sources.tables import checkpoint_dataframe

BLOCK_SCHEMA = "doc_ids array<long>, tokens binary"
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Each shuffle group receives at most roughly this many blocks' worth of windows.
BLOCKS_PER_TARGET = 1.5


def score_documents(
    documents_df: DataFrame,
    model: LanguageModel,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the text, including the end token. `base_score` is the
    unigram equivalent, where a token seen c times in N training tokens with vocabulary size V has
    probability `(c + 0.5) / (N + 0.5 * (V + 1))`. `n_known` counts the tokens seen in training.
    """
    order = model.summary.order
    stage = ShuffleStage.first(model.summary.shards, fan_out)
    model_bc = documents_df.sparkSession.sparkContext.broadcast(model)

    def encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = serialize_matrix(model_bc.value.lexicon.encode(batch["text"])[None])
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        return pa.record_batch({"doc_ids": doc_ids, "tokens": [tokens]})

    def build_requests(block: pa.RecordBatch) -> pa.RecordBatch:
        unique_windows, _ = distinct_windows(_extract_block_windows(block, order))
        return stage.send(
            unique_windows, model_bc.value.lexicon, block["block"][0].as_py()
        )

    def compute_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _extract_block_windows(block, order)
        unique_windows, inverse = distinct_windows(windows)
        positions = stage.sending_order(unique_windows, model_bc.value.lexicon)[inverse]
        scores = _score_block(
            model_bc.value,
            windows,
            _concat_responses(responses).take(positions, axis=1),
        )
        return pa.table({"doc_id": block["doc_ids"][0].values, **scores})

    texts_df = documents_df.select(
        *alias_columns(doc_id=col("doc_id").cast("long"), text=null_to_empty())
    )
    blocks_df = map_rows(texts_df, encode_block, BLOCK_SCHEMA, block_bytes)
    # Checkpoint so that retried tasks see the same blocks the requests were built from.
    blocks_df = checkpoint_dataframe(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    requests_df = map_rows(blocks_df, build_requests, MESSAGE_SCHEMA, max_bytes=1)
    responses_df = _route_requests(
        requests_df, model_bc, stage, math.ceil(blocks_df.count() / BLOCKS_PER_TARGET)
    )
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("sender"))
    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return cogrouped.applyInArrow(compute_scores, SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _route_requests(
    requests_df: DataFrame,
    model_bc: Broadcast[LanguageModel],
    stage: ShuffleStage,
    num_groups: int,
) -> DataFrame:
    """Route requests to their shards and return them with windows replaced by lookup results."""
    grouped_requests = stage.deliver(requests_df, num_groups)
    next_stage = stage.following()

    def query_shard(requests: pa.Table) -> pa.Table:
        trie = Trie(
            load_arrays(shard_uri(model_bc.value.uri, requests["target"][0].as_py()))
        )
        return _build_responses(requests, trie.look_up)

    def forward_requests(requests: pa.Table) -> pa.Table:
        unique_windows, _ = distinct_windows(unpack_windows(requests["message"])[0])
        return pa.table(
            next_stage.send(
                unique_windows, model_bc.value.lexicon, requests["inbox"][0].as_py()
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        def get_results(unique_windows: np.ndarray) -> np.ndarray:
            positions = next_stage.sending_order(unique_windows, model_bc.value.lexicon)
            return _concat_responses(responses).take(positions, axis=1)

        return _build_responses(requests, get_results)

    if next_stage is None:
        return grouped_requests.applyInArrow(query_shard, MESSAGE_SCHEMA)
    responses_df = _route_requests(
        grouped_requests.applyInArrow(forward_requests, MESSAGE_SCHEMA),
        model_bc,
        next_stage,
        num_groups,
    )
    grouped_responses = responses_df.withColumn(
        "inbox", col("sender").cast("int")
    ).groupBy("inbox")
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        relay_responses, MESSAGE_SCHEMA
    )


def _build_responses(
    requests: pa.Table, lookup_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Apply `lookup_fn` to the deduplicated windows and return one response per request."""
    windows, sizes = unpack_windows(requests["message"])
    windows, inverse = distinct_windows(windows)
    results = lookup_fn(windows)
    groups = np.split(inverse, lengths_to_offsets(sizes)[1:-1])
    messages = [serialize_matrix(results.take(group, axis=1)) for group in groups]
    return requests.select(["target", "sender"]).append_column("message", [messages])


def _concat_responses(responses: pa.Table) -> np.ndarray:
    return np.hstack(
        [
            deserialize_matrix(message.as_py())
            for message in responses.sort_by("target")["message"]
        ]
    )


def _extract_block_windows(block: pa.RecordBatch | pa.Table, order: int) -> np.ndarray:
    return sliding_windows(deserialize_matrix(block["tokens"][0].as_py())[0], order)


def _score_block(
    model: LanguageModel, windows: np.ndarray, lookup_results: np.ndarray
) -> dict:
    """Compute a block's score columns. The n-th scored token is the second token of window n."""
    metadata, (prev_tokens, tokens) = model.summary, windows[:2]
    doc_lengths = np.diff(np.flatnonzero(tokens == END), prepend=-1)

    # Unigram counts and backoffs come from the lexicon for frequent words, and shards for rare ones.
    counts = np.roll(lookup_results[0], -1)
    counts[tokens < MIN_RARE_CODE] = model.lexicon.counts[
        tokens[tokens < MIN_RARE_CODE]
    ]
    lookup_results[1, prev_tokens < MIN_RARE_CODE] = model.backoffs[
        prev_tokens[prev_tokens < MIN_RARE_CODE]
    ]

    unigram_probs = (counts + 0.5) / (
        metadata.train_tokens + 0.5 * (metadata.distinct_tokens + 1)
    )
    probs = unigram_probs
    positions = segment_positions(doc_lengths)
    for lag, codes in enumerate(np.split(lookup_results[1:], metadata.order - 1)):
        backoffs, discounted_probs = PROBABILITY_CODEBOOK[np.roll(codes, lag, axis=1)]
        probs = np.where(positions >= lag, discounted_probs + backoffs * probs, probs)
    return {
        "n_tokens": doc_lengths,
        "n_known": segment_sums(counts > 0, doc_lengths),
        "base_score": segment_sums(np.log10(unigram_probs), doc_lengths),
        "score": segment_sums(np.log10(np.minimum(probs, 1)), doc_lengths),
    }
