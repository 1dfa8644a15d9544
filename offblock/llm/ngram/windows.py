"""Integer encoding of text, and the sliding token windows used to train and query shards.

A frequent word is encoded as its rank in the lexicon, which keeps messages small. Any other word is
encoded as its 62-bit hash, which bounds the lexicon size without dropping words.

Windows are the columns of a matrix with one row per token position. They are sharded by their first
token. Very frequent tokens are salted with the second token to spread them over several shards.
This avoids hot shards while co-locating every longer context with all of its continuations.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.arrays import (
    Words,
    add_sentinels,
    hash_strings,
    lookup_sorted,
    split_words,
)
from offblock.llm.ngram.storage import deserialize_matrix, serialize_matrix

PADDING, BEGIN, END, FIRST_WORD = range(4)
MIN_RARE_CODE = 2**62

# A word gets an extra salt each time its count grows by this fraction of the tokens per shard.
SHARD_SHARE = 1 / 32

# Odd multipliers from the SplitMix64 generator, used to spread out consecutive codes.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of frequent words: sorted `hashes`, their `codes`, and `counts` by code."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode texts into one flat array of codes, wrapping each text in `BEGIN` and `END`."""
        words, codes = hash_words(texts)
        position = lookup_sorted(self.hashes, codes)
        codes[position >= 0] = self.codes[position[position >= 0]]
        return add_sentinels(codes[words.indices], words.per_text, BEGIN, END)

    def shards_of(self, windows: np.ndarray, num_shards: int) -> np.ndarray:
        """Return the shard id of each window."""
        first, second = windows[:2]
        tokens_per_salt = max(int(SHARD_SHARE * self.counts.sum() / num_shards), 1)
        num_salts = (
            self.counts[np.where(first < MIN_RARE_CODE, first, PADDING)]
            // tokens_per_salt
            + 1
        )
        return (_hash_codes(first) + _hash_codes(second) % num_salts) % num_shards


def hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the ASCII-lowercased words and a hash >= `MIN_RARE_CODE` for each distinct word."""
    words = split_words(pc.ascii_lower(texts))
    return words, (hash_strings(words.distinct) >> 2).view(np.int64) | MIN_RARE_CODE


def sliding_windows(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the window starting at each non-`END` token, with `PADDING` past the text's end."""
    starts = np.flatnonzero(tokens != END)
    windows = np.empty((order, len(starts)), np.int64)
    windows[0] = tokens[starts]
    for offset in range(1, order):
        past_end = (windows[offset - 1] == END) | (windows[offset - 1] == PADDING)
        windows[offset] = np.where(
            past_end, PADDING, tokens.take(starts + offset, mode="clip")
        )
    return windows


def distinct_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated windows and the inverse index of each input window."""
    key = np.zeros(windows.shape[1], np.int64)
    key_range = 1
    for codes in windows:
        is_rare = codes >= MIN_RARE_CODE
        digits = np.where(is_rare, 0, codes)
        digits[is_rare] = digits.max(initial=0) + 1 + _dense_ranks(codes[is_rare])
        base = int(digits.max(initial=0)) + 1
        if key_range * base >= 2**63:
            key, key_range = _dense_ranks(key), len(key)
        key = key * base + digits
        key_range = key_range * base
    inverse = _dense_ranks(key)
    unique_indices = np.empty(inverse.max(initial=-1) + 1, np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return windows.take(unique_indices, axis=1), inverse


def pack_windows(windows: np.ndarray) -> bytes:
    """Serialize sorted, distinct windows and any extra rows into a message.

    A token is delta-encoded when its prefix is the same as in the previous window.
    """
    deltas = np.diff(windows, prepend=0)
    same_prefix = np.logical_and.accumulate(deltas[:-1] == 0)
    deltas[1:] = np.where(same_prefix, deltas[1:], windows[1:])
    return serialize_matrix(deltas)


def unpack_windows(messages: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `pack_windows` messages into one matrix and the window count of each message."""
    matrices = [
        _delta_decode(deserialize_matrix(message.as_py())) for message in messages
    ]
    return np.hstack(matrices), np.array([matrix.shape[1] for matrix in matrices])


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    columns = np.arange(deltas.shape[1])
    run_starts = np.zeros_like(columns)
    for row in deltas:
        # The prefix sums may overflow, but their differences are still correct.
        prefix_sums, changed = np.cumsum(row), row != 0
        row[:] = prefix_sums - (prefix_sums - row)[run_starts]
        run_starts = np.maximum.accumulate(np.where(changed, columns, run_starts))
    return deltas


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    mixed = codes.view(np.uint64) * _HASH_MULTIPLIERS[0]
    return ((mixed ^ mixed >> 32) * _HASH_MULTIPLIERS[1] >> 32).view(np.int64)


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
