"""Helpers for flat arrays of variable-length segments, such as the words in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    sums = np.zeros((len(lengths), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def add_sentinels(
    values: np.ndarray, lengths: np.ndarray, start_value: int, end_value: int
) -> np.ndarray:
    """Prepend `start_value` and append `end_value` to each segment."""
    result = np.full(len(values) + 2 * len(lengths), end_value, values.dtype)
    result[lengths_to_offsets(lengths + 2)[:-1]] = start_value
    result[np.arange(len(values)) + 2 * segment_ids(lengths) + 1] = values
    return result


def lookup_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    # Sorting the keys first reduces CPU cache misses enough to outweigh the cost of the sort.
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.int64)
    indices[order] = np.minimum(
        np.searchsorted(sorted_values, keys[order]), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == keys, indices, -1)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string bytes and the offsets of the strings within it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by slicing `data` at consecutive byte offsets, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, so each distinct word is processed once."""

    distinct: pa.Array
    indices: np.ndarray  # Index into `distinct` for each word of each text, in order
    per_text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    word_counts = segment_sums(is_word, pc.list_value_length(token_lists).to_numpy())
    return Words(words.dictionary, words.indices.to_numpy(), word_counts)
