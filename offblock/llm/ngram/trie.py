"""Elias-Fano trie that stores the n-grams of one shard (Pibiri and Venturini, 2017).

Level k holds the k-grams in sorted order. Monotonic pointers delimit the children of each
(k-1)-gram. A child is stored as its word id plus the last value of the preceding contexts, which
keeps the whole level monotonic; lookups use a successor search relative to that base value.

Probabilities are smoothed by interpolated absolute discounting and quantised to one byte each.
With `own` denoting the discounted probability:

    p(word | context) = own(context, word) + backoff(context) * p(word | shorter context)
"""

from dataclasses import dataclass

import numpy as np

from offblock.llm.arrays import lengths_to_offsets
from offblock.llm.ngram.elias_fano import EliasFano
from offblock.llm.ngram.storage import NamedArrays
from offblock.llm.ngram.windows import PADDING, MIN_RARE_CODE

ABSENT = -1

# Maps each byte to a probability. Steps widen in log space down to 1e-14; the last entry is 0.
PROBABILITY_CODEBOOK = np.append(10.0 ** (-14 * np.linspace(0, 1, 255) ** 2), 0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the index of the nearest codebook entry in log space."""
    boundaries = np.sqrt(PROBABILITY_CODEBOOK[:-2] * PROBABILITY_CODEBOOK[1:-1])
    return np.searchsorted(-boundaries, -probabilities).astype(np.uint8)


def build_trie(
    windows: np.ndarray,
    counts: np.ndarray,
    frequent_counts: np.ndarray,
    discount: float,
) -> NamedArrays:
    """Build the arrays backing a `Trie` from sorted, distinct windows and their `counts`."""
    rare_codes, rare_ranks = np.unique(
        windows[windows >= MIN_RARE_CODE], return_inverse=True
    )
    ids = windows.copy()
    ids[windows >= MIN_RARE_CODE] = len(frequent_counts) + rare_ranks
    arrays = {
        "shape": np.array([len(windows), len(frequent_counts)]),
        "rare_words": EliasFano.encode(rare_codes).words,
    }
    context_starts = np.zeros(1, int)
    context_counts = counts.sum(keepdims=True)
    for depth, starts in enumerate(_prefix_starts(ids)):
        words = ids[depth, starts]
        ngram_counts = np.add.reduceat(counts, starts)
        is_token = words != PADDING
        starts = starts[is_token]
        words = words[is_token]
        ngram_counts = ngram_counts[is_token]
        contexts = np.searchsorted(context_starts, starts, "right") - 1
        num_children = np.bincount(contexts, minlength=len(context_starts))
        deltas = np.where(
            np.diff(contexts, prepend=-1) > 0, words, np.diff(words, prepend=0)
        )
        arrays[f"pointers_{depth}"] = EliasFano.encode(
            lengths_to_offsets(num_children)
        ).words
        arrays[f"words_{depth}"] = EliasFano.encode(lengths_to_offsets(deltas)).words
        if depth:
            backoff = np.where(
                num_children > 0, discount * num_children / context_counts, 1
            )
            arrays[f"backoff_{depth}"] = quantise(backoff)
            arrays[f"own_{depth}"] = quantise(
                (ngram_counts - discount) / context_counts[contexts]
            )
        else:
            # Windows starting with a frequent word can span shards; a rare word's are all local.
            is_frequent = words < len(frequent_counts)
            rare_counts = np.where(is_frequent, 0, ngram_counts)
            arrays["rare_counts"] = EliasFano.encode(
                lengths_to_offsets(rare_counts)
            ).words
            ngram_counts[is_frequent] = frequent_counts[words[is_frequent]]
        context_starts = starts
        context_counts = ngram_counts
    return arrays


@dataclass(frozen=True)
class TrieLevel:
    """The n-grams of one order. `words` starts with 0, the base value of the first context."""

    pointers: EliasFano
    words: EliasFano

    def find(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the n-gram index of each (context, word) pair, or `ABSENT` if not found."""
        ngram_indices = np.full(len(contexts), ABSENT)
        valid_indices = np.flatnonzero((contexts != ABSENT) & (word_ids > PADDING))
        is_new = np.diff(contexts[valid_indices], prepend=ABSENT) != 0
        unique_contexts = contexts[valid_indices[is_new]]
        inverse = np.cumsum(is_new) - 1
        base = self.words[self.pointers[unique_contexts]]
        end = self.pointers[unique_contexts + 1]
        position, is_exact = self.words.successor(
            base[inverse] + word_ids[valid_indices]
        )
        is_match = is_exact & (position <= end[inverse])
        ngram_indices[valid_indices[is_match]] = position[is_match] - 1
        return ngram_indices


class Trie:
    """Serves lookups from the output of `build_trie` without decompressing it."""

    def __init__(self, arrays: NamedArrays):
        self._arrays = arrays
        order, self._first_rare_id = arrays["shape"].tolist()
        self._levels = [
            TrieLevel(
                EliasFano(arrays[f"pointers_{depth}"]),
                EliasFano(arrays[f"words_{depth}"]),
            )
            for depth in range(order)
        ]

    def look_up(self, windows: np.ndarray) -> np.ndarray:
        """Look up sorted windows and return a matrix with one column per window.

        Row 0 is the count of the first token. Row 2k - 1 is the quantised `backoff` of the first k
        tokens, and row 2k is the quantised `own` probability of the next token. Rows 0 and 1 are 0
        for a frequent token, because a shard may have seen only some of its occurrences.
        """
        ids = self._word_ids(windows)
        results = np.zeros((2 * len(ids) - 1, ids.shape[1]), np.int64)
        contexts = np.zeros(ids.shape[1], np.int64)
        for depth, starts in enumerate(_prefix_starts(ids)):
            ngrams = self._levels[depth].find(contexts[starts], ids[depth, starts])
            ngrams = np.repeat(ngrams, np.diff(starts, append=ids.shape[1]))
            if depth:
                results[2 * depth - 1] = _read(
                    self._arrays[f"backoff_{depth}"], contexts, CERTAIN
                )
                results[2 * depth] = _read(
                    self._arrays[f"own_{depth}"], ngrams, IMPOSSIBLE
                )
            else:
                prefix_sums = EliasFano(self._arrays["rare_counts"])
                is_rare = (windows[0] >= MIN_RARE_CODE) & (ngrams != ABSENT)
                results[0, is_rare] = (
                    prefix_sums[ngrams[is_rare] + 1] - prefix_sums[ngrams[is_rare]]
                )
            contexts = ngrams
        results[1, windows[0] < MIN_RARE_CODE] = 0
        return results

    def _word_ids(self, windows: np.ndarray) -> np.ndarray:
        ids = windows.copy()
        is_rare = windows >= MIN_RARE_CODE
        ranks, is_known = EliasFano(self._arrays["rare_words"]).successor(
            windows[is_rare]
        )
        ids[is_rare] = np.where(is_known, self._first_rare_id + ranks, ABSENT)
        return ids


def _prefix_starts(windows: np.ndarray) -> list[np.ndarray]:
    """Return the start index of each distinct prefix in the sorted windows, per length from 1."""
    changed = np.ones(windows.shape, bool)
    changed[:, 1:] = windows[:, 1:] != windows[:, :-1]
    return [np.flatnonzero(row) for row in np.logical_or.accumulate(changed)]


def _read(values: np.ndarray, positions: np.ndarray, default: int) -> np.ndarray:
    result = np.full(len(positions), default, np.uint8)
    is_present = positions != ABSENT
    result[is_present] = values[positions[is_present]]
    return result
