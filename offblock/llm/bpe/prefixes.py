"""Linear-time BPE encoding using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible. Among the
tokens ending at a given byte, exactly one is therefore compatible with the last token of the prefix
that precedes it, and it becomes the last token of the current prefix. Backtracking through these
last tokens from the end recovers the encoding.
"""

from array import array
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.bpe.vocabulary import Vocabulary

ROOT = 0
NO_TOKEN = -1
PAIR_CACHE_SIZE = 2**17

# Maximum common prefix length for which results are reused between adjacent pieces.
MAX_PREFIX_BYTES = 24


class SuffixMatcher:
    """An Aho-Corasick automaton that finds all tokens that are suffixes of the input so far."""

    def __init__(self, tokens: dict[int, bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_matches = {}
        for token_id, token_bytes in tokens.items():
            state = ROOT
            for byte in token_bytes:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            terminal_matches[state] = ((token_id, len(token_bytes)),)

        self._children = children
        self._fallbacks = [ROOT] * len(children)
        # The (token id, length) matches for each state, longest first.
        self.matches: list[tuple[tuple[int, int], ...]] = [()] * len(children)
        queue = deque(children[ROOT].values())
        while queue:
            state = queue.popleft()
            self.matches[state] = (
                terminal_matches.get(state, ()) + self.matches[self._fallbacks[state]]
            )
            for byte, child in children[state].items():
                self._fallbacks[child] = self.advance(self._fallbacks[state], byte)
                queue.append(child)

    def advance(self, state: int, byte: int) -> int:
        """Return the next state. Every byte is a token, so the root always has a transition."""
        while (next_state := self._children[state].get(byte)) is None:
            state = self._fallbacks[state]
        return next_state


class PrefixEncoder:
    """Encodes pre-tokenized pieces. Tokens never cross piece boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.tokens]
        self._matcher = SuffixMatcher(
            {i: vocabulary.tokens[i] for i in vocabulary.usable}
        )
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(vocabulary.compatible)

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return token ids per piece, encoding in sorted order to reuse work on common prefixes."""
        order = pc.sort_indices(pieces).to_numpy()
        sorted_pieces = pieces.take(order).to_numpy(zero_copy_only=False)
        states, last_tokens = [ROOT], [NO_TOKEN]
        ids, offsets = array("i"), array("i", [0])
        for piece, prefix_len in zip(
            sorted_pieces, _common_prefix_lengths(sorted_pieces), strict=True
        ):
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            self._extend(states, last_tokens, piece[prefix_len:])
            special_id = self._special.get(piece)
            ids.fromlist(
                self._trace_back(last_tokens) if special_id is None else [special_id]
            )
            offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        return encoded.take(np.argsort(order))

    def _extend(self, states: list[int], last_tokens: list[int], suffix: bytes) -> None:
        """Append the automaton state and last token for each byte of `suffix`."""
        advance = self._matcher.advance
        matches = self._matcher.matches
        is_compatible = self._compatible
        state = states[-1]
        for byte in suffix:
            state = advance(state, byte)
            states.append(state)
            for token_id, length in matches[state]:
                prev_id = last_tokens[-length]
                if prev_id == NO_TOKEN or is_compatible(prev_id, token_id):
                    last_tokens.append(token_id)
                    break

    def _trace_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(token_id := last_tokens[end])
            end -= self._lengths[token_id]
        ids.reverse()
        return ids


def _common_prefix_lengths(pieces: np.ndarray) -> list[int]:
    """Return each piece's common prefix length with the previous one, up to `MAX_PREFIX_BYTES`."""
    prefixes = (
        pieces.astype(f"S{MAX_PREFIX_BYTES}")
        .view(np.uint8)
        .reshape(-1, MAX_PREFIX_BYTES)
    )
    # Short pieces are zero-padded, so a zero byte never counts as a match.
    is_match = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
    prefix_lengths = np.zeros(len(pieces), int)
    prefix_lengths[1:] = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
    return prefix_lengths.tolist()
