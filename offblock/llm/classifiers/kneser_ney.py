"""Interpolated Kneser-Ney word n-gram models for two classes, with shared backoff counts.

Independently fitted models would differ mostly by noise, from rare terms seen in only one class.
Instead, counts are pooled over both classes and then split by each term's *class share*. A rare
term inherits the share of its backoff: an n-gram backs off to its suffix, a word to its stem, and a
stem to the whole sample. The estimate moves toward the term's own share as the evidence for a
difference, measured in distinct contexts, grows.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.arrays import (
    Words,
    get_string_buffers,
    to_binary_array,
    add_sentinels,
    hash_strings,
    lookup_sorted,
    segment_sums,
    split_words,
)
from offblock.llm.classifiers.examples import sigmoid
from offblock.llm.tasks import iter_slices

DISCOUNT = 0.75
STEM_CHARACTERS = 4

# Prior log-odds that a term's class share differs from that of its backoff.
DIVERGENCE_PRIOR_LOGIT = -7.0

# Cap on a term's effective sample size. Words from the same text or language are correlated, so
# their occurrences are not independent observations.
INDEPENDENT_CONTEXTS = 50

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)
SPLIT_BYTES = 2**20

# ASCII punctuation separates words; these Unicode marks are only trimmed from either end of a word.
UNICODE_PUNCTUATION = "‘’‚“”„«»‹›¡¿…–—"
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class Corpus:
    """Texts encoded as word ids, each delimited by `BEGIN` and `END`."""

    spellings: pa.Array  # vocabulary, with ids starting at `FIRST_WORD`
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize one or more texts into lowercase words without punctuation."""
        chunks = [_tokenize(chunk) for chunk in iter_slices(texts, SPLIT_BYTES)]
        raw_words = pa.concat_arrays([chunk.distinct for chunk in chunks])
        normalized = pc.utf8_trim(
            pc.utf8_lower(raw_words), UNICODE_PUNCTUATION
        ).dictionary_encode()
        chunk_ends = np.cumsum([len(chunk.distinct) for chunk in chunks])
        id_maps = np.split(FIRST_WORD + normalized.indices.to_numpy(), chunk_ends[:-1])
        tokens = [
            add_sentinels(id_map[chunk.indices], chunk.per_text, BEGIN, END)
            for chunk, id_map in zip(chunks, id_maps, strict=True)
        ]
        sizes = np.concatenate([chunk.per_text for chunk in chunks]) + 2
        return cls(normalized.dictionary, np.concatenate(tokens), sizes)

    def where(self, mask: np.ndarray) -> Self:
        """Filter texts by a boolean mask and drop unused words from the vocabulary."""
        tokens = self.tokens[np.repeat(mask, self.sizes)]
        is_used = np.arange(FIRST_WORD + len(self.spellings)) < FIRST_WORD
        is_used[tokens] = True
        id_map = np.cumsum(is_used, dtype=np.int32) - 1
        vocabulary = self.spellings.filter(is_used[FIRST_WORD:])
        return type(self)(vocabulary, id_map[tokens], self.sizes[mask])


@dataclass(frozen=True)
class NgramTable:
    """N-grams of one order. Tables have one row per n-gram or context and one column per class."""

    keys: np.ndarray  # sorted; context id * vocabulary size + word id
    own: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class ClassModels:
    """Language models for classes 0 and 1."""

    word_hashes: np.ndarray  # sorted
    word_numbers: np.ndarray  # word id for each hash, followed by `UNKNOWN`
    unigrams: np.ndarray
    orders: list[NgramTable]

    @classmethod
    def fit(cls, corpus: Corpus, labels: np.ndarray, order: int) -> Self:
        """Fit both models. The corpus must contain texts of both classes."""
        vocab_size = FIRST_WORD + len(corpus.spellings)
        is_positive = np.repeat(labels == 1, corpus.sizes)
        context_counts, positive_counts = _continuation_counts(
            corpus.tokens, corpus.tokens, 1, is_positive, vocab_size
        )
        prior = positive_counts.sum() / context_counts.sum()
        stems = pc.utf8_slice_codeunits(
            corpus.spellings, 0, STEM_CHARACTERS
        ).dictionary_encode()
        stems = np.concatenate(
            [np.arange(FIRST_WORD), FIRST_WORD + stems.indices.to_numpy()]
        )
        stem_shares = _estimate_class_shares(
            np.bincount(stems, context_counts),
            np.bincount(stems, positive_counts),
            prior,
        )
        shares = _estimate_class_shares(
            context_counts, positive_counts, stem_shares[stems]
        )
        # Assign the probability mass discounted from known words to `UNKNOWN`.
        weights = np.maximum(context_counts - DISCOUNT, 0)
        weights[UNKNOWN] = DISCOUNT * np.count_nonzero(context_counts)
        unigrams = weights[:, None] * np.column_stack([1 - shares, shares])

        tables, ngram_ids = [], corpus.tokens
        for n in range(2, order + 1):
            n_contexts = len(shares)
            keys, suffix_ids, counts, ngram_ids = _extend_ngrams(
                ngram_ids, corpus.tokens, vocab_size
            )
            shares = shares[suffix_ids]
            is_repeated = counts > 1
            # A singleton n-gram has only one context, so it inherits the share of its suffix.
            repeated_ids = np.where(
                is_repeated, np.cumsum(is_repeated, dtype=np.int32) - 1, -1
            )
            repeated_ids = np.where(ngram_ids >= 0, repeated_ids[ngram_ids], -1)
            context_counts, positive_counts = _continuation_counts(
                repeated_ids, corpus.tokens, n, is_positive, vocab_size
            )
            shares[is_repeated] = _estimate_class_shares(
                context_counts, positive_counts, shares[is_repeated]
            )
            if n < order:
                # Lower orders use continuation counts, except for n-grams that start a text and
                # so have no left context.
                counts[is_repeated] = np.where(
                    context_counts > 0, context_counts, counts[is_repeated]
                )
            discounted, backoff = _discount_probabilities(
                keys // vocab_size, n_contexts, counts, shares, prior
            )
            tables.append(NgramTable(keys, discounted, backoff))
        hashes = hash_strings(corpus.spellings)
        word_ids = np.append(FIRST_WORD + np.argsort(hashes), UNKNOWN)
        return cls(np.sort(hashes), word_ids, unigrams / unigrams.sum(axis=0), tables)

    def log_likelihoods(self, corpus: Corpus) -> np.ndarray:
        """Return each text's natural log-likelihood under each class, including its `END` token."""
        word_ids = self.word_numbers[
            lookup_sorted(self.word_hashes, hash_strings(corpus.spellings))
        ]
        tokens = np.concatenate([np.arange(FIRST_WORD), word_ids])[corpus.tokens]
        return segment_sums(
            np.log(self.probabilities(tokens)[tokens != BEGIN]), corpus.sizes - 1
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's probability under each class, given the preceding tokens."""
        probs, ngram_ids = self.unigrams[tokens], tokens
        for table in self.orders:
            positions = 1 + np.flatnonzero(
                (ngram_ids[:-1] >= 0) & (tokens[1:] != BEGIN)
            )
            context_ids = ngram_ids[positions - 1]
            probs[positions] *= table.backoff[context_ids]
            ngram_ids = np.full(len(tokens), -1)
            ngram_ids[positions] = lookup_sorted(
                table.keys, context_ids * len(self.unigrams) + tokens[positions]
            )
            probs[ngram_ids >= 0] += table.own[ngram_ids[ngram_ids >= 0]]
        return probs


def _extend_ngrams(
    ngram_ids: np.ndarray, tokens: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Build (n+1)-grams from the id of the n-gram ending at each token (-1 if there is none).

    Returns their sorted keys, suffix ids and counts, and the updated `ngram_ids`.
    """
    has_context = np.append(False, (ngram_ids[:-1] >= 0) & (tokens[1:] != BEGIN))
    keys, inverse = _unique_with_inverse(
        np.roll(ngram_ids, 1)[has_context] * np.int64(vocab_size) + tokens[has_context]
    )
    suffix_ids = np.empty(len(keys), np.int32)
    extended_ids = np.full(len(tokens), -1, np.int32)
    suffix_ids[inverse], extended_ids[has_context] = ngram_ids[has_context], inverse
    return keys, suffix_ids, np.bincount(inverse).astype(np.int32), extended_ids


def _continuation_counts(
    ngram_ids: np.ndarray,
    tokens: np.ndarray,
    n: int,
    is_positive: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's count of distinct preceding tokens, and the portion due to class 1."""
    has_context = (ngram_ids >= 0) & (np.roll(tokens, n - 1) != BEGIN)
    keys, inverse = _unique_with_inverse(
        ngram_ids[has_context] * np.int64(vocab_size) + np.roll(tokens, n)[has_context]
    )
    positive_shares = np.bincount(
        inverse[is_positive[has_context]], minlength=len(keys)
    ) / np.bincount(inverse)
    keys //= vocab_size
    return np.bincount(keys, None, ngram_ids.max() + 1), np.bincount(
        keys, positive_shares, ngram_ids.max() + 1
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique` with inverse indices in half the memory. Sorts `values` in place."""
    order = np.argsort(values)
    values.sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return values[is_new], inverse


def _estimate_class_shares(
    context_counts: np.ndarray, positive_counts: np.ndarray, backoff: np.ndarray | float
) -> np.ndarray:
    """Estimate the class 1 share as a posterior-weighted mean of observed and backoff shares."""
    observed = np.clip(
        (positive_counts + backoff) / (context_counts + 1), 1e-6, 1 - 1e-6
    )
    log_ratio = positive_counts * np.log(observed / backoff)
    log_ratio += (context_counts - positive_counts) * np.log(
        (1 - observed) / (1 - backoff)
    )
    weight = 1 / (1 + context_counts / INDEPENDENT_CONTEXTS)
    divergence_prob = sigmoid(
        DIVERGENCE_PRIOR_LOGIT
        + weight * log_ratio
        - 0.5 * np.log1p(weight * context_counts)
    )
    return backoff + divergence_prob * (observed - backoff)


def _discount_probabilities(
    context_ids: np.ndarray,
    n_contexts: int,
    counts: np.ndarray,
    shares: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute discounted probabilities and backoff weights for each class.

    Each context gets one pseudocount, split between classes by the prior and assigned entirely to
    backoff. A class with almost no share in a context then falls back to the lower-order model.
    """
    discounted = np.empty((len(context_ids), 2), np.float32)
    backoff = np.empty((n_contexts, 2), np.float32)
    for label, (class_shares, pseudocount) in enumerate(
        [(1 - shares, 1 - prior), (shares, prior)]
    ):
        totals = (
            np.bincount(context_ids, counts * class_shares, n_contexts) + pseudocount
        )
        discounted[:, label] = (counts - DISCOUNT) * class_shares / totals[context_ids]
        backoff[:, label] = (
            DISCOUNT * np.bincount(context_ids, class_shares, n_contexts) + pseudocount
        ) / totals
    return discounted, backoff


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = get_string_buffers(texts)
    return split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
