"""Test Elias-Fano sequences against NumPy and the sharded n-gram model against a reference."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest

from offblock.llm.ngram.elias_fano import EliasFano
from offblock.llm.ngram.model import LanguageModel, shard_uri
from offblock.llm.ngram.scoring import score_documents
from offblock.llm.ngram.storage import load_arrays
from offblock.llm.ngram.training import NgramSettings, train_language_model
from offblock.llm.ngram.trie import PROBABILITY_CODEBOOK, quantise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    null_last,
    generate_text,
)

DISCOUNT = 0.8
TRAINING = [
    *EDGE_CASE_ROWS,
    *((100 + n, f"{generate_text(n, n)} the same old line") for n in range(60)),
]
SCORED = [
    *TRAINING,
    *((200 + n, f"unseen {generate_text(500 + n, n)} the same old") for n in range(30)),
]


def rounded(probability):
    return float(PROBABILITY_CODEBOOK[quantise(np.array(probability))])


class ReferenceNgramModel:
    """N-gram model with interpolated absolute discounting. Applies `store` to each trie value."""

    def __init__(self, rows, order, store):
        self.order = order
        self.store = store
        self.counts = Counter()
        for _, text in rows:
            tokens = ["begin", *split_ascii_words(text), "end"]
            for length in range(1, order + 1):
                self.counts.update(zip(*(tokens[n:] for n in range(length))))
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.words = {ngram[0] for ngram in self.counts} - {"begin"}
        self.total = sum(self.counts[word,] for word in self.words)

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        lower_order_prob = self.probability(context[1:], word)
        context_count = self.counts[context]
        if not context_count:
            return lower_order_prob
        count = self.counts[*context, word]
        discounted_prob = self.store((count - DISCOUNT) / context_count) if count else 0
        return (
            discounted_prob
            + self.store(DISCOUNT * self.followers[context] / context_count)
            * lower_order_prob
        )

    def row(self, text):
        tokens = ("begin", *split_ascii_words(text), "end")
        ngrams = [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]
        return (
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            sum(math.log10(self.probability((), word)) for _, word in ngrams),
            sum(math.log10(min(self.probability(*ngram), 1)) for ngram in ngrams),
        )


def assert_scores_equal(scores_df, reference_model, rows):
    def sort_key(row):
        return null_last(row[0]), row[1], round(row[3], 3)

    expected_rows = sorted(
        ((doc_id, *reference_model.row(text)) for doc_id, text in rows), key=sort_key
    )
    for actual, expected in zip(
        sorted(scores_df.collect(), key=sort_key), expected_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:5] == pytest.approx(expected[3:], rel=1e-9)


@pytest.mark.parametrize("universe", [1, 50, 10**6, 2**63 - 2])
@pytest.mark.parametrize("size", [0, 1, 64, 5000])
def test_elias_fano_indexing_and_search_match_numpy(size, universe):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(universe, size=size))
    targets = np.concatenate(
        [values, values + 1, rng.integers(universe + 1, size=200), [0]]
    )
    sequence = EliasFano(EliasFano.encode(values).words)
    positions, is_match = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(size)], values)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))
    assert 64 * (len(sequence.words) - 8) <= size * (
        3 + math.log2(max(universe / (size or 1), 1))
    )


def test_smoothed_probabilities_sum_to_one_and_quantisation_error_is_small():
    rows = TRAINING[len(EDGE_CASE_ROWS) :]
    exact = ReferenceNgramModel(rows, 3, float)
    quantised = ReferenceNgramModel(rows, 3, rounded)
    for context in [("begin",), (b"same", b"old"), (b"ka", b"lo"), (b"unseen", b"ka")]:
        outcomes = [*exact.words, b"unseen"]
        assert sum(
            exact.probability(context, word) for word in outcomes
        ) == pytest.approx(1)
    assert quantised.row(generate_text(999, 500))[3] == pytest.approx(
        exact.row(generate_text(999, 500))[3], rel=0.005
    )


@pytest.mark.parametrize(
    ("order", "lexicon_size", "fan_out"),
    [(2, 0, 512), (3, 20, 3), (3, 2**20, 512), (5, 200, 4)],
)
def test_scores_match_reference_model(spark, tmp_path, order, lexicon_size, fan_out):
    path = str(tmp_path / "a model")
    size_options = {"tokens_per_shard": 6000, "block_bytes": 2000, "fan_out": fan_out}
    settings = NgramSettings(order, DISCOUNT, lexicon_size, **size_options)
    train_language_model(documents(spark, TRAINING), path, settings)
    model = LanguageModel.load(spark, path)
    reference_model = ReferenceNgramModel(TRAINING, order, cache(rounded))
    assert model.summary.train_tokens == reference_model.total
    assert len(model.lexicon.hashes) <= lexicon_size
    scores_df = score_documents(
        documents(spark, SCORED), model, block_bytes=600, fan_out=fan_out
    )
    assert_scores_equal(scores_df, reference_model, SCORED)
    assert not any(
        array.flags.owndata for array in load_arrays(shard_uri(model.uri, 0)).values()
    )


def test_training_and_scoring_handle_empty_input(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path / "model"))
    rows = [(1, "never seen"), (2, None)]
    reference_model = ReferenceNgramModel([], 3, float)
    assert_scores_equal(
        score_documents(documents(spark, rows), model), reference_model, rows
    )
    assert score_documents(documents(spark, []), model).collect() == []


def test_existing_model_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), str(tmp_path))
