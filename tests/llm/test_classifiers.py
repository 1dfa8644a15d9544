"""Test sampling, numerical correctness and held-out accuracy for the toxicity and quality classifiers."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offblock.llm.classifiers.attention import Bags, Network, NetworkSettings
from offblock.llm.classifiers.examples import Examples, SampleLimit, sample_examples
from offblock.llm.classifiers.kneser_ney import (
    BEGIN,
    FIRST_WORD,
    UNKNOWN,
    ClassModels,
    Corpus,
)
from offblock.llm.classifiers.passages import describe_passages
from offblock.llm.classifiers.quality import (
    filter_by_quality,
    fit_quality_model,
    train_quality_model,
)
from offblock.llm.classifiers.toxicity import fit_toxicity_model, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    labels,
    generate_text,
)

# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["grobnak", "grobnul", "grobnit", "zwerp", "vlorg"]


def generate_toxic_text(seed, phrases=TOXIC_WORDS):
    rng = random.Random(seed)
    words = generate_text(seed, 200).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(phrases))
    return " ".join(words)


def generate_text_with_spam(seed):
    """Generate eight passages of text, replacing the one at index `seed % 8` with synthetic spam."""
    words = generate_text(seed, 512).split()
    spam_slice = slice(seed % 8 * 64, seed % 8 * 64 + 64)
    words[spam_slice] = [f"{word.upper()}!!" for word in words[spam_slice]]
    return " ".join(words)


def build_examples(negatives, positives):
    targets = np.repeat([0, 1], [len(negatives), len(positives)])
    return Examples(pa.array([*negatives, *positives]), targets, np.ones(len(targets)))


def score_texts(model, texts):
    return model.score_array(pa.array(texts)).to_numpy()


@pytest.fixture(scope="module")
def toxic_examples():
    return build_examples(
        [generate_text(n, 200) for n in range(300)],
        [generate_toxic_text(n) for n in range(300, 350)],
    )


@pytest.fixture(scope="module")
def quality_model():
    return fit_quality_model(
        build_examples(
            [generate_text_with_spam(n) for n in range(60)],
            [generate_text(n, 512) for n in range(60, 200)],
        )
    )


def test_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(n % 300, 20)) for n in range(600)] + [(600, "x" * 5000)]
    invalid_labels = [(5, None), (None, 1), (6, 7)]
    labels_df = labels(
        spark, [(n, int(n % 30 == 0)) for n in range(601)] + invalid_labels
    )
    first, second = (
        sample_examples(
            documents(spark, rows, num_partitions), labels_df, SampleLimit(40, 3000)
        )
        for num_partitions in (1, 5)
    )
    assert first.texts == second.texts
    assert 20 < (first.labels == 0).sum() < 40
    assert sum(map(len, first.texts.filter(first.labels == 0).to_pylist())) <= 3000
    assert np.bincount(first.labels, first.weights) == pytest.approx([290, 11])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_class_model_probabilities_sum_to_one(toxic_examples, order):
    models = ClassModels.fit(
        Corpus.of(toxic_examples.texts), toxic_examples.labels, order
    )
    word_ids = np.setdiff1d(np.arange(len(models.unigrams)), [BEGIN])
    bigram_keys = (
        int(key)
        for ngram_table in models.orders[:1]
        for key in ngram_table.keys[::3000]
    )
    seen_contexts = [divmod(key, len(models.unigrams)) for key in bigram_keys]
    for context in [(UNKNOWN, BEGIN), (FIRST_WORD, UNKNOWN), *seen_contexts]:
        tokens = np.column_stack(
            [np.tile(context, (len(word_ids), 1)), word_ids]
        ).ravel()
        assert models.probabilities(tokens)[2::3].sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-5
        )


def test_detects_toxic_words_regardless_of_case_and_punctuation(toxic_examples):
    model = fit_toxicity_model(toxic_examples)
    assert (
        score_texts(
            model, [generate_text(n, 200) for n in range(1000, 1200)] + [""]
        ).max()
        < 0.3
    )
    assert (
        score_texts(
            model, [generate_toxic_text(n).upper() for n in range(1200, 1300)]
        ).min()
        > 0.7
    )
    assert (
        score_texts(
            model, [generate_toxic_text(n, ["“zwerp!”"]) for n in range(1300, 1320)]
        ).min()
        > 0.7
    )


def test_learns_toxic_phrase_of_benign_words():
    def generate_texts(seeds, phrase):
        return [generate_toxic_text(seed, [phrase]) for seed in seeds]

    examples = build_examples(
        generate_texts(range(200), "away go"),
        generate_texts(range(200, 260), "go away"),
    )
    model = fit_toxicity_model(examples)
    assert score_texts(model, generate_texts(range(300, 330), "away go")).max() < 0.3
    assert score_texts(model, generate_texts(range(330, 360), "go away")).min() > 0.7


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    template = Network.untrained(
        5, 0, NetworkSettings(6, 2, encoding_size=4, attention_size=3)
    )
    network = Network(*(rng.normal(size=param.shape) for param in template))
    bags = Bags(
        np.array([1, 3, 4]), rng.normal(size=(8, 5)), np.arange(8), rng.permutation(28)
    )
    targets = np.array([1, 0, 1])
    weights = np.array([2, 1, 3])

    def compute_loss():
        logits = network.forward(bags).logits
        return np.average(np.logaddexp(0, logits) - targets * logits, weights=weights)

    gradients = network.gradient(bags, targets, weights)
    for param, grad in zip(network, gradients, strict=True):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_attention_identifies_spam_passage(spark, quality_model):
    assert (
        score_texts(
            quality_model, [generate_text(n, 512) for n in range(1000, 1100)]
        ).min()
        > 0.7
    )
    text_col = col("text")
    input_df = documents(
        spark, [(n, generate_text_with_spam(n)) for n in range(2000, 2040)]
    )
    scored_df = input_df.select(
        "doc_id", quality_model.score(text_col), quality_model.attention(text_col)
    )
    for doc_id, score, weights in scored_df.collect():
        assert score < 0.3
        assert np.argmax(weights) == doc_id % 8
        assert sum(weights) == pytest.approx(1)


def test_quality_model_learns_word_level_features(toxic_examples):
    model = fit_quality_model(replace(toxic_examples, labels=1 - toxic_examples.labels))
    assert (
        score_texts(model, [generate_text(n, 200) for n in range(1000, 1100)]).min()
        > 0.3
    )
    assert (
        score_texts(model, [generate_toxic_text(n) for n in range(1100, 1200)]).max()
        < 0.3
    )


def test_filter_keeps_high_quality_rows_and_preserves_schema(spark, quality_model):
    input_df = documents(
        spark,
        [
            (1, generate_text(900, 300)),
            (None, generate_text(901, 300)),
            (3, generate_text_with_spam(902)),
        ]
        * 2,
    )
    filtered_df = filter_by_quality(input_df, quality_model, 0.3)
    assert filtered_df.dtypes == input_df.dtypes
    assert count_by_columns(filtered_df, "doc_id") == {(1,): 2, (None,): 2}


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["ka ka", "ka ka ka"]
    unbatched = zip(
        *(describe_passages(pa.array([text])) for text in texts), strict=True
    )
    for batched, parts in zip(
        describe_passages(pa.array(texts)), unbatched, strict=True
    ):
        assert np.array_equal(batched, np.concatenate(parts))


@pytest.mark.parametrize("train", [train_toxicity_model, train_quality_model])
class TestEdgeCases:
    def test_trains_on_and_scores_edge_case_rows(self, spark, train):
        input_df = documents(spark, EDGE_CASE_ROWS)
        label_rows = [(1, 0), (4, 1), (4, 0), (7, 1), (7, 1), (11, 0), (12, None)]
        model = train(input_df, labels(spark, label_rows))
        rows = input_df.select("text", model.score(col("text"))).collect()
        scores_by_text = dict(rows)
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all(0 <= score <= 1 for _, score in rows)
        assert all(score == pytest.approx(scores_by_text[text]) for text, score in rows)
        assert scores_by_text[None] == pytest.approx(scores_by_text[""])

    def test_single_class_predicts_smoothed_prior(self, spark, train):
        input_df = documents(spark, [(1, "one"), (2, "two"), (3, None)])
        model = train(input_df, labels(spark, [(1, 1), (2, 1)]))
        assert score_texts(model, ["one", "other", ""]) == pytest.approx([0.75] * 3)

    def test_empty_training_set_predicts_uniform_prior(self, spark, train):
        model = train(documents(spark, []), labels(spark, []))
        assert score_texts(model, ["any text"]) == pytest.approx([0.5])
        assert documents(spark, []).select(model.score(col("text"))).collect() == []
