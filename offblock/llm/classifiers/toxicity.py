"""Toxicity classifier based on the likelihood ratio of toxic and non-toxic language models.

Scoring is a projection: it preserves all rows, including duplicates, and needs no shuffle. Null
text is scored as an empty string, using each class's end-of-text probability. If the training data
lacks either class, every text gets the smoothed fraction of toxic examples, which is 0.5 for an
empty training set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from offblock.llm.classifiers.examples import (
    Examples,
    SampleLimit,
    sample_examples,
    sigmoid,
)
from offblock.llm.classifiers.kneser_ney import ClassModels, Corpus
from offblock.llm.tasks import map_column
from offblock.llm.text import to_valid_utf8

FOLDS = 4

# Pseudo-count added to each text's length, so that short texts count as weak evidence.
NEUTRAL_TOKENS = 25

# Margins well above this many nats per token are compressed logarithmically.
MARGIN_SCALE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the logistic curve that makes their margin a probability."""

    models: ClassModels | None
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. The training sample limit bounds the broadcast size."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_column(
            to_valid_utf8(text),
            lambda texts: broadcast_model.value.score_array(texts),
            "double",
        )

    def score_array(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in an Arrow array."""
        margins = (
            _compute_margins(self.models, Corpus.of(texts))
            if self.models
            else np.zeros(len(texts))
        )
        return pa.array(sigmoid(self.slope * margins + self.intercept))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    order: int = 2,
) -> ToxicityModel:
    """Train on a sample of the documents that `labels` marks as toxic (1) or non-toxic (0).

    Calibration uses cross-validated margins, because in-sample margins are overconfident.
    """
    return fit_toxicity_model(sample_examples(documents, labels, bound), order)


def fit_toxicity_model(examples: Examples, order: int = 2) -> ToxicityModel:
    """Fit and calibrate a toxicity model on in-memory examples."""
    if not examples.has_both_classes():
        return ToxicityModel(None, 0.0, examples.prior_logit())
    corpus = Corpus.of(examples.texts)
    calibration = _fit_platt_scaling(
        _held_out_margins(corpus, examples.labels, order), examples
    )
    return ToxicityModel(ClassModels.fit(corpus, examples.labels, order), *calibration)


def _held_out_margins(corpus: Corpus, labels: np.ndarray, order: int) -> np.ndarray:
    """Return each text's out-of-fold margin, or 0 if the training folds lack a class."""
    folds = np.empty(len(labels), int)
    margins = np.zeros(len(labels))
    folds[np.argsort(labels, kind="stable")] = np.arange(len(folds)) % FOLDS
    for train_mask in (folds != fold for fold in np.unique(folds)):
        if labels[train_mask].min() < labels[train_mask].max():
            margins[~train_mask] = _compute_margins(
                ClassModels.fit(corpus.where(train_mask), labels[train_mask], order),
                corpus.where(~train_mask),
            )
    return margins


def _compute_margins(models: ClassModels, corpus: Corpus) -> np.ndarray:
    non_toxic, toxic = models.log_likelihoods(corpus).T / (
        corpus.sizes - 1 + NEUTRAL_TOKENS
    )
    return np.arcsinh((toxic - non_toxic) / MARGIN_SCALE)


def _fit_platt_scaling(margins: np.ndarray, examples: Examples) -> list[float]:
    """Return the Platt scaling slope and intercept. Label smoothing keeps the slope finite."""
    smoothing = 1 / (np.bincount(examples.labels)[examples.labels] + 2)
    targets = np.abs(examples.labels - smoothing)
    inputs = np.column_stack([margins, np.ones_like(margins)])
    weighted_inputs = inputs.T * examples.weights / examples.weights.mean()
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(inputs @ coefficients)
        hessian = weighted_inputs * predicted * (1 - predicted) @ inputs + 0.1 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(
            hessian, weighted_inputs @ (predicted - targets)
        )
    return coefficients.tolist()
