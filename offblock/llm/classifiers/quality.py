"""Document quality classifier with attention over passages, trained on document-level labels.

Scoring uses every passage, regardless of text length. It is a projection: it keeps every row,
including duplicates, and needs no shuffle. Null text is scored as empty text, a single passage with
no words. Unless the training data contains both classes, every text gets the smoothed fraction of
positive examples, or 0.5 if the training set is empty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from offblock.llm.arrays import lengths_to_offsets
from offblock.llm.classifiers.attention import (
    Activations,
    Bags,
    Network,
    NetworkSettings,
)
from offblock.llm.classifiers.examples import (
    Examples,
    SampleLimit,
    sample_examples,
    sigmoid,
)
from offblock.llm.classifiers.passages import describe_passages
from offblock.llm.tasks import map_column, iter_slices
from offblock.llm.text import to_valid_utf8

# Repetition detection is fastest when its hash tables fit in the CPU cache.
PASSAGE_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    """An attention network and the mean passage features used to centre its inputs."""

    network: Network
    centre: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the text is high quality."""
        return map_column(
            to_valid_utf8(text), self.score_array, "double", PASSAGE_SLICE_BYTES
        )

    def attention(self, text: Column) -> Column:
        """Return the attention weight of each passage, in order. Weights sum to 1 per text."""

        def compute_attention(texts: pa.Array) -> pa.ListArray:
            activations, sizes = self._read(texts)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), activations.attention
            )

        return map_column(
            to_valid_utf8(text), compute_attention, "array<double>", PASSAGE_SLICE_BYTES
        )

    def score_array(self, texts: pa.Array) -> pa.Array:
        """Compute `score` for an in-memory Arrow array of texts."""
        activations, _ = self._read(texts)
        return pa.array(sigmoid(activations.logits))

    def _read(self, texts: pa.Array) -> tuple[Activations, np.ndarray]:
        bags = describe_passages(texts)
        return (
            self.network.forward(bags._replace(features=bags.features - self.centre)),
            bags.sizes,
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    settings: NetworkSettings = NetworkSettings(),
) -> QualityModel:
    """Train on a sample of the documents that `labels` marks as high (1) or low (0) quality."""
    return fit_quality_model(sample_examples(documents, labels, bound), settings)


def fit_quality_model(
    examples: Examples, settings: NetworkSettings = NetworkSettings()
) -> QualityModel:
    """Fit a quality model on in-memory examples."""
    (zero_features,) = describe_passages(pa.array([""])).features
    network = Network.untrained(len(zero_features), examples.prior_logit(), settings)
    if not examples.has_both_classes():
        return QualityModel(network, zero_features)
    bag_chunks = map(
        describe_passages, iter_slices(examples.texts, PASSAGE_SLICE_BYTES)
    )
    bags = Bags(*map(np.concatenate, zip(*bag_chunks, strict=True)))
    feature_means = bags.features.mean(axis=0)
    bags = bags._replace(features=bags.features - feature_means)
    return QualityModel(
        network.trained(bags, examples.labels, examples.weights, settings),
        feature_means,
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return documents.where(model.score(col("text")) >= threshold)
