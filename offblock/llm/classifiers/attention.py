"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only bags have labels. The network encodes each instance from its features and word embeddings,
pools the instances of a bag with learned attention weights, and scores the pooled encoding.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from offblock.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
)
from offblock.llm.classifiers.examples import sigmoid

# Scales an instance's summed word embeddings to roughly the magnitude of a feature.
EMBEDDING_SCALE = 1 / 4

# Much larger than usual, so the embedding of a word seen once in a well-predicted bag barely changes.
ADAM_EPSILON = 1e-5


@dataclass(frozen=True)
class NetworkSettings:
    """Network dimensions and hyperparameters for training with Adam."""

    word_buckets: int = 2**16
    embedding_size: int = 2
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1000
    bags_per_step: int = 48
    learning_rate: float = 0.02
    weight_decay: float = 1e-4
    word_penalty: float = 1.0  # L1 penalty on embeddings, relative to the total loss
    word_dropout: float = 0.25
    input_noise: float = 0.03
    seed: int = 0


class Bags(NamedTuple):
    """Non-empty bags of instances, stored contiguously in flat arrays."""

    sizes: np.ndarray  # instances per bag
    features: np.ndarray  # one row per instance
    lengths: np.ndarray  # words per instance
    words: np.ndarray  # non-negative hashes

    def take(self, indices: np.ndarray) -> Self:
        """Return the bags at the given indices."""
        instances = _segment_indices(self.sizes, indices)
        lengths = self.lengths[instances]
        words = self.words[_segment_indices(self.lengths, instances)]
        return type(self)(self.sizes[indices], self.features[instances], lengths, words)


class Activations(NamedTuple):
    """Forward-pass activations. `pooled` and `logits` are per bag; the rest are per instance."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


class Network(NamedTuple):
    """Network parameters. Gradients use the same structure."""

    embedding: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, prior_logit: float, settings: NetworkSettings
    ) -> Self:
        """Randomly initialize a network that predicts `prior_logit` for every bag."""
        rng = np.random.default_rng(settings.seed)
        encoding_size = settings.encoding_size
        attention_size = settings.attention_size

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            embedding=np.zeros(
                (settings.embedding_size, settings.word_buckets), np.float32
            ),
            encoder=init_weights(settings.embedding_size + n_features, encoding_size),
            encoder_bias=np.zeros(encoding_size),
            content=init_weights(encoding_size, attention_size),
            gate=init_weights(encoding_size, attention_size),
            relevance=init_weights(attention_size),
            output=np.zeros(encoding_size),
            output_bias=np.array([prior_logit]),
        )

    def forward(self, bags: Bags) -> Activations:
        """Run the forward pass."""
        sizes = bags.sizes
        bag_ids = segment_ids(bags.sizes)
        embedded = segment_sums(
            self.embedding.take(self._buckets(bags), axis=1).T, bags.lengths
        )
        inputs = np.hstack([EMBEDDING_SCALE * embedded, bags.features])
        encodings = np.tanh(inputs @ self.encoder + self.encoder_bias)
        content = np.tanh(encodings @ self.content)
        gate = sigmoid(encodings @ self.gate)
        relevance = (content * gate) @ self.relevance
        max_relevance = np.maximum.reduceat(relevance, lengths_to_offsets(sizes)[:-1])
        attention = np.exp(relevance - max_relevance[bag_ids])
        attention /= segment_sums(attention, sizes)[bag_ids]
        pooled = segment_sums(attention[:, None] * encodings, sizes)
        logits = pooled @ self.output + self.output_bias
        return Activations(inputs, encodings, content, gate, attention, pooled, logits)

    def gradient(self, bags: Bags, labels: np.ndarray, weights: np.ndarray) -> Self:
        """Compute the gradient of the weighted mean logistic loss over the bags."""
        activations = self.forward(bags)
        bag_ids = segment_ids(bags.sizes)
        grad_logits = (sigmoid(activations.logits) - labels) * weights / weights.sum()
        weighted_grad = grad_logits[bag_ids] * activations.attention
        grad_relevance = weighted_grad * (
            (activations.encodings - activations.pooled[bag_ids]) @ self.output
        )
        grad_product = np.outer(grad_relevance, self.relevance)
        grad_content = grad_product * activations.gate * (1 - activations.content**2)
        grad_gate = (
            grad_product
            * activations.content
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encoding = np.outer(weighted_grad, self.output)
        grad_encoding += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoding *= 1 - activations.encodings**2
        (embedding_size, n_buckets), buckets = self.embedding.shape, self._buckets(bags)
        grad_embedded = (
            EMBEDDING_SCALE * self.encoder[:embedding_size] @ grad_encoding.T
        )
        grad_words = np.repeat(grad_embedded, bags.lengths, axis=1)
        grad_buckets = [np.bincount(buckets, row, n_buckets) for row in grad_words]
        return type(self)(
            embedding=np.array(grad_buckets, self.embedding.dtype),
            encoder=activations.inputs.T @ grad_encoding,
            encoder_bias=grad_encoding.sum(axis=0),
            content=activations.encodings.T @ grad_content,
            gate=activations.encodings.T @ grad_gate,
            relevance=grad_relevance @ (activations.content * activations.gate),
            output=grad_logits @ activations.pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def trained(
        self,
        bags: Bags,
        labels: np.ndarray,
        weights: np.ndarray,
        settings: NetworkSettings,
    ) -> Self:
        """Return a copy trained with Adam on mini-batches sampled in proportion to `weights`."""
        rng = np.random.default_rng(settings.seed)
        network = self._make(param.copy() for param in self)
        moments = [np.zeros((2, *param.shape), param.dtype) for param in self]
        shape = (settings.steps, settings.bags_per_step)
        sample_probs = weights / weights.sum()
        for step, sampled_indices in enumerate(
            rng.choice(len(labels), shape, p=sample_probs), 1
        ):
            indices, counts = np.unique(sampled_indices, return_counts=True)
            batch = _augment_bags(bags.take(indices), settings, rng)
            gradients = network.gradient(batch, labels[indices], counts)
            # Warm up the L1 penalty, since embeddings initially have no effect on the output.
            progress = (step - 1) / settings.steps
            l1_penalty = settings.word_penalty / len(labels) * min(2 * progress, 1) ** 2
            gradients.embedding[:] += l1_penalty * np.sign(network.embedding)
            step_size = settings.learning_rate * (1 - progress)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                network, gradients, moments, strict=True
            ):
                grad += settings.weight_decay * param
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + ADAM_EPSILON)
        return network

    def _buckets(self, bags: Bags) -> np.ndarray:
        return bags.words % self.embedding.shape[1]


def _augment_bags(
    bags: Bags, settings: NetworkSettings, rng: np.random.Generator
) -> Bags:
    """Apply Gaussian feature noise and word dropout to prevent overfitting."""
    noise = rng.normal(0, settings.input_noise, bags.features.shape)
    keep_mask = rng.random(len(bags.words)) >= settings.word_dropout
    return Bags(
        bags.sizes,
        bags.features + noise,
        segment_sums(keep_mask, bags.lengths),
        bags.words[keep_mask],
    )


def _segment_indices(lengths: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return the flat indices of all elements in the given segments."""
    return np.repeat(
        lengths_to_offsets(lengths)[segments], lengths[segments]
    ) + segment_positions(lengths[segments])
