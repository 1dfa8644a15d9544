"""Sample labelled texts into a training set whose size is bounded regardless of corpus size."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from offblock.functions.columns import alias_columns
from offblock.llm.text import to_valid_utf8, null_to_empty
from offblock.sources.tables import scratch_tables

CLASSES = (0, 1)


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the training sample. Texts are never truncated to fit."""

    documents: int = 20_000
    text_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class Examples:
    """Training texts and labels, each weighted by how many labelled corpus texts it represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def prior_logit(self) -> float:
        """Return the smoothed prior log-odds of label 1, or 0 if there are no examples."""
        negative, positive = np.bincount(self.labels, self.weights, len(CLASSES)) + 1
        return float(np.log(positive / negative))

    def has_both_classes(self) -> bool:
        """Return whether the sample contains both positive and negative examples."""
        return len(np.unique(self.labels)) == len(CLASSES)


def sample_examples(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> Examples:
    """Sample the labelled texts with the smallest hashes in each class, up to `limit`.

    `labels` has columns `doc_id` and `label`; rows with a null id or a label other than 0 or 1 are
    ignored. Texts are deduplicated per label. The sample depends only on the texts, not on their
    ids or partitioning, and only the sampled texts are shuffled.
    """
    text_hash = xxhash64(null_to_empty()).alias("key")
    valid_labels = labels.select(
        "doc_id", col("label").try_cast("double").alias("label")
    )
    valid_labels = valid_labels.where(col("label").isin(*CLASSES)).distinct()
    metadata = documents.select(
        "doc_id", text_hash, octet_length(null_to_empty()).alias("size")
    ).distinct()
    metadata = metadata.join(valid_labels, "doc_id").select(
        col("label").cast("int"), "key", "size"
    )
    with scratch_tables(metadata.distinct()) as (candidates,):
        class_counts = dict(candidates.groupBy("label").count().collect())
        sampled_keys = pa.concat_tables(
            _sample_class(candidates, c, class_counts.get(c, 0), limit) for c in CLASSES
        )
    sample = (
        documents.select(text_hash, "text")
        .join(broadcast(documents.sparkSession.createDataFrame(sampled_keys)), "key")
        .select("key", "label", *alias_columns(text=to_valid_utf8()))
        .distinct()
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )
    classes = sample["label"].to_numpy()
    weights = (
        np.array([class_counts.get(c, 0) for c in CLASSES])[classes]
        / np.bincount(classes)[classes]
    )
    return Examples(sample["text"].combine_chunks(), classes, weights)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _sample_class(
    candidates: DataFrame, label: int, class_count: int, limit: SampleLimit
) -> pa.Table:
    # Hashes are uniform, so this pre-filter leaves about twice the required rows for the final sort.
    fraction = (2 * limit.documents + 100) / max(class_count, 1)
    sample = (
        candidates.where((col("label") == label) & (col("size") <= limit.text_bytes))
        .where(col("key") / 2.0**64 + 0.5 <= fraction)
        .orderBy("key")
        .limit(limit.documents)
        .toArrow()
    )
    return sample.filter(np.cumsum(sample["size"].to_numpy()) <= limit.text_bytes)
