"""Model persistence: one file for the metadata and lexicon, plus one trie file per shard."""

from dataclasses import asdict, dataclass, fields
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from offblock.llm.ngram.storage import load_arrays, write_arrays
from offblock.llm.ngram.windows import Lexicon
from offblock.sources.folders import qualify_path


@dataclass(frozen=True)
class ModelMetadata:
    """The n-gram order, shard count, and total and distinct training token counts."""

    order: int
    shards: int
    train_tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """Model state broadcast to every task. Its size is bounded by the lexicon size."""

    uri: str
    summary: ModelMetadata
    lexicon: Lexicon
    backoffs: np.ndarray  # Quantised backoff weight for each frequent word as a context

    def save(self) -> None:
        """Write `model.arrow` to finalise the model directory once all shards are written."""
        metadata = np.array(list(asdict(self.summary).values()))
        arrays = {"summary": metadata, "backoffs": self.backoffs, **vars(self.lexicon)}
        write_arrays(f"{self.uri}/model.arrow", arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that `train_language_model` saved at `path`."""
        uri = qualify_path(spark, path)
        arrays = load_arrays(f"{uri}/model.arrow")
        lexicon = Lexicon(*(arrays[field.name] for field in fields(Lexicon)))
        return cls(
            uri, ModelMetadata(*arrays["summary"].tolist()), lexicon, arrays["backoffs"]
        )


def shard_uri(model_uri: str, shard_id: int) -> str:
    """Return the URI of a shard's trie file."""
    return f"{model_uri}/shards/{shard_id:06}.arrow"
