"""Encode and decode text columns, with token ids that match the `tokenizers` library.

Both operations are projections: they keep every row, including duplicates, and need no shuffle.
Null text is treated as empty and encodes to an empty array. Special tokens in the text map to their
ids, but none are added. Runtime is linear in text length, even for a single very long word.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce

from offblock.llm.arrays import get_string_buffers, to_binary_array, lengths_to_offsets
from offblock.llm.bpe.pieces import pretokenize
from offblock.llm.bpe.prefixes import PrefixEncoder
from offblock.llm.bpe.vocabulary import Vocabulary
from offblock.llm.tasks import map_column, iter_slices
from offblock.llm.text import to_valid_utf8

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization and decoding are fastest on chunks that fit in the CPU cache.
CHUNK_BYTES = 2**18

# Maximum encoded pieces cached per worker. The first pieces seen are kept, as they include the
# common ones.
PIECE_CACHE_SIZE = 400_000


class Codec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, definition: bytes):
        vocabulary = Vocabulary(definition)
        self._special = vocabulary.special
        self._spellings = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._encoder = PrefixEncoder(vocabulary)
        self._known_pieces = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Requires at least one row."""
        pretokenized = (
            pretokenize(chunk, self._special)
            for chunk in iter_slices(texts, CHUNK_BYTES)
        )
        piece_chunks, piece_counts = zip(*pretokenized, strict=True)
        n_cached = len(self._known_pieces)
        pieces = pa.concat_arrays(
            [self._known_pieces, *piece_chunks]
        ).dictionary_encode()
        ids_by_piece = pa.concat_arrays(
            [self._known_ids, self._encoder.encode(pieces.dictionary[n_cached:])]
        )
        if len(ids_by_piece) <= PIECE_CACHE_SIZE:
            self._known_pieces, self._known_ids = pieces.dictionary, ids_by_piece
        ids = ids_by_piece.take(pieces.indices[n_cached:])
        piece_offsets = lengths_to_offsets(np.concatenate(piece_counts))
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. Requires at least one row."""
        return pa.concat_arrays(
            [self._decode_step(chunk) for chunk in iter_slices(ids, CHUNK_BYTES)]
        )

    def _decode_step(self, ids: pa.ListArray) -> pa.StringArray:
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, offsets = get_string_buffers(self._spellings.take(lookup_ids))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class Tokenizer:
    """A tokenizer loaded from a file on the driver and broadcast to the executors.

    `path` defaults to the 50,257-token vocabulary in the `TOKENIZER_DIR` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        definition = file_path.read_bytes()
        self.size = len(Vocabulary(definition).tokens)
        self._definition = spark.sparkContext.broadcast(definition)

    @property
    def codec(self) -> Codec:
        """The codec to use inside a task, built once per Python worker."""
        return _get_codec(self._definition.value)

    def encode(self, text: Column) -> Column:
        """Encode a text column as an `array<int>` of token ids."""
        return map_column(
            to_valid_utf8(text), lambda texts: self.codec.encode(texts), "array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        ids_or_empty = coalesce(ids.cast("array<int>"), array())
        return map_column(
            ids_or_empty, lambda id_lists: self.codec.decode(id_lists), "string"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single Python UDF, returning a struct of `ids` and `decoded`."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self.codec.decode(ids)], ["ids", "decoded"]
            )

        result_type = "struct<ids: array<int>, decoded: string>"
        return map_column(to_valid_utf8(text), encode_and_decode, result_type)


@lru_cache(maxsize=2)
def _get_codec(definition: bytes) -> Codec:
    return Codec(definition)
