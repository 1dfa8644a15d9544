"""Split texts into passages and extract language-agnostic features from each."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.arrays import (
    get_string_buffers,
    hash_strings,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    split_words,
)
from offblock.llm.classifiers.attention import Bags

PASSAGE_WORDS = 64
LENGTH_BIN_EDGES = (2, 3, 4, 6, 9, 13, 20)

# Added to the word count when computing ratios, so very short passages are only weak evidence.
SMOOTHING_WORDS = 4

# Characters that are counted together. All others fall into one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    ":;-'\"()",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
_OTHER_KIND = len(CHARACTER_CLASSES)
_CONTINUATION = len(CHARACTER_CLASSES) + 1


def describe_passages(texts: pa.Array) -> Bags:
    """Convert texts to bags of passages with word, word-length, repetition and character features.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words. A text with no words
    yields a single passage whose features are all 0.
    """
    words = split_words(texts)
    passage_counts = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    text_ids = segment_ids(words.per_text)
    passage_ids = lengths_to_offsets(passage_counts)[text_ids] + (
        segment_positions(words.per_text)
        * passage_counts[text_ids]
        // words.per_text[text_ids]
    )
    sizes = np.bincount(passage_ids, minlength=passage_counts.sum())

    hashes = hash_strings(pc.utf8_trim(pc.utf8_lower(words.distinct), ".,"))[
        words.indices
    ]
    length_bins = np.digitize(
        pc.utf8_length(words.distinct).to_numpy(), LENGTH_BIN_EDGES
    )
    repetition_flags = _repetition_flags(hashes, passage_ids, text_ids)
    word_counts = np.hstack(
        [
            _histogram(
                passage_ids,
                len(sizes),
                length_bins[words.indices],
                len(LENGTH_BIN_EDGES) + 1,
            ),
            np.column_stack([segment_sums(flags, sizes) for flags in repetition_flags]),
            sizes[:, None],
        ]
    )
    char_counts = segment_sums(_character_counts(words.distinct)[words.indices], sizes)
    smoothed_sizes = (sizes + SMOOTHING_WORDS)[:, None]
    features = np.hstack(
        [word_counts / smoothed_sizes, np.log1p(char_counts / smoothed_sizes)]
    )
    return Bags(
        passage_counts,
        features.astype(np.float32),
        sizes,
        (hashes >> 33).astype(np.int32),
    )


def _character_counts(words: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, _OTHER_KIND)
    byte_to_class[0x80:0xC0] = _CONTINUATION
    for char_class, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = char_class
    data, offsets = get_string_buffers(words)
    word_ids = segment_ids(np.diff(offsets))
    counts = _histogram(word_ids, len(words), byte_to_class[data], _CONTINUATION + 1)
    return counts[:, :_CONTINUATION].astype(np.float32)


def _repetition_flags(
    hashes: np.ndarray, passage_ids: np.ndarray, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Flag words repeated consecutively, words repeated in a passage and trigrams repeated in a text."""
    lag1_hashes = np.where(np.diff(text_ids, prepend=-1) == 0, np.roll(hashes, 1), 0)
    lag2_hashes = np.where(lag1_hashes != 0, np.roll(lag1_hashes, 1), 0)
    trigram_hashes = hashes + 3 * lag1_hashes + 9 * lag2_hashes
    return [
        hashes == lag1_hashes,
        _is_duplicate(hashes + passage_ids.astype(np.uint64)),
        _is_duplicate(trigram_hashes + text_ids.astype(np.uint64)),
    ]


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Flag keys seen earlier. Relies on Arrow assigning dictionary indices in first-seen order."""
    indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(indices), prepend=-1) == 0


def _histogram(
    rows: np.ndarray, n_rows: int, bins: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )
