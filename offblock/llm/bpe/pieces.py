r"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

This is a vectorized equivalent of the following regex, computed from character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from offblock.llm.arrays import get_string_buffers, to_binary_array

LETTER, NUMBER, SYMBOL, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all pieces in order and the piece count per text. A special token is one piece."""
    data, offsets = get_string_buffers(texts)
    content = data.tobytes()
    code_points = np.frombuffer(content.decode().encode("utf-32-le"), np.uint32)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    special_spans = np.searchsorted(
        byte_offsets, _find_special_spans(content, offsets, special_tokens)
    )

    hard_boundaries = np.zeros(len(code_points) + 1, bool)
    hard_boundaries[np.searchsorted(byte_offsets, offsets)] = True
    hard_boundaries[special_spans] = True
    boundaries = _find_piece_boundaries(code_points, hard_boundaries)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    piece_offsets = byte_offsets[boundaries]
    return to_binary_array(data, piece_offsets), np.diff(
        np.searchsorted(piece_offsets, offsets)
    )


def _find_special_spans(
    content: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the (start, end) byte offsets of each special token. Matches never span texts."""
    spans = []
    if present := sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in pairwise(offsets):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_piece_boundaries(
    code_points: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Flag whether a piece ends before each code point. No piece crosses `hard_boundaries`."""
    classes = _classify_code_points(code_points)
    is_last_space = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~hard_boundaries[1:-1]
    )
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (classes[:-1] != classes[1:]) & (code_points[:-1] != ord(" "))
    boundaries[:-2] |= is_last_space

    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        boundaries[starts + 1] = False
        boundaries[starts + 1 + len(suffix)] = True
    return boundaries


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    candidates = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    class_lookup = np.zeros(candidates[-1] + 1, np.uint8)
    class_lookup[candidates] = [_classify_code_point(point) for point in candidates]
    return class_lookup.take(code_points)


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(point))) == 1:
            return char_class
    return SPACE
