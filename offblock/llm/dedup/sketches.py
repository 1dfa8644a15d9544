"""FracMinHash sketches for estimating text containment.

A sketch keeps every shingle hash in the lowest fraction of the hash range. Unlike a fixed-size
sketch, it grows with the text, so texts of very different lengths can be compared, and sketches
can be merged by set union (Irber et al., 2022, "FracMinHash").

All operations are projections using built-in functions: they preserve all rows, including
duplicates, and need no shuffle. Null texts and texts without words have empty sketches. Short texts
may too; a larger fraction improves their estimates. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from offblock.llm.text import null_to_empty, bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8
HEX_DIGITS = 16


def compare_texts(
    df: DataFrame,
    text_col: str,
    *other_cols: str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Sketch the text columns and estimate the containment of `text_col` in each of `other_cols`.

    Adds `<name>_sketch` for every given column and `in_<name>` for each of `other_cols`,
    overwriting any existing columns with those names.
    """
    names = (text_col, *other_cols)
    sketches = {
        f"{name}_sketch": build_sketch(col(name), fraction, shingle_words)
        for name in names
    }
    query_sketch = col(f"{text_col}_sketch")
    scores = {
        f"in_{name}": containment(query_sketch, col(f"{name}_sketch"))
        for name in other_cols
    }
    return df.withColumns(sketches).withColumns(scores)


def build_sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the lowercased text's sorted, distinct shingle hashes below the sampling threshold."""
    hashes = _shingle_hashes(lower(null_to_empty(text)), shingle_words)
    return sort_array(array_distinct(downsample(hashes, fraction)))


def downsample(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to `fraction`. Only sketches with the same fraction are comparable."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    max_hash = -(2**63) + max(int(fraction * 2**64) - 1, 0)
    return F.filter(hashes, lambda value: value <= max_hash)


def merge_sketches(*sketches: Column) -> Column:
    """Return the sorted union of the sketches."""
    return sort_array(array_distinct(concat(*sketches)))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query`'s shingles that also occur in `reference`, from 0 to 1.

    An empty `query` is not evidence of overlap: it scores 0, or 1 if `reference` is also empty.
    """
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    digits = transform(hashes, lambda value: lpad(F.hex(value), HEX_DIGITS, "0"))
    return lower(array_join(digits, ""))


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 of each space-joined word n-gram. Shorter texts form a single shingle."""

    def hash_shingles(words: Column) -> Column:
        num_shingles = least(
            size(words), greatest(size(words) - (shingle_words - 1), lit(1))
        )
        return transform(
            F.slice(words, 1, num_shingles),
            lambda word, index: xxhash64(
                concat_ws(
                    " ", word, *(get(words, index + n) for n in range(1, shingle_words))
                )
            ),
        )

    return bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), hash_shingles)
