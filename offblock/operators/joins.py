"""Join optimizations for low match rates and skewed keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from offblock.functions.columns import unique_column_name

# A filter has at most 2**FILTER_INDEX_BITS words. Each key sets up to BITS_PER_KEY bits in one word.
FILTER_INDEX_BITS = 20
BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter on join keys, used to prune non-matching rows before a shuffle.

    The filter has at most `2**index_bits` 16-byte rows regardless of key count, so it is safe to
    broadcast. At ten keys per row, the false positive rate is about 5%. A saturated filter prunes
    fewer rows but never produces false negatives.
    """

    def __init__(
        self, keys_df: DataFrame, key: Column, index_bits: int = FILTER_INDEX_BITS
    ):
        self._last_word = 2**index_bits - 1
        key_hash = col("hash")
        self._words = (
            keys_df.select(xxhash64(key).alias("hash"))
            .groupBy(key_hash.bitwiseAND(self._last_word))
            .agg(bit_or(_key_bitmask(key_hash)))
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` by `key` into possible matches and definite non-matches."""
        hash_col, word_col, bits_col = (
            unique_column_name(df, name) for name in ("hash", "word", "bits")
        )
        joined_df = df.withColumn(hash_col, xxhash64(key)).join(
            broadcast(self._words.toDF(word_col, bits_col)),
            col(hash_col).bitwiseAND(self._last_word) == col(word_col),
            "left",
        )
        bitmask = _key_bitmask(col(hash_col))
        might_match = col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
        return (
            joined_df.where(might_match).drop(hash_col, word_col, bits_col),
            joined_df.where(~might_match).drop(hash_col, word_col, bits_col),
        )


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    one = lit(1).cast("long")
    return call_function("shiftleft", one, position.bitwiseAND(63).cast("int"))


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, possibly skewed `df` to a `lookup_df` that has one row per join key.

    Each key is salted into as many buckets as there are shuffle partitions, and its lookup row is
    replicated only for the salts that occur. Neither side needs to be small.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, pmod(xxhash64("*"), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, salt_col)
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, salt_col], how).drop(salt_col)


def _key_bitmask(key_hash: Column) -> Column:
    """Return a key's bitmask within its word, derived from the high-order bits of its hash."""
    positions = (shiftrightunsigned(key_hash, 58 - 6 * n) for n in range(BITS_PER_KEY))
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), map(single_bit, positions))
