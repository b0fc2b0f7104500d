"""A Bloom filter that selects the few candidate rows for a join, so the rest need not be shuffled.

Rows are identified by `key_hash`, a 64-bit hash of the join key. Each hash sets three bits in one of at most
`WORDS` rows, so the filter can be broadcast regardless of the number of keys. There are no false negatives.
The false positive rate is about 1% at a million keys, so an exact join must follow.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2**18


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return F.pmod(key_hash, F.lit(WORDS)), reduce(Column.bitwiseOR, bits)


def build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter containing the `key_hash` of every row in `df`."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, preserving partitioning and row order."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    is_hit = (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(mask) == mask)
    return df.join(F.broadcast(bloom_filter), is_hit, "left_semi"), df.join(
        F.broadcast(bloom_filter), is_hit, "left_anti"
    )
