"""A fixed-size Bloom filter that prunes unmatched rows before a shuffle, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cellwear.llm.frames import temp_column_name

BITMAP_WORDS = 1 << 20


def bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``lookup_df``, plus false positives that an exact join must remove.

    Each lookup key sets one bit in ``num_words`` 64-bit words, so at most ``num_words`` (index, word) pairs are
    broadcast regardless of the size of ``lookup_df``. The false positive rate is the fraction of bits that are set.
    """
    return split_by_bloom_filter(df, lookup_df, keys, num_words)[0]


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``bloom_filter`` and definite non-matches. Each output scans ``df``."""
    index_col = temp_column_name()
    bits_col = temp_column_name()
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftrightunsigned(key_hash, 6), num_words)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined_df = df.withColumn(index_col, word_index).join(
        bitmap_df.hint("broadcast"), index_col, "left"
    )
    may_match = coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).drop(index_col, bits_col), joined_df.filter(
        ~may_match
    ).drop(index_col, bits_col)


def left_join_sparse(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join to a materialised ``lookup_df``, using a Bloom filter so most unmatched rows skip the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, [join_key])
    return candidates_df.join(lookup_df, join_key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
