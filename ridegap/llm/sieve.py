"""Bloom filter joins that avoid shuffling wide rows when only a small fraction of their keys match.

A Bloom filter of the join keys prefilters rows before the shuffle. Its size is capped, so it can
always be broadcast. Exceeding its capacity only passes more false positives to the exact join.
That join is always a sort-merge join, so the keys are never collected on a single node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.llm.batches import unique_column_name

# Maximum Bloom filter size in 64-bit words (one per row), enough for about 20 million keys.
FILTER_WORDS = 1 << 21


def _bloom_word_index(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 24), F.lit(FILTER_WORDS))


def _bloom_bit_mask(key_hash: Column) -> Column:
    positions = (
        F.pmod(F.shiftright(key_hash, shift), F.lit(64)).cast("int")
        for shift in (0, 6, 12)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ),
    )


def _split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    ``keys_df`` must have a single column of the same type as ``key``.
    """
    word_col, bits_col, hash_col = (
        unique_column_name(df, name) for name in ("word", "bits", "hashed")
    )
    build_hash = F.xxhash64(keys_df[0])
    probe_hash = F.col(hash_col)
    bloom_df = keys_df.groupBy(_bloom_word_index(build_hash).alias(word_col)).agg(
        F.bit_or(_bloom_bit_mask(build_hash)).alias(bits_col)
    )
    joined_df = df.withColumn(hash_col, F.xxhash64(key)).join(
        F.broadcast(bloom_df), _bloom_word_index(probe_hash) == F.col(word_col), "left"
    )
    may_match = (
        F.col(bits_col)
        .bitwiseAND(_bloom_bit_mask(probe_hash))
        .eqNullSafe(_bloom_bit_mask(probe_hash))
    )
    return joined_df.filter(may_match).drop(
        word_col, bits_col, hash_col
    ), joined_df.filter(~may_match).drop(word_col, bits_col, hash_col)


def bloom_join(df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to ``small_df`` on ``key``, prefiltering ``df`` with a Bloom filter."""
    candidates_df, _ = _split_by_bloom_filter(df, F.col(key), small_df.select(key))
    return candidates_df.join(small_df.hint("merge"), key)


def bloom_anti_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is null or absent from the single-column ``keys_df``.

    Scans ``df`` twice to avoid shuffling all of its rows.
    """
    candidates_df, unmatched_df = _split_by_bloom_filter(df, key, keys_df)
    key_col = unique_column_name(df, "key")
    return unmatched_df.union(
        candidates_df.join(
            keys_df.toDF(key_col).hint("merge"), key == F.col(key_col), "left_anti"
        )
    )
