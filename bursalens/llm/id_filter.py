"""Joins that prefilter a large table with a broadcast bitmap, so only candidate rows are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum bitmap size in 64-bit words, regardless of the number of ids.
_WORDS = 1 << 20


def inner_join(
    small_df: DataFrame, large_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join with a prefilter. The first join key must be an integer id. `small_df` is read twice."""
    return small_df.join(_split_by_bit_filter(large_df, small_df, on[0])[0], list(on))


def left_join(large_df: DataFrame, small_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join with a prefilter. The first join key must be an integer id. Both sides are read twice."""
    candidates_df, unmatched_df = _split_by_bit_filter(large_df, small_df, on[0])
    # A shuffled hash join built on the narrow side avoids sorting the wide side.
    joined_df = candidates_df.join(small_df.hint("shuffle_hash"), list(on), "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def anti_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Left anti join with a prefilter. The join key must be an integer id. Both sides are read twice."""
    candidates_df, unmatched_df = _split_by_bit_filter(large_df, small_df, key)
    return unmatched_df.unionByName(
        candidates_df.join(small_df.select(key), key, "left_anti")
    )


def _split_by_bit_filter(
    df: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` with a broadcast bitmap into rows whose `key` may be in `ids` and rows that cannot match."""
    word_idx = pmod(xxhash64(shiftright(col(key).cast("bigint"), 6)), _WORDS).alias(
        "_word"
    )
    bit_mask = expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmap_df = ids.groupBy(word_idx).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_idx).join(broadcast(bitmap_df), "_word", "left")
    is_set = zeroifnull(col("_bits").bitwiseAND(bit_mask)) != 0
    return joined_df.filter(is_set).drop("_word", "_bits"), joined_df.filter(
        ~is_set
    ).drop("_word", "_bits")
