"""Semi and anti joins against a table of keys that avoid shuffling non-matching rows.

Small key sets are broadcast. For larger ones, a Bloom filter of bounded size is broadcast, and only the rows
that pass it go on to an exact join. The join key is all the columns of `keys`, with null-safe equality. `keys` is
scanned several times, so it should be materialized. Passing its row `count` saves one of these scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from bursalens.operators.joins import null_safe_join
from bursalens.sources import tasks

_MAX_BROADCAST_KEYS = 1_000_000
# Each key sets four bits of one 64-bit word. At four keys per word, the false positive rate is under 1%.
_BITS_PER_KEY, _KEYS_PER_WORD = 4, 4
_MAX_WORDS = 1 << 21


def with_keys(rows: DataFrame, keys: DataFrame, count: int | None = None) -> DataFrame:
    """Return the rows that match one of the `keys` (left semi join)."""
    count = keys.count() if count is None else count
    if _can_broadcast(keys, count):
        return null_safe_join(rows, broadcast(keys), keys.columns, "left_semi")
    candidates, _ = split_by_key_membership(rows, keys, count)
    return null_safe_join(candidates, keys.hint("merge"), keys.columns, "left_semi")


def without_keys(
    rows: DataFrame,
    keys: DataFrame,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
    count: int | None = None,
) -> DataFrame:
    """Return the rows that match none of the `keys` (left anti join), applying `regroup` to any shuffled ones."""
    count = keys.count() if count is None else count
    if _can_broadcast(keys, count):
        return null_safe_join(rows, broadcast(keys), keys.columns, "left_anti")
    candidates, unmatched_df = split_by_key_membership(rows, keys, count)
    false_positives = null_safe_join(
        candidates, keys.hint("merge"), keys.columns, "left_anti"
    )
    return unmatched_df.unionByName(
        regroup(false_positives) if regroup else false_positives
    )


def split_by_key_membership(
    rows: DataFrame, keys: DataFrame, count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches with a Bloom filter. Neither is shuffled."""
    count = keys.count() if count is None else count
    num_words = min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    # Cast first, because equal values of different types hash differently.
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in keys.columns]
    )
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)

    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    probed_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = zeroifnull("_bits").bitwiseAND(key_mask) == key_mask
    return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def _can_broadcast(keys: DataFrame, count: int) -> bool:
    """Return whether materialized keys can be broadcast. They compress too well to rely on file size alone."""
    return (
        tasks.estimate_source_bytes(keys) <= tasks.TASK_BYTES
        and count <= _MAX_BROADCAST_KEYS
    )
