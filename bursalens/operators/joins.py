"""Join helpers that Spark lacks: null-safe, salted and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from bursalens.sources.tasks import with_hash_join_hint, estimate_task_count

SLICE_ROWS = 10_000

_MAX_HOT_KEYS = 1_000
_MAX_SLICES = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns of `left`.

    Spark reshuffles both sides of such a join, so adaptive query execution (AQE) can split a hot key.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
    sizes: DataFrame | None = None,
    hash_right: bool = False,
) -> DataFrame:
    """Run an inner, left or semi join, salting each hot key of `left` to spread it over several tasks.

    AQE skew handling does not apply when one side was just aggregated by the join key, nor does it
    detect a key with small input but huge join output. Here a key is split into salt buckets by the
    hash of `salt_by`, so that each yields about `SLICE_ROWS` rows, assuming a left row matches
    `fan_out` right rows. Right rows are replicated across buckets only for hot keys. A caller that already
    has the `count` of each frequent key's left rows can pass them as `sizes`. If `right` is little
    more than a list of keys, `hash_right` requests a hash join, so that no task buffers and sorts its left rows.

    Only the list of the 1,000 hottest keys is broadcast. Any other key accounts for under 0.1%
    of the rows and is not split.
    """
    num_buckets = least(ceil(col("count") * fan_out / SLICE_ROWS), lit(_MAX_SLICES))
    sizes = left.groupBy(*on).count() if sizes is None else sizes
    skewed_keys = sizes.select(*on, num_buckets.alias("_slices")).filter("_slices > 1")
    hot_keys = broadcast(skewed_keys.orderBy(desc("_slices"), *on).limit(_MAX_HOT_KEYS))
    salt_count = coalesce("_slices", lit(1))
    salted_key = [*on, "_salt"]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(on), "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    sides = [
        add_salt(left, pmod(xxhash64(*salt_by), salt_count)),
        add_salt(right, explode(sequence(lit(0), salt_count - 1))),
    ]
    if fan_out > 1:
        # The inputs are small, so Spark would otherwise broadcast a side or coalesce the salted partitions.
        num_partitions = estimate_task_count(right) or int(
            left.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sides = [side.repartition(num_partitions, *salted_key) for side in sides]
    return (
        sides[0]
        .join(
            with_hash_join_hint(sides[1]) if hash_right else sides[1], salted_key, how
        )
        .drop("_salt")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], day: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its `day`.

    Both sides are unioned and sorted once, which avoids a range join. Aggregate each to one row per key
    and day first: the date range then bounds each window partition, however skewed the key was.
    """
    value_cols = [name for name in right.columns if name not in (*by, day)]
    updates = right.select(*by, day, struct(*value_cols).alias("_update"))
    running_window = (
        Window.partitionBy(*by)
        .orderBy(day, isnull("_update"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.unionByName(updates, allowMissingColumns=True)
        .withColumn("_known", last("_update", ignorenulls=True).over(running_window))
        .filter(isnull("_update"))
        .select(*left.columns, "_known.*")
    )
