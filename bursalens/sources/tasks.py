"""Partition sizing helpers that keep task size bounded as the input grows.

Spark sizes scans and adaptive shuffles by compressed bytes. Numeric rows expand 20x or more in an
aggregation or sort, so stages that buffer all their rows need much smaller partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Target on-disk bytes per task: just under a million bars.
TASK_BYTES = 8 << 20

# The size Spark reports for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1
# Size estimates can be far off, so cap the task count. Only the session's own setting can exceed the cap.
_MAX_TASKS = 16_384
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source of `df` from plan statistics. Return 0 if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count for `df`, or return None if Spark's default of one per core is enough.

    The count is a power of two so that shuffle partitions align with table buckets.
    """
    spark = df.sparkSession
    required_tasks = min(math.ceil(estimate_source_bytes(df) / TASK_BYTES), _MAX_TASKS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return 1 << (max(required_tasks, shuffle_partitions) - 1).bit_length()


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Hash-partition by `key`, sized by `estimate_task_count`. Aggregations and windows by key reuse the shuffle."""
    num_partitions = estimate_task_count(df)
    return (
        df.repartition(num_partitions, *key) if num_partitions else df.repartition(*key)
    )


def repartition_by_range(df: DataFrame, *key: str) -> DataFrame:
    """Range-partition by `key`, sized by `estimate_task_count`. Sampling the bounds takes an extra pass over `df`."""
    num_partitions = estimate_task_count(df)
    return (
        df.repartitionByRange(num_partitions, *key)
        if num_partitions
        else df.repartitionByRange(*key)
    )


def with_hash_join_hint(keys_df: DataFrame) -> DataFrame:
    """Make `keys_df` the build side of a hash join to avoid buffering and sorting the other side.

    No hint is added if Spark can broadcast it. Otherwise a shuffle hash join is requested.
    """
    broadcast_threshold = (
        keys_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        keys_df
        if 0 < estimate_source_bytes(keys_df) <= broadcast_threshold
        else keys_df.hint("shuffle_hash")
    )


def small_scans(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits capped at `TASK_BYTES`, for data that is sorted without a shuffle."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", TASK_BYTES // 32)
    return session


@contextmanager
def in_shares(scan: DataFrame) -> Iterator[DataFrame]:
    """Yield `scan` in partitions of up to about `TASK_BYTES`, with at least as many shuffle partitions in the block.

    Tasks can then aggregate map-side, so the rows of a hot key never end up in a single task.
    The scan is repartitioned only if its splits are too large, and by all columns to distribute hot keys.
    """
    spark = scan.sparkSession
    num_splits = scan.rdd.getNumPartitions()
    shuffle_partitions = (
        spark._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    conf_overrides = {
        _INITIAL_PARTITION_NUM_KEY: max(
            shuffle_partitions,
            estimate_task_count(scan) or 0,
            min(num_splits, _MAX_TASKS),
        ),
        _ADVISORY_PARTITION_SIZE_KEY: min(
            parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)), TASK_BYTES
        ),
    }
    original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        yield (
            repartition_by_key(scan, *scan.columns)
            if estimate_source_bytes(scan) > num_splits * TASK_BYTES
            else scan
        )
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
