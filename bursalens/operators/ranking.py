"""Per-group deduplication, top-k and sampling, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from bursalens.sources.workspace import materialize


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by the `order` columns. Nulls sort lowest.

    This is an aggregation, so each task shuffles only one row per key, and it also works on a stream.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_latest.*")


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank as `place`.

    Spark applies the limit within every task before the shuffle, for `k` up to the setting
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of up to `size` rows per group, without replacement.

    `weight` is the number of input rows that each sampled row represents. Rows are selected by the
    hash of `id_col`, so the sample does not depend on partitioning.
    """
    df = materialize(df)
    sample_order = [xxhash64(id_col, lit(seed)), id_col]
    counts = df.groupBy(*group_cols).agg(count("*").alias("_rows"))
    return (
        top_k(df, group_cols, sample_order, size)
        .join(counts, list(group_cols))
        .select(*df.columns, (col("_rows") / least("_rows", lit(size))).alias("weight"))
    )
