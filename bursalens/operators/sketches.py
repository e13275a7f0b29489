"""Support for aggregates whose partial results are large, such as sketches and model counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_PARTIAL_SKETCHES = 20_000


def limit_input_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a very large input so that each task reads several splits, without a shuffle.

    Every task sends one sketch per group to a single reducer. At a million splits, merging those
    would take longer than the scan. Smaller inputs keep their existing partitions.
    """
    return df.coalesce(MAX_PARTIAL_SKETCHES)
