"""Smoothing for time series with one row per day, whose length is bounded by the date range."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lag,
    lit,
    row_number,
    when,
)

# Keeps the weights within a block below 1e100, well short of overflowing a double.
_BLOCK_DECADES = 100


def moving_averages(
    df: DataFrame,
    series_cols: Sequence[str],
    order: str,
    value: str,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Add a simple moving average `average_<size>` per window size, null until the window is full.

    Spark recomputes a sliding frame for every row. Summing one short frame and adding lagged copies of
    that sum is several times cheaper and, unlike differencing a cumulative sum, loses no precision.
    """
    series_window = Window.partitionBy(*series_cols).orderBy(order)
    block_size = math.gcd(*window_sizes)
    block_sum = F.sum(value).over(
        series_window.rowsBetween(1 - block_size, Window.currentRow)
    )
    summed_df = df.withColumn(
        "_sum", when(row_number().over(series_window) >= block_size, block_sum)
    )

    def moving_average(size: int) -> Column:
        return (
            sum(
                lag("_sum", offset).over(series_window)
                for offset in range(0, size, block_size)
            )
            / size
        )

    return summed_df.withColumns(
        {f"average_{size}": moving_average(size) for size in window_sizes}
    ).drop("_sum")


def exponential_average(
    df: DataFrame, series_cols: Sequence[str], order: str, value: str, span: int
) -> DataFrame:
    """Add the exponential moving average (EMA) as `smoothed`, seeded with the first value.

    The recurrence is `alpha * value + (1 - alpha) * previous`, with `alpha = 2 / (span + 1)`.
    Unrolled, it is a running sum of values weighted by powers of `1 / (1 - alpha)`, which a window
    can compute. Those powers would overflow on a long series, so they are reset in each block of
    rows, and every block carries over the final EMA of the previous one.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = int(_BLOCK_DECADES / -math.log10(decay))

    series_window = Window.partitionBy(*series_cols).orderBy(order)
    index = row_number().over(series_window) - 1
    indexed_df = df.withColumn("_index", index).withColumns(
        {
            "_block": floor(col("_index") / block_size),
            "_step": col("_index") % block_size,
        }
    )

    step = col("_step")
    weighted_value = col(value) * when(col("_index") == 0, 1.0).otherwise(alpha)
    block_window = Window.partitionBy(*series_cols, "_block").orderBy(order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_ema_df = indexed_df.withColumn(
        "_own",
        F.sum(weighted_value * F.pow(decay, -step)).over(running_window)
        * F.pow(decay, step),
    )

    preceding_window = (
        Window.partitionBy(*series_cols)
        .orderBy("_block", order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_ends = collect_list(when(step == block_size - 1, col("_own"))).over(
        preceding_window
    )
    carryover = aggregate(
        "_ends", lit(0.0), lambda acc, block_end: acc * decay**block_size + block_end
    )
    smoothed = col("_own") + carryover * F.pow(decay, step + 1)
    return block_ema_df.withColumn("_ends", block_ends).select(
        *df.columns, smoothed.alias("smoothed")
    )
