"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from bursalens.operators.sketches import limit_input_partitions
from bursalens.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's non-null count `n`, `mean`, and one quantile per entry in `probabilities`.

    A quantile is interpolated linearly at position `probability * (n - 1)` of the sorted values. Spark's
    `percentile` gives the same result but holds a whole group in the memory of one task. Here the
    values are range-partitioned into slices, the slice sizes determine which ones contain the target
    positions, and only those are sorted.
    """
    partitioned_df = _range_partition_value_counts(df, group_cols, value)
    positions = {
        name: probability * (col("n") - 1)
        for name, probability in probabilities.items()
    }
    target_slices = _find_slices_at_positions(partitioned_df, list(positions.values()))

    slice_window = Window.partitionBy("group", "slice").orderBy("value")
    ranked_df = partitioned_df.join(target_slices, ["group", "slice"]).withColumn(
        "reached", col("before") + F.sum("copies").over(slice_window)
    )
    quantiles = [
        _interpolate_at(position).alias(name) for name, position in positions.items()
    ]
    return (
        ranked_df.groupBy("group", "n", "mean")
        .agg(*quantiles)
        .select("group.*", "n", "mean", *probabilities)
    )


def _range_partition_value_counts(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Count each distinct value as `copies` and range-partition by group and value into evenly sized slices.

    The range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    value_counts = (
        df.dropna(subset=value)
        .groupBy(*group_cols, value)
        .agg(count("*").alias("copies"))
    )
    return materialize(
        value_counts.repartitionByRange(*group_cols, value).select(
            struct(*group_cols).alias("group"),
            spark_partition_id().alias("slice"),
            col(value).alias("value"),
            "copies",
        )
    )


def _find_slices_at_positions(
    partitioned_df: DataFrame, positions: Sequence[Column]
) -> DataFrame:
    """Return the slices containing each position's floor or ceiling, with their offset in the group as `before`."""
    group_window = Window.partitionBy("group")
    slice_sizes = partitioned_df.groupBy("group", "slice").agg(
        F.sum("copies").alias("size"),
        F.sum(col("copies") * col("value")).alias("total"),
    )
    slice_ranges = slice_sizes.withColumns(
        {
            "n": F.sum("size").over(group_window),
            "mean": F.sum("total").over(group_window)
            / F.sum("size").over(group_window),
            "before": F.sum("size").over(group_window.orderBy("slice")) - col("size"),
        }
    )
    start = col("before")
    end = col("before") + col("size")
    predicates = [
        (ceil(position) >= start) & (floor(position) < end) for position in positions
    ]
    return slice_ranges.filter(reduce(operator.or_, predicates))


def _interpolate_at(position: Column) -> Column:
    lower, upper = (
        F.min(when(col("reached") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Compute one `estimate` per group and `pct` in a single pass, with a rank error of at most `n / accuracy`."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        limit_input_partitions(df)
        .groupBy(*group_cols)
        .agg(count(value).alias("n"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select(*group_cols, "n", inline(arrays_zip("pct", "estimate")))
        .select(*group_cols, "pct", "n", "estimate")
    )


def iqr_fences(
    q1: Column, q3: Column, multiplier: float = 1.5
) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, beyond which a box plot treats a value as an outlier."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin
