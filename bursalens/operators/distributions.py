"""Aggregations for histograms, density curves and box plots.

Each needs a first pass to compute statistics, so the required columns are materialized once
to avoid parsing the source again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from bursalens.functions.numeric import is_finite
from bursalens.operators.quantiles import QUARTILES, exact_quantiles, iqr_fences
from bursalens.operators.statistics import summary_aggregates
from bursalens.sources.literals import literal_table
from bursalens.sources.workspace import materialize

MAX_BROADCAST_CATEGORIES = 1_000

_NEGLIGIBLE_DENSITY = 1e-200
# Distance, in bandwidths, at which a Gaussian kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39


def _materialize_category_stats(stats_df: DataFrame) -> DataFrame:
    """Materialize a chart's per-category statistics for joining back to the values.

    Category cardinality is usually far too low to shuffle on, so the statistics are broadcast. Above
    `MAX_BROADCAST_CATEGORIES`, they are materialized for a regular join instead.
    """
    rows = stats_df.limit(MAX_BROADCAST_CATEGORIES + 1).collect()
    if len(rows) > MAX_BROADCAST_CATEGORIES:
        return materialize(stats_df)
    return broadcast(
        literal_table(stats_df.sparkSession, rows, stats_df.schema.toDDL())
    )


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Count the finite values in equal-width bins between their minimum and maximum.

    Empty bins are included, the last bin includes its upper edge, and the range of a constant column
    is widened by 0.5 on each side. The result is empty if there are no finite values.
    """
    values = materialize(df.select(value).filter(is_finite(col(value))))
    low, high = values.agg(F.min(value), F.max(value)).first()
    if low is None:
        schema = "bin int, lower_edge double, upper_edge double, count bigint"
        return literal_table(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5

    raw_bin = floor(try_divide(col(value) - low, lit(high - low)) * bins)
    binned_df = values.select(
        least(raw_bin, lit(bins - 1)).alias("bin"), lit(1).alias("count")
    )
    all_bins = df.sparkSession.range(0, bins, 1, 1).selectExpr(
        "id AS bin", "0 AS count"
    )
    counts = (
        binned_df.unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("count").alias("count"))
    )

    index, width = col("bin"), (high - low) / bins
    return counts.select(
        index.cast("int"),
        (low + index * width).alias("lower_edge"),
        when(index == bins - 1, high)
        .otherwise(low + (index + 1) * width)
        .alias("upper_edge"),
        "count",
    )


def density_curves(
    values: DataFrame,
    panel: str,
    hue: str,
    grid_size: int,
    bins_per_bandwidth: int | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) of the finite `value`s per `panel` and `hue`.

    Each curve uses Scott's rule for its bandwidth, extends three bandwidths beyond its values, and is
    scaled by its share of the panel's values. Groups with zero variance produce no curve.

    The exact KDE evaluates one kernel per value and grid point within the kernel radius. With
    `bins_per_bandwidth`, values are first binned and replaced by the bin mean, so far fewer are evaluated.
    """
    curve_keys = [panel, hue]
    values = materialize(values.select(*curve_keys, "value"))
    curve_params = _materialize_category_stats(
        _compute_curve_parameters(values, panel, hue, grid_size)
    )

    weighted_df = values.join(curve_params, curve_keys).withColumn("mass", lit(1))
    if bins_per_bandwidth:
        bin_index = floor(expr("(value - start) / bandwidth") * bins_per_bandwidth)
        binned_df = weighted_df.groupBy("curve_no", bin_index).agg(
            avg("value").alias("value"), count("*").alias("mass")
        )
        weighted_df = binned_df.join(curve_params, "curve_no")

    grid = curve_params.selectExpr(
        "*", f"explode(sequence(0, {grid_size - 1})) AS point_no"
    )
    density = expr("coalesce(kernels, 0) / (bandwidth * panel_values)") / math.sqrt(
        2 * math.pi
    )
    return grid.join(
        _kernel_sums(weighted_df, grid_size), ["curve_no", "point_no"], "left"
    ).select(
        *curve_keys,
        "point_no",
        expr("start + point_no * step AS x"),
        when(density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def _kernel_sums(weighted_df: DataFrame, grid_size: int) -> DataFrame:
    first_point = (
        f"greatest(floor((value - {_KERNEL_RADIUS} * bandwidth - start) / step), 0)"
    )
    last_point = f"least(ceil((value + {_KERNEL_RADIUS} * bandwidth - start) / step), {grid_size - 1})"
    return (
        weighted_df.selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
        )
        .withColumn("z", expr("(start + point_no * step - value) / bandwidth"))
        .groupBy("curve_no", "point_no")
        .agg(expr("sum(mass * exp(-0.5D * z * z)) AS kernels"))
    )


def _compute_curve_parameters(
    values: DataFrame, panel: str, hue: str, grid_size: int
) -> DataFrame:
    return (
        values.groupBy(panel, hue)
        .agg(count("*").alias("n"), *summary_aggregates("value"))
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY `{panel}`) AS panel_values",
            "stddev * pow(n, -0.2) AS bandwidth",
        )
        .filter("min_value < max_value AND bandwidth > 0")
        .selectExpr(
            f"`{panel}`",
            f"`{hue}`",
            "monotonically_increasing_id() AS curve_no",
            "panel_values",
            "bandwidth",
            "min_value - 3 * bandwidth AS start",
            f"(max_value - min_value + 6 * bandwidth) / {grid_size - 1} AS step",
        )
    )


def with_fences(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Keep the rows with a finite value and add their group's `n`, exact quartiles and IQR fences."""
    df = materialize(df.filter(is_finite(col(value))))
    low, high = iqr_fences(col("q1"), col("q3"))
    stats_df = exact_quantiles(df, group_cols, value, QUARTILES)
    stats_df = stats_df.withColumns({"low_fence": low, "high_fence": high})
    return df.join(_materialize_category_stats(stats_df), list(group_cols))


def box_statistics(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Return each group's `n`, quartiles, whiskers (min and max within the fences) and outlier count."""
    is_inlier = col(value).between(col("low_fence"), col("high_fence"))
    return (
        with_fences(df.select(*group_cols, value), group_cols, value)
        .groupBy(*group_cols, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col(value))).alias("whisker_low"),
            F.max(when(is_inlier, col(value))).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def box_outliers(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Return the rows outside their group's IQR fences, with the `side` and the `fence` they exceed."""
    is_low = col(value) < col("low_fence")
    is_high = col(value) > col("high_fence")
    return (
        with_fences(df, group_cols, value)
        .filter(is_low | is_high)
        .select(
            *df.columns,
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, col("low_fence")).otherwise(col("high_fence")).alias("fence"),
        )
    )
