"""Sigma clipping: summary statistics after iterative outlier removal."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
)

from bursalens.functions.numeric import is_finite
from bursalens.sources import workspace
from bursalens.sources.literals import literal_table

DEFAULT_NUM_SLICES = 4_096


class _Moments(NamedTuple):
    n: int
    mean: float
    variance: float
    low: float
    high: float


class _Summary(NamedTuple):
    n: int = 0
    mean: float | None = None
    stddev: float | None = None
    min_value: float | None = None
    max_value: float | None = None


def sigma_clip(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    sigmas: float = 3.0,
    max_passes: int = 50,
    slices: int = DEFAULT_NUM_SLICES,
) -> DataFrame:
    """Summarize each column after iteratively dropping values over `sigmas` standard deviations from the mean.

    The values are sorted once and split into about `slices` ranges, whose moments are collected. Each pass
    prunes whole ranges by their min and max, and rescans only the two per column that straddle its bounds.
    """
    with workspace.scope():
        values = _range_partition_values(df.select(*columns), slices)
        column_moments = _collect_slice_moments(values, len(columns))
        initial_counts = [_combine_moments(moments).n for moments in column_moments]
        pass_counts = [0] * len(columns)
        for _ in range(max_passes):
            predicates = []
            for column, moments in enumerate(column_moments):
                if bounds := _next_clip_bounds(_combine_moments(moments), sigmas):
                    pass_counts[column] += 1
                    predicates += [
                        (col("column") == column) & predicate
                        for predicate in _pop_out_of_bounds_slices(moments, *bounds)
                    ]
            if predicates:
                for moments, clipped_moments in zip(
                    column_moments,
                    _collect_slice_moments(
                        values.filter(reduce(or_, predicates)), len(columns)
                    ),
                ):
                    moments.update(clipped_moments)

    report = [
        (column, pass_count, n, initial_count - n, *statistics)
        for column, pass_count, initial_count, (n, *statistics) in zip(
            columns, pass_counts, initial_counts, map(_combine_moments, column_moments)
        )
    ]
    schema = (
        f"{name_col} string, rounds int, kept bigint, dropped bigint, "
        "mean double, stddev double, min_value double, max_value double"
    )
    return literal_table(df.sparkSession, report, schema)


def _range_partition_values(df: DataFrame, slices: int) -> DataFrame:
    """Materialize each finite `value` with its `column` index and `slice`, sorted to enable data skipping."""
    df = workspace.materialize(df)
    rows_per_slice = df.count() * len(df.columns) // slices + 1
    values = df.select(posexplode(array(*df.columns)).alias("column", "value"))
    # The row ID breaks ties, so that a frequent value is spread over several tasks.
    values = values.filter(is_finite(col("value"))).withColumn(
        "row", monotonically_increasing_id()
    )
    slice_id = expr(f"monotonically_increasing_id() div {rows_per_slice} AS slice")
    return workspace.materialize(
        values.orderBy("column", "value", "row").select("column", "value", slice_id)
    )


def _collect_slice_moments(
    values: DataFrame, column_count: int
) -> list[dict[int, _Moments]]:
    """Collect each column's moments, keyed by slice ID."""
    aggregates = [
        expr(f"{name}(value)") for name in ("count", "avg", "var_pop", "min", "max")
    ]
    column_moments: list[dict[int, _Moments]] = [{} for _ in range(column_count)]
    for column, slice_id, *moments in sorted(
        values.groupBy("column", "slice").agg(*aggregates).collect()
    ):
        column_moments[column][slice_id] = _Moments(*moments)
    return column_moments


def _combine_moments(slices: dict[int, _Moments]) -> _Summary:
    partials = slices.values()
    if not partials:
        return _Summary()
    n = sum(part.n for part in partials)
    mean = sum(part.n * part.mean for part in partials) / n
    sum_of_squares = sum(
        part.n * (part.variance + (part.mean - mean) * (part.mean - mean))
        for part in partials
    )
    stddev = math.sqrt(sum_of_squares / (n - 1)) if n > 1 else None
    return _Summary(
        n,
        mean,
        stddev,
        min(part.low for part in partials),
        max(part.high for part in partials),
    )


def _next_clip_bounds(summary: _Summary, sigmas: float) -> tuple[float, float] | None:
    """Return the bounds for the next pass, or None if it would drop nothing."""
    if summary.min_value == summary.max_value:
        return None
    low = summary.mean - sigmas * summary.stddev
    high = summary.mean + sigmas * summary.stddev
    return (low, high) if summary.min_value < low or summary.max_value > high else None


def _pop_out_of_bounds_slices(
    slices: dict[int, _Moments], low: float, high: float
) -> list[Column]:
    """Remove the slices that extend past the bounds and return predicates for their in-bounds values."""
    predicates = []
    for slice_id in [
        slice_id
        for slice_id, moments in slices.items()
        if moments.low < low or moments.high > high
    ]:
        moments = slices.pop(slice_id)
        if moments.low <= high and moments.high >= low:
            predicates.append(
                (col("slice") == slice_id)
                & col("value").between(max(low, moments.low), min(high, moments.high))
            )
    return predicates
