"""Helpers for doubles that may be null, NaN or infinite. The checks rely on Spark ordering NaN above infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    lit,
    nanvl,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def is_finite_positive(value: Column) -> Column:
    return (value > 0) & (value < math.inf)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return `current / previous - 1`, or null if either is null or `previous` is 0."""
    return try_divide(current, previous) - 1


def varies(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Merging partial variances introduces floating-point error, so checking for zero variance is unreliable.
    """
    return F.min(value) < F.max(value)


def stable_mean(value: Column | str) -> Column:
    """Return a mean aggregate that is exact for constant groups of any size."""
    return when(varies(value), avg(value)).otherwise(F.min(value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate the Pearson correlation of non-null pairs. A constant input yields null instead of an error."""
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    correlation = nan_to_null(try_divide(regr_sxy(y, x), denominator))
    return when(varies(x) & varies(y), clip(correlation, -1.0, 1.0))
