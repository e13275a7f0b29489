"""Analyses of each ticker's daily closes and volumes.

Bars are aggregated to one row per ticker and day before any window function runs, so even a ticker
with a third of all bars does not skew the window partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lag,
    percentile,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
    year,
)

from bursalens.functions.numeric import pearson, varies
from bursalens.operators import smoothing
from bursalens.operators.quantiles import iqr_fences
from bursalens.operators.statistics import summary_aggregates
from bursalens.prices.bars import daily_closes, group_by_ticker_day
from bursalens.sources.tasks import repartition_by_key


def _partition_closes_by_ticker(bars: DataFrame) -> DataFrame:
    return repartition_by_key(daily_closes(bars), "ticker")


def moving_averages(
    bars: DataFrame, window_sizes: Sequence[int] = (20, 50)
) -> DataFrame:
    """Return daily closes with a simple moving average, `average_<size>`, for each window size."""
    return smoothing.moving_averages(
        _partition_closes_by_ticker(bars),
        ["ticker"],
        "bar_day",
        "daily_close",
        window_sizes,
    )


def exponential_average(bars: DataFrame, span: int = 20) -> DataFrame:
    """Return daily closes with their recursive exponential moving average over the full history as `smoothed`."""
    return smoothing.exponential_average(
        _partition_closes_by_ticker(bars), ["ticker"], "bar_day", "daily_close", span
    )


def daily_growth(bars: DataFrame) -> DataFrame:
    """Compute `growth` as the ratio of each close to the ticker's previous close, regardless of gaps.

    Each ticker's first day has no previous close and is dropped.
    """
    previous_close = lag("daily_close").over(
        Window.partitionBy("ticker").orderBy("bar_day")
    )
    growth = try_divide("daily_close", previous_close)
    return (
        _partition_closes_by_ticker(bars)
        .select("ticker", "bar_day", growth.alias("growth"))
        .dropna(subset="growth")
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute simple daily returns (`growth - 1`) as `change`."""
    return daily_growth(bars).selectExpr("ticker", "bar_day", "growth - 1 AS change")


def return_statistics(bars: DataFrame) -> DataFrame:
    """Compute summary statistics of daily returns per ticker and year; `stddev` is the daily volatility."""
    return (
        daily_returns(bars)
        .groupBy("ticker", year("bar_day").alias("bar_year"))
        .agg(count("*").alias("n"), *summary_aggregates("change"))
    )


def market_correlation(bars: DataFrame) -> DataFrame:
    """Compute each ticker's `correlation` and `beta` against the mean daily return of all tickers."""
    returns = daily_returns(bars)
    # One row per date, so it is small enough to broadcast.
    market_returns = broadcast(
        returns.groupBy("bar_day").agg(avg("change").alias("market"))
    )
    beta = try_divide(regr_sxy("market", "change"), regr_syy("market", "change"))
    return (
        returns.join(market_returns, "bar_day")
        .groupBy("ticker")
        .agg(
            count("*").alias("n"),
            pearson("change", "market").alias("correlation"),
            when(varies("market"), beta).alias("beta"),
        )
    )


def unusual_volume_days(bars: DataFrame) -> DataFrame:
    """Return outlier days whose mean volume exceeds the upper IQR `fence` for that ticker and year."""
    daily_volumes = group_by_ticker_day(bars.filter("volume IS NOT NULL")).agg(
        avg("volume").alias("Avg_Volume")
    )
    # Each window partition has at most 366 values, so Spark's in-memory percentile is safe.
    ticker_year_window = Window.partitionBy("ticker", year("bar_day"))
    quartiles = col("quartiles")
    _, upper_fence = iqr_fences(quartiles[0], quartiles[1])
    return (
        repartition_by_key(daily_volumes, "ticker")
        .withColumn(
            "quartiles", percentile("Avg_Volume", [0.25, 0.75]).over(ticker_year_window)
        )
        .select("ticker", "bar_day", "Avg_Volume", upper_fence.alias("fence"))
        .filter("Avg_Volume > fence")
    )
