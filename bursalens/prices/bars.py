"""Normalization, filtering and grouping of raw price bars, shared by all price jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, upper

from bursalens.functions.calendar import exchange_day, exchange_midnight, years_before
from bursalens.functions.numeric import is_finite_positive, nan_to_null, stable_mean
from bursalens.sources.literals import literal_table
from bursalens.sources.tasks import repartition_by_key

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
HISTORY_YEARS = 5
# Deduplication order per ticker and timestamp: the highest-sorting bar is the current version.
# The value columns break ties, so the result never depends on row order.
CORRECTION_ORDER = (
    "fetched_at",
    "volume",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
)

# Maps the price provider's column names to bar columns, in the order of its CSV downloads.
PROVIDER_COLUMNS = {
    "Date": "bar_time",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}

Tickers = DataFrame | Iterable[str] | str


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Uppercase the ticker, replace NaN prices with null and add the exchange-local date as `bar_day`."""
    prices = {name: nan_to_null(name) for name in PRICE_COLUMNS}
    return bars.withColumns(
        {"ticker": upper("ticker"), **prices, "bar_day": exchange_day("bar_time")}
    )


def group_by_ticker_day(bars: DataFrame) -> GroupedData:
    """Normalize the bars and group them by `ticker` and `bar_day`.

    A day often has a single bar, so map-side aggregation would hold all of a task's input rows in memory.
    Repartitioning first avoids this, and including the day in the key spreads a skewed ticker across all tasks.
    """
    return repartition_by_key(normalize_bars(bars), "ticker", "bar_day").groupBy(
        "ticker", "bar_day"
    )


def to_ticker_table(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Return distinct uppercase tickers from a string, an iterable or a DataFrame with a `ticker` column."""
    if not isinstance(tickers, DataFrame):
        symbols = [tickers] if isinstance(tickers, str) else tickers
        tickers = literal_table(
            spark, [(symbol,) for symbol in symbols], "ticker string"
        )
    return tickers.select(upper("ticker").alias("ticker")).distinct()


def filter_trailing_years(
    bars: DataFrame, as_of: date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Keep bars from `years` years before `as_of` through `as_of`, both dates inclusive.

    The dates are converted to bounds on the stored `bar_time` column to allow predicate pushdown.
    """
    start = exchange_midnight(years_before(as_of, years))
    end = exchange_midnight(as_of + timedelta(days=1))
    return bars.filter((col("bar_time") >= start) & (col("bar_time") < end))


def daily_closes(bars: DataFrame) -> DataFrame:
    """Average the finite, positive closes per ticker and day as `daily_close`, omitting days with none.

    This reduces even a ticker with billions of intraday bars to one row per day. Its row count is then
    bounded by the number of days, so downstream windows can safely partition by ticker.
    """
    valid_bars = bars.filter(is_finite_positive(col("close_price")))
    return group_by_ticker_day(valid_bars).agg(
        stable_mean("close_price").alias("daily_close")
    )
