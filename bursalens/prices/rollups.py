"""Daily, monthly and yearly means of prices and volume.

Each mean is carried as a sum and a count until the final step. These totals are additive, so bars are
scanned and aggregated by day once, longer periods are derived from daily totals, and late-arriving bars
can be merged into stored totals. A yearly mean is still a mean over bars, not a mean of means.

Totals also track the minimum and maximum close. When they are equal, that value is used as the mean,
since floating-point error in sum / count could make a constant price appear to change.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bursalens.functions.calendar import explode_periods
from bursalens.prices.bars import (
    Tickers,
    normalize_bars,
    group_by_ticker_day,
    to_ticker_table,
)
from bursalens.sources.tasks import repartition_by_key, with_hash_join_hint

# Maps each rollup mean to the bar column it averages.
MEAN_COLUMNS = {
    "Avg_Open": "open_price",
    "Avg_Close": "close_price",
    "Avg_High": "high_price",
    "Avg_Low": "low_price",
    "Avg_Volume": "volume",
}
PERIOD_KEY = ("ticker", "interval", "period")
ROLLUP_COLUMNS = (*PERIOD_KEY, *MEAN_COLUMNS)

MEANS_SCHEMA = ", ".join(f"{mean} double" for mean in MEAN_COLUMNS)

_CLOSE = MEAN_COLUMNS["Avg_Close"]


def _required_aggregates(means: Iterable[str]) -> list[tuple[str, str]]:
    """Return the (bar column, aggregate function) pairs needed to compute the given means."""
    return [
        (column, agg_func)
        for column in map(MEAN_COLUMNS.get, means)
        for agg_func in (
            ("sum", "count", "min", "max") if column == _CLOSE else ("sum", "count")
        )
    ]


def totals_schema(means: Iterable[str] = MEAN_COLUMNS) -> str:
    columns = [
        f"{column}_{agg_func} {'bigint' if agg_func == 'count' else 'double'}"
        for column, agg_func in _required_aggregates(means)
    ]
    return ", ".join(["bars bigint", *columns])


def bar_total_aggregates(means: Iterable[str] = MEAN_COLUMNS) -> list[Column]:
    """Build expressions that aggregate normalized bars into totals. Sums use doubles to avoid overflow."""
    agg_exprs = [
        f"{agg_func}(double({column})) AS {column}_{agg_func}"
        for column, agg_func in _required_aggregates(means)
    ]
    return [F.expr(expr) for expr in ("count(*) AS bars", *agg_exprs)]


def merge_total_aggregates(means: Iterable[str] = MEAN_COLUMNS) -> list[Column]:
    """Build aggregate expressions that merge partial totals."""
    agg_exprs = [
        f"{agg_func.replace('count', 'sum')}({column}_{agg_func}) AS {column}_{agg_func}"
        for column, agg_func in _required_aggregates(means)
    ]
    return [F.expr(expr) for expr in ("sum(bars) AS bars", *agg_exprs)]


def scale_totals(
    totals: DataFrame, price_factor: Column, volume_factor: Column
) -> DataFrame:
    """Scale price and volume totals by the given factors, which must be positive."""
    factors = {"price_factor": price_factor, "volume_factor": volume_factor}
    scaled = {
        f"{column}_{agg_func}": col(f"{column}_{agg_func}")
        * col("volume_factor" if column == "volume" else "price_factor")
        for column, agg_func in _required_aggregates(MEAN_COLUMNS)
        if agg_func != "count"
    }
    return totals.withColumns(factors).withColumns(scaled).drop(*factors)


def with_means(totals: DataFrame, means: Iterable[str] = MEAN_COLUMNS) -> DataFrame:
    def build_mean_expr(column: str) -> str:
        quotient = f"try_divide({column}_sum, {column}_count)"
        return (
            f"if({column}_min = {column}_max, {column}_min, {quotient})"
            if column == _CLOSE
            else quotient
        )

    return totals.withColumns(
        {name: F.expr(build_mean_expr(MEAN_COLUMNS[name])) for name in means}
    )


def daily_totals(bars: DataFrame) -> DataFrame:
    return group_by_ticker_day(bars).agg(*bar_total_aggregates())


def roll_up_daily_totals(
    days: DataFrame, series_key: Sequence[str] = ("ticker",), gathered: bool = False
) -> DataFrame:
    """Roll up each series' daily totals into daily, monthly and yearly totals.

    Rows are repartitioned by `series_key` before being exploded into their three periods, so each is
    shuffled only once. Set `gathered` if the input is already partitioned by series.
    """
    periods = (days if gathered else repartition_by_key(days, *series_key)).select(
        "*", explode_periods("bar_day")
    )
    return periods.groupBy(*series_key, "interval", "period").agg(
        *merge_total_aggregates()
    )


def filter_by_tickers(df: DataFrame, tickers: Tickers | None) -> DataFrame:
    """Filter to `tickers`, if given. Spark pushes the filter down to the bars if it can broadcast the list."""
    if tickers is None:
        return df
    return df.join(
        with_hash_join_hint(to_ticker_table(df.sparkSession, tickers)),
        "ticker",
        "left_semi",
    )


def period_totals(
    bars: DataFrame, tickers: Tickers | None = None, interval: str | None = None
) -> DataFrame:
    """Compute totals per ticker and period, optionally restricted to the given tickers and interval."""
    if interval is None:
        totals = roll_up_daily_totals(daily_totals(bars))
    else:
        periods = normalize_bars(bars).select(
            "*", explode_periods("bar_day", [interval])
        )
        if interval == "daily":
            # Map-side aggregation barely reduces daily rows, unlike monthly and yearly ones.
            periods = repartition_by_key(periods, "ticker", "period")
        totals = periods.groupBy(*PERIOD_KEY).agg(*bar_total_aggregates())
    return filter_by_tickers(totals, tickers)


def roll_up(
    bars: DataFrame, tickers: Tickers | None = None, interval: str | None = None
) -> DataFrame:
    """Compute OHLCV means and the number of `bars` per ticker and period. Means ignore nulls and NaN."""
    return with_means(period_totals(bars, tickers, interval)).select(
        *ROLLUP_COLUMNS, "bars"
    )
