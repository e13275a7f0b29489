"""Back-adjust prices for splits and dividends so that historical prices are comparable with the latest day's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    product,
    struct,
    when,
)

from bursalens.functions.numeric import is_finite_positive, stable_mean
from bursalens.prices.bars import group_by_ticker_day
from bursalens.prices.rollups import (
    ROLLUP_COLUMNS,
    scale_totals,
    roll_up_daily_totals,
    bar_total_aggregates,
    with_means,
)
from bursalens.sources.tasks import repartition_by_key


def compute_adjusted_rollups(bars: DataFrame) -> DataFrame:
    """Compute daily, monthly and yearly means of adjusted prices and volumes for all tickers.

    A day's adjustment factor is (1 - dividend / previous close) / split. A dividend applies only if it is
    below that close. Prices are multiplied by the factors of all later days, and volumes by all later
    split ratios. All bars in a day share the same factor, so scaling is applied to the daily totals.
    """
    close = col("close_price")
    daily_totals = group_by_ticker_day(bars).agg(
        *bar_total_aggregates(),
        stable_mean(when(is_finite_positive(close), close)).alias("usable_close"),
        coalesce(_latest_action_value("stock_splits"), lit(1.0)).alias("split"),
        _latest_action_value("dividends").alias("dividend"),
    )
    ticker_window = Window.partitionBy("ticker").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookback_window = ticker_window.orderBy("bar_day")
    lookahead_window = ticker_window.orderBy(desc("bar_day"))
    daily_totals = repartition_by_key(daily_totals, "ticker").withColumn(
        "previous", last("usable_close", ignorenulls=True).over(lookback_window)
    )
    price_factor = expr("if(dividend < previous, 1 - dividend / previous, 1) / split")
    adjusted_totals = scale_totals(
        daily_totals,
        *[
            coalesce(product(factor).over(lookahead_window), lit(1.0))
            for factor in (price_factor, "split")
        ],
    )
    return with_means(roll_up_daily_totals(adjusted_totals, gathered=True)).select(
        *ROLLUP_COLUMNS
    )


def _latest_action_value(action_col: str) -> Column:
    """Build an aggregate for the latest finite, positive corporate action value, by `bar_time` then `fetched_at`."""
    return F.max(
        when(
            is_finite_positive(col(action_col)),
            struct("bar_time", "fetched_at", action_col),
        )
    )[action_col]
