"""Period-over-period changes and trends in the mean close price of rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    lag,
    lit,
    log,
    months_between,
    regr_slope,
    when,
)

from bursalens.functions.numeric import is_finite_positive, relative_change, varies
from bursalens.operators.ranking import top_k
from bursalens.prices.rollups import PERIOD_KEY

TREND_ORIGIN = date(2020, 1, 1)


def period_changes(rollups: DataFrame) -> DataFrame:
    """Compute each period's `close_change` relative to the series' `previous_period`, even across gaps."""
    series_window = Window.partitionBy("ticker", "interval").orderBy("period")
    return rollups.select(
        *PERIOD_KEY,
        "Avg_Close",
        lag("period").over(series_window).alias("previous_period"),
        relative_change("Avg_Close", lag("Avg_Close").over(series_window)).alias(
            "close_change"
        ),
    )


def _filter_valid_monthly_closes(rollups: DataFrame) -> DataFrame:
    return rollups.filter(
        (col("interval") == "monthly") & is_finite_positive(col("Avg_Close"))
    )


def top_movers(rollups: DataFrame, places: int = 10) -> DataFrame:
    """Rank each month's top gainers and losers relative to the previous calendar month."""
    monthly_changes = (
        period_changes(_filter_valid_monthly_closes(rollups))
        .filter("previous_period = add_months(period, -1) AND close_change != 0")
        .withColumn("side", when(col("close_change") > 0, "gainer").otherwise("loser"))
    )
    ranked = top_k(
        monthly_changes,
        ["period", "side"],
        [F.abs("close_change").desc(), "ticker"],
        places,
    )
    return ranked.select("period", "side", "place", "ticker", "close_change")


def trend_forecast(
    rollups: DataFrame, origin: date = TREND_ORIGIN, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each ticker's log monthly closes and forecast one month ahead.

    Time is measured in months since `origin`, so `slope` is the monthly growth rate.
    """
    points = _filter_valid_monthly_closes(rollups).withColumns(
        {"x": months_between("period", lit(origin)), "y": log("Avg_Close")}
    )
    slope = when(varies("y"), regr_slope("y", "x")).otherwise(0.0)
    regressions = points.groupBy("ticker").agg(
        count("*").alias("n"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        add_months(F.max("period"), 1).alias("next_period"),
    )
    next_x = months_between("next_period", lit(origin))
    forecast = exp(col("intercept") + col("slope") * next_x)
    return regressions.filter(col("n") >= min_points).withColumn("forecast", forecast)
