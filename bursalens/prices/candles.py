"""OHLCV candlesticks built from corrected bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, min_by, when

from bursalens.functions.calendar import explode_periods
from bursalens.functions.numeric import is_finite_positive
from bursalens.operators.ranking import latest_per_key
from bursalens.prices.bars import CORRECTION_ORDER, PRICE_COLUMNS, normalize_bars

_CANDLE_COLUMNS = {
    "open_price": "first_open",
    "high_price": "max_high",
    "low_price": "min_low",
    "close_price": "last_close",
}


def build_candles(bars: DataFrame) -> DataFrame:
    """Build daily, monthly and yearly OHLCV candles for each ticker.

    Bars are deduplicated to their latest correction. Non-finite or non-positive prices and negative volumes
    are ignored, independently per column. Monthly and yearly candles are rolled up from the daily ones.
    """
    key_cols = ["ticker", "bar_time", "bar_day"]
    latest_bars = latest_per_key(
        normalize_bars(bars).select(*key_cols, *CORRECTION_ORDER),
        key_cols,
        CORRECTION_ORDER,
    )
    cleaned_bars = latest_bars.select(
        *key_cols,
        *[
            when(is_finite_positive(col(name)), col(name)).alias(name)
            for name in PRICE_COLUMNS
        ],
        when(col("volume") >= 0, col("volume").cast("decimal(38, 0)")).alias("volume"),
        lit(1).alias("bars"),
    )
    daily_candles = cleaned_bars.groupBy("ticker", "bar_day").agg(
        *_candle_aggregates("bar_time")
    )
    exploded_candles = daily_candles.repartition("ticker").select(
        "*", explode_periods("bar_day")
    )
    return (
        exploded_candles.groupBy("ticker", "interval", "period")
        .agg(*_candle_aggregates("bar_day"))
        .withColumn("volume", col("volume").try_cast("bigint"))
        .withColumnsRenamed({**_CANDLE_COLUMNS, "volume": "total_volume"})
    )


def _candle_aggregates(time_col: str) -> list[Column]:
    """Return aggregate expressions that combine rows, ordered by `time_col`, into one candle."""
    return [
        min_by("open_price", when(isnotnull("open_price"), col(time_col))).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", when(isnotnull("close_price"), col(time_col))).alias(
            "close_price"
        ),
        F.sum("volume").alias("volume"),
        F.sum("bars").alias("bars"),
    ]
