"""Sector price indexes, based on the sectors that companies report in their filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, product

from bursalens.companies.codes import code_to_ticker
from bursalens.filings.current import INGESTION_ORDER, sector_or_unknown
from bursalens.operators.ranking import latest_per_key
from bursalens.prices.daily import daily_growth


def price_index(bars: DataFrame, filings: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute an equal-weighted index per sector by compounding mean daily growth from `base`.

    A ticker's sector comes from its latest filing that reports one. The cumulative product runs over
    one row per sector and day, so a sector with most of the tickers does not skew the window.
    """
    reported = filings.filter("Sector != ''").select(
        code_to_ticker("EntityCode").alias("ticker"), *INGESTION_ORDER, "Sector"
    )
    ticker_sectors = latest_per_key(reported, ["ticker"], INGESTION_ORDER)
    sector_growth = (
        daily_growth(bars)
        .join(ticker_sectors, "ticker", "left")
        .groupBy(sector_or_unknown().alias("sector"), "bar_day")
        .agg(count("*").alias("members"), avg("growth").alias("growth"))
    )
    index_level = base * product("growth").over(
        Window.partitionBy("sector").orderBy("bar_day")
    )
    return sector_growth.select(
        "sector", "bar_day", "members", index_level.alias("index_level")
    )
