"""Named queries that combine prices, filings and news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursalens.companies import fundamentals, overview, reactions, sectors
from bursalens.plans import inputs


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock code across all sources, including codes missing from some of them."""
    return overview.build_company_overview(
        inputs.bars(spark, data_dir),
        inputs.filings(spark, data_dir),
        inputs.headlines(spark, data_dir),
    )


def monthly_prices_with_latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each monthly mean close to the latest filing indicators as of the start of the month."""
    bars_df = inputs.bars(spark, data_dir)
    filings_df = inputs.filings(spark, data_dir)
    return fundamentals.monthly_prices_with_filings(bars_df, filings_df)


def returns_by_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate companies' next-year price returns by year-end profitability."""
    bars_df = inputs.bars(spark, data_dir)
    filings_df = inputs.filings(spark, data_dir)
    return fundamentals.returns_by_profitability(bars_df, filings_df)


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company article with the stock's closing price before and after publication."""
    return reactions.price_reactions(
        inputs.headlines(spark, data_dir), inputs.bars(spark, data_dir)
    )


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted price index per sector by compounding its tickers' mean daily returns."""
    return sectors.price_index(
        inputs.bars(spark, data_dir), inputs.filings(spark, data_dir)
    )
