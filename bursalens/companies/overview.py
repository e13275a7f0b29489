"""A summary of prices, filings and news, with one row per stock code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    max_by,
    struct,
    upper,
    when,
)

from bursalens.companies.codes import ticker_to_code
from bursalens.filings.current import INGESTION_ORDER
from bursalens.filings.indicators import LABEL
from bursalens.functions.numeric import is_finite_positive
from bursalens.news.articles import stock_code
from bursalens.prices.bars import group_by_ticker_day


def build_company_overview(
    bars: DataFrame, filings: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return each stock code's row count per source, latest daily close and latest profit label.

    Each source is pre-aggregated to one row per code, so the joins are one-to-one.
    """
    filing_stats = filings.groupBy(upper("EntityCode").alias("code")).agg(
        count("*").alias("filings"),
        max_by(LABEL, struct(*INGESTION_ORDER)).alias(LABEL),
    )
    article_counts = articles.groupBy(stock_code().alias("code")).agg(
        count("*").alias("articles")
    )
    count_columns = ["bars", "filings", "articles"]
    return (
        _summarize_trading(bars)
        .join(filing_stats, "code", "full")
        .join(article_counts, "code", "full")
        .filter("code != ''")
        .fillna(0, count_columns)
        .select("code", *count_columns, "last_day", "last_close", LABEL)
    )


def _summarize_trading(bars: DataFrame) -> DataFrame:
    close = col("close_price")
    daily_stats = group_by_ticker_day(bars).agg(
        count("*").alias("bars"),
        avg(when(is_finite_positive(close), close)).alias("close"),
    )
    # Break ties by ticker when a code trades both with and without the suffix on the same day.
    latest = F.max(when(isnotnull("close"), struct("bar_day", "ticker", "close")))
    return daily_stats.groupBy(ticker_to_code("ticker").alias("code")).agg(
        F.sum("bars").alias("bars"),
        latest["bar_day"].alias("last_day"),
        latest["close"].alias("last_close"),
    )
