"""Readers for the landing tables in a data directory, and the reference dates for the named queries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bursalens.filings.indicators import enrich
from bursalens.news.articles import FEEDS, union_feeds
from bursalens.sources import locations, schemas

AS_OF = date(2025, 4, 17)
SAVED_AT = datetime(2025, 4, 17, 12, tzinfo=timezone.utc)
# Records that arrived before these cutoffs form a table's initial load or a model's training set.
DOCUMENTS_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)
BARS_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

TABLE_SCHEMAS = {
    "price_bars": schemas.PRICE_BARS,
    "ticker_list": schemas.TICKER_LIST,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "refresh_requests": schemas.REFRESH_REQUESTS,
    "download_lines": schemas.DOWNLOAD_LINES,
    "xbrl_filings": schemas.FILING_DOCUMENTS,
    "stock_news": schemas.ARTICLES,
    "market_news": schemas.ARTICLES,
    "news_payloads": schemas.NEWS_PAYLOADS,
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return locations.read(spark, path(data_dir, name), TABLE_SCHEMAS[name])


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and distribute its rows across partitions for text parsing."""
    return locations.spread(table(spark, data_dir, name))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "price_bars")


def tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ticker_list")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "xbrl_filings")


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(documents(spark, data_dir))


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the articles from both feeds, for queries that do not read article bodies."""
    return union_feeds(*[table(spark, data_dir, f"{feed}_news") for feed in FEEDS])


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.spread(headlines(spark, data_dir))


def split_at_cutoff(
    df: DataFrame, timestamp_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return df.filter(col(timestamp_col) < cutoff), df.filter(
        col(timestamp_col) >= cutoff
    )
