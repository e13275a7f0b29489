"""Helpers for stock and market feed articles. `judul` is the title, `konten` the body, `tanggal_artikel` the date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, substring, upper

from bursalens.functions.calendar import iso_date
from bursalens.functions.text import extract_first_match
from bursalens.news import rules

TITLE, BODY, DATE = TEXT_FIELDS = ("judul", "konten", "tanggal_artikel")
STOCK, MARKET = FEEDS = ("stock", "market")


def union_feeds(stock_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Union both feeds, adding a `feed` column that identifies the source."""
    return stock_df.withColumn("feed", lit(STOCK)).unionByName(
        market_df.withColumn("feed", lit(MARKET))
    )


def stock_code() -> Column:
    """Extract the uppercased stock code from a title like `ABCD: ...`, or null if there is none."""
    return upper(extract_first_match(col(TITLE), rules.STOCK_CODE))


def article_day() -> Column:
    """Parse the article's local date. Null unless the date string starts with a valid yyyy-MM-dd."""
    return iso_date(substring(DATE, 1, 10))


def filter_with_code_and_day(articles: DataFrame) -> DataFrame:
    """Add `code` and `article_day`, and drop rows where either is null."""
    key_cols = {"code": stock_code(), "article_day": article_day()}
    return articles.withColumns(key_cols).dropna(subset=list(key_cols))


def counts_by_feed() -> list[Column]:
    """Return aggregate expressions for the `stock_articles` and `market_articles` counts."""
    return [count_if(col("feed") == feed).alias(f"{feed}_articles") for feed in FEEDS]
