"""Named queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursalens.plans import inputs
from bursalens.prices.incremental import RUNNING_ROLLUPS_LAYOUT
from bursalens.prices.rollups import ROLLUP_COLUMNS
from bursalens.prices.store import rollup_store
from bursalens.sources import locations
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.workspace import create_temp_folder
from bursalens.streaming import companies, filings, news, prices


def stream_price_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the listed tickers' rollups as bars arrive."""
    source = inputs.path(data_dir, "price_bars")
    target = create_temp_folder(spark, "rollups")
    prices.start_rollups(
        spark, source, inputs.tickers(spark, data_dir), target
    ).awaitTermination()
    return (
        KeyedTable(spark, target, RUNNING_ROLLUPS_LAYOUT)
        .read()
        .select(*ROLLUP_COLUMNS, "bars")
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote per ticker as bars arrive out of order."""
    source = inputs.path(data_dir, "price_bars")
    target = create_temp_folder(spark, "quotes")
    prices.start_latest_quotes(spark, source, target).awaitTermination()
    return KeyedTable(spark, target, prices.QUOTES).read()


def stream_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming refresh requests to an initially empty rollup store."""
    requests_path = inputs.path(data_dir, "refresh_requests")
    lines_path = inputs.path(data_dir, "download_lines")
    target = create_temp_folder(spark, "refresh")
    prices.start_refreshes(spark, requests_path, lines_path, target).awaitTermination()
    return rollup_store(spark, target).read().select(*ROLLUP_COLUMNS, "request_id")


def stream_filings_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming filings, appending each exactly once."""
    source = inputs.path(data_dir, "xbrl_filings")
    target = create_temp_folder(spark, "filings")
    filings.start_transform(spark, source, target).awaitTermination()
    return locations.read(spark, target)


def stream_profitability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable and loss-making companies per period, updating the counts as restatements arrive."""
    source = inputs.path(data_dir, "xbrl_filings")
    target = create_temp_folder(spark, "tally")
    filings.start_profitability_tally(spark, source, target).awaitTermination()
    return filings.read_label_counts(spark, target)


def stream_news_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incoming raw messages, deduplicating redeliveries."""
    source = inputs.path(data_dir, "news_payloads")
    target = create_temp_folder(spark, "summaries")
    news.start_summaries(spark, source, target).awaitTermination()
    return locations.read(spark, target)


def stream_news_code_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate articles from both feeds per stock code over a one-week sliding window."""
    stock_news_path = inputs.path(data_dir, "stock_news")
    market_news_path = inputs.path(data_dir, "market_news")
    target = create_temp_folder(spark, "windows")
    news.start_code_windows(
        spark, stock_news_path, market_news_path, target
    ).awaitTermination()
    return KeyedTable(spark, target, news.CODE_WINDOWS).read().drop("year")


def stream_news_bar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming company articles to their stock's mean close and volume for the same day."""
    articles_path = inputs.path(data_dir, "stock_news")
    bars_path = inputs.path(data_dir, "price_bars")
    target = create_temp_folder(spark, "priced-news")
    companies.start_news_with_prices(
        spark, articles_path, bars_path, target
    ).awaitTermination()
    return companies.read_news_with_prices(spark, target)
