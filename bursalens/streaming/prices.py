"""Streaming jobs for price bars and refresh requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bursalens.functions.numeric import is_finite_positive
from bursalens.operators.ranking import latest_per_key
from bursalens.prices.bars import Tickers, normalize_bars
from bursalens.prices.downloads import filter_lines_by_requests
from bursalens.prices.incremental import RUNNING_ROLLUPS_LAYOUT, merge_bars_into_rollups
from bursalens.prices.jobs import refresh_rollups
from bursalens.prices.store import rollup_store
from bursalens.sources import locations, schemas
from bursalens.sources.keyed_table import KeyedTable, TableLayout
from bursalens.sources.locations import LocationLike
from bursalens.sources.workspace import materialize
from bursalens.streaming.runner import for_each_batch, for_each_change

QUOTES = TableLayout(
    schema="ticker string, bar_time timestamp, close_price double, volume bigint, fetched_at timestamp",
    key=("ticker",),
    bucket_by=("ticker",),
    buckets=8,
)


def start_rollups(
    spark: SparkSession,
    source: LocationLike,
    tickers: Tickers,
    target: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates the tickers' daily, monthly and yearly rollups.

    Late data can change any period, so a streaming aggregation would duplicate the whole table
    in the state store. Each micro-batch is merged into the stored totals instead.
    """

    def merge_batch(bars_df: DataFrame, batch_no: int) -> None:
        merge_bars_into_rollups(
            KeyedTable(bars_df.sparkSession, target, RUNNING_ROLLUPS_LAYOUT, buckets),
            bars_df,
            f"stream-{batch_no}",
            tickers,
        )

    return for_each_batch(
        locations.read_stream(spark, source, schemas.PRICE_BARS),
        merge_batch,
        target,
        every,
    )


def start_latest_quotes(
    spark: SparkSession,
    source: LocationLike,
    target: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts each ticker's latest valid close price. State holds one bar per ticker."""
    order_by = ("bar_time", "fetched_at", "volume", "close_price")
    bars_df = locations.read_stream(spark, source, schemas.PRICE_BARS)
    valid_df = normalize_bars(
        bars_df.filter(is_finite_positive(col("close_price")))
    ).select("ticker", *order_by)
    quotes_table = KeyedTable(spark, target, QUOTES, buckets)
    return for_each_change(
        latest_per_key(valid_df, ["ticker"], order_by),
        quotes_table.replace,
        target,
        every,
    )


def start_refreshes(
    spark: SparkSession,
    requests: LocationLike,
    lines: LocationLike,
    target: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that processes refresh requests. Each download must land before its request arrives."""

    def refresh_batch(batch_df: DataFrame, _: int) -> None:
        session = batch_df.sparkSession
        requests_df = materialize(batch_df)
        lines_df = locations.spread(
            locations.read(session, lines, schemas.DOWNLOAD_LINES)
        )
        refresh_rollups(
            rollup_store(session, target, buckets),
            requests_df,
            filter_lines_by_requests(lines_df, requests_df),
        )

    stream_df = locations.read_stream(spark, requests, schemas.REFRESH_REQUESTS)
    return for_each_batch(stream_df, refresh_batch, target, every)
