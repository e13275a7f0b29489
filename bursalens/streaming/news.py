"""Streaming jobs for articles and raw article payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year
from pyspark.sql.streaming import StreamingQuery

from bursalens.news.articles import union_feeds
from bursalens.news.coverage import weekly_counts
from bursalens.news.summary import summarize_payloads
from bursalens.sources import locations, schemas
from bursalens.sources.keyed_table import KeyedTable, TableLayout
from bursalens.sources.locations import LocationLike
from bursalens.sources.workspace import materialize
from bursalens.streaming.runner import for_each_batch, for_each_change

CODE_WINDOWS = TableLayout(
    schema="code string, window_start date, articles bigint, year int",
    key=("code", "window_start"),
    partition_by=("year",),
    bucket_by=("code",),
)


def start_summaries(
    spark: SparkSession, source: LocationLike, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends one summary per payload ID, even with duplicate or late deliveries.

    Deduplicating against the IDs in the target avoids unbounded streaming state and makes replays
    idempotent. Existing IDs are dropped before parsing, and duplicates within a micro-batch are
    reduced map-side before its only shuffle.
    """

    def summarize_batch(batch_df: DataFrame, _: int) -> None:
        new_df = locations.filter_new_rows(
            materialize(batch_df), target, "payload_id"
        ).dropDuplicates(["payload_id"])
        locations.append(summarize_payloads(new_df), target)

    payloads_df = locations.read_stream(spark, source, schemas.NEWS_PAYLOADS)
    return for_each_batch(payloads_df.drop("sent_at"), summarize_batch, target, every)


def start_code_windows(
    spark: SparkSession,
    stock: LocationLike,
    market: LocationLike,
    target: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts article counts per code and one-week sliding window. State holds only the counts."""
    articles_df = union_feeds(
        *[
            locations.read_stream(spark, feed, schemas.ARTICLES)
            for feed in (stock, market)
        ]
    )
    counts_df = weekly_counts(articles_df).withColumn("year", year("window_start"))
    return for_each_change(
        counts_df,
        KeyedTable(spark, target, CODE_WINDOWS, buckets).replace,
        target,
        every,
    )
