"""Batch jobs for news articles. Jobs raise on write failure and are always safe to rerun."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from bursalens.news import summary
from bursalens.operators.versions import (
    read_current_rows,
    upsert_latest,
    versioned_layout,
)
from bursalens.sources import locations, schemas
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.locations import LocationLike, Source
from bursalens.sources.workspace import materialize, scope

_log = logging.getLogger(__name__)

# Stories are keyed by feed and URL. An article without a URL is its own story, with `lone_id` as a fallback key.
CURRENT_STORIES = versioned_layout(
    schema=(
        "feed string, url string, lone_id bigint, article_id bigint, scraped_at timestamp, "
        + ", ".join(f"{name} string" for name in summary.ANSWER_LABELS)
    ),
    key=("feed", "url", "lone_id"),
    partition_by=("feed",),
    bucket_by=("url", "lone_id"),
    buckets=8,
)


def run_summaries(spark: SparkSession, source: Source, target: LocationLike) -> int:
    """Summarise one feed's articles, overwrite `target` with the result and return the row count."""
    summary_df = summary.with_summary(locations.spread(locations.read(spark, source)))
    locations.overwrite(summary_df, target, [source])
    row_count = locations.read(spark, target, summary_df.schema).count()
    _log.info("Summarised %d articles", row_count)
    return row_count


def run_upsert(
    spark: SparkSession,
    source: Source,
    feed: str,
    target: str,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert one feed's articles into the table at `target` and return the current stories."""
    articles = locations.spread(locations.read(spark, source, schemas.ARTICLES))
    table = KeyedTable(spark, target, CURRENT_STORIES, buckets)
    upsert_stories(table, articles.withColumn("feed", lit(feed)))
    return read_current_stories(table)


def upsert_stories(table: KeyedTable, articles: DataFrame) -> None:
    """Summarise articles and upsert them into `CURRENT_STORIES`, keeping the latest article per story.

    Summaries are computed first to avoid shuffling the article bodies.
    """
    order_by = ("scraped_at", "article_id")
    fallback_id = when(isnull("url"), col("article_id"))
    stories = summary.with_answers(articles).withColumn("lone_id", fallback_id)
    with scope():
        upsert_latest(
            table,
            materialize(
                stories.select(*CURRENT_STORIES.key, *order_by, *summary.ANSWER_LABELS)
            ),
            order_by,
        )


def read_current_stories(table: KeyedTable) -> DataFrame:
    return read_current_rows(table).select(
        "feed", "article_id", "url", "versions", *summary.ANSWER_LABELS
    )
