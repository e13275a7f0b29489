"""Join the article stream with the price bar stream.

Without a watermark, Spark's stream-stream join would keep every bar in state and match each article
with every bar of the same day. This job instead stores one row of totals per ticker and day, so each
article joins to a single row and a micro-batch reads only the partitions of the affected days.

Many days have just one bar, so there are nearly as many totals as bars. The aggregation's task count
therefore scales with the batch size, and only days that may have an article are joined.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from bursalens.companies.reactions import TICKER_DAY, with_ticker_day
from bursalens.operators.joins import salted_join
from bursalens.operators.membership import (
    split_by_key_membership,
    with_keys,
    without_keys,
)
from bursalens.prices.bars import normalize_bars
from bursalens.prices.rollups import (
    merge_total_aggregates,
    bar_total_aggregates,
    totals_schema,
    with_means,
)
from bursalens.sources import locations, schemas, tasks
from bursalens.sources.checksums import batch_from_checksums, checksum
from bursalens.sources.keyed_table import KeyedTable, TableLayout
from bursalens.sources.locations import LocationLike
from bursalens.sources.workspace import materialize
from bursalens.streaming.runner import for_each_batch

_AVG_COLUMNS = ("Avg_Close", "Avg_Volume")

# Bars have a null article ID, so they aggregate to one row per ticker and day while each article keeps its own row.
ARRIVALS = TableLayout(
    schema=f"ticker string, article_day date, article_id bigint, {totals_schema(_AVG_COLUMNS)}, month int",
    key=(*TICKER_DAY, "article_id"),
    partition_by=("month",),
    bucket_by=("ticker",),
)
PRICED_ARTICLES = TableLayout(
    schema=(
        "article_id bigint, ticker string, article_day date, bars bigint, Avg_Close double, "
        "Avg_Volume double, month int"
    ),
    key=("article_id",),
    partition_by=("month",),
    bucket_by=("ticker",),
)


def start_news_with_prices(
    spark: SparkSession,
    articles: LocationLike,
    bars: LocationLike,
    target: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that enriches each article with its ticker's daily averages, regardless of arrival order."""
    articles_df = with_ticker_day(
        locations.read_stream(spark, articles, schemas.ARTICLES)
    )
    bars_df = normalize_bars(locations.read_stream(spark, bars, schemas.PRICE_BARS))
    arrivals = articles_df.select("article_id", *TICKER_DAY).unionByName(
        bars_df.selectExpr("ticker", "bar_day AS article_day", "close_price", "volume"),
        allowMissingColumns=True,
    )
    return for_each_batch(
        arrivals,
        partial(_upsert_priced_articles, target=target, buckets=buckets),
        target,
        every,
    )


def _upsert_priced_articles(
    arrivals: DataFrame, batch_no: int, target: str, buckets: int | None
) -> None:
    """Merge the micro-batch into the totals, then recompute the articles for each affected ticker and day."""
    month = expr("year(article_day) * 100 + month(article_day) AS month")
    agg_exprs = [*bar_total_aggregates(_AVG_COLUMNS), checksum(*arrivals.columns)]
    with tasks.in_shares(arrivals) as partitioned_df:
        spark = tasks.small_scans(arrivals.sparkSession)
        batch_df = materialize(
            partitioned_df.groupBy(*ARRIVALS.key, month).agg(*agg_exprs), spark
        )
        arrivals_table = KeyedTable(spark, f"{target}/arrivals", ARRIVALS, buckets)
        arrivals_table.merge(
            batch_df.drop("checksum"),
            _merge_totals,
            batch_from_checksums(f"stream-{batch_no}", batch_df),
            result_keys="same",
        )
        KeyedTable(spark, f"{target}/articles", PRICED_ARTICLES, buckets).replace(
            _get_affected_articles(arrivals_table, batch_df)
        )


def _merge_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the incoming totals to the stored totals. New keys bypass the aggregation to save task memory."""
    stored_keys_df = materialize(stored.select(*ARRIVALS.key))
    key_count = stored_keys_df.count()
    matched_df = stored.unionByName(with_keys(incoming, stored_keys_df, key_count))
    merged_df = matched_df.groupBy(*ARRIVALS.key, "month").agg(
        *merge_total_aggregates(_AVG_COLUMNS)
    )
    return without_keys(incoming, stored_keys_df, count=key_count).unionByName(
        merged_df
    )


def _get_affected_articles(
    arrivals_table: KeyedTable, batch_df: DataFrame
) -> DataFrame:
    """Return the stored articles for each ticker and day in the batch, joined with that day's averages."""
    join_keys = list(TICKER_DAY)
    pruned_df = arrivals_table.partitions_of(batch_df)
    articles_df = materialize(
        pruned_df.filter("article_id IS NOT NULL").select("article_id", *join_keys)
    )
    article_keys_df = articles_df.select(join_keys)
    article_count = articles_df.count()
    daily_totals_df, _ = split_by_key_membership(
        pruned_df.filter("article_id IS NULL"), article_keys_df, article_count
    )
    affected_keys_df, _ = split_by_key_membership(
        batch_df.select(join_keys), article_keys_df, article_count
    )
    daily_totals_df = daily_totals_df.join(
        affected_keys_df.distinct(), join_keys, "left_semi"
    )
    return salted_join(
        articles_df,
        with_means(daily_totals_df, _AVG_COLUMNS).drop("article_id"),
        join_keys,
        ["article_id"],
    )


def read_news_with_prices(spark: SparkSession, target: str) -> DataFrame:
    """Read the articles that have at least one matching bar."""
    return KeyedTable(spark, f"{target}/articles", PRICED_ARTICLES).read().drop("month")
