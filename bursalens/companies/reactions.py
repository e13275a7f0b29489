"""Stock price movements around news articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, last, unix_date

from bursalens.companies.codes import code_to_ticker
from bursalens.functions.numeric import relative_change
from bursalens.news.articles import filter_with_code_and_day
from bursalens.operators.joins import salted_join
from bursalens.prices.bars import daily_closes

TICKER_DAY = ("ticker", "article_day")


def with_ticker_day(articles: DataFrame) -> DataFrame:
    """Add `ticker` and `article_day`, dropping articles that lack a stock code or date."""
    return filter_with_code_and_day(articles).withColumn(
        "ticker", code_to_ticker("code")
    )


def price_reactions(articles: DataFrame, bars: DataFrame, days: int = 7) -> DataFrame:
    """Compare the last close before each article's date with the first on or after it, within `days`.

    Closes are computed once per ticker and day over a date-bounded range window, then joined to that
    day's articles. The join is salted to handle skew on days with breaking news.
    """
    article_keys = with_ticker_day(articles).select("feed", "article_id", *TICKER_DAY)
    closes = daily_closes(bars).withColumnRenamed("bar_day", "article_day")
    timeline = (
        article_keys.select(*TICKER_DAY)
        .distinct()
        .unionByName(closes, allowMissingColumns=True)
    )

    ticker_window = Window.partitionBy("ticker").orderBy("day_no")
    surrounding_closes = (
        timeline.withColumn("day_no", unix_date("article_day"))
        .withColumns(
            {
                "close_before": last("daily_close", True).over(
                    ticker_window.rangeBetween(-days, -1)
                ),
                "close_after": first("daily_close", True).over(
                    ticker_window.rangeBetween(0, days)
                ),
            }
        )
        .filter("daily_close IS NULL")
    )
    return salted_join(
        article_keys, surrounding_closes, TICKER_DAY, ["feed", "article_id"]
    ).select(
        *article_keys.columns,
        "close_before",
        "close_after",
        relative_change("close_after", "close_before").alias("close_change"),
    )
