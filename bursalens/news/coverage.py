"""News coverage metrics. Every function takes the combined articles from both feeds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    trunc,
)

from bursalens.functions.patterns import SPACE
from bursalens.functions.text import first_non_null_position
from bursalens.news import rules, summary
from bursalens.news.articles import (
    BODY,
    filter_with_code_and_day,
    counts_by_feed,
    stock_code,
)
from bursalens.operators.graphs import page_rank
from bursalens.operators.ranking import top_k
from bursalens.operators.sketches import limit_input_partitions

_BODY_RULES = {
    "news_who_speaker": rules.SPEAKER,
    "news_what": rules.STATEMENT,
    "news_when": rules.PERIOD,
    "news_where": rules.PLACE,
    "news_why": rules.CAUSE,
    "news_how": rules.STRATEGY,
}


def rule_coverage(articles: DataFrame) -> DataFrame:
    """Count articles by feed, extractor and first matching rule. Rule 0 means no rule matched."""
    rule_matches = {
        "news_who_company": [
            summary.extract_headline_company(),
            summary.match(rules.BODY_COMPANY),
        ],
        **{
            name: [summary.match(rule) for rule in ordered_rules]
            for name, ordered_rules in _BODY_RULES.items()
        },
    }
    first_match_df = summary.with_lowercase_body(articles).select(
        "feed",
        *[
            first_non_null_position(matches).alias(name)
            for name, matches in rule_matches.items()
        ],
    )
    feed_total = F.sum("articles").over(Window.partitionBy("feed", "extractor"))
    return (
        first_match_df.unpivot("feed", list(rule_matches), "extractor", "rule_no")
        .groupBy("feed", "extractor", "rule_no")
        .agg(count("*").alias("articles"))
        .withColumn("feed_share", col("articles") / feed_total)
    )


def monthly_counts(articles: DataFrame) -> DataFrame:
    """Count each feed's articles and the distinct URLs (`stories`) per stock code and month."""
    return (
        filter_with_code_and_day(articles)
        .groupBy("code", trunc("article_day", "month").alias("period"))
        .agg(*counts_by_feed(), count_distinct("url").alias("stories"))
    )


def weekly_counts(articles: DataFrame, days: int = 7) -> DataFrame:
    """Count articles per stock code over sliding windows of `days` days. Supports streaming input."""
    window_start = explode(
        array(*[date_sub("article_day", offset) for offset in range(days)])
    )
    windows_df = filter_with_code_and_day(articles).select(
        "code", window_start.alias("window_start")
    )
    return windows_df.groupBy("code", "window_start").agg(count("*").alias("articles"))


def frequent_codes(articles: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each feed's heavy-hitter stock codes using a fixed-size sketch.

    Among a feed's articles that have a code, every code with at least `min_share` is returned and none
    with less than half of it: the sketch error is under a quarter of `min_share`, and the cutoff is
    midway between the two bounds.
    """
    max_candidates = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    sketch = expr(f"approx_top_k(code, {max_candidates}, {max_tracked}) AS top")
    return (
        limit_input_partitions(articles)
        .select("feed", stock_code().alias("code"))
        .dropna(subset="code")
        .groupBy("feed")
        .agg(sketch, count("*").alias("coded_articles"))
        .selectExpr("feed", "inline(top) AS (code, articles)", "coded_articles")
        .filter(col("articles") >= 0.75 * min_share * col("coded_articles"))
    )


def top_speakers(articles: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most quoted speakers for each stock code."""
    speaker = regexp_replace("speaker", SPACE, " ")
    with_code_df = articles.withColumn("code", stock_code()).dropna(subset="code")
    # Filter on the count: a filter on the name would be pushed below the aggregation and rerun the regex search.
    speaker_counts_df = (
        summary.with_answers(with_code_df, ["speaker"])
        .select("code", speaker.alias("speaker"))
        .groupBy("code", "speaker")
        .agg(count("speaker").alias("articles"))
        .filter("articles > 0")
    )
    ranked_df = top_k(speaker_counts_df, ["code"], [desc("articles"), "speaker"], k)
    return ranked_df.select("code", "place", "speaker", "articles")


def mention_rank(articles: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over stock codes, with edges from each article's code to the other codes it cites."""
    cited_code = explode(regexp_extract_all(BODY, lit(rules.CITED_CODE), 1))
    with_source_df = articles.withColumn("source", stock_code())
    edges_df = with_source_df.select("source", cited_code.alias("target")).filter(
        "source != target"
    )
    return page_rank(edges_df, damping).toDF("code", "cited_by", "score")
