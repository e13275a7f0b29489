"""Named queries on news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursalens.news import coverage, jobs, models, summary, themes
from bursalens.news.articles import MARKET, STOCK
from bursalens.plans import inputs
from bursalens.plans.inputs import DOCUMENTS_CUTOFF
from bursalens.sources import locations
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.workspace import create_temp_folder


def _extract_answer_per_article(
    spark: SparkSession, data_dir: str, answer: str
) -> DataFrame:
    answers_df = summary.with_answers(inputs.articles(spark, data_dir), [answer])
    return answers_df.select("feed", "article_id", answer)


def _summarize_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    target_path = f"{create_temp_folder(spark, 'summaries')}/{feed}"
    jobs.run_summaries(spark, inputs.path(data_dir, f"{feed}_news"), target_path)
    return summary.flatten_summary(locations.read(spark, target_path))


def stock_news_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job on company news and return its output with the summary flattened."""
    return _summarize_feed(spark, data_dir, STOCK)


def market_news_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job on market news and return its output with the summary flattened."""
    return _summarize_feed(spark, data_dir, MARKET)


def news_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest summary per story after an initial load and an incremental upsert."""
    table = KeyedTable(
        spark, create_temp_folder(spark, "stories"), jobs.CURRENT_STORIES
    )
    for batch_df in inputs.split_at_cutoff(
        inputs.articles(spark, data_dir), "scraped_at", DOCUMENTS_CUTOFF
    ):
        jobs.upsert_stories(table, batch_df)
    return jobs.read_current_stories(table)


def news_payload_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw payload, returning a blank summary if it cannot be parsed."""
    return summary.summarize_payloads(
        inputs.read_text_table(spark, data_dir, "news_payloads")
    )


def news_summary_5w1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested 5W1H summary of every article in both feeds."""
    return summary.with_summary(inputs.articles(spark, data_dir)).select(
        "feed", "article_id", "summary"
    )


def news_who_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company from each headline, or null if there is none. Article bodies are not read."""
    company_col = summary.extract_headline_company().alias("company")
    return inputs.headlines(spark, data_dir).select("feed", "article_id", company_col)


def news_who_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's company from its headline, falling back to its body."""
    return _extract_answer_per_article(spark, data_dir, "company")


def news_who_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the speaker quoted in each article."""
    return _extract_answer_per_article(spark, data_dir, "speaker")


def news_what(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's statement on profit, revenue or performance, falling back to its title."""
    return _extract_answer_per_article(spark, data_dir, "apa")


def news_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's date and the reporting period it mentions."""
    return _extract_answer_per_article(spark, data_dir, "kapan")


def news_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location mentioned in each article."""
    return _extract_answer_per_article(spark, data_dir, "di_mana")


def news_why(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cause stated in each article."""
    return _extract_answer_per_article(spark, data_dir, "mengapa")


def news_how(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the strategy described in each article."""
    return _extract_answer_per_article(spark, data_dir, "bagaimana")


def news_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each extraction rule is the first to match, and how often none matches."""
    return coverage.rule_coverage(inputs.articles(spark, data_dir))


def news_code_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and distinct stories per stock code and month."""
    return coverage.monthly_counts(inputs.headlines(spark, data_dir))


def approx_frequent_news_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes that account for about 1% or more of a feed's code-prefixed headlines."""
    return coverage.frequent_codes(inputs.headlines(spark, data_dir))


def news_top_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most quoted speakers for each stock code."""
    return coverage.top_speakers(inputs.articles(spark, data_dir))


def company_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's centrality from its mentions in news about other companies."""
    return coverage.mention_rank(inputs.articles(spark, data_dir))


def news_feed_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on articles before the cutoff and predict the probability that each later one is company news."""
    return models.predict_feed(inputs.articles(spark, data_dir), DOCUMENTS_CUTOFF)


def news_cause_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring themes in the causes and strategies extracted from articles."""
    return themes.find_recurring_themes(inputs.articles(spark, data_dir))
