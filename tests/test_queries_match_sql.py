"""Compare each named query with its DuckDB SQL equivalent on column names, data types and all rows."""

import pytest

from bursalens.plans import (
    companies,
    companies_sql,
    filings,
    filings_sql,
    news,
    news_sql,
    prices,
    prices_sql,
    streams,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    prices.scan_price_history: prices_sql.PRICE_HISTORY,
    prices.price_rollup_daily: prices_sql.DAILY_ROLLUPS,
    prices.price_rollup_monthly: prices_sql.MONTHLY_ROLLUPS,
    prices.price_rollup_yearly: prices_sql.YEARLY_ROLLUPS,
    prices.ticker_run_status: prices_sql.TICKER_STATUS,
    prices.price_rollup_job: prices_sql.ROLLUPS,
    prices.price_rerun_replace_by_key: prices_sql.ROLLUPS_AFTER_RERUN,
    prices.price_document_job: prices_sql.ROLLUP_DOCUMENTS,
    prices.unnest_rollup_documents: prices_sql.DOCUMENT_ENTRIES,
    prices.stored_tickers: prices_sql.STORED_TICKERS,
    prices.lookup_ticker_interval: prices_sql.LOOKUP_ANSWERS,
    prices.unanswered_lookups: prices_sql.UNANSWERED_LOOKUPS,
    prices.lookup_all_tickers: prices_sql.DAILY_SERIES,
    prices.price_chart_series: prices_sql.CHART_SERIES,
    prices.price_download_ingest: prices_sql.PARSED_DOWNLOADS,
    prices.refresh_run_status: prices_sql.DOWNLOAD_STATUS,
    prices.download_price_drift: prices_sql.DOWNLOAD_DRIFT,
    prices.refresh_tickers_job: prices_sql.ROLLUPS_AFTER_REFRESH,
    prices.price_bars_upsert_latest: prices_sql.LATEST_BARS,
    prices.price_rollup_late_merge: prices_sql.ROLLUPS_AFTER_LATE_MERGE,
    prices.document_store_serving_job: prices_sql.LOOKUP_RESPONSES,
    prices.split_adjusted_rollups: prices_sql.ADJUSTED_ROLLUPS,
    prices.price_candles: prices_sql.CANDLES,
    prices.price_bar_audit: prices_sql.BAR_AUDIT,
    prices.price_history_gaps: prices_sql.HISTORY_GAPS,
    prices.price_period_changes: prices_sql.PERIOD_CHANGES,
    prices.monthly_top_movers: prices_sql.TOP_MOVERS,
    prices.price_trend_forecast: prices_sql.TREND_FORECAST,
    prices.price_moving_averages: prices_sql.MOVING_AVERAGES,
    prices.price_exponential_average: prices_sql.EXPONENTIAL_AVERAGE,
    prices.ticker_return_statistics: prices_sql.RETURN_STATISTICS,
    prices.ticker_market_correlation: prices_sql.MARKET_CORRELATION,
    prices.unusual_volume_days: prices_sql.UNUSUAL_VOLUME_DAYS,
    filings.filings_transform_job: filings_sql.ENRICHED_FILINGS,
    filings.filings_upsert_latest: filings_sql.LATEST_FILINGS,
    filings.cast_measures: filings_sql.TYPED_FILINGS,
    filings.filing_indicators: filings_sql.FILING_INDICATORS,
    filings.filings_preview: filings_sql.PREVIEW,
    filings.filings_schema_report: filings_sql.SCHEMA_REPORT,
    filings.filings_measure_audit: filings_sql.MEASURE_AUDIT,
    filings.rejected_filing_documents: filings_sql.REJECTED_DOCUMENTS,
    filings.cash_flow_reconciliation: filings_sql.CASH_FLOW_MISMATCHES,
    filings.filing_ratio_report: filings_sql.RATIO_REPORT,
    filings.filing_ratios_without_epsilon: filings_sql.RATIOS_WITHOUT_EPSILON,
    filings.low_cash_filings: filings_sql.LOW_CASH,
    filings.describe_filings: filings_sql.FILING_STATISTICS,
    filings.describe_ratios: filings_sql.RATIO_STATISTICS,
    filings.count_by_profitability: filings_sql.PROFITABILITY_COUNTS,
    filings.ratio_correlation_matrix: filings_sql.CORRELATION_MATRIX,
    filings.profit_margin_histogram: filings_sql.MARGIN_HISTOGRAM,
    filings.cash_ratio_histogram: filings_sql.CASH_HISTOGRAM,
    filings.margin_cash_flow_scatter: filings_sql.SCATTER_POINTS,
    filings.ratio_pair_points: filings_sql.PAIR_POINTS,
    filings.ratio_density_curves: filings_sql.DENSITY_CURVES,
    filings.profit_margin_box_stats: filings_sql.MARGIN_BOXES,
    filings.profit_margin_outliers: filings_sql.MARGIN_OUTLIERS,
    filings.quarterly_flows: filings_sql.QUARTERLY_FLOWS,
    filings.filing_restatement_history: filings_sql.RESTATEMENT_HISTORY,
    filings.entity_profit_trend: filings_sql.PROFIT_TREND,
    filings.sector_ratio_benchmarks: filings_sql.SECTOR_BENCHMARKS,
    filings.entity_identity_groups: filings_sql.IDENTITY_GROUPS,
    news.stock_news_summary_job: news_sql.SUMMARIZED_STOCK_NEWS,
    news.market_news_summary_job: news_sql.SUMMARIZED_MARKET_NEWS,
    news.news_summary_upsert: news_sql.LATEST_STORIES,
    news.news_payload_summaries: news_sql.PAYLOAD_SUMMARIES,
    news.news_summary_5w1h: news_sql.NESTED_SUMMARIES,
    news.news_who_headline: news_sql.HEADLINE_COMPANIES,
    news.news_who_company: news_sql.COMPANIES,
    news.news_who_speaker: news_sql.SPEAKERS,
    news.news_what: news_sql.STATEMENTS,
    news.news_when: news_sql.DATES_WITH_PERIOD,
    news.news_where: news_sql.PLACES,
    news.news_why: news_sql.CAUSES,
    news.news_how: news_sql.STRATEGIES,
    news.news_rule_coverage: news_sql.RULE_COVERAGE,
    news.news_code_monthly_counts: news_sql.MONTHLY_CODE_COUNTS,
    news.news_top_speakers: news_sql.TOP_SPEAKERS,
    companies.company_overview: companies_sql.OVERVIEW,
    companies.monthly_prices_with_latest_filing: companies_sql.MONTHLY_PRICES_WITH_FILINGS,
    companies.returns_by_profitability: companies_sql.RETURNS_BY_PROFITABILITY,
    companies.sector_price_index: companies_sql.SECTOR_INDEX,
    companies.news_price_reaction: companies_sql.PRICE_REACTIONS,
    streams.stream_price_rollups: prices_sql.ROLLUPS_OF_ALL_DATES,
    streams.stream_latest_quotes: prices_sql.LATEST_QUOTES,
    streams.stream_refresh_requests: prices_sql.ROLLUPS_OF_DOWNLOADS,
    streams.stream_filings_transform: filings_sql.ENRICHED_FILINGS_WITH_ID,
    streams.stream_profitability_counts: filings_sql.PROFITABILITY_TALLY,
    streams.stream_news_summaries: news_sql.DISTINCT_PAYLOAD_SUMMARIES,
    streams.stream_news_code_windows: news_sql.WEEKLY_CODE_COUNTS,
    streams.stream_news_bar_join: companies_sql.ARTICLES_WITH_DAY_MEANS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, duck, query):
    assert_matches_sql(query(spark, data_dir), duck, SQL_BY_QUERY[query])
