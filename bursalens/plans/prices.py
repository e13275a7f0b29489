"""Named queries on prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bursalens.functions.calendar import years_before
from bursalens.plans import inputs
from bursalens.plans.inputs import AS_OF, BARS_CUTOFF, SAVED_AT
from bursalens.prices import (
    adjustments,
    candles,
    daily,
    documents,
    downloads,
    jobs,
    quality,
    serving,
    store,
    trends,
)
from bursalens.prices.bars import (
    PRICE_COLUMNS,
    normalize_bars,
    to_ticker_table,
    filter_trailing_years,
)
from bursalens.prices.rollups import ROLLUP_COLUMNS, roll_up
from bursalens.sources import locations
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.workspace import create_temp_folder


def _read_recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trailing_years(inputs.bars(spark, data_dir), AS_OF)


def _compute_rollups(
    spark: SparkSession, data_dir: str, interval: str | None = None
) -> DataFrame:
    """Compute the rollup job's output without writing it to the store."""
    rollups = roll_up(
        _read_recent_bars(spark, data_dir), inputs.tickers(spark, data_dir), interval
    )
    return rollups.select(*ROLLUP_COLUMNS)


def _run_rollups(
    spark: SparkSession, data_dir: str, as_of: date, target: str
) -> DataFrame:
    source = inputs.path(data_dir, "price_bars")
    return jobs.run_rollups(
        spark, source, inputs.tickers(spark, data_dir), as_of, target
    )


def _build_rollup_store(spark: SparkSession, data_dir: str) -> KeyedTable:
    target = create_temp_folder(spark, "rollups")
    _run_rollups(spark, data_dir, AS_OF, target)
    return store.rollup_store(spark, target)


def scan_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup input: the last five years of normalized bars for the listed tickers."""
    listed_tickers = to_ticker_table(spark, inputs.tickers(spark, data_dir))
    history = normalize_bars(_read_recent_bars(spark, data_dir)).join(
        listed_tickers, "ticker", "left_semi"
    )
    return history.select("ticker", "bar_time", "bar_day", *PRICE_COLUMNS, "volume")


def price_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean prices and volume per listed ticker for the last five years."""
    return _compute_rollups(spark, data_dir, "daily")


def price_rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean prices and volume per listed ticker for the last five years."""
    return _compute_rollups(spark, data_dir, "monthly")


def price_rollup_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean prices and volume per listed ticker for the last five years."""
    return _compute_rollups(spark, data_dir, "yearly")


def ticker_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed ticker's bar count for the last five years and whether the rollup job skips it."""
    return quality.ticker_status(
        _read_recent_bars(spark, data_dir), inputs.tickers(spark, data_dir)
    )


def price_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup job, which also writes a run report, and return the stored rollups."""
    return _build_rollup_store(spark, data_dir).read().select(*ROLLUP_COLUMNS)


def price_rerun_replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after two runs a year apart. Each series is fully replaced or left unchanged."""
    target = create_temp_folder(spark, "rollups")
    for as_of in (years_before(AS_OF, 1), AS_OF):
        _run_rollups(spark, data_dir, as_of, target)
    return store.rollup_store(spark, target).read().select(*ROLLUP_COLUMNS, "as_of")


def price_document_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rollups as one document per ticker and interval."""
    source = inputs.path(data_dir, "price_bars")
    target = create_temp_folder(spark, "documents")
    tickers = inputs.tickers(spark, data_dir)
    return jobs.run_documents(spark, source, tickers, AS_OF, target, saved_at=SAVED_AT)


def document_store_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document store, write its exports and return a response for each lookup request."""
    source = inputs.path(data_dir, "price_bars")
    folder = create_temp_folder(spark, "serving")
    jobs.run_documents(
        spark,
        source,
        inputs.tickers(spark, data_dir),
        AS_OF,
        f"{folder}/store",
        saved_at=SAVED_AT,
    )
    return serving.run_serving(
        spark,
        f"{folder}/store",
        inputs.path(data_dir, "lookup_requests"),
        f"{folder}/exports",
    )


def unnest_rollup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rollups as JSON documents, then read them back and flatten them into rows."""
    folder = f"{create_temp_folder(spark, 'export')}/documents"
    documents.export_json(
        documents.to_documents(_compute_rollups(spark, data_dir), SAVED_AT), folder
    )
    return documents.explode_documents(documents.read_json(spark, folder))


def stored_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers in the rollup store."""
    return store.stored_tickers(_build_rollup_store(spark, data_dir))


def lookup_ticker_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored series matching each lookup request."""
    requests = inputs.table(spark, data_dir, "lookup_requests")
    return store.answer_lookups(_build_rollup_store(spark, data_dir), requests)


def unanswered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup requests that have no match in the rollup store, with the reason."""
    requests = inputs.table(spark, data_dir, "lookup_requests")
    return store.unanswered_lookups(_build_rollup_store(spark, data_dir), requests)


def lookup_all_tickers(
    spark: SparkSession, data_dir: str, interval: str = "Daily"
) -> DataFrame:
    """Return every stored ticker's full series at the given interval."""
    return store.read_all_series(_build_rollup_store(spark, data_dir), interval)


def price_chart_series(
    spark: SparkSession, data_dir: str, interval: str = "monthly"
) -> DataFrame:
    """Return the dashboard's open and close chart series from the rollup store."""
    return store.chart_series(_build_rollup_store(spark, data_dir), interval)


def price_download_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded lines and return the union of the bars and rejects tables."""
    folder = create_temp_folder(spark, "ingest")
    requests_path = inputs.path(data_dir, "refresh_requests")
    lines_path = inputs.path(data_dir, "download_lines")
    jobs.run_ingest(
        spark, requests_path, lines_path, f"{folder}/bars", f"{folder}/rejects"
    )
    valid_rows = locations.read(spark, f"{folder}/bars").withColumn(
        "is_good", lit(True)
    )
    rejected_rows = locations.read(spark, f"{folder}/rejects").withColumn(
        "is_good", lit(False)
    )
    all_rows = valid_rows.unionByName(rejected_rows, allowMissingColumns=True)
    return all_rows.select(
        "request_id", "line_no", "ticker", "is_good", *downloads.BAR_FIELDS
    )


def refresh_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested download succeeded, was empty or failed."""
    daily_downloads = downloads.aggregate_downloads_by_day(
        inputs.read_text_table(spark, data_dir, "download_lines")
    )
    return downloads.compute_request_status(
        inputs.table(spark, data_dir, "refresh_requests"), daily_downloads
    ).drop("requested_at")


def download_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure close price drift between each download and the existing bars for the same days."""
    daily_downloads = downloads.aggregate_downloads_by_day(
        inputs.read_text_table(spark, data_dir, "download_lines")
    )
    requests = inputs.table(spark, data_dir, "refresh_requests")
    return downloads.detect_price_drift(
        requests, daily_downloads, inputs.bars(spark, data_dir)
    )


def refresh_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all refresh requests, write their statuses and return the updated rollups."""
    target = create_temp_folder(spark, "refresh")
    _run_rollups(spark, data_dir, AS_OF, target)
    requests_path = inputs.path(data_dir, "refresh_requests")
    lines_path = inputs.path(data_dir, "download_lines")
    jobs.run_refresh(spark, requests_path, lines_path, target)
    return (
        store.rollup_store(spark, target).read().select(*ROLLUP_COLUMNS, "request_id")
    )


def price_bars_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar per ticker and timestamp after an initial load and an incremental upsert."""
    initial_batch, incremental_batch = inputs.split_at_cutoff(
        inputs.bars(spark, data_dir), "fetched_at", BARS_CUTOFF
    )
    target = create_temp_folder(spark, "bars")
    jobs.run_bar_upsert(spark, initial_batch, target)
    return jobs.run_bar_upsert(spark, incremental_batch, target)


def price_rollup_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rollups of all bars after an initial load and a merge, with each row's merge outcome."""
    initial_batch, incremental_batch = inputs.split_at_cutoff(
        inputs.bars(spark, data_dir), "fetched_at", BARS_CUTOFF
    )
    target = create_temp_folder(spark, "totals")
    jobs.run_late_merge(spark, initial_batch, 0, target)
    return jobs.run_late_merge(spark, incremental_batch, 1, target)


def split_adjusted_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's price and volume rollups, back-adjusted for splits and dividends."""
    return adjustments.compute_adjusted_rollups(inputs.bars(spark, data_dir))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's daily, monthly and yearly candlesticks from corrected bars."""
    return candles.build_candles(inputs.bars(spark, data_dir))


def price_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid and late-arriving bars per ticker."""
    return quality.audit_bars(inputs.bars(spark, data_dir))


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days missing from each ticker's history."""
    return quality.find_history_gaps(inputs.bars(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of tickers traded per day, month and year."""
    return quality.estimate_active_tickers(inputs.bars(spark, data_dir))


def price_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period-over-period change in mean close by day, month and year."""
    return trends.period_changes(_compute_rollups(spark, data_dir))


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each month."""
    return trends.top_movers(_compute_rollups(spark, data_dir, "monthly"))


def price_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ticker's monthly trend and forecast one month ahead."""
    return trends.trend_forecast(_compute_rollups(spark, data_dir, "monthly"))


def price_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with their 20-day and 50-day moving averages."""
    return daily.moving_averages(inputs.bars(spark, data_dir))


def price_exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with their 20-day exponential moving average."""
    return daily.exponential_average(inputs.bars(spark, data_dir))


def ticker_return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of daily returns per ticker and year."""
    return daily.return_statistics(inputs.bars(spark, data_dir))


def ticker_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each ticker's daily returns against the market."""
    return daily.market_correlation(inputs.bars(spark, data_dir))


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-volume outlier days for each ticker and year."""
    return daily.unusual_volume_days(inputs.bars(spark, data_dir))
