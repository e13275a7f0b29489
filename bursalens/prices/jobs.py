"""Batch jobs for price data. Failed writes raise, and every job except landing is safe to rerun.

The rollup and refresh jobs save a report for each run in the store, under `_reports`.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, upper

from bursalens.operators.ranking import latest_per_key
from bursalens.prices import downloads, incremental
from bursalens.prices.bars import (
    HISTORY_YEARS,
    Tickers,
    to_ticker_table,
    filter_trailing_years,
)
from bursalens.prices.documents import DOCUMENT_STORE_LAYOUT, to_documents
from bursalens.prices.provider import read_bars, read_histories
from bursalens.prices.quality import ticker_status_from_totals
from bursalens.prices.rollups import roll_up, roll_up_daily_totals, with_means
from bursalens.prices.store import rollup_store
from bursalens.sources import locations, schemas
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.locations import LocationLike, Source
from bursalens.sources.workspace import materialize, scope

_REQUEST_ORDER = ("requested_at", "request_id")


def run_landing(
    spark: SparkSession,
    source: Source,
    target: LocationLike,
    ticker: str | None = None,
    fetched_at: datetime | None = None,
) -> None:
    """Append provider-format price histories to a bar table, adding the run's timestamp.

    Rows are not deduplicated. Pass `ticker` if the source has no ticker column.
    """
    fetched_at_col = lit(fetched_at or datetime.now(timezone.utc))
    locations.append(
        read_histories(spark, source, ticker).withColumn("fetched_at", fetched_at_col),
        target,
    )


def _read_recent_bars(
    spark: SparkSession, source: Source, tickers: Tickers, as_of: date, years: int
) -> DataFrame:
    """Read the trailing `years` of bars. A single requested ticker is the default if the source has none."""
    default_ticker = (
        tickers[0]
        if isinstance(tickers, (list, tuple)) and len(tickers) == 1
        else tickers
    )
    return filter_trailing_years(
        read_bars(
            spark, source, default_ticker if isinstance(default_ticker, str) else None
        ),
        as_of,
        years,
    )


def _report_name(job: str) -> str:
    return f"_reports/{job}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def run_rollups(
    spark: SparkSession,
    source: Source,
    tickers: Tickers,
    as_of: date,
    target: str,
    years: int = HISTORY_YEARS,
    buckets: int | None = None,
) -> DataFrame:
    """Roll up the trailing `years` of bars for the given tickers and replace their stored series.

    The source is a bar table or provider-format histories. Tickers with no bars in the window are
    skipped and keep their stored data. Returns the run report: each requested ticker with its
    number of `bars` and a `status` of ok or empty.
    """
    bars = _read_recent_bars(spark, source, tickers, as_of, years)
    lineage_columns = {
        "as_of": lit(as_of),
        "request_id": lit(None).cast("bigint"),
        "requested_at": lit(None).cast("timestamp"),
    }
    store = rollup_store(spark, target, buckets)
    report_name = _report_name("rollups")
    with store.replacing(
        roll_up(bars, tickers).withColumns(lineage_columns)
    ) as staging_dir:
        report = ticker_status_from_totals(
            store.read_staged(staging_dir).filter("`interval` = 'yearly'"), tickers
        )
        locations.append(report, str(staging_dir / report_name))
    return locations.read(spark, f"{target}/{report_name}", report.schema)


def run_documents(
    spark: SparkSession,
    source: Source,
    tickers: Tickers,
    as_of: date,
    target: str,
    years: int = HISTORY_YEARS,
    buckets: int | None = None,
    saved_at: datetime | None = None,
) -> DataFrame:
    """Roll up the trailing `years` of bars for the given tickers and store one document per series.

    Documents are upserted by ticker and interval. Returns all stored documents.
    """
    bars = _read_recent_bars(spark, source, tickers, as_of, years)
    store = KeyedTable(spark, target, DOCUMENT_STORE_LAYOUT, buckets)
    store.replace(
        to_documents(roll_up(bars, tickers), saved_at or datetime.now(timezone.utc))
    )
    return store.read()


def run_bar_upsert(
    spark: SparkSession, source: Source, target: str, buckets: int | None = None
) -> DataFrame:
    """Upsert bars from `source` into a table keyed by ticker and time, and return its current rows."""
    table = KeyedTable(spark, target, incremental.CURRENT_BARS_LAYOUT, buckets)
    incremental.upsert_bars(table, read_bars(spark, source))
    return incremental.read_current_bars(table)


def run_late_merge(
    spark: SparkSession,
    source: Source,
    batch_no: int,
    target: str,
    writer: str = "merge",
    buckets: int | None = None,
) -> DataFrame:
    """Merge a batch of new and late-arriving bars into the stored rollups, and return all rollups.

    Batches are identified by `writer` and `batch_no`, and may arrive in any order. Replaying a batch
    is idempotent; reusing its identifier for different bars is rejected.
    """
    table = KeyedTable(spark, target, incremental.RUNNING_ROLLUPS_LAYOUT, buckets)
    batch_name = f"{writer}-{batch_no}"
    incremental.merge_bars_into_rollups(table, read_bars(spark, source), batch_name)
    return incremental.rollups_with_outcome(table, batch_name)


def run_ingest(
    spark: SparkSession,
    requests: Source,
    lines: Source,
    target: LocationLike,
    rejects: LocationLike,
) -> None:
    """Parse all downloads, writing valid lines to `target` as bars and invalid lines to `rejects`."""
    locations.validate_overwrite_target(spark, target, [requests, lines, rejects])
    locations.validate_overwrite_target(spark, rejects, [requests, lines, target])
    lines_df = locations.spread(locations.read(spark, lines, schemas.DOWNLOAD_LINES))
    requests_df = locations.read(spark, requests, schemas.REFRESH_REQUESTS)
    parsed = downloads.parse_lines(downloads.with_ticker(lines_df, requests_df))

    lineage_columns = ("request_id", "line_no", "ticker")
    with scope():
        validated = materialize(
            parsed.withColumn("csv_line", expr("if(is_good, null, csv_line)"))
        )
        locations.overwrite(
            validated.filter("is_good").select(*lineage_columns, *downloads.BAR_FIELDS),
            target,
        )
        locations.overwrite(
            validated.filter("NOT is_good").select(*lineage_columns, "csv_line"),
            rejects,
        )


def run_refresh(
    spark: SparkSession,
    requests: Source,
    lines: Source,
    target: str,
    tickers: Tickers | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Refresh each ticker's stored series from its latest valid download.

    Processes requests for the given tickers, or all tickers by default. Empty and failed downloads
    leave the series unchanged. Returns the run report with the status of each request.
    """
    requests_df = locations.read(spark, requests, schemas.REFRESH_REQUESTS)
    lines_df = locations.spread(locations.read(spark, lines, schemas.DOWNLOAD_LINES))
    if tickers is not None:
        requests_df = requests_df.withColumn("ticker", upper("ticker"))
        requests_df = requests_df.join(
            to_ticker_table(spark, tickers), "ticker", "left_semi"
        )
        lines_df = downloads.filter_lines_by_requests(lines_df, requests_df)
    report_path = f"{target}/{_report_name('refresh')}"
    with scope():
        report = refresh_rollups(
            rollup_store(spark, target, buckets), requests_df, lines_df
        )
        locations.append(report, report_path)
    return locations.read(spark, report_path, report.schema)


def refresh_rollups(
    store: KeyedTable, requests: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replace each ticker's series with the rollups of its latest valid download.

    Empty downloads, failed downloads and requests older than the stored one are skipped.
    Returns the status of every request.
    """
    daily_totals = materialize(downloads.aggregate_downloads_by_day(lines))
    status = materialize(downloads.compute_request_status(requests, daily_totals))

    successful_requests = status.filter("status = 'ok'").select(
        "ticker", *_REQUEST_ORDER
    )
    latest_requests = latest_per_key(successful_requests, ["ticker"], _REQUEST_ORDER)
    # All of a ticker's series come from one request, so reading the smallest (yearly) identifies it.
    store.merge(
        latest_requests.withColumn("interval", lit("yearly")),
        partial(_newer_rollups, days=daily_totals),
    )
    return status.drop("requested_at")


def _newer_rollups(
    stored: DataFrame, requests: DataFrame, days: DataFrame
) -> DataFrame:
    """Compute rollups for requests at least as recent as the one stored for their ticker.

    The stored request is reprocessed because the store's initial write may have been interrupted.
    """
    version = struct(*_REQUEST_ORDER)
    stored_versions = (
        stored.dropna(subset="request_id")
        .select("ticker", version.alias("served"))
        .distinct()
    )
    eligible_requests = requests.join(stored_versions, "ticker", "left").filter(
        isnull("served") | (version >= col("served"))
    )
    series_key = ["ticker", *_REQUEST_ORDER]
    rollups = with_means(
        roll_up_daily_totals(
            days.join(eligible_requests.select(series_key), "request_id"), series_key
        )
    )
    return rollups.withColumn("as_of", lit(None).cast("date"))
