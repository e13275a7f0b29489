"""Serve read-only queries from an existing rollup or document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    isnull,
    when,
    zeroifnull,
)

from bursalens.operators.joins import salted_join
from bursalens.prices import store
from bursalens.prices.documents import DOCUMENT_STORE_LAYOUT
from bursalens.sources import locations, schemas
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.locations import Source

# Error message for an unknown series: Indonesian for "no data found for".
NOT_FOUND_MESSAGE = "Data tidak ditemukan untuk %s (%s)"


def lookup(
    spark: SparkSession, store_dir: str, ticker: str, interval: str
) -> DataFrame:
    """Return the full stored series for a ticker and interval, oldest first."""
    return store.lookup_series(
        store.open_store(spark, store_dir), ticker, interval
    ).orderBy("period")


def list_tickers(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the tickers in a store."""
    return store.stored_tickers(store.open_store(spark, store_dir))


def export_series(
    spark: SparkSession, store_dir: str, interval: str = "daily"
) -> DataFrame:
    """Return every stored ticker with its full series at the given interval."""
    return store.read_all_series(store.open_store(spark, store_dir), interval)


def chart_lines(
    spark: SparkSession, store_dir: str, interval: str = "monthly"
) -> DataFrame:
    """Return open and close chart points for every stored ticker."""
    return store.chart_series(store.open_store(spark, store_dir), interval)


def run_serving(
    spark: SparkSession,
    store_dir: str,
    requests: Source,
    target: str,
    series_interval: str = "daily",
    chart_interval: str = "monthly",
) -> DataFrame:
    """Serve lookup requests from a document store, and export its tickers, series and chart lines.

    The exports overwrite the `tickers`, `series` and `chart_lines` tables under `target`. Returns the
    responses.
    """
    if not DOCUMENT_STORE_LAYOUT.is_at(spark, store_dir):
        raise FileNotFoundError(f"{store_dir} holds no document store.")
    documents = store.open_store(spark, store_dir)
    locations.overwrite(store.stored_tickers(documents), f"{target}/tickers")
    locations.overwrite(
        store.read_all_series(documents, series_interval), f"{target}/series"
    )
    locations.overwrite(
        store.chart_series(documents, chart_interval), f"{target}/chart_lines"
    )
    return build_responses(
        documents, locations.read(spark, requests, schemas.LOOKUP_REQUESTS)
    )


def build_responses(documents: KeyedTable, requests: DataFrame) -> DataFrame:
    """Build one response per request: the document's `data`, or an error `message` echoing the request."""
    join_keys = list(DOCUMENT_STORE_LAYOUT.key)
    normalized_requests = store.normalize_requests(
        requests,
        format_string(NOT_FOUND_MESSAGE, "ticker", "interval_name").alias("message"),
    )
    matching_documents = documents.partitions_of(
        store.filter_known_intervals(normalized_requests)
    )
    matching_documents = matching_documents.join(
        normalized_requests.select(join_keys).distinct(), join_keys, "left_semi"
    )
    is_missing = isnull("data")
    return salted_join(
        normalized_requests,
        matching_documents,
        join_keys,
        ["lookup_id"],
        "left",
        store.ROWS_PER_SERIES,
    ).select(
        "lookup_id",
        when(is_missing, "error").otherwise("success").alias("status"),
        when(is_missing, col("message")).alias("message"),
        coalesce("data", array()).alias("data"),
        zeroifnull("entries").alias("entries"),
    )
