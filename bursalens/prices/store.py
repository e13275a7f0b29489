"""The rollup store layout, and queries against the rollup and document stores.

A series is a ticker at one interval. It has one row per period, so the calendar bounds its length.
Tickers are stored in uppercase and intervals in lowercase; queries are case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    inline,
    isnull,
    lit,
    lower,
    row_number,
    upper,
    when,
)

from bursalens.functions.calendar import INTERVALS
from bursalens.operators.joins import salted_join
from bursalens.operators.membership import split_by_key_membership
from bursalens.prices.documents import DOCUMENT_STORE_LAYOUT, nest_series
from bursalens.prices.rollups import MEANS_SCHEMA, ROLLUP_COLUMNS
from bursalens.sources.keyed_table import KeyedTable, TableLayout
from bursalens.sources.tasks import repartition_by_key

# Each row is written either by the rollup job (`as_of`) or for a refresh request.
ROLLUP_STORE_LAYOUT = TableLayout(
    schema=(
        f"ticker string, interval string, period date, {MEANS_SCHEMA}, bars bigint, "
        "as_of date, request_id bigint, requested_at timestamp"
    ),
    key=("ticker", "interval"),
    partition_by=("interval",),
    bucket_by=("ticker",),
    buckets=8,
    even_buckets=True,
    sort_by=("ticker", "period"),
)

# Estimated join fan-out per request: roughly the row count of a five-year daily series.
ROWS_PER_SERIES = 1_250


def rollup_store(
    spark: SparkSession, path: str, buckets: int | None = None
) -> KeyedTable:
    return KeyedTable(spark, path, ROLLUP_STORE_LAYOUT, buckets)


def open_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the existing rollup or document store at `path`."""
    for layout in (ROLLUP_STORE_LAYOUT, DOCUMENT_STORE_LAYOUT):
        if layout.is_at(spark, path):
            return KeyedTable(spark, path, layout)
    raise FileNotFoundError(f"{path} holds no store of rollups.")


def _read_periods(store: KeyedTable, **key_filters: Column) -> DataFrame:
    """Read the matching series from either store type as one row per period."""
    df = store.find(**key_filters)
    if store.layout is DOCUMENT_STORE_LAYOUT:
        df = df.select("ticker", "interval", inline("data")).withColumn(
            "period", col("period").cast("date")
        )
    return df.select(*ROLLUP_COLUMNS)


def stored_tickers(store: KeyedTable) -> DataFrame:
    """Return all stored tickers. Each has every interval, so only the smallest (yearly) partition is read."""
    return store.find(interval=lit("yearly")).select("ticker").distinct()


def lookup_series(store: KeyedTable, ticker: str, interval: str) -> DataFrame:
    """Read one series, scanning only its bucket directory. Returns no rows for an unknown series."""
    return _read_periods(
        store, ticker=upper(lit(ticker)), interval=lower(lit(interval))
    )


def normalize_requests(requests: DataFrame, *extra_columns: Column) -> DataFrame:
    key_columns = upper("ticker").alias("ticker"), lower("interval_name").alias(
        "interval"
    )
    return requests.select("lookup_id", *key_columns, *extra_columns)


def filter_known_intervals(requests: DataFrame) -> DataFrame:
    return requests.filter(col("interval").isin(*INTERVALS))


def answer_lookups(store: KeyedTable, requests: DataFrame) -> DataFrame:
    """Return the full series for each (`lookup_id`, `ticker`, `interval_name`) request."""
    valid_requests = filter_known_intervals(normalize_requests(requests))
    join_keys = list(ROLLUP_STORE_LAYOUT.key)
    # The membership filter may return a few false positives, which the join drops.
    series, _ = split_by_key_membership(
        store.partitions_of(valid_requests), valid_requests.select(join_keys).distinct()
    )
    results = salted_join(
        valid_requests, series, join_keys, ["lookup_id"], fan_out=ROWS_PER_SERIES
    )
    return results.select("lookup_id", *ROLLUP_COLUMNS)


def unanswered_lookups(store: KeyedTable, requests: DataFrame) -> DataFrame:
    """Return unmatched requests with a `reason`: unknown ticker (checked first) or unknown interval."""
    known_tickers = stored_tickers(store).withColumn("is_stored", lit(True))
    joined = salted_join(
        normalize_requests(requests),
        known_tickers,
        ["ticker"],
        ["lookup_id"],
        "left",
        hash_right=True,
    )
    reason = when(isnull("is_stored"), "unknown_ticker").when(
        ~col("interval").isin(*INTERVALS), "unknown_interval"
    )
    return joined.select(
        "lookup_id", "ticker", "interval", reason.alias("reason")
    ).dropna(subset="reason")


def read_all_series(store: KeyedTable, interval: str) -> DataFrame:
    """Return one row per ticker, with its series at `interval` in the `data` array, oldest first."""
    df = store.find(interval=lower(lit(interval)))
    series = (
        df
        if store.layout is DOCUMENT_STORE_LAYOUT
        else nest_series(repartition_by_key(df, "ticker"))
    )
    return series.select(
        "ticker",
        col("data").cast(f"array<struct<period date, {MEANS_SCHEMA}>>"),
        "entries",
    )


def chart_series(store: KeyedTable, interval: str = "monthly") -> DataFrame:
    """Return each ticker's open and close chart points, numbered chronologically."""
    point_no = row_number().over(Window.partitionBy("ticker").orderBy("period"))
    return repartition_by_key(
        _read_periods(store, interval=lower(lit(interval))), "ticker"
    ).select("ticker", "period", point_no.alias("point_no"), "Avg_Open", "Avg_Close")
