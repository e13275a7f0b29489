"""Validate the CSV lines downloaded from the price provider for refresh requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    upper,
    when,
)

from bursalens.functions.calendar import exchange_day
from bursalens.functions.numeric import is_finite_positive
from bursalens.operators.joins import salted_join
from bursalens.prices.bars import PRICE_COLUMNS, PROVIDER_COLUMNS, daily_closes
from bursalens.prices.rollups import bar_total_aggregates, with_means
from bursalens.sources.locations import filter_by_key_ranges
from bursalens.sources.workspace import materialize

HEADER = ",".join(PROVIDER_COLUMNS)
BAR_FIELDS = ("bar_time", "bar_day", *PRICE_COLUMNS, "volume")

_CSV_SCHEMA = (
    "stamp string, open_price double, high_price double, low_price double, close_price double, "
    "volume bigint, damaged string"
)
_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damaged"}

# The CSV reader alone would accept quotes, padding, exponents and `NaN`.
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\d {_HOUR_MINUTE_PATTERN}:[0-5]\d[+-]{_HOUR_MINUTE_PATTERN}"
_PRICE_PATTERN = r"(?:-?\d++(?:\.\d++)?)?"
_VALID_LINE_PATTERN = rf"\A{_TIMESTAMP_PATTERN}(?:,{_PRICE_PATTERN}){{4}},(?:-?\d++)?\z"


def _parse_timestamp(timestamp_str: Column) -> Column:
    """Parse a well-formed timestamp string, returning null if the date is invalid.

    The UTC offset is applied manually because Spark's parsers only support offsets up to 18 hours.
    """
    local_as_utc = concat(timestamp_str.substr(1, 19), lit("Z")).try_cast("timestamp")
    offset_seconds = (
        timestamp_str.substr(21, 2).cast("int") * 3600
        + timestamp_str.substr(24, 2).cast("int") * 60
    )
    signed_offset = when(timestamp_str.substr(20, 1) == "+", offset_seconds).otherwise(
        -offset_seconds
    )
    return timestamp_seconds(unix_seconds(local_as_utc) - signed_offset)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into bar fields and an `is_good` flag. Invalid lines get null bar fields."""
    line = col("csv_line")
    fields = when(
        line.rlike(_VALID_LINE_PATTERN), from_csv(line, _CSV_SCHEMA, _CSV_OPTIONS)
    )
    # Spark does not inline a generator into downstream filters, so each line is parsed once.
    parsed = lines.filter(line != HEADER).select("*", inline(array(fields)))
    timestamped = parsed.withColumn(
        "bar_time", when(isnull("damaged"), _parse_timestamp(col("stamp")))
    )
    is_valid = isnotnull("bar_time")
    return timestamped.select(
        *lines.columns,
        is_valid.alias("is_good"),
        "bar_time",
        exchange_day("bar_time").alias("bar_day"),
        *[when(is_valid, col(name)).alias(name) for name in (*PRICE_COLUMNS, "volume")],
    )


def _select_request_tickers(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", upper("ticker").alias("ticker"))


def with_ticker(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request's uppercase `ticker` to each line, or null if the request is unknown."""
    return salted_join(
        lines, _select_request_tickers(requests), ["request_id"], ["line_no"], "left"
    )


def filter_lines_by_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter lines to the given requests before parsing, pruning the scan by key range."""
    candidates = filter_by_key_ranges(lines, requests, "request_id")
    return salted_join(
        candidates,
        requests.select("request_id"),
        ["request_id"],
        ["line_no"],
        "left_semi",
    )


def aggregate_downloads_by_day(lines: DataFrame) -> DataFrame:
    """Aggregate totals by request and `bar_day`. Invalid lines are counted under a null day."""
    return (
        parse_lines(lines).groupBy("request_id", "bar_day").agg(*bar_total_aggregates())
    )


def compute_request_status(requests: DataFrame, days: DataFrame) -> DataFrame:
    """Return each request with counts of valid `bars` and `bad_lines`, and a `status`: ok, empty or error."""
    counts = days.groupBy("request_id").agg(
        expr("sum(bars) FILTER (WHERE bar_day IS NOT NULL) AS bars"),
        expr("sum(bars) FILTER (WHERE bar_day IS NULL) AS bad_lines"),
    )
    status = (
        when(col("bad_lines") > 0, "error")
        .when(col("bars") > 0, "ok")
        .otherwise("empty")
    )
    return (
        requests.join(counts, "request_id", "left")
        .fillna(0, ["bars", "bad_lines"])
        .withColumns({"ticker": upper("ticker"), "status": status})
    )


def detect_price_drift(
    requests: DataFrame, days: DataFrame, bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Count total, new and changed days against the landed bars for each download with valid closes.

    The provider rescales the full history after a split or dividend. A `mean_ratio` of downloaded
    to landed close other than 1 means a refresh would be inconsistent with the landed bars.
    """
    closes = with_means(days, ["Avg_Close"]).select(
        "request_id", "bar_day", "Avg_Close"
    )
    valid_closes = closes.filter(is_finite_positive(col("Avg_Close")))
    valid_closes = materialize(
        valid_closes.join(_select_request_tickers(requests), "request_id", "left")
    )
    joined = salted_join(
        valid_closes, daily_closes(bars), ["ticker", "bar_day"], ["request_id"], "left"
    )
    ratio = col("Avg_Close") / col("daily_close")
    return joined.groupBy("request_id", "ticker").agg(
        count("*").alias("days"),
        count_if(isnull("daily_close")).alias("new_days"),
        count_if(F.abs(ratio - 1) > tolerance).alias("changed_days"),
        avg(ratio).alias("mean_ratio"),
    )
