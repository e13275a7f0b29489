"""Data quality checks for landed bars: validity, completeness and trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    upper,
    when,
    xxhash64,
)

from bursalens.functions.calendar import explode_periods
from bursalens.prices.bars import (
    PRICE_COLUMNS,
    Tickers,
    normalize_bars,
    to_ticker_table,
)
from bursalens.sources.tasks import with_hash_join_hint
from bursalens.sources.workspace import materialize

# Violations that the audit counts on normalized bars. A predicate that evaluates to null is not counted.
FAULT_CONDITIONS = {
    "incomplete": " OR ".join(f"{name} IS NULL" for name in (*PRICE_COLUMNS, "volume")),
    "impossible": f"least({', '.join(PRICE_COLUMNS)}) <= 0 OR volume < 0 OR high_price < low_price",
    "late": "unix_micros(fetched_at) - unix_micros(bar_time) > 24 * 3600 * 1000000L",
}


def audit_bars(bars: DataFrame) -> DataFrame:
    """Report each ticker's bar count, date range, duplicate count and count per fault condition."""
    fault_counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in FAULT_CONDITIONS.items()
    ]
    by_timestamp = normalize_bars(bars).groupBy("ticker", "bar_time", "bar_day")
    timestamp_counts = by_timestamp.agg(count("*").alias("bars"), *fault_counts)
    return timestamp_counts.groupBy("ticker").agg(
        F.sum("bars").alias("bars"),
        F.min("bar_day").alias("first_day"),
        F.max("bar_day").alias("last_day"),
        F.sum(col("bars") - 1).alias("repeated"),
        *[F.sum(name).alias(name) for name in FAULT_CONDITIONS],
    )


def ticker_status(bars: DataFrame, tickers: Tickers) -> DataFrame:
    """Return each requested ticker with its number of `bars` and a `status` of ok or empty."""
    return ticker_status_from_totals(bars.withColumn("bars", lit(1)), tickers)


def ticker_status_from_totals(totals: DataFrame, tickers: Tickers) -> DataFrame:
    """Compute `ticker_status` from pre-aggregated rows with a `bars` count."""
    counts = totals.groupBy(upper("ticker").alias("ticker")).agg(
        F.sum("bars").alias("bars")
    )
    requested = to_ticker_table(totals.sparkSession, tickers)
    report = requested.join(with_hash_join_hint(counts), "ticker", "left").fillna(
        0, ["bars"]
    )
    return report.withColumn("status", when(col("bars") > 0, "ok").otherwise("empty"))


def _explode_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode each `days` bitmap of 64 calendar days into one `bar_day` row per set bit."""
    set_bits = bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "getbit(days, bit) = 1"
    )
    return set_bits.withColumn(
        "bar_day", expr("date_from_unix_date(block * 64 + bit)")
    ).drop("block", "days", "bit")


def _build_market_calendar(bitmaps: DataFrame) -> DataFrame:
    """Build a calendar of days with any bar, each with its index and previous and next trading day."""
    trading_days = _explode_day_bitmaps(
        bitmaps.groupBy("block").agg(bit_or("days").alias("days"))
    )
    sorted_days = trading_days.agg(sort_array(collect_list("bar_day")).alias("days"))
    return sorted_days.selectExpr(
        "inline(transform(days, (day, index) -> named_struct("
        "'bar_day', day, 'day_no', index, "
        "'day_before', get(days, index - 1), 'day_after', get(days, index + 1))))"
    )


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each ticker's first and last bar.

    Bars are scanned once into bitmaps with one bit per ticker and day, which also yield the market calendar.
    """
    epoch_days = normalize_bars(bars).selectExpr("ticker", "unix_date(bar_day) AS day")
    by_block = epoch_days.groupBy("ticker", expr("day >> 6 AS block"))
    bitmaps = materialize(by_block.agg(expr("bit_or(shiftleft(1L, day & 63)) AS days")))
    # Safe to broadcast: at one row per date, a century of daily trading is under 40,000 rows.
    calendar = broadcast(_build_market_calendar(bitmaps))
    ticker_days = _explode_day_bitmaps(bitmaps).join(calendar, "bar_day")

    ticker_window = Window.partitionBy("ticker").orderBy("day_no")
    boundaries = _find_run_boundaries(ticker_days).join(calendar, "day_no")
    candidate_gaps = boundaries.select(
        "ticker",
        lag("day_after").over(ticker_window).alias("first_missing"),
        col("day_before").alias("last_missing"),
        (col("day_no") - lag("day_no").over(ticker_window) - 1).alias("missing_days"),
        "starts_run",
    )
    return candidate_gaps.filter("starts_run AND missing_days > 0").drop("starts_run")


def _find_run_boundaries(ticker_days: DataFrame) -> DataFrame:
    """Find the first and last `day_no` of each ticker's consecutive runs within 64-day blocks.

    Each block is shuffled as a single 64-bit bitmap, and only run boundaries are sorted downstream.
    """
    bitmaps = ticker_days.groupBy("ticker", expr("day_no div 64 AS block")).agg(
        expr("bit_or(shiftleft(1L, day_no % 64)) AS days")
    )
    return (
        bitmaps.selectExpr(
            "*", "days & ~(days << 1) AS starts", "days & ~(days >>> 1) AS ends"
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(starts | ends, bit) = 1")
        .selectExpr(
            "ticker",
            "block * 64 + bit AS day_no",
            "getbit(starts, bit) = 1 AS starts_run",
        )
    )


def estimate_active_tickers(bars: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Count bars with positive volume and estimate their distinct tickers per day, month and year.

    Daily theta sketches are built once and unioned for longer periods. A theta sketch depends only
    on the set of tickers, not on their order or duplicates. At the default size it is exact up to
    16,384 tickers and has a standard error of 0.8% above that.
    """
    sketch = theta_sketch_agg(xxhash64("ticker"), log_sketch_size)
    daily_sketches = (
        normalize_bars(bars.filter("volume > 0"))
        .groupBy("bar_day")
        .agg(count("*").alias("bars"), sketch.alias("sketch"))
    )
    approx_ticker_count = theta_sketch_estimate(
        theta_union_agg("sketch", log_sketch_size)
    )
    return (
        daily_sketches.select("*", explode_periods("bar_day"))
        .groupBy("interval", "period")
        .agg(F.sum("bars").alias("bars"), approx_ticker_count.alias("tickers"))
    )
