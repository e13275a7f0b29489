"""Incrementally update tables from batches of landed bars, avoiding full rebuilds.

Tables are partitioned by time and bucketed by ticker. New keys are appended, and a correction or
late-arriving bar rewrites only its own bucket in the affected month and year partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, trunc, when

from bursalens.functions.calendar import explode_periods
from bursalens.operators.joins import null_safe_join
from bursalens.operators.versions import (
    read_current_rows,
    upsert_latest,
    versioned_layout,
)
from bursalens.prices import rollups
from bursalens.prices.bars import (
    CORRECTION_ORDER,
    PRICE_COLUMNS,
    Tickers,
    normalize_bars,
    to_ticker_table,
)
from bursalens.prices.rollups import MEANS_SCHEMA, PERIOD_KEY, ROLLUP_COLUMNS
from bursalens.sources.checksums import batch_from_checksums, checksum
from bursalens.sources.keyed_table import Batch, KeyedTable, TableLayout
from bursalens.sources.tasks import small_scans
from bursalens.sources.workspace import materialize, scope

CURRENT_BARS_LAYOUT = versioned_layout(
    schema=(
        "ticker string, bar_time timestamp, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, fetched_at timestamp, month date"
    ),
    key=("ticker", "bar_time"),
    partition_by=("month",),
    bucket_by=("ticker",),
)

# The `span` partition is a month for daily rollups, and a year for the far fewer monthly and yearly ones.
RUNNING_ROLLUPS_LAYOUT = TableLayout(
    schema=(
        f"ticker string, interval string, period date, {MEANS_SCHEMA}, {rollups.totals_schema()}, "
        "first_batch string, last_batch string, span date"
    ),
    key=PERIOD_KEY,
    partition_by=("interval", "span"),
    bucket_by=("ticker",),
)


def upsert_bars(table: KeyedTable, bars: DataFrame) -> None:
    """Upsert bars into a `CURRENT_BARS_LAYOUT` table. Corrections replace earlier versions."""
    columns = ("ticker", "bar_time", *PRICE_COLUMNS, "volume", "fetched_at")
    updates = normalize_bars(bars).select(
        *columns, trunc("bar_day", "month").alias("month")
    )
    with scope():
        upsert_latest(
            table,
            materialize(updates) if table.has_rows() else updates,
            CORRECTION_ORDER,
        )


def read_current_bars(table: KeyedTable) -> DataFrame:
    return read_current_rows(table).drop("month")


def merge_bars_into_rollups(
    table: KeyedTable, bars: DataFrame, batch_name: str, tickers: Tickers | None = None
) -> None:
    """Merge a named batch of bars into the affected periods of a `RUNNING_ROLLUPS_LAYOUT` table.

    Batches may arrive in any order and arbitrarily late. Replaying a batch is idempotent, and reusing
    a batch name for different bars is rejected before anything is written.
    """

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        if table.has_rows():
            by_period = existing.unionByName(
                incoming, allowMissingColumns=True
            ).groupBy(*PERIOD_KEY, "span")
            first_batch = coalesce(F.max("first_batch"), lit(batch_name))
            merged = by_period.agg(
                *rollups.merge_total_aggregates(), first_batch.alias("first_batch")
            )
        else:
            merged = incoming.withColumn("first_batch", lit(batch_name))
        return rollups.with_means(merged).withColumn("last_batch", lit(batch_name))

    with scope():
        daily_totals, coarse_totals = _compute_batch_totals(table, bars, tickers)
        totals = daily_totals.unionByName(coarse_totals.drop("days"))
        table.merge(
            totals,
            merge_totals,
            _fingerprint_batch(batch_name, coarse_totals),
            gathered=not table.has_rows(),
            result_keys="same",
        )


def _fingerprint_batch(batch_name: str, coarse_totals: DataFrame) -> Batch:
    """Fingerprint all periods without scanning daily totals, by weighting each month to include its days."""
    is_monthly = col("interval") == "monthly"
    weighted = coarse_totals.withColumn(
        "checksum", col("checksum") * when(is_monthly, 2).otherwise(1)
    )
    return batch_from_checksums(
        batch_name, weighted, stands_for=when(is_monthly, 1 + col("days")).otherwise(1)
    )


def _compute_batch_totals(
    table: KeyedTable, bars: DataFrame, tickers: Tickers | None
) -> tuple[DataFrame, DataFrame]:
    """Materialize the batch's daily totals and its coarser monthly and yearly totals, with checksums.

    Nearly all periods are daily. They are aggregated in the table's partition order, so an initial load
    shuffles them only once, and each ticker-month is reduced to one row before the next shuffle.
    """
    span = expr(
        "if(`interval` = 'daily', trunc(period, 'month'), trunc(period, 'year'))"
    )
    reader = small_scans(bars.sparkSession)
    bar_columns = ("ticker", "bar_time", *PRICE_COLUMNS, "volume")
    bars = normalize_bars(bars)
    if tickers is not None:
        # If the list is too large to broadcast, this form of join lets Spark split a skewed ticker.
        bars = null_safe_join(
            bars,
            to_ticker_table(bars.sparkSession, tickers).dropna(),
            ["ticker"],
            "left_semi",
        )
    bars_with_period = bars.select(
        *bar_columns, explode_periods("bar_day", ["daily"])
    ).withColumn("span", span)
    by_day = table.in_folder_order(bars_with_period).groupBy(
        *PERIOD_KEY, "span", "bucket"
    )
    daily_totals = materialize(
        by_day.agg(*rollups.bar_total_aggregates(), checksum(*bar_columns)).drop(
            "bucket"
        ),
        reader,
    )

    days = daily_totals.drop("interval").withColumnRenamed("period", "day")
    by_period = days.select("*", explode_periods("day", ["monthly", "yearly"])).groupBy(
        *PERIOD_KEY
    )
    coarse_totals = by_period.agg(
        *rollups.merge_total_aggregates(),
        F.sum("checksum").alias("checksum"),
        count("*").alias("days"),
    )
    return daily_totals, materialize(coarse_totals.withColumn("span", span), reader)


def rollups_with_outcome(table: KeyedTable, batch_name: str) -> DataFrame:
    """Return all rollups with their `outcome` in the latest batch: inserted, updated or unchanged."""
    outcome = (
        when(col("first_batch") == batch_name, "inserted")
        .when(col("last_batch") == batch_name, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(*ROLLUP_COLUMNS, "bars", outcome.alias("outcome"))
