"""Point-in-time analyses of prices and filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, trunc, year

from bursalens.companies.codes import code_to_ticker
from bursalens.filings.current import INGESTION_ORDER, get_current_filings
from bursalens.filings.indicators import LABEL
from bursalens.functions.calendar import exchange_day
from bursalens.functions.numeric import is_finite_positive
from bursalens.operators.joins import as_of_join
from bursalens.operators.quantiles import exact_quantiles
from bursalens.operators.ranking import latest_per_key
from bursalens.prices.rollups import roll_up
from bursalens.prices.trends import period_changes


def monthly_prices_with_filings(bars: DataFrame, filings: DataFrame) -> DataFrame:
    """Join each ticker's monthly mean close to its latest filing ingested before that month."""
    effective_month = add_months(trunc(exchange_day("ingested_at"), "month"), 1)
    dated_filings = filings.select(
        code_to_ticker("EntityCode").alias("ticker"),
        effective_month.alias("period"),
        *INGESTION_ORDER,
        "ProfitMargin",
        "CashToAssetRatio",
        LABEL,
    )
    latest_filings = latest_per_key(
        dated_filings, ["ticker", "period"], INGESTION_ORDER
    ).drop("ingested_at")
    monthly_prices = roll_up(bars, interval="monthly").select(
        "ticker", "period", "Avg_Close"
    )
    return as_of_join(monthly_prices, latest_filings, ["ticker"], "period")


def returns_by_profitability(bars: DataFrame, filings: DataFrame) -> DataFrame:
    """Aggregate the next year's change in mean close by report year and year-end profit label."""
    yearly_prices = roll_up(bars, interval="yearly").filter(
        is_finite_positive(col("Avg_Close"))
    )
    forward_returns = (
        period_changes(yearly_prices)
        .filter("year(period) = year(previous_period) + 1")
        .select("ticker", year("previous_period").alias("report_year"), "close_change")
    )
    annual_filings = get_current_filings(
        filings.filter(col("CurrentPeriodEndDate").endswith("-12-31")), [LABEL]
    )
    labels = annual_filings.select(
        code_to_ticker("entity_code").alias("ticker"),
        year("period_end").alias("report_year"),
        LABEL,
    )
    labeled_returns = labels.join(forward_returns, ["ticker", "report_year"])
    cohort_stats = exact_quantiles(
        labeled_returns, ["report_year", LABEL], "close_change", {"median_change": 0.5}
    )
    return cohort_stats.withColumnsRenamed({"n": "companies", "mean": "mean_change"})
