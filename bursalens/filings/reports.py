"""Reports and summary statistics for enriched filings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from bursalens.filings.indicators import LABEL, RATIOS
from bursalens.filings.measures import IDENTIFIERS, MEASURES
from bursalens.operators import statistics
from bursalens.operators.clipping import sigma_clip
from bursalens.operators.quantiles import approximate_percentiles

LOW_CASH_RATIO = 0.05
CORRELATED_RATIOS = tuple(name for name in RATIOS if name != "CashToAssetRatio")


def ratio_report(filings: DataFrame) -> DataFrame:
    return filings.select("EntityName", LABEL, *RATIOS, "NetCommission")


def filter_low_cash(filings: DataFrame, threshold: float = LOW_CASH_RATIO) -> DataFrame:
    """Return filings with a cash-to-asset ratio below `threshold`, excluding 0 (cash not reported)."""
    ratio = col("CashToAssetRatio")
    return filings.filter((ratio != 0) & (ratio < threshold))


def describe_filings(filings: DataFrame) -> DataFrame:
    return statistics.describe(filings, MEASURES, IDENTIFIERS)


def describe_ratios(filings: DataFrame) -> DataFrame:
    return statistics.describe(filings, [*RATIOS, "NetCommission"])


def count_by_profitability(filings: DataFrame) -> DataFrame:
    return filings.groupBy(LABEL).agg(count("*").alias("filings"))


def correlation_matrix(filings: DataFrame) -> DataFrame:
    return statistics.correlation_matrix(filings, CORRELATED_RATIOS)


def principal_components(filings: DataFrame) -> DataFrame:
    return statistics.principal_components(filings, CORRELATED_RATIOS, "ratio_name")


def ratio_percentiles(
    filings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Compute approximate percentiles of each ratio's finite values, grouped by profitability label."""
    values = statistics.unpivot_finite_values(filings, [LABEL], RATIOS, "ratio_name")
    return approximate_percentiles(
        values, ["ratio_name", LABEL], "value", percentiles, accuracy
    )


def sigma_clipped_ratio_stats(
    filings: DataFrame, sigmas: float = 3.0, max_iterations: int = 50
) -> DataFrame:
    """Compute statistics for each ratio, sigma-clipping the outliers caused by missing denominators."""
    return sigma_clip(filings, RATIOS, "ratio_name", sigmas, max_iterations)
