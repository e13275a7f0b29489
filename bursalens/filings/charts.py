"""Chart data for enriched filings, to be rendered with any plotting tool."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import log1p

from bursalens.filings.indicators import LABEL
from bursalens.filings.reports import LOW_CASH_RATIO, filter_low_cash
from bursalens.operators import distributions
from bursalens.operators.ranking import sample_per_group
from bursalens.operators.statistics import (
    filter_finite_rows,
    explode_column_pairs,
    unpivot_finite_values,
)

SCATTER_RATIOS = ("ProfitMargin", "OperatingCashFlowRatio")
PAIR_PLOT_RATIOS = (*SCATTER_RATIOS, "CashToAssetRatio")


def margin_histogram(filings: DataFrame, bins: int = 20) -> DataFrame:
    """Compute the histogram of ln(1 + margin), excluding margins of -1 or less."""
    log_margins = filings.select(log1p("ProfitMargin").alias("log_margin"))
    return distributions.histogram(log_margins, "log_margin", bins).withColumnRenamed(
        "count", "filings"
    )


def cash_histogram(
    filings: DataFrame, bins: int = 15, below: float = LOW_CASH_RATIO
) -> DataFrame:
    bin_counts = distributions.histogram(
        filter_low_cash(filings, below), "CashToAssetRatio", bins
    )
    return bin_counts.withColumnRenamed("count", "filings")


def scatter_points(filings: DataFrame) -> DataFrame:
    return filter_finite_rows(filings, SCATTER_RATIOS).select(
        "filing_id", *SCATTER_RATIOS
    )


def pair_points(filings: DataFrame) -> DataFrame:
    """Return one point per filing for each off-diagonal panel of the pair plot."""
    pairs = explode_column_pairs(
        filings, ["filing_id", LABEL], list(permutations(PAIR_PLOT_RATIOS, 2))
    )
    return filter_finite_rows(pairs, ["x", "y"]).select(
        "filing_id", "x_name", "y_name", "x", "y", LABEL
    )


def sample_plot_points(
    filings: DataFrame, per_label: int = 200, seed: int = 0
) -> DataFrame:
    """Return a stratified sample for plotting, with equal counts per label and sampling weights."""
    points = filter_finite_rows(filings, PAIR_PLOT_RATIOS).select(
        "filing_id", LABEL, *PAIR_PLOT_RATIOS
    )
    return sample_per_group(points, [LABEL], "filing_id", per_label, seed)


def density_curves(
    filings: DataFrame, points: int = 200, exact: bool = True
) -> DataFrame:
    """Estimate densities for the pair plot's diagonal. Binning error is under 0.2% of a curve's peak."""
    ratio_values = unpivot_finite_values(
        filings, [LABEL], PAIR_PLOT_RATIOS, "ratio_name"
    )
    return distributions.density_curves(
        ratio_values, "ratio_name", LABEL, points, None if exact else 64
    )


def margin_boxes(filings: DataFrame) -> DataFrame:
    return distributions.box_statistics(filings, [LABEL], "ProfitMargin")


def margin_outliers(filings: DataFrame) -> DataFrame:
    margins = filings.select("filing_id", "EntityCode", LABEL, "ProfitMargin")
    return distributions.box_outliers(margins, [LABEL], "ProfitMargin")
