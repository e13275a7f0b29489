"""The nine financial indicators derived from cleaned filings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bursalens.filings.cleaning import clean_filings
from bursalens.filings.measures import (
    FINANCING,
    IDENTIFIERS,
    INVESTING,
    LOSS,
    MEASURES,
    OPERATING,
    PRETAX,
    PROFIT,
    REVENUE,
)

EPSILON = 1e-9
LABEL = "IsProfitable"
RATIOS = (
    "ProfitMargin",
    "OperatingCashFlowRatio",
    "FinancingDependenceRatio",
    "InvestingToOperatingRatio",
    "OperatingExpenseRatio",
    "CashToAssetRatio",
)


def build_indicator_formulas(epsilon: float = EPSILON) -> dict[str, str]:
    """Map each indicator name to its SQL expression over the measures.

    `epsilon` is added to every denominator. It does not guard against a missing (zero-filled) one: by
    default such a ratio is a billion times its numerator, and with an epsilon of 0 it is null.
    """

    def ratio(numerator: str, denominator: str) -> str:
        return f"try_divide({numerator}, {denominator} + {epsilon!r}D)"

    cash_flow = f"{OPERATING} + {INVESTING} + {FINANCING}"
    return {
        "TotalNetCashFlow": cash_flow,
        "ProfitMargin": ratio(PRETAX, REVENUE),
        "OperatingCashFlowRatio": ratio(OPERATING, REVENUE),
        "FinancingDependenceRatio": ratio(FINANCING, cash_flow),
        "InvestingToOperatingRatio": ratio(INVESTING, OPERATING),
        "OperatingExpenseRatio": ratio(
            "GeneralAndAdministrativeExpenses + OtherOperatingExpenses", REVENUE
        ),
        "NetCommission": "CommissionIncome - CommissionExpenses",
        "CashToAssetRatio": ratio("Cash", "Assets"),
        LABEL: f"if({PRETAX} > 0, '{PROFIT}', '{LOSS}')",
    }


INDICATORS = tuple(build_indicator_formulas())
ENRICHED_COLUMNS = (*IDENTIFIERS, *MEASURES, *INDICATORS)


def with_indicators(filings: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    return filings.selectExpr(
        "*",
        *[
            f"{sql} AS {name}"
            for name, sql in build_indicator_formulas(epsilon).items()
        ],
    )


def enrich(source: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """Clean the filings in `source` and add their indicators. Other columns pass through."""
    return with_indicators(clean_filings(source), epsilon)
