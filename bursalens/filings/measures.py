"""Field names and labels for filings."""

IDENTIFIERS = ("EntityCode", "EntityName")
CONTEXT = ("Sector", "CurrentPeriodEndDate")

# XBRL keys of the amounts read from a filing, in output column order.
MEASURES = (
    "RevenueFromInsurancePremiums",
    "ProfitLossBeforeIncomeTax",
    "CashAndCashEquivalentsCashFlows",
    "NetCashFlowsReceivedFromUsedInOperatingActivities",
    "NetCashFlowsReceivedFromUsedInInvestingActivities",
    "NetCashFlowsReceivedFromUsedInFinancingActivities",
    "ClaimExpenses",
    "GeneralAndAdministrativeExpenses",
    "CommissionIncome",
    "CommissionExpenses",
    "TaxBenefitExpenses",
    "OtherComprehensiveIncome",
    "DividendsReceivedFromInvestingActivities",
    "OtherCashInflowsOutflowsFromInvestingActivities",
    "NetIncreaseDecreaseInCashAndCashEquivalents",
    "EffectOfExchangeRateChangesOnCashAndCashEquivalents",
    "OtherCashInflowsOutflowsFromOperatingActivities",
    "Assets",
    "Equity",
    "EquityPositionEndOfThePeriod",
    "Cash",
    "ProfitFromOperation",
    "RevenueFromTradingTransactions",
    "OtherOperatingExpenses",
)

# Balances are reported as of the period end. All other measures are year-to-date flows.
BALANCES = (
    "CashAndCashEquivalentsCashFlows",
    "Assets",
    "Equity",
    "EquityPositionEndOfThePeriod",
    "Cash",
)
FLOWS = tuple(name for name in MEASURES if name not in BALANCES)

REVENUE = "RevenueFromInsurancePremiums"
PRETAX = "ProfitLossBeforeIncomeTax"
OPERATING = "NetCashFlowsReceivedFromUsedInOperatingActivities"
INVESTING = "NetCashFlowsReceivedFromUsedInInvestingActivities"
FINANCING = "NetCashFlowsReceivedFromUsedInFinancingActivities"
CASH_CHANGE = "NetIncreaseDecreaseInCashAndCashEquivalents"

# The profit labels: Indonesian for profit and loss.
PROFIT, LOSS = "Untung", "Rugi"
