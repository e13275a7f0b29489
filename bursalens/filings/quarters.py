"""Derive standalone quarterly flows from year-to-date filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, quarter, when, year

from bursalens.filings.current import FILING_KEY, get_current_filings
from bursalens.filings.measures import FLOWS


def quarterly_flows(filings: DataFrame) -> DataFrame:
    """Subtract the previous quarter's year-to-date flows from each current quarter-end filing.

    `filings` must be typed, with nulls left unfilled. A flow is null if either value or the previous
    quarter's filing is missing. Each window partition (company and year) has at most four rows.
    """
    current = get_current_filings(
        filings, [col("filing_id").alias("current_id"), *FLOWS]
    )
    quarter_end_filings = current.filter(
        "period_end = last_day(period_end) AND month(period_end) % 3 = 0"
    )
    quarter_no = quarter("period_end")
    year_window = Window.partitionBy("entity_code", year("period_end")).orderBy(
        "period_end"
    )

    def lag_quarter(name: str) -> Column:
        return when(
            lag(quarter_no).over(year_window) == quarter_no - 1,
            lag(name).over(year_window),
        )

    return quarter_end_filings.select(
        *FILING_KEY,
        quarter_no.alias("quarter_no"),
        col("current_id").alias("filing_id"),
        lag_quarter("current_id").alias("previous_filing_id"),
        *[
            (col(name) - when(quarter_no == 1, 0).otherwise(lag_quarter(name))).alias(
                name
            )
            for name in FLOWS
        ],
    )
