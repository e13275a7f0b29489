"""Builders for small test DataFrames. All companies, people and figures in the tests are fictional."""

import json
from datetime import datetime

from bursalens.filings.measures import FINANCING, INVESTING, OPERATING, PRETAX, REVENUE
from bursalens.sources import schemas
from bursalens.sources.literals import literal_table

_FIELD_ALIASES = {
    "code": "EntityCode",
    "name": "EntityName",
    "period": "CurrentPeriodEndDate",
    "revenue": REVENUE,
    "pretax": PRETAX,
    "operating": OPERATING,
    "investing": INVESTING,
    "financing": FINANCING,
}


def at(local_time):
    """Parse a date or datetime string in the exchange time zone (UTC+7)."""
    time_suffix = "" if " " in local_time else " 00:00"
    return datetime.fromisoformat(f"{local_time}{time_suffix}+07:00")


def make_bar(ticker, bar_time, close, volume=100, fetched="2025-01-01", **overrides):
    prices = [overrides.get(name, close) for name in ("open", "high", "low")]
    corporate_actions = [overrides.get(name, 0.0) for name in ("dividend", "split")]
    return (
        ticker,
        at(bar_time),
        *prices,
        close,
        volume,
        *corporate_actions,
        at(fetched),
    )


def bars(spark, *rows):
    return literal_table(spark, rows, schemas.PRICE_BARS)


def make_filing(filing_id, ingested="2024-06-01", **fields):
    filing_json = json.dumps(
        {_FIELD_ALIASES.get(name, name): value for name, value in fields.items()}
    )
    return (filing_id, filing_json, at(ingested))


def make_filings_df(spark, *rows):
    return literal_table(spark, rows, schemas.FILING_DOCUMENTS)


def article(
    article_id, title=None, body=None, day=None, url=None, scraped="2024-06-01"
):
    return (article_id, title, body, day, url, at(scraped))


def articles(spark, *rows):
    return literal_table(spark, rows, schemas.ARTICLES)


def make_refresh_requests_df(spark, *rows):
    parsed_rows = [
        (request_id, ticker, at(requested_at))
        for request_id, ticker, requested_at in rows
    ]
    return literal_table(spark, parsed_rows, schemas.REFRESH_REQUESTS)


def download_lines(spark, lines_by_request):
    rows = [
        (request_id, line_no, line)
        for request_id, lines in lines_by_request.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return literal_table(spark, rows, schemas.DOWNLOAD_LINES)


def make_csv_bar(day, price):
    return f"{day} 00:00:00+07:00,{price},{price},{price},{price},100"


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
