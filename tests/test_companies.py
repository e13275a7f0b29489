from datetime import date

from bursalens.companies import fundamentals, overview, reactions
from bursalens.filings.indicators import enrich
from bursalens.news.articles import union_feeds
from tests.samples import (
    article,
    articles,
    make_bar,
    bars,
    make_filing,
    make_filings_df,
    collect_sorted_rows,
)


def test_monthly_prices_join_only_filings_ingested_before_month_start(spark):
    bars_df = bars(
        spark, *[make_bar("ab.jk", f"2024-0{month}-15", 1) for month in (1, 2, 4)]
    )
    filings_df = make_filings_df(
        spark,
        make_filing(1, "2024-01-31 23:59:59", code="ab", Cash=1),
        make_filing(2, "2024-02-01", code="AB", Cash=1),
        make_filing(3, "2024-02-01", code="AB", Cash=1),
        make_filing(4, "2023-01-01", Cash=1),
    )
    joined_df = fundamentals.monthly_prices_with_filings(bars_df, enrich(filings_df))
    assert [
        filing_id
        for _, filing_id in collect_sorted_rows(joined_df, "period", "filing_id")
    ] == [None, 1, 3]


def test_price_reactions_use_seven_day_lookback_and_lookahead(spark):
    prices = {"2024-01-01": 10, "2024-01-10": 0, "2024-01-15": 20}
    bars_df = bars(
        spark, *[make_bar("AB.JK", day, price) for day, price in prices.items()]
    )
    days = ["2024-01-01", "2024-01-07", "2024-01-08 09:15", "2024-01-09", "2024-02-30"]
    article_rows = [article(n, "ab: x", day=day) for n, day in enumerate(days)]
    articles_df = union_feeds(articles(spark, *article_rows), articles(spark))
    reactions_df = reactions.price_reactions(articles_df, bars_df)
    assert collect_sorted_rows(
        reactions_df, "article_id", "close_before", "close_after", "close_change"
    ) == [
        (0, None, 10, None),
        (1, 10, None, None),
        (2, 10, 20, 1),
        (3, None, 20, None),
    ]


def test_overview_includes_codes_present_in_only_one_source(spark):
    bars_df = bars(
        spark,
        make_bar("aa.jk", "2024-01-02", 5),
        make_bar("AA", "2024-01-03", 0),
        make_bar(".JK", "2024-01-02", 1),
    )
    filings_df = enrich(
        make_filings_df(
            spark,
            make_filing(1, code="bb", pretax=1),
            make_filing(2, code="", pretax=1),
        )
    )
    articles_df = articles(spark, article(1, "Cc: x"), article(2, "no code"))
    assert collect_sorted_rows(
        overview.build_company_overview(bars_df, filings_df, articles_df)
    ) == [
        ("AA", 2, 0, 0, date(2024, 1, 2), 5, None),
        ("BB", 0, 1, 0, None, None, "Untung"),
        ("CC", 0, 0, 1, None, None, None),
    ]
