"""DuckDB reference SQL for the named queries that combine prices, filings and news."""

from bursalens.plans.filings_sql import CURRENT_FILINGS, FILINGS
from bursalens.plans.news_sql import ARTICLES
from bursalens.plans.prices_sql import BARS, CLOSES, exchange_day

OVERVIEW = rf"""WITH {CLOSES}, {FILINGS}, {ARTICLES},
traded AS (SELECT regexp_replace(ticker, '\.JK$', '') AS code, count(*) AS n FROM bars GROUP BY ALL),
closed AS (
    SELECT regexp_replace(ticker, '\.JK$', '') AS code, max(bar_day) AS last_day,
           arg_max(daily_close, (bar_day, ticker)) AS last_close
    FROM closes GROUP BY ALL),
filed AS (
    SELECT upper(EntityCode) AS code, count(*) AS n,
           arg_max(IsProfitable, (ingested_at, filing_id)) AS IsProfitable
    FROM filings GROUP BY 1),
covered AS (SELECT code, count(*) AS n FROM articles GROUP BY ALL)
SELECT code, coalesce(traded.n, 0) AS bars, coalesce(filed.n, 0) AS filings,
       coalesce(covered.n, 0) AS articles, last_day, last_close, IsProfitable
FROM traded FULL JOIN closed USING (code) FULL JOIN filed USING (code) FULL JOIN covered USING (code)
WHERE code <> ''"""

MONTHLY_PRICES_WITH_FILINGS = f"""WITH {BARS}, {FILINGS},
months AS (
    SELECT ticker, date_trunc('month', bar_day)::DATE AS period, avg(close_price) AS Avg_Close
    FROM bars GROUP BY ALL)
SELECT months.*, filing_id, ProfitMargin, CashToAssetRatio, IsProfitable
FROM months LEFT JOIN filings
    ON ticker = upper(EntityCode) || '.JK' AND {exchange_day("ingested_at")} < period
QUALIFY row_number() OVER (PARTITION BY ticker, period ORDER BY ingested_at DESC, filing_id DESC) = 1"""

RETURNS_BY_PROFITABILITY = f"""WITH {BARS}, {CURRENT_FILINGS},
years AS (
    SELECT ticker, year(bar_day) AS bar_year, avg(close_price) AS price
    FROM bars GROUP BY ALL HAVING isfinite(price) AND price > 0)
SELECT a.bar_year::INT AS report_year, IsProfitable, count(*) AS companies,
       avg(b.price / a.price - 1) AS mean_change, median(b.price / a.price - 1) AS median_change
FROM latest
JOIN years a ON a.ticker = entity_code || '.JK' AND period_end = make_date(a.bar_year, 12, 31)
JOIN years b ON b.ticker = a.ticker AND b.bar_year = a.bar_year + 1
GROUP BY ALL"""

PRICE_REACTIONS = f"""WITH {CLOSES}, {ARTICLES}
SELECT feed, article_id, code || '.JK' AS ticker, article_day,
       arg_max(daily_close, bar_day) FILTER (bar_day < article_day) AS close_before,
       arg_min(daily_close, bar_day) FILTER (bar_day >= article_day) AS close_after,
       close_after / close_before - 1 AS close_change
FROM articles LEFT JOIN closes
    ON closes.ticker = code || '.JK' AND bar_day BETWEEN article_day - 7 AND article_day + 7
WHERE code IS NOT NULL AND article_day IS NOT NULL GROUP BY 1, 2, 3, 4"""

ARTICLES_WITH_DAY_MEANS = f"""WITH {BARS}, {ARTICLES}
SELECT article_id, ticker, article_day, count(*) AS bars, avg(close_price) AS Avg_Close,
       avg(volume) AS Avg_Volume
FROM articles JOIN bars ON ticker = code || '.JK' AND bar_day = article_day
WHERE feed = 'stock' GROUP BY ALL"""

SECTOR_INDEX = f"""WITH {CLOSES}, {FILINGS},
sectors AS (
    SELECT upper(EntityCode) || '.JK' AS ticker, arg_max(Sector, (ingested_at, filing_id)) AS named
    FROM filings WHERE Sector <> '' GROUP BY 1),
growths AS (
    SELECT ticker, bar_day, daily_close / lag(daily_close) OVER (PARTITION BY ticker ORDER BY bar_day) AS growth
    FROM closes QUALIFY growth IS NOT NULL),
days AS (
    SELECT coalesce(named, 'unknown') AS sector, bar_day, count(*) AS members, avg(growth) AS growth
    FROM growths LEFT JOIN sectors USING (ticker) GROUP BY ALL)
SELECT sector, bar_day, members, 100 * product(growth) OVER (PARTITION BY sector ORDER BY bar_day) AS index_level
FROM days"""
