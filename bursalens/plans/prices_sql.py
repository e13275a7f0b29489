"""DuckDB SQL equivalents of the named price queries, written for readability rather than performance."""


def exchange_day(timestamp_col: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_col})) + INTERVAL 7 HOUR AS DATE)"


def _rollup_sql(bars_table: str, extra_columns: str = "") -> str:
    return f"""
    SELECT ticker, "interval", CAST(date_trunc(unit, bar_day) AS DATE) AS period,
           avg(open_price) AS Avg_Open, avg(close_price) AS Avg_Close, avg(high_price) AS Avg_High,
           avg(low_price) AS Avg_Low, avg(volume) AS Avg_Volume {extra_columns}
    FROM (SELECT *, unnest(['daily', 'monthly', 'yearly']) AS "interval",
                 unnest(['day', 'month', 'year']) AS unit FROM {bars_table})
    GROUP BY ALL"""


BARS = f"""bars AS (
    SELECT upper(ticker) AS ticker, bar_time, {exchange_day("bar_time")} AS bar_day,
           if(isnan(COLUMNS('.*_price')), NULL, COLUMNS('.*_price')), volume, fetched_at
    FROM price_bars)"""

CLOSES = f"""{BARS},
closes AS (
    SELECT ticker, bar_day, avg(close_price) AS daily_close
    FROM bars WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL)"""

_RETURNS = f"""{CLOSES},
returns AS (
    SELECT ticker, bar_day,
           daily_close / lag(daily_close) OVER (PARTITION BY ticker ORDER BY bar_day) - 1 AS change
    FROM closes QUALIFY change IS NOT NULL)"""

_STORE = f"""{BARS},
listed AS (FROM bars WHERE ticker IN (SELECT upper(ticker) FROM ticker_list)),
recent AS (FROM listed WHERE bar_day BETWEEN '2020-04-17' AND '2025-04-17'),
store AS ({_rollup_sql("recent")})"""

_DOWNLOADS = rf"""
fields AS (
    SELECT *, string_split(csv_line, ',') AS f,
           regexp_full_match(csv_line, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d[+-]\d\d:\d\d'
               || '(,(-?\d+(\.\d+)?)?){{4}},(-?\d+)?')
           AND try_cast(f[1] AS TIMESTAMPTZ) IS NOT NULL
           AND (f[6] = '' OR try_cast(f[6] AS BIGINT) IS NOT NULL) AS is_good
    FROM download_lines WHERE csv_line <> 'Date,Open,High,Low,Close,Volume'),
lines AS (
    SELECT request_id, line_no, upper(ticker) AS ticker, is_good,
           try_cast(g[1] AS TIMESTAMPTZ) AS bar_time, {exchange_day("bar_time")} AS bar_day,
           try_cast(g[2] AS DOUBLE) AS open_price, try_cast(g[3] AS DOUBLE) AS high_price,
           try_cast(g[4] AS DOUBLE) AS low_price, try_cast(g[5] AS DOUBLE) AS close_price,
           try_cast(g[6] AS BIGINT) AS volume
    FROM (SELECT *, CASE WHEN is_good THEN f END AS g FROM fields)
    LEFT JOIN refresh_requests USING (request_id)),
statuses AS (
    SELECT request_id, upper(r.ticker) AS ticker, requested_at,
           count(*) FILTER (is_good) AS bars, count(*) FILTER (NOT is_good) AS bad_lines,
           CASE WHEN bad_lines > 0 THEN 'error' WHEN bars > 0 THEN 'ok' ELSE 'empty' END AS status
    FROM refresh_requests r LEFT JOIN lines USING (request_id) GROUP BY 1, 2, 3),
served AS (
    FROM lines WHERE request_id IN (
        SELECT arg_max(request_id, (requested_at, request_id))
        FROM statuses WHERE status = 'ok' GROUP BY ticker)),
refreshed AS ({_rollup_sql("served", ", request_id")})"""

_MEAN_COLUMNS = "Avg_Open, Avg_Close, Avg_High, Avg_Low, Avg_Volume"

PRICE_HISTORY = f"WITH {_STORE} SELECT * EXCLUDE (fetched_at) FROM recent"
ROLLUPS = f"WITH {_STORE} SELECT * FROM store"
DAILY_ROLLUPS = f"""{ROLLUPS} WHERE "interval" = 'daily'"""
MONTHLY_ROLLUPS = f"""{ROLLUPS} WHERE "interval" = 'monthly'"""
YEARLY_ROLLUPS = f"""{ROLLUPS} WHERE "interval" = 'yearly'"""
STORED_TICKERS = f"WITH {_STORE} SELECT DISTINCT ticker FROM store"
ROLLUPS_OF_ALL_DATES = f"WITH {_STORE} {_rollup_sql('listed', ', count(*) AS bars')}"

TICKER_STATUS = f"""WITH {_STORE}
SELECT ticker, count(bar_day) AS bars, if(count(bar_day) > 0, 'ok', 'empty') AS status
FROM (SELECT DISTINCT upper(ticker) AS ticker FROM ticker_list) LEFT JOIN recent USING (ticker)
GROUP BY ticker"""

ROLLUPS_AFTER_RERUN = f"""WITH {_STORE},
older AS (FROM listed WHERE bar_day BETWEEN '2019-04-17' AND '2024-04-17')
SELECT *, DATE '2025-04-17' AS as_of FROM store
UNION ALL
SELECT *, DATE '2024-04-17' FROM ({_rollup_sql("older")}) ANTI JOIN store USING (ticker)"""

ROLLUP_DOCUMENTS = f"""WITH {_STORE}
SELECT ticker, "interval",
       list(struct_pack(period := period::TIMESTAMP, {_MEAN_COLUMNS}) ORDER BY period) AS data,
       count(*) AS entries, TIMESTAMPTZ '2025-04-17 12:00:00+00' AS saved_at
FROM store GROUP BY 1, 2"""

DOCUMENT_ENTRIES = f"""WITH {_STORE}
SELECT ticker, "interval", period,
       row_number() OVER (PARTITION BY ticker, "interval" ORDER BY period)::INT AS entry_no,
       CASE "interval" WHEN 'daily' THEN 'Date' WHEN 'monthly' THEN 'Month' ELSE 'Year' END
           AS date_field,
       {_MEAN_COLUMNS}
FROM store"""

LOOKUP_ANSWERS = f"""WITH {_STORE}
SELECT lookup_id, s.* FROM lookup_requests r
JOIN store s ON s.ticker = upper(r.ticker) AND s."interval" = lower(r.interval_name)"""

UNANSWERED_LOOKUPS = f"""WITH {_STORE}
SELECT lookup_id, upper(r.ticker) AS ticker, lower(interval_name) AS "interval",
       if(upper(r.ticker) IN (SELECT ticker FROM store), 'unknown_interval', 'unknown_ticker') AS reason
FROM lookup_requests r
ANTI JOIN store s ON s.ticker = upper(r.ticker) AND s."interval" = lower(r.interval_name)"""

DAILY_SERIES = f"""WITH {_STORE}
SELECT ticker, list(struct_pack(period, {_MEAN_COLUMNS}) ORDER BY period) AS data, count(*) AS entries
FROM store WHERE "interval" = 'daily' GROUP BY ticker"""

CHART_SERIES = f"""WITH {_STORE}
SELECT ticker, period, row_number() OVER (PARTITION BY ticker ORDER BY period)::INT AS point_no,
       Avg_Open, Avg_Close
FROM store WHERE "interval" = 'monthly'"""

PARSED_DOWNLOADS = f"WITH {_DOWNLOADS} SELECT * FROM lines"
DOWNLOAD_STATUS = f"WITH {_DOWNLOADS} SELECT * EXCLUDE (requested_at) FROM statuses"
ROLLUPS_OF_DOWNLOADS = f"WITH {_DOWNLOADS} SELECT * FROM refreshed"

DOWNLOAD_DRIFT = f"""WITH {CLOSES}, {_DOWNLOADS},
offered AS (
    SELECT request_id, ticker, bar_day, avg(close_price) AS price
    FROM lines GROUP BY ALL HAVING isfinite(price) AND price > 0)
SELECT request_id, ticker, count(*) AS days, count(*) - count(daily_close) AS new_days,
       count(*) FILTER (abs(price / daily_close - 1) > 0.001) AS changed_days,
       avg(price / daily_close) AS mean_ratio
FROM offered LEFT JOIN closes USING (ticker, bar_day) GROUP BY ALL"""

ROLLUPS_AFTER_REFRESH = f"""WITH {_STORE}, {_DOWNLOADS}
SELECT * FROM refreshed UNION ALL SELECT *, NULL FROM store ANTI JOIN refreshed USING (ticker)"""

LATEST_BARS = f"""WITH {BARS}
SELECT * EXCLUDE (bar_day), count(*) OVER (PARTITION BY ticker, bar_time) AS versions FROM bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY fetched_at DESC, volume DESC,
    close_price DESC, open_price DESC, high_price DESC, low_price DESC) = 1"""

LATEST_QUOTES = f"""WITH {BARS}
SELECT ticker, bar_time, close_price, volume, fetched_at
FROM bars WHERE isfinite(close_price) AND close_price > 0
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY bar_time DESC, fetched_at DESC, volume DESC, close_price DESC) = 1"""

_MERGE_OUTCOME_COLUMNS = """, count(*) AS bars,
    CASE WHEN min(fetched_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'inserted'
         WHEN max(fetched_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'updated'
         ELSE 'unchanged' END AS outcome"""
ROLLUPS_AFTER_LATE_MERGE = f"WITH {BARS} {_rollup_sql('bars', _MERGE_OUTCOME_COLUMNS)}"

BAR_AUDIT = f"""WITH {BARS}
SELECT ticker, count(*) AS bars, min(bar_day) AS first_day, max(bar_day) AS last_day,
       count(*) - count(DISTINCT bar_time) AS repeated,
       count(*) - count(open_price + high_price + low_price + close_price + volume) AS incomplete,
       count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
           OR volume < 0 OR high_price < low_price) AS impossible,
       count(*) FILTER (fetched_at > bar_time + INTERVAL 24 HOUR) AS late
FROM bars GROUP BY ticker"""

HISTORY_GAPS = f"""WITH {BARS},
steps AS (
    SELECT ticker, lag(bar_day) OVER (PARTITION BY ticker ORDER BY bar_day) AS since, bar_day AS till
    FROM (SELECT DISTINCT ticker, bar_day FROM bars))
SELECT ticker, min(bar_day) AS first_missing, max(bar_day) AS last_missing, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT bar_day FROM bars) ON bar_day > since AND bar_day < till
GROUP BY ticker, since"""

PERIOD_CHANGES = f"""WITH {_STORE}
SELECT ticker, "interval", period, Avg_Close, lag(period) OVER w AS previous_period,
       Avg_Close / nullif(lag(Avg_Close) OVER w, 0) - 1 AS close_change
FROM store WINDOW w AS (PARTITION BY ticker, "interval" ORDER BY period)"""

_MONTHS = """months AS (
    FROM store WHERE "interval" = 'monthly' AND isfinite(Avg_Close) AND Avg_Close > 0)"""

TOP_MOVERS = f"""WITH {_STORE}, {_MONTHS},
moves AS (
    SELECT m.period, m.ticker, m.Avg_Close / p.Avg_Close - 1 AS close_change,
           if(close_change > 0, 'gainer', 'loser') AS side
    FROM months m JOIN months p ON p.ticker = m.ticker AND p.period + INTERVAL 1 MONTH = m.period)
SELECT period, side,
       row_number() OVER (PARTITION BY period, side ORDER BY abs(close_change) DESC, ticker)::INT
           AS place,
       ticker, close_change
FROM moves WHERE close_change <> 0 QUALIFY place <= 10"""

TREND_FORECAST = f"""WITH {_STORE}, {_MONTHS},
points AS (
    SELECT *, date_diff('month', DATE '2020-01-01', period) AS x, ln(Avg_Close) AS y FROM months)
SELECT ticker, count(*) AS n, if(min(y) = max(y), 0, regr_slope(y, x)) AS slope,
       avg(y) - slope * avg(x) AS intercept, (max(period) + INTERVAL 1 MONTH)::DATE AS next_period,
       exp(intercept + slope * (max(x) + 1)) AS forecast
FROM points GROUP BY ticker HAVING n >= 3"""

MOVING_AVERAGES = f"""WITH {CLOSES}
SELECT *,
       if(row_number() OVER w >= 20, avg(daily_close) OVER (w ROWS 19 PRECEDING), NULL) AS average_20,
       if(row_number() OVER w >= 50, avg(daily_close) OVER (w ROWS 49 PRECEDING), NULL) AS average_50
FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY bar_day)"""

EXPONENTIAL_AVERAGE = f"""WITH {CLOSES}
SELECT *, list_reduce(list(daily_close) OVER (PARTITION BY ticker ORDER BY bar_day),
                      lambda level, price: price * 2 / 21 + level * 19 / 21) AS smoothed
FROM closes"""

RETURN_STATISTICS = f"""WITH {_RETURNS}
SELECT ticker, year(bar_day)::INT AS bar_year, count(*) AS n, avg(change) AS mean,
       stddev_samp(change) AS stddev, min(change) AS min_value, max(change) AS max_value
FROM returns GROUP BY ALL"""

MARKET_CORRELATION = f"""WITH {_RETURNS}
SELECT ticker, count(*) AS n,
       CASE WHEN min(change) < max(change) AND min(market) < max(market)
            THEN corr(change, market) END AS correlation,
       CASE WHEN min(market) < max(market) THEN regr_slope(change, market) END AS beta
FROM (SELECT *, avg(change) OVER (PARTITION BY bar_day) AS market FROM returns) GROUP BY ticker"""

UNUSUAL_VOLUME_DAYS = f"""WITH {BARS},
volumes AS (
    SELECT ticker, bar_day, avg(volume) AS Avg_Volume FROM bars WHERE volume IS NOT NULL GROUP BY ALL),
boxes AS (
    SELECT *, quantile_cont(Avg_Volume, [0.25, 0.75]) OVER (PARTITION BY ticker, year(bar_day)) AS q
    FROM volumes)
SELECT ticker, bar_day, Avg_Volume, q[2] + 1.5 * (q[2] - q[1]) AS fence
FROM boxes WHERE Avg_Volume > fence"""

LOOKUP_RESPONSES = f"""WITH documents AS ({ROLLUP_DOCUMENTS})
SELECT lookup_id, if(data IS NULL, 'error', 'success') AS status,
       if(data IS NULL, 'Data tidak ditemukan untuk ' || r.ticker || ' (' || interval_name || ')', NULL) AS message,
       coalesce(data, []) AS data, coalesce(entries, 0) AS entries
FROM lookup_requests r LEFT JOIN documents d ON d.ticker = upper(r.ticker) AND d."interval" = lower(interval_name)"""

CANDLES = f"""WITH corrected AS ({LATEST_BARS}),
usable AS (
    SELECT ticker, bar_time, volume, {exchange_day("bar_time")} AS bar_day,
           if(isfinite(COLUMNS('.*_price')) AND COLUMNS('.*_price') > 0, COLUMNS('.*_price'), NULL),
           unnest(['daily', 'monthly', 'yearly']) AS "interval", unnest(['day', 'month', 'year']) AS unit
    FROM corrected)
SELECT ticker, "interval", CAST(date_trunc(unit, bar_day) AS DATE) AS period,
       arg_min(open_price, bar_time) AS first_open, max(high_price) AS max_high, min(low_price) AS min_low,
       arg_max(close_price, bar_time) AS last_close, sum(volume) FILTER (volume >= 0)::BIGINT AS total_volume,
       count(*) AS bars
FROM usable GROUP BY ALL"""

ADJUSTED_ROLLUPS = f"""WITH {CLOSES},
actions AS (
    SELECT upper(ticker) AS ticker, {exchange_day("bar_time")} AS bar_day,
           coalesce(last(stock_splits ORDER BY bar_time, fetched_at, stock_splits)
               FILTER (isfinite(stock_splits) AND stock_splits > 0), 1) AS split,
           last(dividends ORDER BY bar_time, fetched_at, dividends)
               FILTER (isfinite(dividends) AND dividends > 0) AS dividend
    FROM price_bars GROUP BY ALL),
factors AS (
    SELECT a.ticker, a.bar_day, coalesce(product(split) OVER later, 1) AS volume_factor,
           coalesce(product(if(dividend < daily_close, 1 - dividend / daily_close, 1) / split) OVER later, 1) AS factor
    FROM actions a ASOF LEFT JOIN closes c ON a.ticker = c.ticker AND a.bar_day > c.bar_day
    WINDOW later AS (PARTITION BY a.ticker ORDER BY a.bar_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
adjusted AS (
    SELECT ticker, bar_day, COLUMNS('.*_price') * factor, volume * volume_factor AS volume
    FROM bars JOIN factors USING (ticker, bar_day))
{_rollup_sql("adjusted")}"""
