"""Declared schemas of the landing tables."""

PRICE_BARS = (
    "ticker string, bar_time timestamp, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint, dividends double, stock_splits double, fetched_at timestamp"
)
TICKER_LIST = "ticker string, added_at timestamp"
LOOKUP_REQUESTS = (
    "lookup_id bigint, ticker string, interval_name string, requested_at timestamp"
)
REFRESH_REQUESTS = "request_id bigint, ticker string, requested_at timestamp"
DOWNLOAD_LINES = "request_id bigint, line_no int, csv_line string"
FILING_DOCUMENTS = "filing_id bigint, filing_json string, ingested_at timestamp"
ARTICLES = (
    "article_id bigint, judul string, konten string, tanggal_artikel string, url string, "
    "scraped_at timestamp"
)
NEWS_PAYLOADS = "payload_id bigint, payload string, sent_at timestamp"
