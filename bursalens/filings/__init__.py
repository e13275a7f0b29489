"""Financial filings: cleaning, indicators, statistics, chart data and models."""
