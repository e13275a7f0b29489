"""Spark jobs and analyses for stock prices, financial filings and Indonesian market news."""

__version__ = "0.1.0"
