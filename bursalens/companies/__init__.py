"""Analyses that join prices, filings and news by stock code."""
