"""Run a job or a named query from the command line. Results are printed in full as JSON Lines."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from bursalens.filings import jobs as filing_jobs
from bursalens.news import jobs as news_jobs
from bursalens.plans.catalog import discover_queries
from bursalens.prices import jobs as price_jobs
from bursalens.prices import serving
from bursalens.session import build_session
from bursalens.sources import locations, schemas
from bursalens.sources.locations import Location, LocationLike
from bursalens.streaming import companies, filings, news, prices


def _query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of landed tables."""
    return discover_queries()[name](spark, data_dir)


# Each command's options come from its function signature, and its help text from the docstring.
COMMANDS: dict[str, Callable] = {
    "query": _query,
    "lookup": serving.lookup,
    "list-tickers": serving.list_tickers,
    "export-series": serving.export_series,
    "chart-lines": serving.chart_lines,
    "serve-documents": serving.run_serving,
    "land-histories": price_jobs.run_landing,
    "roll-up-prices": price_jobs.run_rollups,
    "store-price-documents": price_jobs.run_documents,
    "ingest-downloads": price_jobs.run_ingest,
    "refresh-tickers": price_jobs.run_refresh,
    "upsert-bars": price_jobs.run_bar_upsert,
    "merge-late-bars": price_jobs.run_late_merge,
    "transform-filings": filing_jobs.run_transform,
    "upsert-filings": filing_jobs.run_upsert,
    "analyze-filings": filing_jobs.run_analysis,
    "summarize-news": news_jobs.run_summaries,
    "upsert-news": news_jobs.run_upsert,
    "stream-rollups": prices.start_rollups,
    "stream-quotes": prices.start_latest_quotes,
    "stream-refreshes": prices.start_refreshes,
    "stream-filings": filings.start_transform,
    "stream-profitability": filings.start_profitability_tally,
    "stream-summaries": news.start_summaries,
    "stream-code-windows": news.start_code_windows,
    "stream-news-prices": companies.start_news_with_prices,
}
# Merge jobs return the entire target table, so their results are not printed.
_MERGES = (
    price_jobs.run_bar_upsert,
    price_jobs.run_late_merge,
    filing_jobs.run_upsert,
    news_jobs.run_upsert,
)


def _parse_location(text: str) -> LocationLike:
    """Parse a location given as a path or as a JSON object with `path`, `format` and `options`."""
    return Location(**json.loads(text)) if text.startswith("{") else text


# Option parsers, keyed by the exact text of the parameter's type annotation.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Place": _parse_location,
    "Source": _parse_location,
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "Tickers":
        ticker_group = subparser.add_mutually_exclusive_group(required=required)
        ticker_group.add_argument("--tickers", nargs="+", metavar="TICKER")
        ticker_group.add_argument(
            "--ticker-list", type=_parse_location, help="a table with a ticker column"
        )
    elif parameter.name == "name":
        queries = discover_queries()
        subparser.add_argument(
            "name", choices=queries, metavar="NAME", help="one of the queries below"
        )
        subparser.epilog = "\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
        )
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            type=_OPTION_TYPES[type_name],
            required=required,
            default=argparse.SUPPRESS,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("bursalens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        signature = inspect.signature(handler)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output",
                type=_parse_location,
                help="write the result instead of printing it",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    handler = COMMANDS[options.pop("command")]
    output = options.pop("output", None)
    logging.basicConfig()
    logging.getLogger("bursalens").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    if ticker_list := options.pop("ticker_list", None):
        options["tickers"] = locations.read(spark, ticker_list, schemas.TICKER_LIST)

    candidate_sources = [
        value
        for value in options.values()
        if isinstance(value, (str, Location, DataFrame))
    ]
    if output:
        locations.validate_overwrite_target(spark, output, candidate_sources)

    result = handler(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output:
        locations.overwrite(result, output)
    elif isinstance(result, DataFrame) and handler not in _MERGES:
        for row in result.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(row[0])
