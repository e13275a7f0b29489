"""Batch jobs for filings. Write failures raise an exception.

A source may be a table with a `filing_json` column, JSON Lines in the `text` format, or a table with one
column per key. In each case, the filings are read into the fields declared in `measures`.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from bursalens.filings import charts, reports
from bursalens.filings.cleaning import DOCUMENT_COLUMN
from bursalens.filings.current import (
    CURRENT_FILINGS,
    read_current_filings,
    upsert_filings,
)
from bursalens.filings.indicators import ENRICHED_COLUMNS, EPSILON, enrich
from bursalens.sources import locations
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.locations import LocationLike, Source
from bursalens.sources.workspace import materialize, scope

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "profit_margin_box_stats": charts.margin_boxes,
    "ratio_density_curves": charts.density_curves,
    "profit_margin_histogram": charts.margin_histogram,
    "cash_ratio_histogram": charts.cash_histogram,
    "ratio_correlation_matrix": reports.correlation_matrix,
    "describe_filings": reports.describe_filings,
    "describe_ratios": reports.describe_ratios,
    "count_by_profitability": reports.count_by_profitability,
    "filing_ratio_report": reports.ratio_report,
    "margin_cash_flow_scatter": charts.scatter_points,
    "ratio_pair_points": charts.pair_points,
}

# Most reports end in stages with few tasks, so run several concurrently to improve cluster utilization.
_CONCURRENT_REPORTS = 4


def run_transform(
    spark: SparkSession, source: Source, target: LocationLike, epsilon: float = EPSILON
) -> None:
    """Clean and enrich the filings in `source`, and append them to `target`.

    Not idempotent: a rerun appends duplicate rows. Use the upsert job to replace existing rows.
    """
    locations.append(
        enrich(_read_documents(spark, source), epsilon).select(*ENRICHED_COLUMNS),
        target,
    )


def run_upsert(
    spark: SparkSession,
    source: Source,
    target: str,
    rejects: str,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the filings in `source` into the table at `target`, and return its current filings.

    The source must have `filing_id` and `ingested_at`, which distinguish restatements from earlier versions.
    """
    table = KeyedTable(spark, target, CURRENT_FILINGS, buckets)
    with scope():
        upsert_filings(table, enrich(_read_documents(spark, source)), rejects)
    return read_current_filings(table)


def run_analysis(
    spark: SparkSession, source: Source, target: str
) -> dict[str, DataFrame]:
    """Write each report to its own table under `target`, overwriting any previous output.

    The documents are parsed once, so all reports use the same snapshot even while new filings arrive.
    Returns the written tables by name.
    """
    enriched = enrich(_read_documents(spark, source))
    if "filing_id" not in enriched.columns:
        enriched = enriched.withColumn("filing_id", monotonically_increasing_id())

    def write_report(name: str, filings: DataFrame) -> DataFrame:
        report = REPORTS[name](filings)
        locations.overwrite(report, f"{target}/{name}", [source])
        return locations.read(spark, f"{target}/{name}", report.schema)

    with scope(), ThreadPoolExecutor(_CONCURRENT_REPORTS) as pool:
        filings = materialize(enriched.select("filing_id", *ENRICHED_COLUMNS))
        futures = {
            name: pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(write_report),
                name,
                filings,
            )
            for name in REPORTS
        }
    return {name: future.result() for name, future in futures.items()}


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    documents = locations.spread(locations.read(spark, source))
    return (
        documents.toDF(DOCUMENT_COLUMN) if documents.columns == ["value"] else documents
    )
