"""The current filing for each company and reporting period. Restatements supersede earlier filings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, upper, year

from bursalens.filings.indicators import INDICATORS, LABEL
from bursalens.functions.calendar import iso_date
from bursalens.operators.ranking import latest_per_key
from bursalens.operators.versions import (
    read_current_rows,
    upsert_latest,
    versioned_layout,
)
from bursalens.sources import locations
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.workspace import materialize

FILING_KEY = ("entity_code", "period_end")
INGESTION_ORDER = ("ingested_at", "filing_id")

_INDICATOR_SCHEMA = ", ".join(
    f"{name} {'string' if name == LABEL else 'double'}" for name in INDICATORS
)
CURRENT_FILINGS = versioned_layout(
    schema=(
        "entity_code string, period_end date, filing_id bigint, ingested_at timestamp, "
        f"{_INDICATOR_SCHEMA}, year int"
    ),
    key=FILING_KEY,
    partition_by=("year",),
    bucket_by=("entity_code",),
)


def upper_or_null(column: str) -> Column:
    """Normalize an identifier for comparison: uppercase it and convert empty strings to null."""
    return nullif(upper(column), lit(""))


def sector_or_unknown() -> Column:
    return coalesce(nullif("Sector", lit("")), lit("unknown"))


def with_filing_key(filings: DataFrame) -> DataFrame:
    """Add `entity_code` and `period_end`, each null if its source value is missing or invalid."""
    period_end = iso_date(col("CurrentPeriodEndDate"))
    return filings.withColumns(
        {"entity_code": upper_or_null("EntityCode"), "period_end": period_end}
    )


def get_current_filings(
    filings: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return the key and `columns` of the latest filing per key, dropping filings with a null key."""
    keyed = (
        with_filing_key(filings)
        .dropna(subset=list(FILING_KEY))
        .select(*FILING_KEY, *INGESTION_ORDER, *columns)
    )
    return latest_per_key(keyed, FILING_KEY, INGESTION_ORDER).drop(*INGESTION_ORDER)


def upsert_filings(table: KeyedTable, filings: DataFrame, rejects_path: str) -> None:
    """Upsert enriched filings into `CURRENT_FILINGS`, appending those with a null key to `rejects_path`."""
    raw_key_columns = ("EntityCode", "CurrentPeriodEndDate")
    batch = materialize(
        with_filing_key(filings).select(
            *FILING_KEY, *INGESTION_ORDER, *INDICATORS, *raw_key_columns
        )
    )
    has_key = isnotnull("entity_code") & isnotnull("period_end")

    locations.append_new(
        batch.filter(~has_key).select(*INGESTION_ORDER, *raw_key_columns),
        rejects_path,
        "filing_id",
    )
    keyed = (
        batch.filter(has_key)
        .drop(*raw_key_columns)
        .withColumn("year", year("period_end"))
    )
    upsert_latest(table, keyed, INGESTION_ORDER)


def read_current_filings(table: KeyedTable) -> DataFrame:
    return read_current_rows(table).select(
        *FILING_KEY, "filing_id", "versions", *INDICATORS
    )
