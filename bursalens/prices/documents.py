"""Rollups as documents: one per ticker and interval, with the series as an array.

The array has one entry per period, so its length is bounded by the date range regardless of the bar count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from bursalens.functions.calendar import dates_to_timestamp_ntz
from bursalens.prices.rollups import MEAN_COLUMNS, MEANS_SCHEMA
from bursalens.sources import locations
from bursalens.sources.keyed_table import TableLayout
from bursalens.sources.locations import Location

# Date field name used in exported entries, by interval.
DATE_FIELDS = {"daily": "Date", "monthly": "Month", "yearly": "Year"}

DOCUMENT_STORE_LAYOUT = TableLayout(
    schema=(
        f"ticker string, interval string, data array<struct<period timestamp_ntz, {MEANS_SCHEMA}>>, "
        "entries bigint, saved_at timestamp"
    ),
    key=("ticker", "interval"),
    partition_by=("interval",),
    bucket_by=("ticker",),
    buckets=8,
    even_buckets=True,
    sort_by=("ticker",),
)

_DATE_FIELDS_SCHEMA = ", ".join(
    f"{field} timestamp_ntz" for field in DATE_FIELDS.values()
)
EXPORT_SCHEMA = (
    f"ticker string, interval string, data array<struct<{_DATE_FIELDS_SCHEMA}, {MEANS_SCHEMA}>>, "
    "saved_at timestamp"
)


def nest_series(rollups: DataFrame) -> DataFrame:
    """Collect each series into a `data` array, oldest period first, with its length as `entries`."""
    data = sort_array(collect_list(struct("period", *MEAN_COLUMNS)))
    return rollups.groupBy("ticker", "interval").agg(
        data.alias("data"), count("*").alias("entries")
    )


def to_documents(rollups: DataFrame, saved_at: datetime) -> DataFrame:
    """Nest each series, cast its dates to `timestamp_ntz` for the document store and add `saved_at`."""
    series = nest_series(rollups)
    data = col("data").cast(dates_to_timestamp_ntz(series.schema["data"].dataType))
    return series.withColumns({"data": data, "saved_at": lit(saved_at)})


def export_json(documents: DataFrame, folder: str) -> None:
    """Write documents as JSON Lines, naming each entry's date field `Date`, `Month` or `Year` by interval."""

    def to_export_entry(entry):
        date_cols = [
            when(col("interval") == interval, entry["period"]).alias(field)
            for interval, field in DATE_FIELDS.items()
        ]
        return struct(
            *date_cols, *[entry[mean_col].alias(mean_col) for mean_col in MEAN_COLUMNS]
        )

    export_documents = documents.withColumn(
        "data", transform("data", to_export_entry)
    ).drop("entries")
    locations.overwrite(
        export_documents, Location(folder, "json", {"ignoreNullFields": "true"})
    )


def read_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents, failing fast on malformed records to avoid silently losing a series."""
    return locations.read(
        spark, Location(folder, "json", {"mode": "FAILFAST"}), EXPORT_SCHEMA
    )


def explode_documents(documents: DataFrame) -> DataFrame:
    """Explode exported documents into one row per entry, coalescing the date fields into `period`."""
    date_cols = {field: col("entry")[field] for field in DATE_FIELDS.values()}
    date_field = coalesce(
        *[when(value.isNotNull(), field) for field, value in date_cols.items()]
    )
    return documents.select(
        "ticker", "interval", posexplode("data").alias("index", "entry")
    ).select(
        "ticker",
        "interval",
        coalesce(*date_cols.values()).cast("date").alias("period"),
        (col("index") + 1).alias("entry_no"),
        date_field.alias("date_field"),
        *[f"entry.{mean_col}" for mean_col in MEAN_COLUMNS],
    )
