"""Streaming jobs for filing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from bursalens.filings.current import FILING_KEY, get_current_filings
from bursalens.filings.indicators import ENRICHED_COLUMNS, LABEL, enrich
from bursalens.sources import locations, schemas
from bursalens.sources.keyed_table import KeyedTable, TableLayout
from bursalens.sources.locations import LocationLike
from bursalens.streaming.runner import for_each_change, start

LABELS = TableLayout(
    schema=f"entity_code string, period_end date, {LABEL} string, year int",
    key=FILING_KEY,
    partition_by=("year",),
    bucket_by=("entity_code",),
)
# All rows of a period are replaced together, so a label is removed when restatements leave it with no companies.
LABEL_COUNTS = TableLayout(
    schema=f"period_end date, {LABEL} string, companies bigint, year int",
    key=("period_end",),
    partition_by=("year",),
)


def _read_filings_stream(spark: SparkSession, source: LocationLike) -> DataFrame:
    return enrich(locations.read_stream(spark, source, schemas.FILING_DOCUMENTS))


def start_transform(
    spark: SparkSession, source: LocationLike, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that enriches and appends filings. The file sink's log ensures exactly-once output."""
    filings_df = _read_filings_stream(spark, source).select(
        "filing_id", *ENRICHED_COLUMNS
    )
    return start(
        filings_df.writeStream.format("parquet").option("path", target), target, every
    )


def start_profitability_tally(
    spark: SparkSession,
    source: LocationLike,
    target: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains current filings' labels in `target/labels` and their counts in `target/tally`.

    Counts for the affected periods are recomputed from the labels table. Unlike applying deltas,
    this is idempotent when a micro-batch is replayed.
    """
    labels_table = KeyedTable(spark, f"{target}/labels", LABELS, buckets)
    counts_table = KeyedTable(spark, f"{target}/tally", LABEL_COUNTS)

    def upsert_labels_and_counts(changes_df: DataFrame) -> None:
        labels_table.replace(changes_df)
        years = [year for year, in changes_df.select("year").distinct().collect()]
        grouped_labels = (
            labels_table.read()
            .filter(col("year").isin(years))
            .groupBy("period_end", LABEL, "year")
        )
        counts_table.replace(grouped_labels.agg(count("*").alias("companies")))

    current_df = get_current_filings(_read_filings_stream(spark, source), [LABEL])
    return for_each_change(
        current_df.withColumn("year", F.year("period_end")),
        upsert_labels_and_counts,
        target,
        every,
    )


def read_label_counts(spark: SparkSession, target: str) -> DataFrame:
    return KeyedTable(spark, f"{target}/tally", LABEL_COUNTS).read().drop("year")
