"""Version history (SCD Type 2) of each report, with validity intervals and changed measures.

A report can be reloaded any number of times, so to avoid skew no window spans all of its filings.
Consecutive filings with identical measures are first collapsed into runs within hourly buckets. Only a
bucket's first and last runs can merge with adjacent buckets, so the report-level window processes at
most two rows per hour. Interior runs are numbered by their offset from the bucket's first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from bursalens.filings.current import INGESTION_ORDER, FILING_KEY, with_filing_key
from bursalens.filings.measures import MEASURES
from bursalens.sources.workspace import materialize

_MEASURES = sorted(MEASURES)


def restatement_history(filings: DataFrame) -> DataFrame:
    """Return one row per report version, given cleaned filings.

    A filing starts a new version if any measure differs from the previous filing. An unchanged reload
    does not, but reverting to earlier values does. The `filings` output column counts the version's
    first filing and its reloads.
    """
    runs = materialize(_hourly_runs(filings))
    is_boundary = expr("run_no = 1 OR valid_to IS NULL")
    boundary_runs = _assign_version_numbers(runs.filter(is_boundary))
    sort_key = struct("hour", "run_no")
    merged_runs = boundary_runs.groupBy(*FILING_KEY, "version_no").agg(
        *[
            min_by(name, sort_key).alias(name)
            for name in ("filing_id", "valid_from", "figures", "before")
        ],
        max_by("valid_to", sort_key).alias("valid_to"),
        F.sum("filings").alias("filings"),
    )
    first_runs = boundary_runs.filter("run_no = 1").select(
        *FILING_KEY, "hour", "version_no"
    )
    interior_runs = runs.filter(~is_boundary).join(first_runs, [*FILING_KEY, "hour"])
    interior_runs = interior_runs.withColumn(
        "version_no", expr("version_no + run_no - 1")
    ).select(merged_runs.columns)

    comparisons = arrays_zip(
        lit(_MEASURES), coalesce("before", "figures"), "figures"
    ).cast("array<struct<measure: string, old_value: double, new_value: double>>")
    return merged_runs.union(interior_runs).select(
        *FILING_KEY,
        col("version_no").cast("int"),
        "filing_id",
        "valid_from",
        "valid_to",
        "filings",
        F.filter(
            comparisons, lambda measure: measure["old_value"] != measure["new_value"]
        ).alias("changes"),
    )


def _hourly_runs(filings: DataFrame) -> DataFrame:
    """Return each run's first filing, with the previous measures (`before`) and validity within its hour."""
    bucketed = (
        with_filing_key(filings)
        .dropna(subset=list(FILING_KEY))
        .select(
            *FILING_KEY,
            *INGESTION_ORDER,
            expr("unix_seconds(ingested_at) div 3600 AS hour"),
            array(*_MEASURES).alias("figures"),
        )
    )
    hour_window = Window.partitionBy(*FILING_KEY, "hour")
    ordered_window = hour_window.orderBy(*INGESTION_ORDER)
    numbered = bucketed.withColumns(
        {
            "before": lag("figures").over(ordered_window),
            "place": row_number().over(ordered_window),
            "end": count("*").over(hour_window) + 1,
        }
    )
    return numbered.filter("before IS DISTINCT FROM figures").select(
        *bucketed.drop("ingested_at").columns,
        "before",
        row_number().over(ordered_window).alias("run_no"),
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(ordered_window).alias("valid_to"),
        (coalesce(lead("place").over(ordered_window), "end") - col("place")).alias(
            "filings"
        ),
    )


def _assign_version_numbers(boundary_runs: DataFrame) -> DataFrame:
    """Fill `before` and `valid_to` across hourly bucket boundaries and assign each run a `version_no`."""
    report_window = Window.partitionBy(*FILING_KEY).orderBy("hour", "run_no")
    linked_runs = boundary_runs.withColumns(
        {
            "before": coalesce("before", lag("figures").over(report_window)),
            "valid_to": coalesce("valid_to", lead("valid_from").over(report_window)),
        }
    )
    version_increment = expr(
        "if(run_no = 1, int(before IS DISTINCT FROM figures), run_no - 1)"
    )
    return linked_runs.withColumn(
        "version_no", F.sum(version_increment).over(report_window)
    )
