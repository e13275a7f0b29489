"""Data quality reports on raw documents, including issues that cleaning would mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_replace,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType

from bursalens.filings import cleaning
from bursalens.filings.indicators import with_indicators
from bursalens.filings.measures import CASH_CHANGE, IDENTIFIERS, MEASURES
from bursalens.functions.json_objects import parse_object
from bursalens.operators.statistics import append_null_row

_PREVIEW_GROWTH_FACTOR = 16
_STRING_MAP_TYPE = MapType(StringType(), StringType())

# "5" and 5 are indistinguishable when parsed as strings, so JSON strings are prefixed with "s" before
# parsing. A value's first character then identifies its JSON type; any unlisted character means a number.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def preview(documents: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first filings by ID, with measures cast to numbers and nulls left unfilled.

    Only documents up to a maximum ID are parsed. The filter is pushed down to the scan, and the
    maximum is raised until it covers enough valid filings.
    """
    ids = documents.select("filing_id").orderBy("filing_id")
    scan_limit = max(num_rows, 1)
    while True:
        scan_limit *= _PREVIEW_GROWTH_FACTOR
        id_count, max_id = (
            ids.limit(scan_limit).agg(count("*"), F.max("filing_id")).first()
        )
        filings = cleaning.typed_filings(
            documents.filter(col("filing_id") <= lit(max_id))
        )
        preview_df = (
            filings.select("filing_id", *IDENTIFIERS, *MEASURES)
            .orderBy("filing_id")
            .limit(num_rows)
        )
        if id_count < scan_limit or filings.count() >= num_rows:
            return preview_df


def _parse_contents(documents: DataFrame) -> DataFrame:
    """Add the parsed `content` map and a rejection `reason`, which is null for valid filings."""
    content = explode_outer(parse_object(cleaning.DOCUMENT_COLUMN, _STRING_MAP_TYPE))
    reason = (
        when(isnull(cleaning.DOCUMENT_COLUMN), "no_document")
        .when(isnull("content"), "not_a_json_object")
        .when(~arrays_overlap(map_keys("content"), lit(list(MEASURES))), "no_measure")
    )
    return documents.withColumn("content", content).withColumn("reason", reason)


def rejected_documents(documents: DataFrame) -> DataFrame:
    """Return the ID and rejection `reason` of each invalid document so it can be re-exported."""
    return (
        _parse_contents(documents)
        .filter("reason IS NOT NULL")
        .select("filing_id", "reason")
    )


def audit_measures(documents: DataFrame) -> DataFrame:
    """Count the filings in which each measure is absent, null, numeric, unparseable or reported as 0.

    As in cleaning, the last value is used for duplicate keys.
    """
    reversed_entries = (
        "reverse(map_keys(content)) AS names",
        "reverse(map_values(content)) AS texts",
    )
    filings = append_null_row(
        _parse_contents(documents)
        .filter("reason IS NULL")
        .selectExpr(*reversed_entries)
    )
    measure_values = filings.withColumn(
        "measure", explode(lit(list(MEASURES)))
    ).selectExpr(
        "measure",
        "array_contains(names, measure) AS has_key",
        "get(texts, int(array_position(names, measure)) - 1) AS text",
    )
    conditions = {
        "n_absent": "NOT has_key",
        "n_null": "has_key AND text IS NULL",
        "n_numeric": "number IS NOT NULL",
        "n_unreadable": "number IS NULL AND text IS NOT NULL",
        "n_zero": "number = 0",
    }
    return (
        cleaning.cast_measures(
            measure_values.withColumn("number", col("text")), ["number"]
        )
        .groupBy("measure")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )


def schema_report(documents: DataFrame) -> DataFrame:
    """Count documents per top-level key and JSON type (`raw`), and filings per typed field (`clean`)."""
    prefixed_json = regexp_replace(cleaning.DOCUMENT_COLUMN, _JSON_STRING, '"s$1')
    objects = documents.select(
        explode(parse_object(prefixed_json, _STRING_MAP_TYPE)).alias("content")
    )

    # Count fields as "type:key". Each valid filing also emits a null marker, so one parse covers both stages.
    fields = array_distinct(transform(map_entries("content"), _typed_key))
    is_filing = arrays_overlap(
        map_keys("content"), lit([f"s{name}" for name in MEASURES])
    )
    filing_marker = array_repeat(lit(None), is_filing.cast("int"))
    exploded = objects.select(
        explode(concat(fields, filing_marker)).alias("field"), lit(True).alias("seen")
    )
    counts = (
        append_null_row(exploded).groupBy("field").agg(count("seen").alias("row_count"))
    )

    clean_fields = [f"string:{name}" for name in IDENTIFIERS] + [
        f"double:{name}" for name in MEASURES
    ]
    report_fields = when(isnull("field"), lit(clean_fields)).otherwise(array("field"))
    return counts.withColumn("listed", explode(report_fields)).selectExpr(
        "if(field IS NULL, 'clean', 'raw') AS stage",
        "split(listed, ':', 2)[1] AS field_name",
        "split(listed, ':', 2)[0] AS field_type",
        "row_count",
    )


def _typed_key(entry: Column) -> Column:
    """Format a map entry as `type:key`. JSON strings, including keys, must have the "s" prefix."""
    type_lookup = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    first_char = substring(coalesce(entry["value"], lit("null")), 1, 1)
    json_type = coalesce(try_element_at(type_lookup, first_char), lit("number"))
    return concat_ws(":", json_type, substr(entry["key"], lit(2)))


def cash_flow_mismatches(documents: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return filings whose total net cash flow differs from the reported cash change by more than `tolerance`."""
    filings = cleaning.typed_filings(documents).withColumn("reported", col(CASH_CHANGE))
    return (
        with_indicators(cleaning.fill_missing(filings))
        .select("filing_id", "EntityCode", "TotalNetCashFlow", "reported")
        .withColumn("difference", expr("TotalNetCashFlow - reported"))
        .filter(F.abs("difference") > tolerance)
    )
