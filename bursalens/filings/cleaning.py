"""From sparse documents to filings with one typed column per measure.

A filing is a document that has at least one measure key, even with a null value. Every step is a
projection or a filter, so cleaning never shuffles, works on streams, and skips the measures that a
query does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from bursalens.filings.measures import CONTEXT, IDENTIFIERS, MEASURES
from bursalens.functions.json_objects import parse_object, build_string_schema

DOCUMENT_COLUMN = "filing_json"
_FIELDS = (*IDENTIFIERS, *CONTEXT, *MEASURES)

# A bare cast would also accept `NaN`, `Infinity`, `12d` and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_documents(documents: DataFrame) -> DataFrame:
    """The filings among JSON documents, with their fields as text. Unreadable ones are dropped."""
    fields = documents.select(
        "*", inline(parse_object(DOCUMENT_COLUMN, build_string_schema(_FIELDS)))
    )
    # Listing the keys is a second parse, which only documents without any measure value need.
    names = ", ".join(f"'{name}'" for name in MEASURES)
    has_key = f"arrays_overlap(json_object_keys({DOCUMENT_COLUMN}), array({names}))"
    return fields.filter(f"coalesce({', '.join(MEASURES)}) IS NOT NULL OR {has_key}")


def conform_columns(table: DataFrame) -> DataFrame:
    """The filings in a source that already has a column per key, as document connectors give.

    Columns cannot tell an absent key from a null, so here a filing needs a measure with a value.
    """
    present = set(table.columns)
    as_text = {
        name: (col(name) if name in present else lit(None)).cast("string")
        for name in _FIELDS
    }
    return table.withColumns(as_text).dropna(how="all", subset=list(MEASURES))


def select_filings(source: DataFrame) -> DataFrame:
    """The filings of either kind of source, with their fields as text."""
    return (
        parse_documents(source)
        if DOCUMENT_COLUMN in source.columns
        else conform_columns(source)
    )


def _map_columns(rows: DataFrame, columns: Sequence[str], expression: str) -> DataFrame:
    """Replace each of the columns with a SQL expression, in which `{0}` stands for it."""
    replaced = {name: f"{expression.format(name)} AS {name}" for name in columns}
    return rows.selectExpr(*[replaced.get(name, f"`{name}`") for name in rows.columns])


def cast_measures(rows: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Amounts as doubles: null unless the text is one finite decimal number."""
    numbers = _map_columns(
        rows,
        columns,
        f"CASE WHEN {{0}} RLIKE r'{_DECIMAL_PATTERN}' THEN double({{0}}) END",
    )
    return _map_columns(
        numbers, columns, "CASE WHEN abs({0}) < double('infinity') THEN {0} END"
    )


def fill_missing(filings: DataFrame) -> DataFrame:
    return _map_columns(filings, MEASURES, "coalesce({0}, 0D)")


def typed_filings(source: DataFrame) -> DataFrame:
    """Filings whose measures are doubles, null where absent or unreadable."""
    return cast_measures(select_filings(source).drop(DOCUMENT_COLUMN))


def clean_filings(source: DataFrame) -> DataFrame:
    """Filings whose measures are doubles, 0 where absent or unreadable."""
    return fill_missing(typed_filings(source))
