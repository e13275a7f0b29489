"""Regex-based text cleaning and extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    get,
    initcap,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from bursalens.functions.patterns import SPACE


def or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def title_case(text: Column) -> Column:
    """Capitalise every sequence of letters; `initcap` alone only treats spaces as word boundaries."""
    return array_join(transform(split(text, r"(?<=\P{L})(?=\p{L})"), initcap), "")


def extract_words(text: Column) -> Column:
    """Extract all sequences of Unicode letters."""
    return regexp_extract_all(text, lit(r"\p{L}++"), 0)


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if there is no match.

    The pattern is extended to consume the remaining text so the search stops after one match. Using
    `nullif(regexp_extract(...), '')` instead would evaluate the regex twice on a match.
    """
    return get(regexp_extract_all(text, lit(f"{pattern}(?s:.*+)"), 1), 0)


def fold(text: Column) -> Column:
    """Lowercase text, preserving character offsets. Only the dotted capital I would otherwise expand."""
    return lower(when(text.contains("İ"), translate(text, "İ", "I")).otherwise(text))


def has_any_word(lowercase_col: str, keywords: Sequence[str]) -> Column:
    """Check whether `lowercase_col`, which holds `fold(text)`, contains any of the literal `keywords`."""
    return expr(
        " OR ".join(f"contains({lowercase_col}, '{word.lower()}')" for word in keywords)
    )


def substring_from_first_keyword(
    text: str, lowercase_col: str, keywords: Sequence[str]
) -> Column:
    """Return column `text` from the first case-insensitive match of a literal keyword, or null if none match.

    `lowercase_col` names a column that holds `fold(text)`. A byte search is much faster than a regex,
    so this prefilter saves a subsequent regex most of its scanning. `contains` is checked first because
    it is faster than `instr` and most keywords are absent.
    """
    position_exprs = [
        f"if(contains({lowercase_col}, '{word}'), instr({lowercase_col}, '{word}'), null)"
        for word in map(str.lower, keywords)
    ]
    return expr(f"substr({text}, least(null, {', '.join(position_exprs)}))")


def first_non_null_position(values: Sequence[Column]) -> Column:
    """Return the 1-based position of the first non-null value, or 0 if all are null."""
    positions = [
        when(isnotnull(value), position) for position, value in enumerate(values, 1)
    ]
    return coalesce(*positions, lit(0))
