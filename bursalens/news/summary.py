"""5W1H (what, who, when, where, why and how) extraction for news articles.

The answers are projections of the article's three text columns. They treat null as an empty string,
require no shuffle and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from bursalens.functions.json_objects import parse_object, build_string_schema
from bursalens.functions.text import (
    extract_first_match,
    fold,
    substring_from_first_keyword,
    has_any_word,
    or_empty,
    strip,
    title_case,
)
from bursalens.news import cues, rules
from bursalens.news.articles import BODY, DATE, TEXT_FIELDS, TITLE, stock_code
from bursalens.news.rules import Rule

# Maps each answer's flat column name to its field name in the stored summary struct.
ANSWER_LABELS = {
    "apa": "Apa",
    "siapa": "Siapa",
    "kapan": "Kapan",
    "di_mana": "Di mana",
    "mengapa": "Mengapa",
    "bagaimana": "Bagaimana",
}

_LOWERCASE_BODY_COLUMN = "_folded_body"


def with_lowercase_body(articles: DataFrame) -> DataFrame:
    """Add the shared lowercased body column required by `match` and `first_match`."""
    return articles.withColumn(_LOWERCASE_BODY_COLUMN, fold(col(BODY)))


def match(rule: Rule) -> Column:
    """Return the rule's leftmost match in the body, or null if there is none."""
    text = (
        substring_from_first_keyword(BODY, _LOWERCASE_BODY_COLUMN, rule.openings)
        if rule.openings
        else col(BODY)
    )
    if rule.landmarks:
        text = when(has_any_word(_LOWERCASE_BODY_COLUMN, rule.landmarks), text)
    return extract_first_match(text, rule.pattern)


def first_match(ordered_rules: Sequence[Rule]) -> Column:
    """The result of the first rule that matches anywhere: order beats position in the text."""
    return coalesce(*map(match, ordered_rules))


def extract_headline_company() -> Column:
    """Return `Name (CODE)` for a title of the form `CODE: NAME ...`, or null otherwise."""
    name = title_case(strip(extract_first_match(col(TITLE), rules.HEADLINE_COMPANY)))
    return concat(name, lit(" ("), stock_code(), lit(")"))


def _extract_company() -> Column:
    return coalesce(
        extract_headline_company(), match(rules.BODY_COMPANY), lit(cues.NO_COMPANY)
    )


_EXTRACTORS = {
    "company": _extract_company,
    "speaker": lambda: first_match(rules.SPEAKER),
    "apa": lambda: coalesce(first_match(rules.STATEMENT), or_empty(TITLE)),
    "siapa": lambda: concat_ws(
        ", Narasumber: ", _extract_company(), first_match(rules.SPEAKER)
    ),
    "kapan": lambda: concat_ws(
        ", Periode: ", or_empty(DATE), first_match(rules.PERIOD)
    ),
    "di_mana": lambda: coalesce(first_match(rules.PLACE), lit(cues.NO_LOCATION)),
    "mengapa": lambda: coalesce(first_match(rules.CAUSE), lit(cues.NO_CAUSE)),
    "bagaimana": lambda: coalesce(first_match(rules.STRATEGY), lit(cues.NO_STRATEGY)),
}


def with_answers(
    articles: DataFrame, names: Iterable[str] = tuple(ANSWER_LABELS)
) -> DataFrame:
    """Add the requested columns: 5W1H answers (never null) or the "who" components, `company` and `speaker`."""
    answer_cols = {name: _EXTRACTORS[name]() for name in names}
    return (
        with_lowercase_body(articles)
        .withColumns(answer_cols)
        .drop(_LOWERCASE_BODY_COLUMN)
    )


def with_summary(articles: DataFrame) -> DataFrame:
    """Add `berita_json` (the article as JSON) and a `summary` struct with six nested `value` fields."""
    fields = [
        struct(_EXTRACTORS[name]().alias("value")).alias(field)
        for name, field in ANSWER_LABELS.items()
    ]
    article_json = to_json(struct(*TEXT_FIELDS), {"ignoreNullFields": "true"})
    new_cols = {"berita_json": article_json, "summary": struct(*fields)}
    return (
        with_lowercase_body(articles).withColumns(new_cols).drop(_LOWERCASE_BODY_COLUMN)
    )


def flatten_summary(summary_df: DataFrame) -> DataFrame:
    """Replace the `summary` struct with six top-level columns."""
    flat_cols = {
        name: col(f"summary.`{field}`.value") for name, field in ANSWER_LABELS.items()
    }
    return summary_df.withColumns(flat_cols).drop("summary")


def summarize_payloads(messages: DataFrame) -> DataFrame:
    """Extract the 5W1H answers from each JSON `payload`.

    If a payload cannot be parsed as a JSON object, `readable` is false and all answers are empty strings.
    """
    article = explode_outer(parse_object("payload", build_string_schema(TEXT_FIELDS)))
    articles = messages.select("payload_id", article.alias("article")).select(
        "payload_id", isnotnull("article").alias("readable"), "article.*"
    )
    answer_exprs = [f"if(readable, {name}, '') AS {name}" for name in ANSWER_LABELS]
    return with_answers(articles).selectExpr("payload_id", "readable", *answer_exprs)
