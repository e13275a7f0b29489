"""Recurring themes in the causes and strategies that the summaries extract.

Each clause is normalized to a `wording`: the content words that follow its leading cues. Its theme is
its bigram with the highest document frequency, so "karena harga batu bara naik" and
"dipengaruhi turunnya harga batu bara" are grouped under one theme. Themes are not predefined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    regexp_replace,
    size,
    split,
    struct,
    zip_with,
)

from bursalens.functions.patterns import one_of
from bursalens.functions.text import extract_words
from bursalens.news import cues, rules
from bursalens.news.articles import article_day
from bursalens.news.summary import first_match, with_lowercase_body
from bursalens.operators.joins import salted_join
from bursalens.operators.ranking import latest_per_key
from bursalens.sources.workspace import materialize

# Indonesian function words and reporting verbs, which say nothing about a theme.
STOP_WORDS = """
    ada adanya agar akan antara atas atau bagi bahwa berupa dalam dan dari dengan di dilakukan
    ditempuh hingga ini itu juga ke kepada lain lebih masih meliputi mencakup oleh pada para saat
    sambil sangat sebagai sebesar secara serta sudah telah terhadap tersebut untuk yaitu yang
""".split()

# Maps each clause type to its extraction rules and the cues that precede its content.
_CLAUSE_TYPES = {
    "cause": (rules.CAUSE, (*cues.CAUSAL_CONNECTORS, *cues.COPULAS, *cues.CAUSED_BY)),
    "strategy": (
        rules.STRATEGY,
        (*cues.METHOD_NOUNS, *cues.ACTION_QUALIFIERS, *cues.IMPROVEMENT_TARGETS),
    ),
}


def find_recurring_themes(articles: DataFrame) -> DataFrame:
    """Return the article count, date range and most frequent `wording` per clause `kind` and `theme`.

    Every clause with a content word counts towards exactly one theme. `share` is relative to its kind.
    """
    wordings = materialize(_aggregate_wordings(articles))
    bigrams = wordings.withColumn(
        "theme", explode(_distinct_bigrams(split("wording", " ")))
    )
    doc_frequencies = bigrams.groupBy("kind", "theme").agg(
        F.sum("articles").alias("reach")
    )
    candidates = salted_join(bigrams, doc_frequencies, ["kind", "theme"], ["wording"])
    themes = (
        latest_per_key(candidates, ["kind", "wording"], ["reach", "theme"])
        .groupBy("kind", "theme")
        .agg(
            max_by("wording", struct("articles", "wording")).alias("wording"),
            F.sum("articles").alias("articles"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    # Safe to broadcast: one row per kind.
    totals = broadcast(wordings.groupBy("kind").agg(F.sum("articles").alias("total")))
    return (
        themes.join(totals, "kind")
        .withColumn("share", expr("articles / total"))
        .drop("total")
    )


def _aggregate_wordings(articles: DataFrame) -> DataFrame:
    """Aggregate articles by clause kind and wording, reducing repeated boilerplate to one row."""
    wordings = [
        _normalize_clause(first_match(clause_rules), leading_cues).alias(kind)
        for kind, (clause_rules, leading_cues) in _CLAUSE_TYPES.items()
    ]
    return (
        with_lowercase_body(articles)
        .select(article_day().alias("day"), *wordings)
        .selectExpr(
            "day", "stack(2, 'cause', cause, 'strategy', strategy) AS (kind, wording)"
        )
        .filter("wording != ''")
        .groupBy("kind", "wording")
        .agg(
            F.count("*").alias("articles"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _normalize_clause(clause: Column, leading_cues: tuple[str, ...]) -> Column:
    normalized = array_join(extract_words(lower(clause)), " ")
    content = regexp_replace(
        normalized, rf"\A.*\b{one_of(leading_cues)}\b|\b{one_of(STOP_WORDS)}\b", ""
    )
    return array_join(extract_words(content), " ")


def _distinct_bigrams(tokens: Column) -> Column:
    """Return the distinct bigrams, or the token itself if there is only one."""
    count = size(tokens)
    left_tokens = F.slice(tokens, 1, greatest(count - 1, lit(1)))
    right_tokens = F.slice(tokens, 2, count)
    return array_distinct(
        zip_with(left_tokens, right_tokens, lambda a, b: concat_ws(" ", a, b))
    )
