"""URL filtering with allow/block rules, falling back to logistic regression when no rule matches.

Parsing, features, gradients and scores are Spark SQL expressions. The rules and weights are literals
in the query plan, so classifying a crawl takes one pass with no shuffle, regardless of host skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    get,
    inline,
    lit,
    pmod,
    regexp_extract,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from bursalens.llm.columns import ascii_lower
from bursalens.sources import workspace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_LEARNING_RATE, _MOMENTUM, _RIDGE = 4.0, 0.9, 1e-5


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a host and its subdomains, restricted to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per hash bucket, followed by the intercept."""

    weights: Sequence[float]

    @property
    def buckets(self) -> int:
        return len(self.weights) - 1


def fit_url_model(
    labelled_df: DataFrame,
    buckets: int = 1 << 12,
    steps: int = 20,
    max_examples: int = 1_000,
) -> UrlModel:
    """Fit a model on `url` and boolean `blocked` columns, using gradient descent with momentum.

    Samples up to `max_examples` distinct rows per class by hash and weights both classes equally.
    Rows with nulls are dropped. If there are no examples, every URL scores 0.5.
    """
    distinct_df = labelled_df.select("url", "blocked").dropna().distinct()
    blocked_df, allowed_df = [
        distinct_df.filter(col("blocked") == label)
        .orderBy(xxhash64("url"), "url")
        .limit(max_examples)
        for label in (True, False)
    ]
    weights = [0.0] * (buckets + 1)
    velocity = [0.0] * (buckets + 1)
    with workspace.scope():
        # Materialize before adding features, or Spark would push them below the limit and sort all rows.
        sample_df = workspace.materialize(blocked_df.union(allowed_df))
        # The sample is bounded, so coalesce to one partition to avoid a shuffle on each step.
        train_df = workspace.materialize(_with_features(sample_df, buckets)).coalesce(1)
        class_counts = dict(train_df.groupBy("blocked").count().collect())
        class_weight = 0.5 / when(col("blocked"), class_counts.get(True, 1)).otherwise(
            class_counts.get(False, 1)
        )
        for _ in range(steps if class_counts else 0):
            for bucket, gradient in _gradient(
                train_df, UrlModel(weights), class_weight
            ).collect():
                step = _LEARNING_RATE * (gradient + _RIDGE * weights[bucket])
                velocity[bucket] = _MOMENTUM * velocity[bucket] - step
                weights[bucket] += _MOMENTUM * velocity[bucket] - step
    return UrlModel(tuple(weights))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return each row's `keep` columns, `host`, `path`, matched `rule`, `verdict` and `block_score`.

    The longest matching rule applies, with ties broken by list order. If none matches, `rule` is null
    and the URL is blocked when its score exceeds `threshold`. The host follows the first `://` and is
    ASCII-lowercased; the path ends before `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = array(*[struct(*map(lit, astuple(rule))) for rule in sorted_rules])
    rule_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )

    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return in_domain & col("path").startswith(rule["path"])

    df = _with_features(pages.select(*dict.fromkeys([*keep, "url"])), model.buckets)
    df = df.withColumns(
        {
            "rule": get(F.filter(rule_array, matches_url), 0),
            "block_score": _probability(model),
        }
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return df.select(
        *keep,
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def _with_features(df: DataFrame, buckets: int) -> DataFrame:
    """Add `host`, `path` and `features`, an array of (`bucket`, `value`) structs ending with the intercept."""
    url = coalesce("url", lit(""))
    host, path = [regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2)]
    df = df.withColumns({"host": ascii_lower(host), "path": path})
    # Character arrays allow random access, whereas substring scans from the start of the string.
    df = df.withColumns(
        {
            f"{part}_letters": split(concat(lit("^"), part, lit("$")), "")
            for part in ("host", "path")
        }
    )
    intercept = array(_feature_struct(lit(buckets), lit(math.sqrt(0.5))))
    return df.withColumn(
        "features",
        concat(
            *_ngram_features("host", buckets),
            *_ngram_features("path", buckets),
            intercept,
        ),
    )


def _ngram_features(part: str, buckets: int) -> list[Column]:
    """Return a URL part's hashed character n-grams, normalised so a long path cannot outweigh its host."""
    chars = col(f"{part}_letters")
    value = 1 / sqrt(F.size(chars) * len(_NGRAM_SIZES))

    def hash_ngrams(size: int) -> Column:
        def build_feature(_: Column, start: Column) -> Column:
            return _feature_struct(
                pmod(F.hash(lit(part), F.slice(chars, start + 1, size)), buckets), value
            )

        return transform(chars, build_feature)

    return [hash_ngrams(size) for size in _NGRAM_SIZES]


def _feature_struct(bucket: Column, value: Column) -> Column:
    return struct(bucket.alias("bucket"), value.alias("value"))


def _probability(model: UrlModel) -> Column:
    # Spark constant-folds this into one literal; an array of literals would need one expression per weight.
    weights = split(
        lit(",".join(f"{weight:.6g}" for weight in model.weights)), ","
    ).cast("array<double>")

    def compute_margin(coefficients: Column) -> Column:
        return aggregate(
            "features",
            lit(0.0),
            lambda acc, x: acc + coefficients[x["bucket"]] * x["value"],
        )

    # Constant folding does not apply to literal rows, so bind the weights once rather than once per feature.
    return 1 / (1 + exp(-transform(array(weights), compute_margin)[0]))


def _gradient(train_df: DataFrame, model: UrlModel, class_weight: Column) -> DataFrame:
    """Compute the gradient of the weighted log loss for each bucket in use."""
    error = (_probability(model) - col("blocked").cast("double")) * class_weight
    errors_df = train_df.select(error.alias("error"), "features").select(
        "error", inline("features")
    )
    return errors_df.groupBy("bucket").agg(F.sum(col("error") * col("value")))
