import random

import pytest

from bursalens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from bursalens.sources.literals import literal_table
from tests.llm.corpus import SYLLABLES, with_conflicting_columns
from tests.samples import collect_sorted_rows

NEUTRAL_MODEL = UrlModel((0.0, 0.0))


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        literal_table(spark, enumerate(urls), "page_id bigint, url string")
    )


def test_parses_host_and_path(spark):
    expected = {
        "HTTPS://WWW.Éxample.ORG/A/b?x=/y#z": ("www.Éxample.org", "/A/b"),
        "a://User@Host:80#f/g": ("user@host:80", ""),
        "/go?to=http://b.test/c://d\ne": ("b.test", "/c://d\ne"),
        "x:///p": ("", "/p"),
        "http://long.test/" + "p" * 100_000: ("long.test", "/" + "p" * 100_000),
        "example.org/a": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    actual = collect_sorted_rows(
        classify_urls(make_pages_df(spark, expected), NEUTRAL_MODEL),
        "page_id",
        "host",
        "path",
        "verdict",
    )
    assert actual == [
        (page_id, *url_parts, ALLOW)
        for page_id, url_parts in enumerate(expected.values())
    ]


def test_longest_matching_rule_overrides_model(spark):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "a.test", "/x"),
        UrlRule(ALLOW, "test", "/xyz"),
    ]
    cases = [
        ("http://b.a.test/x1", "a.test/x", BLOCK),
        ("http://a.test/xyz", "a.test/x", BLOCK),
        ("http://ba.test/x", "test/", ALLOW),
        ("http://test/X", "test/", ALLOW),
        ("http://test/X", "test/", ALLOW),
        ("http://a.test", None, BLOCK),
        ("http://contest/", None, BLOCK),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [url for url, *_ in cases]), UrlModel((0.0, 5.0)), rules
    )
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_ngram_model_generalizes_to_unseen_hosts_and_paths(spark):
    rng = random.Random(0)

    def make_example(index):
        name, page = ("".join(rng.choices(SYLLABLES, k=3)) for _ in range(2))
        host, path = [
            ("casino", ""),
            ("", "cheap-pills"),
            ("news", ""),
            ("", "articles"),
        ][index % 4]
        return f"https://{name}{host}.example.com/{path}{page}", index % 4 < 2

    examples = [make_example(index) for index in range(500)]
    edge_cases = [(None, True), ("http://a.test/", None), examples[0]]
    model = fit_url_model(
        with_conflicting_columns(
            literal_table(
                spark, examples[:300] + edge_cases, "url string, blocked boolean"
            )
        )
    )
    classified_df = classify_urls(
        make_pages_df(spark, [url for url, _ in examples[300:]]), model
    )

    predictions = [
        verdict == BLOCK
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ]
    assert predictions == [blocked for _, blocked in examples[300:]]
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_handles_empty_inputs(spark):
    model = fit_url_model(literal_table(spark, [], "url string, blocked boolean"))
    assert collect_sorted_rows(
        classify_urls(make_pages_df(spark, ["http://a.test/"]), model),
        "verdict",
        "block_score",
    ) == [(ALLOW, pytest.approx(0.5))]
    assert classify_urls(make_pages_df(spark, []), model).count() == 0
