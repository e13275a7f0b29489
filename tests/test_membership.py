"""Check that key filtering matches a plain join, using either broadcast keys or a Bloom filter."""

import pytest

from bursalens.operators import membership
from bursalens.operators.joins import null_safe_join
from tests.samples import collect_sorted_rows


@pytest.mark.parametrize(
    "limits",
    [{}, {"_MAX_BROADCAST_KEYS": 0}, {"_MAX_BROADCAST_KEYS": 0, "_MAX_WORDS": 3}],
    ids=["broadcast", "filter", "overfull filter"],
)
def test_key_filtering_matches_semi_and_anti_joins(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(membership, name, value)
    df = spark.range(2_000).selectExpr(
        "id", "nullif(id % 500, 0) AS number", "nullif(string(id % 4), '0') AS name"
    )
    keys_df = df.filter("id % 15 = 0").selectExpr("name", "int(number) AS number")
    for filter_fn, join_type in (
        (membership.with_keys, "left_semi"),
        (membership.without_keys, "left_anti"),
    ):
        assert collect_sorted_rows(filter_fn(df, keys_df)) == collect_sorted_rows(
            null_safe_join(df, keys_df, keys_df.columns, join_type)
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    candidates_df, unmatched_df = membership.split_by_key_membership(
        df, spark.range(5_000)
    )
    assert unmatched_df.filter("id < 5000").isEmpty()
    assert candidates_df.count() == 50_000 - unmatched_df.count() < 5_450
    assert [
        split_df.count()
        for split_df in membership.split_by_key_membership(df, df.limit(0))
    ] == [0, 50_000]
