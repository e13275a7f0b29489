"""Test generic operators against brute-force references on small datasets with skewed keys and edge cases."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from bursalens.operators import (
    distributions,
    graphs,
    joins,
    quantiles,
    ranking,
    smoothing,
    statistics,
)
from bursalens.operators.clipping import sigma_clip
from bursalens.operators.learning import cluster
from bursalens.operators.versions import (
    read_current_rows,
    upsert_latest,
    versioned_layout,
)
from bursalens.sources.keyed_table import KeyedTable
from bursalens.sources.literals import literal_table
from tests import brute_force
from tests.samples import collect_sorted_rows

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def make_values_df(spark, values):
    return literal_table(
        spark, [("g", value) for value in values], "g string, value double"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "SLICE_ROWS", 5)
    left_df = spark.range(200).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 40 END AS key"
    )
    right_df = spark.range(60).selectExpr("id % 30 AS key", "id AS other")
    salted_df = joins.salted_join(left_df, right_df, ["key"], ["id"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    left_df = spark.range(4_000).withColumn("key", col("id") % 1)
    right_df = spark.range(1_000).selectExpr("id % 1 AS key")
    joined_df = joins.salted_join(left_df, right_df, ["key"], ["id"], fan_out=1_000)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 2_000_000


def test_as_of_join_never_looks_ahead_or_mixes_values_across_rows(spark):
    jan_1, jan_2, jan_3 = (date(2024, 1, day) for day in (1, 2, 3))
    left_rows = [("a", jan_1), ("a", jan_2), ("a", jan_3), ("b", jan_3)]
    right_rows = [("a", jan_2, 1, 1), ("a", jan_3, 2, None)]
    left_df = literal_table(spark, left_rows, "k string, day date")
    right_df = literal_table(spark, right_rows, "k string, day date, x int, y int")
    assert collect_sorted_rows(joins.as_of_join(left_df, right_df, ["k"], "day")) == [
        ("a", jan_1, None, None),
        ("a", jan_2, 1, 1),
        ("a", jan_3, 2, None),
        ("b", jan_3, None, None),
    ]


def test_sampling_is_independent_of_partitioning(spark):
    df = spark.range(103).selectExpr("id", "id < 3 AS rare")
    first_sample, second_sample = (
        collect_sorted_rows(
            ranking.sample_per_group(df.repartition(n), ["rare"], "id", 10)
        )
        for n in (1, 7)
    )
    assert first_sample == second_sample
    assert (
        sorted(row[1:] for row in first_sample)
        == [(False, 10.0)] * 10 + [(True, 1.0)] * 3
    )


def test_exact_quantiles_across_many_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(1)
    groups = {
        str(size): [rng.gauss(0, 9) for _ in range(size)] for size in range(1, 14)
    }
    groups["mostly one value"] = (
        [0.0] * 300 + [-0.0] + [float(number) for number in range(-40, 60)]
    )
    groups[None] = [1.0, 2.0, 4.0, 100.0]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]

    probabilities = {"least": 0.0, **quantiles.QUARTILES, "most": 1.0}
    result_df = quantiles.exact_quantiles(
        literal_table(spark, rows, "g string, v double"), ["g"], "v", probabilities
    )
    assert {row.g: list(row[1:]) for row in result_df.collect()} == {
        name: pytest.approx(
            [
                len(values),
                np.mean(values),
                *np.quantile(values, list(probabilities.values())),
            ]
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize("values", [[0, 1, 2, 10], [3, 3], [-7.5, 0.25, 0.25, 1e9]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 5)
    result_rows = collect_sorted_rows(
        distributions.histogram(
            make_values_df(spark, values + NULL_AND_NON_FINITE_VALUES), "value", 5
        )
    )
    assert result_rows == [
        pytest.approx(row) for row in zip(range(5), edges, edges[1:], counts)
    ]


def test_histogram_is_empty_without_finite_values(spark):
    assert (
        distributions.histogram(
            make_values_df(spark, NULL_AND_NON_FINITE_VALUES), "value", 5
        ).count()
        == 0
    )


def test_box_plot_statistics_and_outliers(spark):
    df = make_values_df(spark, [1, 2, 4, 100, *NULL_AND_NON_FINITE_VALUES])
    assert collect_sorted_rows(distributions.box_statistics(df, ["g"], "value")) == [
        ("g", 4, 1.75, 3, 28, 1, 4, 1)
    ]
    assert collect_sorted_rows(distributions.box_outliers(df, ["g"], "value")) == [
        ("g", 100, "high", 67.375)
    ]


def test_box_statistics_keep_all_categories_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(distributions, "MAX_BROADCAST_CATEGORIES", 2)
    stats_df = distributions.box_statistics(
        spark.range(5).selectExpr("id", "id * 1D AS value"), ["id"], "value"
    )
    assert collect_sorted_rows(stats_df, "id", "median") == [
        (number, number) for number in range(5)
    ]


@pytest.mark.parametrize("bins_per_bandwidth, error", [(None, 1e-12), (64, 0.002)])
def test_density_curves_match_gaussian_kde(spark, bins_per_bandwidth, error):
    values = np.append(np.random.default_rng(0).normal(size=300), [500.0, -900.0])
    rows = (
        [("p", "spread", value) for value in values]
        + [("p", "flat", 0.1)] * 3
        + [("p", "lone", 1.0)]
    )
    df = literal_table(spark, rows, "panel string, hue string, value double")
    curves_df = distributions.density_curves(df, "panel", "hue", 50, bins_per_bandwidth)
    hues, _, x, density = zip(
        *collect_sorted_rows(curves_df, "hue", "point_no", "x", "density")
    )

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 50)
    kernel_sums = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).sum(axis=1)
    expected = kernel_sums / (bandwidth * math.sqrt(2 * math.pi) * len(rows))
    assert set(hues) == {"spread"} and x == pytest.approx(grid)
    assert density == pytest.approx(expected, abs=error * expected.max())


def test_correlations_exclude_non_finite_values_pairwise(spark):
    pandas_df = pd.DataFrame(
        np.random.default_rng(0).normal(size=(40, 2)), columns=["a", "b"]
    ).assign(flat=0.1)
    pandas_df.loc[:2, "a"] = [math.nan, math.inf, -math.inf]
    df = literal_table(spark, pandas_df.to_numpy(), "a double, b double, flat double")
    expected = pandas_df.replace([math.inf, -math.inf], math.nan)

    cells = statistics.correlation_matrix(df, list(pandas_df)).collect()
    assert len(cells) == 9
    for x, y, n, correlation in cells:
        assert n == (expected[x] + expected[y]).count()
        assert correlation == (
            None if "flat" in (x, y) else pytest.approx(expected[x].corr(expected[y]))
        )
    assert statistics.principal_components(df, list(pandas_df), "name").count() == 0


def test_describe_returns_one_row_per_column_for_empty_input(spark):
    empty_df = literal_table(spark, [], "text string, number double")
    result_rows = collect_sorted_rows(
        statistics.describe(empty_df, ["number"], ["text"])
    )
    assert result_rows == [("number", 0, *[None] * 6), ("text", 0, *[None] * 6)]


@pytest.mark.parametrize("max_passes", [3, 50])
def test_sigma_clipping(spark, max_passes):
    rng = np.random.default_rng(0)
    columns = {
        "tailed": [
            *rng.standard_cauchy(2_000),
            *10.0 ** np.arange(4, 24, 2),
            *NULL_AND_NON_FINITE_VALUES,
        ],
        "offset": list(1e6 + rng.standard_t(2, 1_500)),
        "flat": [0.1] * 50,
        "single": [4.0],
        "blank": NULL_AND_NON_FINITE_VALUES,
    }
    rows = [
        [(values[i : i + 1] or [None])[0] for values in columns.values()]
        for i in range(2_100)
    ]
    df = literal_table(spark, rows, ", ".join(f"{name} double" for name in columns))

    result_rows = sigma_clip(df, list(columns), "name", max_passes=max_passes).collect()
    assert {row.name: row[1:] for row in result_rows} == {
        name: pytest.approx(brute_force.sigma_clip(values, max_passes))
        for name, values in columns.items()
    }


@pytest.mark.parametrize("span", [2, 20])
def test_smoothing_across_block_boundaries(spark, span):
    values = pd.Series(np.exp(np.random.default_rng(0).normal(0, 3, 5_000)))
    rows = [("long", day, value) for day, value in values.items()] + [("short", 0, 7.0)]
    df = literal_table(spark, rows, "name string, day int, value double")
    df = smoothing.exponential_average(df, ["name"], "day", "value", span)
    df = smoothing.moving_averages(df, ["name"], "day", "value", [4, 6])
    *long_series_rows, short_series_row = collect_sorted_rows(
        df, "name", "day", "smoothed", "average_6"
    )

    expected_means = [
        np.mean(values[day - 5 : day + 1]) for day in range(5, len(values))
    ]
    assert [row[2] for row in long_series_rows] == pytest.approx(
        list(values.ewm(span=span, adjust=False).mean()), 1e-11
    )
    assert [row[3] for row in long_series_rows[:5]] == [None] * 5
    assert [row[3] for row in long_series_rows[5:]] == pytest.approx(
        expected_means, 1e-12
    )
    assert short_series_row == ("short", 0, 7.0, None)


@pytest.mark.parametrize(
    "links",
    [
        [("hot", f"n{number}") for number in range(30)]
        + [("n1", "hot"), ("n1", "hot"), ("n2", "n1")],
        [("a", "b"), ("b", "a"), ("c", "a"), ("d", "e")],
    ],
    ids=["hot node", "closed cycle"],
)
def test_page_rank(spark, links):
    edges_df = literal_table(spark, links, "source string, target string")
    result_rows = graphs.page_rank(edges_df, slice_links=7).collect()
    assert {row.node: row.score for row in result_rows} == pytest.approx(
        brute_force.page_rank(links), 1e-7
    )


def test_page_rank_iterations_do_not_broadcast(spark, monkeypatch):
    plans, original_checkpoint = [], graphs.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_and_record_plan)
    cycle_df = literal_table(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    assert [
        row.score for row in graphs.page_rank(cycle_df, tolerance=0.01).collect()
    ] == pytest.approx([0.5, 0.5])
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(joins, "SLICE_ROWS", 10)
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (7, 7),
        (900, 900),
    ]
    components_df = graphs.connected_components(
        literal_table(spark, edges * 2, "a int, b int")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 60)
    ] + [(node, 100) for node in range(101, 151)]


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    points_df = make_values_df(spark, [0.0] * 200 + [0.0, 1e-4, 2e-4, 1.0][:distinct])
    assignments = set(
        collect_sorted_rows(cluster(points_df, ["value"], 4), "value", "cluster_no")
    )
    assert (
        len(assignments)
        == len({cluster_no for _, cluster_no in assignments})
        == distinct
    )


def test_upsert_handles_out_of_order_replayed_and_overlapping_batches(spark, tmp_path):
    schema = "name string, version int, note string"
    table = KeyedTable(
        spark,
        str(tmp_path),
        versioned_layout(schema, ("name",), bucket_by=("name",)),
        2,
    )
    older_batch = [
        ("a", 1, "old"),
        ("a", 1, "old"),
        ("b", None, "only"),
        (None, 1, "nameless"),
    ]
    newer_batch = [("a", 2, None), ("c", 1, "new"), (None, None, "lowest")]

    for batch in (newer_batch, older_batch, older_batch + newer_batch):
        upsert_latest(table, literal_table(spark, batch, schema), ["version"])
    expected = [
        (None, 1, "nameless", 2),
        ("a", 2, None, 3),
        ("b", None, "only", 1),
        ("c", 1, "new", 1),
    ]
    assert collect_sorted_rows(read_current_rows(table)) == expected


def test_upsert_with_empty_partition_value_keeps_one_current_row(spark, tmp_path):
    schema = "kind string, name string, version int"
    layout = versioned_layout(
        schema, ("kind", "name"), partition_by=("kind",), bucket_by=("name",)
    )
    table = KeyedTable(spark, str(tmp_path), layout)
    for version in (1, 2):
        upsert_latest(
            table, literal_table(spark, [("", "a", version)], schema), ["version"]
        )
    assert collect_sorted_rows(read_current_rows(table), "name", "version") == [
        ("a", 2)
    ]
