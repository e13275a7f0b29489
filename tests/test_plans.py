"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from bursalens.operators.joins import null_safe_join
from bursalens.plans import companies, filings, inputs, news, prices
from bursalens.prices import jobs, store
from bursalens.prices.rollups import roll_up
from bursalens.sources.locations import PARSE_PARTITIONS


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 2_000,
            "spark.sql.debug.maxToStringFields": 500,
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.price_period_changes,
        prices.price_history_gaps,
        prices.price_exponential_average,
        prices.ticker_market_correlation,
        filings.ratio_correlation_matrix,
        filings.profit_margin_histogram,
        filings.ratio_density_curves,
        news.news_summary_5w1h,
        companies.news_price_reaction,
        companies.monthly_prices_with_latest_filing,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, query):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        get_executed_plan(query(spark, data_dir)),
    )


def test_bar_scan_uses_date_filter_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(prices.monthly_top_movers(spark, data_dir))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(bar_time[^\]]*LessThan\(bar_time",
        plan,
    )
    assert (
        "ReadSchema: struct<ticker:string,bar_time:timestamp,close_price:double>"
        in plan
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query, costly",
    [
        (filings.low_cash_filings, "from_json("),
        (filings.entity_profit_trend, "from_json("),
        (filings.filings_schema_report, "from_json("),
        (news.news_payload_summaries, "from_json("),
        (news.news_summary_5w1h, "lower("),
        (prices.refresh_run_status, "from_csv("),
    ],
)
def test_costly_expressions_are_not_duplicated(
    spark, data_dir, configure, query, costly
):
    # Without a shuffle, each feed in a union is parsed in a separate plan branch.
    assert all(
        branch.count(costly) <= 1
        for branch in get_executed_plan(query(spark, data_dir)).split("FileScan")
    )
    configure({PARSE_PARTITIONS: 4})
    assert get_executed_plan(query(spark, data_dir)).count(costly) == 1


def test_headline_queries_prune_body_column(spark, data_dir):
    assert "konten" not in get_executed_plan(
        companies.company_overview(spark, data_dir)
    )


@pytest.mark.parametrize("broadcast_bytes", [10_000_000, -1])
def test_rollup_write_shuffles_twice_plus_once_for_ticker_list(
    spark, data_dir, tmp_path, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})

    def count_shuffles(tickers_df):
        rollups_df = roll_up(inputs.bars(spark, data_dir), tickers_df)
        return get_executed_plan(
            store.rollup_store(spark, str(tmp_path))._gathered(rollups_df)
        ).count("Exchange hash")

    assert count_shuffles(None) == 2
    assert count_shuffles(inputs.tickers(spark, data_dir)) == 3


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_in_null_safe_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], how
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_lookup_prunes_to_single_partition(spark, data_dir, tmp_path):
    bars_df = inputs.bars(spark, data_dir)
    tickers_df = inputs.tickers(spark, data_dir)
    jobs.run_rollups(spark, bars_df, tickers_df, inputs.AS_OF, str(tmp_path))
    plan = get_executed_plan(
        store.lookup_series(
            store.rollup_store(spark, str(tmp_path)), "abcde.jk", "Daily"
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= daily\)[^\]]*bucket#\d+ = \d", plan)
    assert "EqualTo(ticker,ABCDE.JK)" in plan
