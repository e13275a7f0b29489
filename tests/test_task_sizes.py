"""Check that per-task input is bounded to a fraction of the bars and that merges do not shuffle unchanged rows."""

from contextlib import closing

import pytest
from pyspark.sql.functions import expr, lit

from bursalens.plans import inputs
from bursalens.plans.catalog import discover_queries
from bursalens.prices import jobs, store
from bursalens.prices.bars import PRICE_COLUMNS
from bursalens.sources import tasks
from bursalens.sources.literals import literal_table
from bursalens.streaming import companies
from tests.meter import SparkEventLogger
from tests.samples import article, articles, at, make_csv_bar, collect_sorted_rows

TICKERS, DAYS, SHARES = 400, 90, 16
BARS = TICKERS * DAYS
# The date range spans three months of one year, adding three monthly rollups and one yearly rollup per ticker.
PERIODS = TICKERS * (DAYS + 3 + 1)
# Disable automatic broadcast joins to mimic query plans on large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Write synthetic input tables, including a single file of daily bars with late corrections in every month."""
    market_dir = tmp_path_factory.mktemp("market")
    initial_df = spark.range(BARS).selectExpr(
        "id", "timestamp'2024-06-01' AS fetched_at"
    )
    late_df = spark.range(0, BARS, 4_000).selectExpr(
        "id", "timestamp'2025-02-01' AS fetched_at"
    )
    initial_df.union(late_df).coalesce(1).selectExpr(
        f"concat('T', id % {TICKERS}) AS ticker",
        f"timestamp_seconds({at('2024-01-01').timestamp():.0f} + id div {TICKERS} * 86400) AS bar_time",
        *[f"1 + rand({seed}) AS {column}" for seed, column in enumerate(PRICE_COLUMNS)],
        f"if(id < {TICKERS}, 900L, 100L) AS volume",
        "fetched_at",
    ).write.parquet(inputs.path(market_dir, "price_bars"))
    rows_by_table = {
        "ticker_list": [(f"T{i}", at("2024-01-01")) for i in range(TICKERS)],
        "lookup_requests": [
            (1, "T1", "daily", at("2025-01-01")),
            (2, "U", "daily", at("2025-01-01")),
        ],
        "refresh_requests": [(i, f"T{i}", at("2025-01-01")) for i in range(20)],
        "download_lines": [(i, 1, make_csv_bar("2024-01-01", 1)) for i in range(20)],
    }
    for name, schema in inputs.TABLE_SCHEMAS.items():
        if name != "price_bars":
            literal_table(spark, rows_by_table.get(name, []), schema).write.parquet(
                inputs.path(market_dir, name)
            )
    return market_dir


@pytest.fixture
def run(spark, market, monkeypatch, tmp_path):
    """Run a named query with the bars sized as `SHARES` tasks; return its row count and task-end events."""
    source_bytes = sum(
        path.stat().st_size for path in market.glob("price_bars.parquet/*.parquet")
    )
    monkeypatch.setattr(tasks, "TASK_BYTES", source_bytes // SHARES + 1)

    def run_query(name):
        with closing(SparkEventLogger(spark, tmp_path)) as event_logger:
            return (
                len(discover_queries()[name](spark, str(market)).collect()),
                event_logger.ended_tasks(),
            )

    return run_query


def count_shuffled_rows(task_events):
    return sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_events
    )


def max_agg_or_sort_input_rows(task_events):
    """Return the largest input row count of any task that aggregates or sorts."""
    agg_or_sort_metric_names = {"peak memory", "number of sort fallback tasks"}
    task_metrics = [
        task["Task Metrics"]
        for task in task_events
        if any(
            accumulator["Name"] in agg_or_sort_metric_names
            and int(accumulator["Update"]) > 0
            for accumulator in task["Task Info"]["Accumulables"]
        )
    ]
    return max(
        metrics["Input Metrics"]["Records Read"]
        + metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def test_task_count_scales_with_source_size(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_BYTES", 8_000)
    assert [
        tasks.estimate_task_count(spark.range(row_count))
        for row_count in (1_000, 10_000, 100_000)
    ] == [None, 16, 128]
    assert (
        tasks.estimate_task_count(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
        )
        is None
    )


def test_initial_load_and_late_merge_shuffle_each_day_once(run, configure):
    configure(NO_BROADCAST_CONF)
    row_count, task_events = run("price_rollup_late_merge")
    assert row_count == PERIODS and count_shuffled_rows(task_events) < 1.5 * BARS


def test_period_changes_task_size_is_bounded(run):
    row_count, task_events = run("price_period_changes")
    assert row_count == PERIODS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_company_overview_task_size_is_bounded(run):
    row_count, task_events = run("company_overview")
    assert row_count == TICKERS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_refresh_does_not_shuffle_unchanged_series(run, configure):
    configure(NO_BROADCAST_CONF)
    row_count, task_events = run("refresh_tickers_job")
    assert (
        row_count == PERIODS - 20 * (DAYS + 1)
        and count_shuffled_rows(task_events) < 2.5 * BARS
    )


def test_daily_rollup_task_size_is_bounded(run):
    row_count, task_events = run("price_rollup_daily")
    assert row_count == BARS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_streaming_rollup_task_size_is_bounded(run):
    row_count, task_events = run("stream_price_rollups")
    assert row_count == PERIODS and max_agg_or_sort_input_rows(task_events) < BARS / 5


@pytest.mark.parametrize("small_splits", [False, True])
def test_news_bar_join_task_size_is_bounded(
    spark, market, configure, monkeypatch, tmp_path, small_splits
):
    news_path, bars_path, target = (
        str(tmp_path / name) for name in ("stories", "trades", "target")
    )
    articles(spark, article(1, "AB: x", day="2024-01-02")).write.parquet(news_path)
    inputs.bars(spark, market).replace("T7", "AB.JK").repartition(SHARES).write.parquet(
        bars_path
    )
    monkeypatch.setattr(
        tasks,
        "TASK_BYTES",
        max(path.stat().st_size for path in tmp_path.glob("trades/*.parquet")),
    )
    # By default, AQE coalesces shuffle partitions under 1 MB, which includes these tiny test partitions.
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": tasks.TASK_BYTES
            // 8,
        }
    )
    if small_splits:
        configure({"spark.sql.files.maxPartitionBytes": tasks.TASK_BYTES})
    with closing(SparkEventLogger(spark, tmp_path)) as event_logger:
        companies.start_news_with_prices(
            spark, news_path, bars_path, target
        ).awaitTermination()
        task_events = event_logger.ended_tasks()
    assert collect_sorted_rows(
        companies.read_news_with_prices(spark, target), "article_id", "bars"
    ) == [(1, 1)]
    assert max_agg_or_sort_input_rows(task_events) < BARS / 5
    # One shuffle to aggregate and one to write, plus an initial repartition if input splits are large.
    # Days without news are filtered out before the join.
    assert count_shuffled_rows(task_events) < (2.2 if small_splits else 3.2) * BARS


def test_adjusted_rollups_task_size_is_bounded(run):
    row_count, task_events = run("split_adjusted_rollups")
    assert row_count == PERIODS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_rerun_does_not_shuffle_replaced_series(run, configure):
    configure(NO_BROADCAST_CONF)
    row_count, task_events = run("price_rerun_replace_by_key")
    assert row_count == PERIODS and count_shuffled_rows(task_events) < 4.5 * BARS
    assert (
        sum(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in task_events
        )
        < 2.8 * PERIODS
    )


def test_series_export_task_size_is_bounded(run):
    row_count, task_events = run("lookup_all_tickers")
    assert row_count == TICKERS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_lookup_and_store_build_task_size_is_bounded(run):
    row_count, task_events = run("lookup_ticker_interval")
    assert row_count == DAYS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_chart_series_and_store_build_task_size_is_bounded(run):
    row_count, task_events = run("price_chart_series")
    assert (
        row_count == 3 * TICKERS and max_agg_or_sort_input_rows(task_events) < BARS / 5
    )


def test_store_write_task_size_is_bounded(run):
    row_count, task_events = run("price_rollup_job")
    assert row_count == PERIODS and max_agg_or_sort_input_rows(task_events) < BARS / 5
    assert count_shuffled_rows(task_events) < 2.5 * BARS


def test_ticker_list_and_store_build_task_size_is_bounded(run):
    row_count, task_events = run("stored_tickers")
    assert row_count == TICKERS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_unanswered_lookups_and_store_build_task_size_is_bounded(run):
    row_count, task_events = run("unanswered_lookups")
    assert row_count == 1 and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_exponential_average_task_size_is_bounded(run):
    row_count, task_events = run("price_exponential_average")
    assert row_count == BARS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_corrections_do_not_shuffle_unchanged_bars(run, configure):
    configure(NO_BROADCAST_CONF)
    row_count, task_events = run("price_bars_upsert_latest")
    assert row_count == BARS and count_shuffled_rows(task_events) < 4.5 * BARS


def test_unusual_volume_days_task_size_is_bounded(run):
    row_count, task_events = run("unusual_volume_days")
    assert row_count == TICKERS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_upsert_shuffles_each_bar_and_its_hash_once(run, configure):
    configure(NO_BROADCAST_CONF)
    row_count, task_events = run("price_bars_upsert_latest")
    assert row_count == BARS and count_shuffled_rows(task_events) < 2.2 * BARS


def test_upsert_too_large_to_broadcast_does_not_shuffle_target(
    spark, market, configure, monkeypatch, tmp_path
):
    configure(NO_BROADCAST_CONF)
    initial_df = inputs.bars(spark, market).filter("fetched_at < '2025-01-01'")
    target = str(tmp_path / "bars")
    jobs.run_bar_upsert(spark, initial_df, target)
    corrections_df = initial_df.filter("ticker = 'T7'").withColumn(
        "volume", lit(1_000).cast("bigint")
    )
    monkeypatch.setattr(tasks, "TASK_BYTES", 1_000)
    monkeypatch.setattr(tasks, "small_scans", lambda session: session)
    with closing(SparkEventLogger(spark, tmp_path)) as event_logger:
        current_df = jobs.run_bar_upsert(spark, corrections_df, target)
        assert count_shuffled_rows(event_logger.ended_tasks()) < BARS / 5
    counts_df = current_df.groupBy(expr("volume = 1000"), "versions").count()
    assert collect_sorted_rows(counts_df) == [(False, 1, BARS - DAYS), (True, 2, DAYS)]


@pytest.fixture
def ask(spark, market, monkeypatch, tmp_path):
    """Query a prebuilt rollup store sized as `SHARES` tasks; return the row count and task-end events."""
    target = str(tmp_path / "store")
    jobs.run_rollups(
        spark,
        inputs.bars(spark, market),
        inputs.tickers(spark, market),
        inputs.AS_OF,
        target,
    )
    rollup_table = store.rollup_store(spark, target)
    monkeypatch.setattr(
        tasks,
        "TASK_BYTES",
        tasks.estimate_source_bytes(rollup_table.read()) // SHARES + 1,
    )

    def query_store(query, *args):
        with closing(SparkEventLogger(spark, tmp_path)) as event_logger:
            return len(query(rollup_table, *args).collect()), event_logger.ended_tasks()

    return query_store


@pytest.mark.parametrize("asked", [10, TICKERS])
def test_lookups_shuffle_only_requested_series_with_bounded_task_size(
    spark, ask, configure, asked
):
    configure(NO_BROADCAST_CONF)
    requests = [(i, f"t{i}", "daily", at("2025-01-01")) for i in range(asked)]
    row_count, task_events = ask(
        store.answer_lookups,
        literal_table(spark, requests, inputs.TABLE_SCHEMAS["lookup_requests"]),
    )
    assert (
        row_count == asked * DAYS
        and count_shuffled_rows(task_events) < row_count + BARS / 10
    )
    assert max_agg_or_sort_input_rows(task_events) < BARS / 5


def test_chart_point_numbering_task_size_is_bounded(ask):
    row_count, task_events = ask(store.chart_series, "daily")
    assert row_count == BARS and max_agg_or_sort_input_rows(task_events) < BARS / 5


def count_sorts(task):
    return sum(
        accumulator["Name"] == "sort time"
        for accumulator in task["Task Info"]["Accumulables"]
    )


def writes_series(task):
    """Return whether the task writes rollup series rather than the run report, which has only one row per ticker."""
    return task["Task Metrics"]["Output Metrics"]["Records Written"] > TICKERS


def test_rollups_for_large_ticker_list_sort_only_on_write(run, configure):
    configure(NO_BROADCAST_CONF)
    row_count, task_events = run("price_rollup_job")
    assert row_count == PERIODS and {
        count_sorts(task) for task in task_events if writes_series(task)
    } == {1}
    assert (
        max_agg_or_sort_input_rows(task_events) < BARS / 5
        and count_shuffled_rows(task_events) < 2.5 * BARS
    )


def test_reporting_and_listing_many_tickers_does_not_sort(run, configure):
    configure(NO_BROADCAST_CONF)
    row_count, task_events = run("stored_tickers")
    assert row_count == TICKERS and {
        count_sorts(task) for task in task_events if not writes_series(task)
    } == {0}


def test_unanswered_lookups_does_not_sort_requests(spark, ask, configure):
    configure(NO_BROADCAST_CONF)
    requests_df = spark.range(BARS).selectExpr(
        "id AS lookup_id",
        f"concat('t', id % {2 * TICKERS}) AS ticker",
        "if(id = 1, 'hourly', 'daily') AS interval_name",
    )
    row_count, task_events = ask(store.unanswered_lookups, requests_df)
    assert row_count == BARS / 2 + 1 and {
        count_sorts(task) for task in task_events
    } == {0}
