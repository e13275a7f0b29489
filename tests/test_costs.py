"""Check that job I/O scales with the changed data rather than with table size."""

from contextlib import closing
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr

from bursalens.filings.quality import preview
from bursalens.operators.clipping import sigma_clip
from bursalens.prices import jobs, quality
from bursalens.sources import schemas
from bursalens.sources.literals import literal_table
from bursalens.streaming import companies, news, prices
from tests.meter import SparkEventLogger
from tests.samples import (
    article,
    articles,
    at,
    make_bar,
    bars,
    make_csv_bar,
    make_filing,
    make_filings_df,
    download_lines,
    make_refresh_requests_df,
)

TICKERS = [f"T{number}" for number in range(200)]
DAYS = [f"2024-{month:02}-{day:02}" for month in (1, 2) for day in range(1, 11)]
BUCKETS = 20


@pytest.fixture
def meter(spark, tmp_path_factory):
    with closing(
        SparkEventLogger(spark, tmp_path_factory.mktemp("events"))
    ) as event_logger:
        yield event_logger


@pytest.fixture(scope="module")
def history(spark):
    return bars(
        spark, *[make_bar(ticker, day, 5) for ticker in TICKERS for day in DAYS]
    )


def test_refresh_rewrites_one_bucket_once(spark, meter, history, tmp_path):
    jobs.run_rollups(
        spark, history, TICKERS, date(2024, 12, 31), str(tmp_path), buckets=BUCKETS
    )
    files_before = set(tmp_path.glob("interval=*/*/*.parquet"))
    meter.take()
    lines_df = download_lines(spark, {1: [make_csv_bar(DAYS[0], 6)]})
    jobs.run_refresh(
        spark,
        make_refresh_requests_df(spark, (1, "T7", "2025-01-01")),
        lines_df,
        str(tmp_path),
    )

    new_files = set(tmp_path.glob("interval=*/*/*.parquet")) - files_before
    rows_rewritten = sum(pq.read_metadata(path).num_rows for path in new_files)
    assert len({path.parent.name for path in new_files}) == 1
    assert (
        rows_rewritten
        <= meter.take()[1]
        <= rows_rewritten + 10
        < 2 * len(TICKERS) * len(DAYS) / BUCKETS
    )


def test_upsert_appends_new_bar_and_rewrites_one_monthly_bucket_for_correction(
    spark, meter, history, tmp_path
):
    jobs.run_bar_upsert(spark, history, str(tmp_path), BUCKETS)
    files_before = set(tmp_path.rglob("*.parquet"))
    meter.take()
    jobs.run_bar_upsert(
        spark, bars(spark, make_bar("T7", "2024-01-20", 6)), str(tmp_path)
    )
    assert files_before < set(tmp_path.rglob("*.parquet")) and meter.take()[1] < 5

    correction_df = bars(spark, make_bar("T7", DAYS[0], 6))
    jobs.run_bar_upsert(spark, correction_df, str(tmp_path))
    assert meter.take()[1] < len(TICKERS) * len(DAYS) / BUCKETS
    files_before = set(tmp_path.rglob("*.parquet"))
    jobs.run_bar_upsert(spark, correction_df, str(tmp_path))
    assert files_before == set(tmp_path.rglob("*.parquet"))


def test_upsert_scans_month_twice_for_correction_and_once_for_redelivery(
    spark, meter, history, tmp_path
):
    jobs.run_bar_upsert(spark, history, str(tmp_path))
    rows_per_month = len(TICKERS) * len(DAYS) / 2
    meter.take()
    for scan_count in (2, 1):
        jobs.run_bar_upsert(
            spark, bars(spark, make_bar("T7", DAYS[0], 6)), str(tmp_path)
        )
        assert meter.take()[0] < scan_count * rows_per_month + 50


def test_late_merge_rewrites_one_bucket_per_affected_period(
    spark, meter, history, tmp_path
):
    jobs.run_late_merge(spark, history, 0, str(tmp_path), buckets=BUCKETS)
    meter.take()
    jobs.run_late_merge(
        spark, bars(spark, make_bar("T7", DAYS[0], 6)), 1, str(tmp_path)
    )
    assert meter.take()[1] < 1.5 * len(TICKERS) * len(DAYS) / BUCKETS


def test_late_merge_scans_initial_load_four_times_and_affected_partitions_twice(
    spark, meter, history, tmp_path
):
    source = str(tmp_path / "bars")
    target = str(tmp_path / "rollups")
    row_count = len(TICKERS) * len(DAYS)
    history.write.parquet(source)
    meter.take()
    jobs.run_late_merge(spark, source, 0, target)
    assert meter.take()[0] < 4.5 * row_count

    jobs.run_late_merge(spark, bars(spark, make_bar("T7", DAYS[0], 6)), 1, target)
    # One month of daily rollups, plus two monthly rollups and one yearly rollup per ticker.
    affected_partition_rows = row_count / 2 + 3 * len(TICKERS)
    assert meter.take()[0] < 2 * affected_partition_rows + 50


def test_rollup_job_and_gap_detection_each_scan_bars_once(spark, meter, tmp_path):
    source, row_count = str(tmp_path / "bars"), 20_000
    intraday_df = bars(spark, make_bar("A", DAYS[0], 1)).withColumn(
        "volume", explode(expr(f"sequence(1L, {row_count})"))
    )
    intraday_df.write.parquet(source)
    meter.take()
    assert (
        jobs.run_rollups(
            spark, source, "A", date(2024, 12, 31), str(tmp_path / "store")
        )
        .first()
        .bars
        == row_count
    )
    assert row_count <= meter.take()[0] < row_count + 50
    quality.find_history_gaps(spark.read.parquet(source)).collect()
    assert row_count <= meter.take()[0] < row_count + 50


def test_preview_pushes_down_id_filter(spark, meter, tmp_path):
    make_filings_df(
        spark, *[make_filing(filing_id, Cash=1) for filing_id in range(3_000)]
    ).write.parquet(str(tmp_path), "append")
    preview_df = preview(spark.read.parquet(str(tmp_path)))
    meter.take()
    assert len(preview_df.collect()) == 10 and meter.take()[0] <= 1_000


def test_later_sigma_clip_iterations_read_only_tails(spark, meter):
    row_count = 1_000_000
    heavy_tailed_df = spark.range(row_count).selectExpr(
        f"tan((id + 0.5) / {row_count} * pi()) AS value"
    )
    iterations = sigma_clip(heavy_tailed_df, ["value"], "name").first().rounds
    assert iterations > 10 and meter.take()[0] < (4 + iterations / 10) * row_count


def rows_read_per_batch(meter, start_query, input_batches):
    read_counts = []
    for batch in input_batches:
        for source_dir, df in batch.items():
            df.coalesce(1).write.parquet(source_dir, "append")
        start_query().awaitTermination()
        read_counts.append(meter.take()[0])
    return read_counts


def test_news_price_join_reads_stay_bounded_as_history_grows(spark, meter, tmp_path):
    articles_dir, bars_dir, target = (
        str(tmp_path / name) for name in ("stories", "trades", "target")
    )
    input_batches = [
        {
            articles_dir: articles(spark, article(year, "AB: x", day=f"{year}-01-01")),
            bars_dir: bars(
                spark,
                *[make_bar(ticker, f"{year}-01-01", 1) for ticker in TICKERS],
                make_bar("AB.JK", "2010-01-01", 1),
            ),
        }
        for year in range(2010, 2020)
    ]
    start_query = partial(
        companies.start_news_with_prices, spark, articles_dir, bars_dir, target
    )
    read_counts = rows_read_per_batch(meter, start_query, input_batches)
    assert max(read_counts[2:]) <= read_counts[1]


def test_refresh_reads_stay_bounded_as_downloads_accumulate(spark, meter, tmp_path):
    requests_dir, lines_dir, target = (
        str(tmp_path / name) for name in ("asked", "lines", "target")
    )
    input_batches = [
        {
            requests_dir: make_refresh_requests_df(
                spark, (request_id, "A", "2025-01-01"), (0, "A", "2015-01-01")
            ).distinct(),
            lines_dir: download_lines(
                spark, {request_id: [make_csv_bar(DAYS[0], 1)] * 500}
            ),
        }
        for request_id in range(10)
    ]
    read_counts = rows_read_per_batch(
        meter,
        partial(prices.start_refreshes, spark, requests_dir, lines_dir, target),
        input_batches,
    )
    assert max(read_counts[2:]) <= read_counts[1] + 50


def test_summary_reads_stay_bounded_as_target_grows(spark, meter, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    payload_batches = [
        [(n, "{}", at(DAYS[0])) for n in [0, *range(start, start + 100)]]
        for start in range(0, 1_000, 100)
    ]
    input_batches = [
        {source: literal_table(spark, batch, schemas.NEWS_PAYLOADS)}
        for batch in payload_batches
    ]
    read_counts = rows_read_per_batch(
        meter, partial(news.start_summaries, spark, source, target), input_batches
    )
    assert (
        max(read_counts[2:]) <= read_counts[1]
        and spark.read.parquet(target).count() == 1_000
    )
