import json
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import explode, expr, lit, lower, unix_seconds, year

from bursalens.prices import daily, documents, downloads, jobs, quality, store, trends
from bursalens.prices.bars import PRICE_COLUMNS, normalize_bars, filter_trailing_years
from bursalens.prices.rollups import ROLLUP_COLUMNS, roll_up
from bursalens.sources.checksums import checksum
from bursalens.sources.locations import Location
from tests.samples import (
    at,
    make_bar,
    bars,
    make_csv_bar,
    download_lines,
    make_refresh_requests_df,
    collect_sorted_rows,
)

AS_OF = date(2024, 12, 31)


@pytest.fixture
def history(spark):
    return bars(
        spark,
        make_bar("AAAA.JK", "2023-12-29", 105, 1000, open=100, high=110, low=90),
        make_bar("AAAA.JK", "2024-01-31", 115, 2000, open=110, high=120, low=100),
        make_bar("aaaa.jk", "2024-02-01", 125, 3000, open=120, high=130, low=110),
        make_bar("AAAA.JK", "2024-02-02", math.nan, 7000, open=160, high=170, low=150),
        make_bar("BBBB.JK", "2020-06-01", None, None),
    )


def read_yearly_closes(spark, target):
    yearly_df = store.rollup_store(spark, str(target)).find(interval=lit("yearly"))
    return collect_sorted_rows(
        yearly_df, "ticker", year("period"), "Avg_Close", "request_id"
    )


def test_rollups_average_over_bars_and_skip_missing_values(history):
    rollups = {row[:3]: row[3:] for row in collect_sorted_rows(roll_up(history))}
    assert len(rollups) == 4 + 3 + 2 + 3
    assert rollups["AAAA.JK", "monthly", date(2024, 2, 1)] == (
        140,
        125,
        150,
        130,
        5000,
        2,
    )
    assert rollups["AAAA.JK", "yearly", date(2024, 1, 1)] == (
        130,
        120,
        140,
        120,
        4000,
        3,
    )
    assert rollups["BBBB.JK", "daily", date(2020, 6, 1)] == (
        None,
        None,
        None,
        None,
        None,
        1,
    )


def test_max_bigint_volumes_do_not_overflow(spark):
    max_volume_df = bars(spark, *[make_bar("A", "2024-01-02", 1, 2**63 - 1)] * 2)
    assert roll_up(max_volume_df, interval="daily").first().Avg_Volume == 2.0**63


def test_trailing_years_filter_includes_both_boundary_dates(spark):
    timestamps = [
        "2019-12-30 23:59:59",
        "2019-12-31",
        "2024-12-31 23:59:59",
        "2025-01-01",
    ]
    boundary_df = bars(
        spark,
        *[
            make_bar("A", timestamp, index)
            for index, timestamp in enumerate(timestamps)
        ],
    )
    assert collect_sorted_rows(
        filter_trailing_years(boundary_df, AS_OF), "close_price"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_rollup_job_reports_ticker_status_and_supports_lookups(
    spark, history, tmp_path, file_format
):
    source = Location(str(tmp_path / "bars"), file_format, {"header": "true"})
    history.write.save(source.path, source.format, header=True)
    tickers = ["aaaa.jk", "AAAA.JK", "AAAA.JK ", "NONE.JK"]
    report_df = jobs.run_rollups(spark, source, tickers, AS_OF, str(tmp_path / "store"))
    assert collect_sorted_rows(report_df) == [
        ("AAAA.JK", 4, "ok"),
        ("AAAA.JK ", 0, "empty"),
        ("NONE.JK", 0, "empty"),
    ]

    rollup_table = store.rollup_store(spark, str(tmp_path / "store"))
    assert store.lookup_series(rollup_table, "aaaa.jk", "MONTHLY").count() == 3
    assert store.lookup_series(rollup_table, "BBBB.JK", "daily").count() == 0
    assert store.lookup_series(rollup_table, "AAAA.JK", "weekly").count() == 0


def test_later_run_drops_expired_periods_but_keeps_tickers_without_bars(
    spark, history, tmp_path
):
    for as_of in (AS_OF, date(2028, 12, 31)):
        jobs.run_rollups(
            spark, history, ["AAAA.JK", "BBBB.JK"], as_of, str(tmp_path), buckets=1
        )
    assert read_yearly_closes(spark, tmp_path) == [
        ("AAAA.JK", 2024, 120, None),
        ("BBBB.JK", 2020, None, None),
    ]


def test_documents_are_overwritten_and_round_trip_through_json(
    spark, history, tmp_path
):
    for _ in range(2):
        documents_df = jobs.run_documents(
            spark, history, ["AAAA.JK", "BBBB.JK"], AS_OF, str(tmp_path / "store")
        )
    assert documents_df.count() == 6
    yearly_document = documents_df.filter(
        "ticker = 'AAAA.JK' AND `interval` = 'yearly'"
    ).first()
    assert [entry.period for entry in yearly_document.data] == [
        datetime(2023, 1, 1),
        datetime(2024, 1, 1),
    ]

    documents.export_json(documents_df, str(tmp_path / "export"))
    for part_file in (tmp_path / "export").glob("*.json"):
        for document in map(json.loads, part_file.read_text().splitlines()):
            date_fields = document["data"][0].keys() & {"Date", "Month", "Year"}
            assert date_fields == {documents.DATE_FIELDS[document["interval"]]}
    entries_df = documents.explode_documents(
        documents.read_json(spark, str(tmp_path / "export"))
    )
    assert collect_sorted_rows(entries_df, *ROLLUP_COLUMNS) == collect_sorted_rows(
        roll_up(history), *ROLLUP_COLUMNS
    )


def test_parses_valid_lines_and_flags_malformed_lines(spark):
    valid_timestamp = "2024-01-31 00:00:00+07:00"
    valid_lines = [
        f"{valid_timestamp},1,2.5,-3,4,-5",
        "2024-01-30 17:00:00+00:00,,,,,",
        "2024-01-29 21:30:00-19:30,1,1,1,1,0",
    ]
    # Synthetic lines, deliberately malformed.
    invalid_fields = [
        "1,2,3,4",
        "1,2,3,4,5,6",
        "1e3,2,3,4,5",
        ".5,2,3,4,5",
        '"1",2,3,4,5',
        " 1,2,3,4,5",
    ]
    invalid_fields += [
        "NaN,2,3,4,5",
        "1,2,3,4,5.0",
        f"1,2,3,4,{2**63}",
        "1,2,3,4,5\n",
        "1,2,3,4,5\r",
    ]
    invalid_timestamps = [
        "2024-02-30 00:00:00+07:00",
        "2024-01-31 24:00:00+07:00",
        "2024-01-31 00:00:00",
        "2024-01-31",
    ]
    malformed_lines = ["", "<html>", downloads.HEADER.lower()]
    malformed_lines += [f"{valid_timestamp},{fields}" for fields in invalid_fields] + [
        f"{timestamp},1,2,3,4,5" for timestamp in invalid_timestamps
    ]

    parsed_df = downloads.parse_lines(
        download_lines(spark, {1: [downloads.HEADER, *valid_lines, *malformed_lines]})
    )
    columns = [
        "line_no",
        "is_good",
        unix_seconds("bar_time"),
        *downloads.BAR_FIELDS[1:],
    ]
    expected_prefix = (True, at("2024-01-31").timestamp(), date(2024, 1, 31))
    assert [row[1:] for row in collect_sorted_rows(parsed_df, *columns)] == [
        (*expected_prefix, 1, 2.5, -3, 4, -5),
        (*expected_prefix, None, None, None, None, None),
        (*expected_prefix, 1, 1, 1, 1, 0),
        *[(False, *[None] * 7)] * len(malformed_lines),
    ]


def test_refresh_uses_latest_valid_download_per_ticker(spark, history, tmp_path):
    jobs.run_rollups(
        spark, history, ["AAAA.JK", "BBBB.JK"], AS_OF, str(tmp_path), buckets=1
    )
    requests_df = make_refresh_requests_df(
        spark,
        (1, "aaaa.jk", "2025-01-01"),
        (2, "AAAA.JK", "2025-01-01"),
        (3, "AAAA.JK", "2025-01-02"),
        (4, "BBBB.JK", "2025-01-02"),
        (5, "CCCC.JK", "2025-01-02"),
    )
    lines_by_request = {
        1: [make_csv_bar("2021-01-04", 1)],
        2: [
            downloads.HEADER,
            make_csv_bar("2010-01-04", 2),
            make_csv_bar("2010-01-04", 4),
        ],
        3: [make_csv_bar("2022-01-04", 9), ""],
        4: [downloads.HEADER],
        5: [make_csv_bar("2024-01-04", 5)],
        6: [make_csv_bar("2024-01-04", 6)],
    }
    lines_df = download_lines(spark, lines_by_request)
    expected = [
        ("AAAA.JK", 2010, 3, 2),
        ("BBBB.JK", 2020, None, None),
        ("CCCC.JK", 2024, 5, 5),
    ]

    jobs.run_refresh(spark, requests_df, lines_df, str(tmp_path), tickers="aaaa.jk")
    assert read_yearly_closes(spark, tmp_path) == expected[:2]
    status_df = jobs.run_refresh(spark, requests_df, lines_df, str(tmp_path))
    assert read_yearly_closes(spark, tmp_path) == expected
    assert [row[-1] for row in collect_sorted_rows(status_df)] == [
        "ok",
        "ok",
        "error",
        "empty",
        "ok",
    ]


def test_refresh_recovers_from_partial_initial_write(spark, tmp_path):
    requests_df = make_refresh_requests_df(spark, (1, "A", "2025-01-01"))
    lines_df = download_lines(spark, {1: [make_csv_bar("2024-01-04", 1)]})
    jobs.run_refresh(spark, requests_df, lines_df, str(tmp_path))
    for part_file in (tmp_path / "interval=daily").rglob("*.parquet"):
        part_file.unlink()

    jobs.run_refresh(spark, requests_df, lines_df, str(tmp_path))
    assert store.rollup_store(spark, str(tmp_path)).read().count() == 3


def test_bar_upsert_replaces_entire_row(spark, tmp_path):
    initial_df = bars(spark, *[make_bar("A", "2024-01-02", 1, 10, "2024-01-03")] * 2)
    tied_updates_df = bars(
        spark,
        make_bar("a", "2024-01-02", math.nan, volume=5),
        make_bar("A", "2024-01-02", 9, volume=None),
    )
    for batch_df in (initial_df, tied_updates_df, tied_updates_df):
        current_df = jobs.run_bar_upsert(spark, batch_df, str(tmp_path))
    assert collect_sorted_rows(
        current_df, "ticker", "close_price", "volume", "versions"
    ) == [("A", None, 5, 4)]


def test_bar_upsert_updates_null_key_rows_and_preserves_redelivered_bars(
    spark, tmp_path
):
    def make_null_key_bars(close):
        return [
            make_bar(None, "2024-01-02", close),
            ("A", None, *make_bar("A", "2024-01-02", close)[2:]),
        ]

    redelivered_bars = [
        *[make_bar("B", "2024-01-02", 5)] * 2,
        make_bar("B", "2024-02-02", 6),
    ]
    for batch in (
        [*make_null_key_bars(1), *redelivered_bars],
        [],
        [*make_null_key_bars(2), *redelivered_bars, make_bar("C", "2024-01-02", None)],
    ):
        current_df = jobs.run_bar_upsert(spark, bars(spark, *batch), str(tmp_path))
    expected = [(None, 2, 2), ("A", 2, 2), ("B", 5, 2), ("B", 6, 1), ("C", None, 1)]
    assert (
        collect_sorted_rows(current_df, "ticker", "close_price", "versions") == expected
    )


def test_late_merge_is_idempotent(spark, history, tmp_path):
    late_df = bars(
        spark,
        make_bar("AAAA.JK", "2023-01-05", 95),
        make_bar("BBBB.JK", "2020-06-01", 7),
        make_bar("C", "2024-01-05", 1),
    )
    for batch_no, batch_df in [(0, history), (1, late_df), (0, history), (1, late_df)]:
        rollups_df = jobs.run_late_merge(spark, batch_df, batch_no, str(tmp_path))
    yearly_df = rollups_df.filter("`interval` = 'yearly'")
    assert collect_sorted_rows(
        yearly_df, "ticker", year("period"), "Avg_Close", "bars", "outcome"
    ) == [
        ("AAAA.JK", 2023, 100, 2, "updated"),
        ("AAAA.JK", 2024, 120, 3, "unchanged"),
        ("BBBB.JK", 2020, 7, 2, "updated"),
        ("C", 2024, 1, 1, "inserted"),
    ]


def test_late_merge_accepts_out_of_order_batches_and_rejects_conflicting_batch_number(
    spark, tmp_path
):
    jobs.run_late_merge(
        spark, bars(spark, make_bar("A", "2024-01-03", 30)), 2, str(tmp_path)
    )
    with pytest.raises(ValueError, match="other rows"):
        jobs.run_late_merge(
            spark,
            bars(spark, make_bar("A", "2024-01-03", 30, open=1)),
            2,
            str(tmp_path),
        )
    rollups_df = jobs.run_late_merge(
        spark, bars(spark, make_bar("A", "2024-01-02", 10)), 1, str(tmp_path)
    )
    assert (
        collect_sorted_rows(
            rollups_df.filter("`interval` != 'daily'"), "bars", "Avg_Close"
        )
        == [(2, 20)] * 2
    )


def test_late_merge_aggregates_nulls_and_duplicates_with_stable_batch_markers(
    spark, tmp_path
):
    valid_bar = make_bar("A", "2024-01-02", 10)
    edge_case_bars = [
        valid_bar,
        valid_bar,
        make_bar(None, "2024-01-02", 3),
        make_bar("a", "2024-02-01", math.nan),
        ("A", None, *valid_bar[2:]),
    ]
    batches = [
        [],
        [
            *edge_case_bars,
            make_bar("B", "2024-01-02", 1),
            make_bar("B", "2024-01-03", 1),
        ],
        edge_case_bars,
        [],
    ]
    for batch_no, batch in enumerate(batches):
        merged_df = jobs.run_late_merge(
            spark, bars(spark, *batch), batch_no, str(tmp_path)
        )
    assert collect_sorted_rows(merged_df.drop("outcome")) == collect_sorted_rows(
        roll_up(bars(spark, *batches[1], *edge_case_bars))
    )

    # Existing batch markers must stay valid. They hold the period count and a checksum that includes each bar three times (day, month, year).
    period_count = roll_up(bars(spark, *edge_case_bars)).count()
    bars_checksum = (
        normalize_bars(bars(spark, *edge_case_bars))
        .agg(checksum("ticker", "bar_time", *PRICE_COLUMNS, "volume"))
        .first()
        .checksum
    )
    assert (tmp_path / f"_batches/merge-2/{period_count}_{3 * bars_checksum}").exists()
    assert (tmp_path / "_batches/merge-3/0_None").exists()


@pytest.mark.parametrize("price", [50.1, 123.45])
def test_constant_price_shows_no_change_regardless_of_bars_per_period(spark, price):
    days = [
        f"2024-{month:02}-{day:02}"
        for month in range(1, 13)
        for day in range(1, month + 1)
    ]
    constant_bars = [
        make_bar("FLAT", day, price)
        for index, day in enumerate(days)
        for _ in range(1 + index % 11)
    ]
    bars_df = bars(
        spark,
        *constant_bars,
        *[make_bar("UP", day, 1 + index**2) for index, day in enumerate(days)],
    )

    assert (
        daily.market_correlation(bars_df).filter("ticker = 'FLAT'").first().correlation
        is None
    )
    assert trends.trend_forecast(roll_up(bars_df, "FLAT")).first().slope == 0
    assert trends.top_movers(roll_up(bars_df, "FLAT", "monthly")).isEmpty()


def test_gaps_count_trading_days_only(spark):
    market_bars = [
        make_bar("M", f"2024-01-{day:02}", None) for day in (2, 3, 4, 8, 9, 10, 11)
    ]
    sparse_bars = [make_bar("P", f"2024-01-{day:02}", 1) for day in (3, 9, 9, 10)]
    gaps_df = quality.find_history_gaps(bars(spark, *market_bars, *sparse_bars))
    assert collect_sorted_rows(gaps_df) == [
        ("P", date(2024, 1, 4), date(2024, 1, 8), 2)
    ]


def test_finds_gaps_across_block_boundaries(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(330)]
    gap_ranges = [(1, 1), (3, 3), (63, 63), (128, 128), (190, 260), (320, 328)]
    observed_days = [
        day
        for n, day in enumerate(days)
        if not any(first <= n <= last for first, last in gap_ranges)
    ]
    rows = [make_bar("M", str(day), 1) for day in days] + [
        make_bar("P", str(day), 1) for day in observed_days
    ]
    expected = [
        ("P", days[first], days[last], last - first + 1) for first, last in gap_ranges
    ]
    assert (
        collect_sorted_rows(quality.find_history_gaps(bars(spark, *rows))) == expected
    )


def test_audit_treats_nan_as_missing_rather_than_invalid(spark):
    bars_df = bars(
        spark,
        make_bar("A", "2024-01-02", 5, fetched="2024-01-03", low=math.nan),
        make_bar("A", "2024-01-02", 5, fetched="2024-01-03 00:00:00.000001", low=6),
    )
    assert collect_sorted_rows(
        quality.audit_bars(bars_df), "bars", "repeated", *quality.FAULT_CONDITIONS
    ) == [(2, 1, 1, 1, 1)]


def test_constant_price_has_null_correlation_and_zero_slope(spark):
    days = ["2024-01-02", "2024-02-02", "2024-03-04", "2024-05-02"]
    rising_bars = [
        make_bar("UP", day, price) for day, price in zip(days, (1, 2, 4, 16))
    ]
    invalid_bars = [
        make_bar("UP", days[0], price) for price in (0, -1, math.inf, math.nan)
    ]
    constant_bars = [make_bar("FLAT", day, 0.1) for day in days]

    correlation_df = daily.market_correlation(
        bars(spark, *rising_bars, *invalid_bars, *constant_bars)
    )
    assert collect_sorted_rows(correlation_df) == [
        ("FLAT", 3, None, 0),
        ("UP", 3, pytest.approx(1), pytest.approx(2)),
    ]
    forecast_df = trends.trend_forecast(
        roll_up(bars(spark, *rising_bars, *constant_bars))
    )
    assert collect_sorted_rows(forecast_df, "ticker", "slope", "forecast") == [
        ("FLAT", 0, pytest.approx(0.1)),
        ("UP", pytest.approx(math.log(2)), pytest.approx(32)),
    ]


def test_active_ticker_estimate_ignores_case_duplicates_and_partitioning(spark):
    template_df = bars(
        spark, make_bar("", "2024-01-02", 1), make_bar("", "2024-01-03", 1, volume=None)
    )
    bars_df = template_df.withColumn(
        "ticker", explode(expr("transform(sequence(1, 60000), n -> 'T' || n)"))
    )
    duplicated_df = bars_df.union(
        bars_df.withColumn("ticker", lower("ticker"))
    ).repartition(5)

    estimates, estimates_with_duplicates = (
        collect_sorted_rows(quality.estimate_active_tickers(df), "tickers")
        for df in (bars_df, duplicated_df)
    )
    assert (
        estimates == estimates_with_duplicates == [(pytest.approx(60_000, 0.05),)] * 3
    )
