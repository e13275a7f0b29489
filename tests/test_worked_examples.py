"""Check analyses against hand-calculated results, covering ties, nulls and boundary values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pytest import approx

from bursalens.companies import fundamentals, sectors
from bursalens.filings import entities, quality
from bursalens.filings.cleaning import clean_filings, typed_filings
from bursalens.filings.indicators import enrich
from bursalens.filings.quarters import quarterly_flows
from bursalens.filings.restatements import restatement_history
from bursalens.news import coverage, summary
from bursalens.news.articles import union_feeds
from bursalens.prices import daily, downloads, jobs, serving, store, trends
from bursalens.prices.adjustments import compute_adjusted_rollups
from bursalens.prices.candles import build_candles
from bursalens.prices.rollups import roll_up
from bursalens.sources import schemas
from bursalens.sources.literals import literal_table
from tests import samples
from tests.samples import (
    article,
    articles,
    at,
    make_bar,
    bars,
    make_csv_bar,
    make_filing,
    make_filings_df,
    collect_sorted_rows,
)


def make_january_bars(ticker, closes):
    return [
        make_bar(ticker, f"2024-01-{day:02}", close)
        for day, close in enumerate(closes, 1)
    ]


def make_lookup_requests_df(spark, *requests):
    rows = [
        (lookup_id, *request, at("2025-01-01"))
        for lookup_id, request in enumerate(requests)
    ]
    return literal_table(spark, rows, schemas.LOOKUP_REQUESTS)


def test_download_drift(spark):
    closes = {"01": 100.05, "02": 50, "03": 7, "04": 0, "05": 9}
    lines = {
        1: [
            *[make_csv_bar(f"2024-01-{day}", close) for day, close in closes.items()],
            "bad",
        ],
        2: ["bad"],
    }
    lines[9] = [make_csv_bar("2024-01-01", 1)]
    requests_df = samples.make_refresh_requests_df(
        spark, (1, "a", "2025-01-01"), (2, "A", "2025-01-01")
    )
    daily_df = downloads.aggregate_downloads_by_day(
        samples.download_lines(spark, lines)
    )
    drift_df = downloads.detect_price_drift(
        requests_df,
        daily_df,
        bars(spark, *make_january_bars("A", [100, 100, None, 100])),
    )
    assert collect_sorted_rows(drift_df) == [
        (1, "A", 4, 2, 1, approx(0.75025)),
        (9, None, 1, 1, 0, None),
    ]


def test_unanswered_lookups(spark, tmp_path):
    jobs.run_rollups(
        spark,
        bars(spark, *make_january_bars("A", [None])),
        ["A", "B"],
        date(2024, 12, 31),
        str(tmp_path),
    )
    requests_df = make_lookup_requests_df(
        spark, ("a", "DAILY"), ("A ", "daily"), ("a", "daily "), ("b", "weekly")
    )
    assert collect_sorted_rows(
        store.unanswered_lookups(store.open_store(spark, str(tmp_path)), requests_df)
    ) == [
        (1, "A ", "daily", "unknown_ticker"),
        (2, "A", "daily ", "unknown_interval"),
        (3, "B", "weekly", "unknown_ticker"),
    ]


def test_serving_from_documents(spark, tmp_path):
    store_dir = tmp_path / "store"
    export_dir = str(tmp_path / "exports")
    jobs.run_documents(
        spark,
        bars(spark, *make_january_bars("A", [2, None, 4])),
        "A",
        date(2024, 12, 31),
        str(store_dir),
    )
    paths_before = set(store_dir.rglob("*"))
    requests_df = make_lookup_requests_df(
        spark, ("a", "Daily"), ("A", "daily"), ("a", "Weekly"), ("b%s", "daily")
    )
    responses_df = serving.run_serving(spark, str(store_dir), requests_df, export_dir)

    assert collect_sorted_rows(
        responses_df, "lookup_id", "status", "message", "data.Avg_Close", "entries"
    ) == [
        (0, "success", None, [2, None, 4], 3),
        (1, "success", None, [2, None, 4], 3),
        (2, "error", "Data tidak ditemukan untuk a (Weekly)", [], 0),
        (3, "error", "Data tidak ditemukan untuk b%s (daily)", [], 0),
    ]
    tickers_df, series_df, chart_lines_df = (
        spark.read.parquet(f"{export_dir}/{name}")
        for name in ("tickers", "series", "chart_lines")
    )
    assert collect_sorted_rows(tickers_df) == [("A",)]
    assert collect_sorted_rows(series_df, "data.period", "entries") == [
        ([date(2024, 1, day) for day in (1, 2, 3)], 3)
    ]
    assert collect_sorted_rows(chart_lines_df) == [("A", date(2024, 1, 1), 1, 3, 3)]
    assert set(store_dir.rglob("*")) == paths_before


def test_top_movers(spark):
    closes = {
        "B": (10, 20),
        "A": (1, 2),
        "C": (4, 5),
        "D": (8, 2),
        "E": (2, 1),
        "FLAT": (3, 3),
        "ZERO": (5, 0),
    }
    rows = [
        make_bar(ticker, f"2024-0{month}-10", close)
        for ticker, monthly_closes in closes.items()
        for month, close in enumerate(monthly_closes, 1)
    ]
    gap_rows = [make_bar("GAP", "2023-12-10", 1), make_bar("GAP", "2024-02-10", 99)]
    movers_df = trends.top_movers(roll_up(bars(spark, *rows, *gap_rows)), places=2)
    expected = [
        ("gainer", 1, "A", 1),
        ("gainer", 2, "B", 1),
        ("loser", 1, "D", -0.75),
        ("loser", 2, "E", -0.5),
    ]
    assert collect_sorted_rows(movers_df) == [
        (date(2024, 2, 1), *row) for row in expected
    ]


def test_period_changes(spark):
    rollups_df = roll_up(
        bars(
            spark,
            *make_january_bars("A", [4, 0, 2, None, 2]),
            make_bar("A", "2024-01-20", 3),
        ),
        interval="daily",
    )
    changes = collect_sorted_rows(
        trends.period_changes(rollups_df),
        F.day("period"),
        F.day("previous_period"),
        "close_change",
    )
    assert changes == [
        (1, None, None),
        (2, 1, -1),
        (3, 2, None),
        (4, 3, None),
        (5, 4, None),
        (20, 5, 0.5),
    ]


def test_return_statistics(spark):
    earlier_bars = [
        make_bar("A", "2022-06-01", 2),
        make_bar("A", "2023-12-31", 4),
        make_bar("ONCE", "2024-01-01", 1),
    ]
    statistics_df = daily.return_statistics(
        bars(spark, *earlier_bars, *make_january_bars("a", [8, 0, math.nan, 4]))
    )
    assert collect_sorted_rows(statistics_df) == [
        ("A", 2023, 1, 1, None, 1, 1),
        ("A", 2024, 2, 0.25, approx(1.5 / 2**0.5), -0.5, 1),
    ]


def test_unusual_volume_days(spark):
    volumes = {"ON": [10, 20, 30, 40, 70, None], "OVER": [10, 20, 30, 40, 71]}
    rows = [
        make_bar(ticker, f"2024-01-0{day}", 1, volume)
        for ticker in volumes
        for day, volume in enumerate(volumes[ticker], 1)
    ]
    outliers_df = daily.unusual_volume_days(
        bars(spark, *rows, make_bar("OVER", "2023-12-31", 1, 10**6))
    )
    assert collect_sorted_rows(outliers_df) == [("OVER", date(2024, 1, 5), 71, 70)]


def test_adjusted_rollups(spark):
    bars_df = bars(
        spark,
        make_bar("A", "2024-01-01", 100, 10, dividend=5),
        make_bar("A", "2024-01-02", 0, 10, dividend=100),
        make_bar("A", "2024-01-03", 40, 10, "2024-01-04", split=4, dividend=20),
        make_bar("a", "2024-01-03", 50, 30, "2024-01-05", split=2, dividend=math.inf),
        make_bar("A", "2024-01-04", 90, None, split=0.5),
    )
    actual = collect_sorted_rows(
        compute_adjusted_rollups(bars_df),
        "interval",
        F.day("period"),
        "Avg_Close",
        "Avg_Volume",
    )
    expected_daily = [
        ("daily", 1, 80, 10),
        ("daily", 2, 0, 10),
        ("daily", 3, 90, 10),
        ("daily", 4, 90, None),
    ]
    assert actual == [*expected_daily, ("monthly", 1, 70, 10), ("yearly", 1, 70, 10)]


def test_candles(spark):
    bars_df = bars(
        spark,
        make_bar("A", "2024-01-01 09:00", 5, 10, open=0, high=math.inf),
        make_bar("A", "2024-01-01 10:00", 99, 99, "2024-01-02"),
        *[make_bar("a", "2024-01-01 10:00", 7, 20, "2024-01-03", open=6, high=3)] * 2,
        make_bar("A", "2024-01-02", math.nan, -1),
    )
    actual = collect_sorted_rows(
        build_candles(bars_df).withColumn("period", F.day("period")).drop("ticker")
    )
    expected_monthly_and_yearly = [
        (interval, 1, 6, 3, 5, 7, 30, 3) for interval in ("monthly", "yearly")
    ]
    assert actual == [
        ("daily", 1, 6, 3, 5, 7, 30, 2),
        ("daily", 2, *[None] * 5, 1),
        *expected_monthly_and_yearly,
    ]


def test_sector_index(spark):
    filings_df = make_filings_df(
        spark,
        make_filing(1, code="a", Sector="Old", Cash=1),
        make_filing(2, code="a", Sector="Bank", Cash=1),
        make_filing(3, code="A", Sector="", Cash=1),
        make_filing(4, code="B", Sector="Bank", Cash=1),
        make_filing(5, code="C", Sector="No filing"),
    )
    bars_df = bars(
        spark,
        *make_january_bars("A.JK", [1, 2, 4]),
        *make_january_bars("b.jk", [5, 0, 5]),
        *make_january_bars("C.JK", [4, 1]),
    )
    actual = collect_sorted_rows(
        sectors.price_index(bars_df, enrich(filings_df)),
        "sector",
        F.day("bar_day"),
        "members",
        "index_level",
    )
    assert actual == [("Bank", 2, 1, 200), ("Bank", 3, 2, 300), ("unknown", 2, 1, 25)]


def test_sector_benchmarks(spark):
    def make_annual_filing(filing_id, code, **fields):
        return make_filing(
            filing_id, code=code, period="2023-12-31", **{"Sector": "Bank", **fields}
        )

    filings_df = make_filings_df(
        spark,
        make_annual_filing(1, "A", pretax=99, revenue=1),
        make_annual_filing(2, "a", pretax=1, revenue=10, Cash=0, Assets=5),
        make_annual_filing(3, "B", pretax=3, revenue=10, Cash=1, Assets=4),
        make_annual_filing(4, "C", pretax=0, revenue=0, Cash=1),
        make_annual_filing(5, "D", pretax=-1, Sector=""),
        make_annual_filing(6, "", pretax=1),
    )
    benchmarks_df = entities.sector_benchmarks(enrich(filings_df)).drop("period_end")
    assert collect_sorted_rows(benchmarks_df) == [
        ("Bank", 3, 2, approx(0.2), approx(0.25)),
        ("unknown", 1, 0, None, None),
    ]


def test_returns_by_profitability(spark):
    next_closes = {"A": 10, "B": 20, "C": 60, "D": 5, "E": 0, "F": 30}
    bar_rows = [make_bar(f"{code}.JK", "2022-06-01", 10) for code in "ABCDEFG"] + [
        make_bar("G.JK", "2024-06-01", 99)
    ]
    bar_rows += [
        make_bar(f"{code}.JK", "2023-06-01", close)
        for code, close in next_closes.items()
    ]
    filing_rows = [
        make_filing(i, code=code, period="2022-12-31", pretax=int(code != "D"))
        for i, code in enumerate("ABCDEG")
    ]
    filing_rows.append(make_filing(9, code="F", period="2022-09-30", pretax=1))
    cohorts_df = fundamentals.returns_by_profitability(
        bars(spark, *bar_rows), enrich(make_filings_df(spark, *filing_rows))
    )
    assert collect_sorted_rows(cohorts_df) == [
        (2022, "Rugi", 1, -0.5, -0.5),
        (2022, "Untung", 3, 2, 1),
    ]


def test_cash_flow_reconciliation(spark):
    changes = [7, 7.5, 4.5, "n/a", None]
    filing_rows = [
        make_filing(
            i,
            operating=10,
            investing=-4,
            financing="-",
            NetIncreaseDecreaseInCashAndCashEquivalents=change,
        )
        for i, change in enumerate(changes)
    ]
    mismatches_df = quality.cash_flow_mismatches(make_filings_df(spark, *filing_rows))
    assert collect_sorted_rows(mismatches_df) == [
        (1, None, 6, 7.5, -1.5),
        (2, None, 6, 4.5, 1.5),
    ]


def test_quarterly_flows(spark):
    reports = [
        ("2023-03-31", 99),
        ("2023-03-31", 10),
        ("2023-06-30", 4),
        ("2023-09-29", 5),
        ("2023-12-31", 30),
    ]
    reports += [("2024-03-31", "n/a"), ("2024-06-30", 8)]
    filing_rows = [
        make_filing(i, code="a", period=period, pretax=total)
        for i, (period, total) in enumerate(reports)
    ]
    flows_df = quarterly_flows(typed_filings(make_filings_df(spark, *filing_rows)))
    actual = collect_sorted_rows(
        flows_df,
        "filing_id",
        "quarter_no",
        "previous_filing_id",
        "ProfitLossBeforeIncomeTax",
    )
    assert actual == [
        (1, 1, None, 10),
        (2, 2, 1, -6),
        (4, 4, None, None),
        (5, 1, None, None),
        (6, 2, 5, None),
    ]


@pytest.mark.parametrize("per_hour", [1, 2, 4, 100])
def test_restatement_history_with_varying_filings_per_hour(spark, per_hour):
    amounts = [1, "1.0", 2, 0, None, -0.0, 1, 3, 4, 4]
    times = [f"2024-01-01 {i // per_hour:02}:00" for i in range(len(amounts))]
    filing_rows = [
        make_filing(i, times[i], code="a", period="2023-12-31", Cash=cash)
        for i, cash in enumerate(amounts)
    ]
    history_df = restatement_history(
        clean_filings(
            make_filings_df(spark, *filing_rows, make_filing(99, code="a", Cash=9))
        )
    )

    columns = (
        "version_no",
        "filing_id",
        unix_seconds("valid_to"),
        "filings",
        "changes",
    )
    assert collect_sorted_rows(history_df, *columns) == [
        (1, 0, at(times[2]).timestamp(), 2, []),
        (2, 2, at(times[3]).timestamp(), 1, [("Cash", 1, 2)]),
        (3, 3, at(times[6]).timestamp(), 3, [("Cash", 2, 0)]),
        (4, 6, at(times[7]).timestamp(), 1, [("Cash", 0, 1)]),
        (5, 7, at(times[8]).timestamp(), 1, [("Cash", 1, 3)]),
        (6, 8, None, 2, [("Cash", 3, 4)]),
    ]


def test_rejects_text_that_is_not_a_single_json_object(spark):
    # Synthetic, deliberately malformed JSON.
    valid_json = '{"Assets":1,"judul":"x"}'
    suffixes = [
        '],"more":[{"a":1}',
        '],"closed":true} junk',
        "]}",
        ",{}",
        ',{"judul":"y"}]}',
        ',"',
        "}",
        ",",
    ]
    payloads = [
        *[valid_json + suffix for suffix in suffixes],
        f'1],"content":[{valid_json}',
        f"[{valid_json}]",
        f" {valid_json}\n",
    ]
    rows = [(i, payload, at("2024-01-01")) for i, payload in enumerate(payloads)]

    summaries_df = summary.summarize_payloads(
        literal_table(spark, rows, schemas.NEWS_PAYLOADS)
    )
    assert collect_sorted_rows(summaries_df.filter("readable"), "payload_id") == [
        (len(payloads) - 1,)
    ]
    assert collect_sorted_rows(enrich(make_filings_df(spark, *rows)), "filing_id") == [
        (len(payloads) - 1,)
    ]
    assert (
        quality.rejected_documents(make_filings_df(spark, *rows)).count()
        == len(payloads) - 1
    )


def test_audit_and_cleaning_resolve_duplicate_json_keys_consistently(spark):
    filings_df = make_filings_df(
        spark, (1, '{"Assets":"n/a","Assets":5,"Cash":1,"Cash":null}', at("2024-01-01"))
    )
    audit_df = quality.audit_measures(filings_df).filter("n_absent = 0")
    assert collect_sorted_rows(
        audit_df, "measure", "n_null", "n_numeric", "n_unreadable"
    ) == [("Assets", 0, 1, 0), ("Cash", 1, 0, 0)]
    assert collect_sorted_rows(typed_filings(filings_df), "Assets", "Cash") == [
        (5, None)
    ]


def test_preview_skips_any_number_of_non_filing_documents(spark):
    filings_df = make_filings_df(
        spark,
        *[
            make_filing(i, **({"Cash": 1} if i % 300 == 299 else {}))
            for i in range(1_000)
        ],
    )
    assert collect_sorted_rows(quality.preview(filings_df, 2), "filing_id") == [
        (299,),
        (599,),
    ]
    assert quality.preview(filings_df).count() == 3


def test_top_speakers(spark):
    names = ["Dewi Sari", "Dewi\nSari", "Cici Ayu", "Budi Eka", "Agus Eko"]
    speaker_articles = [
        article(i, "ab: x", f"kata {name}.") for i, name in enumerate(names)
    ]
    excluded_articles = [article(8, "AB: x"), article(9, "ABCDEF: x", "kata Agus Eko.")]
    feeds_df = union_feeds(
        articles(spark, *speaker_articles[1:], *excluded_articles),
        articles(spark, speaker_articles[0]),
    )
    expected = [
        ("AB", 1, "Dewi Sari", 2),
        ("AB", 2, "Agus Eko", 1),
        ("AB", 3, "Budi Eka", 1),
    ]
    assert collect_sorted_rows(coverage.top_speakers(feeds_df)) == expected


def test_rule_coverage(spark):
    bodies = [
        "Faktor itu adalah cuaca, karena hujan.",
        "Alasan utama yakni cuaca.",
        "karena tanpa akhir",
        None,
    ]
    stock_news_df = articles(
        spark, *[article(i, None, body) for i, body in enumerate(bodies)]
    )
    coverage_df = coverage.rule_coverage(
        union_feeds(
            stock_news_df,
            articles(spark, article(1, None, "Hal ini dipengaruhi cuaca.")),
        )
    )
    expected = [
        ("market", 3, 1, 1),
        ("stock", 0, 2, 0.5),
        ("stock", 1, 1, 0.25),
        ("stock", 2, 1, 0.25),
    ]
    assert (
        collect_sorted_rows(
            coverage_df.filter("extractor = 'news_why'").drop("extractor")
        )
        == expected
    )


def test_monthly_code_counts(spark):
    dates_and_urls = [
        ("2024-01-01", "u"),
        ("2024-01-31 23:59", "U"),
        ("2024-02-01", None),
        ("2024-02-30", "v"),
        (None, "w"),
    ]
    stock_news_df = articles(
        spark,
        *[
            article(i, "ab: x", day=day, url=url)
            for i, (day, url) in enumerate(dates_and_urls)
        ],
    )
    market_news_df = articles(
        spark,
        article(1, "AB:", day="2024-01-05", url="u"),
        article(2, " AB:", day="2024-01-05"),
    )
    expected = [("AB", date(2024, 1, 1), 2, 1, 2), ("AB", date(2024, 2, 1), 1, 0, 0)]
    assert (
        collect_sorted_rows(
            coverage.monthly_counts(union_feeds(stock_news_df, market_news_df))
        )
        == expected
    )


# (answer column, sentence template, expected extraction or None for the whole sentence, cue words for the placeholder)
CUES = [
    (
        "speaker",
        "{} Dewi Sari",
        "Dewi Sari",
        "menurut kata ujar ungkap jelas tutur sebut papar nyata terang",
    ),
    (
        "speaker",
        "Dewi Sari, {}",
        "Dewi Sari",
        "Direktur Presiden CEO CFO Manajer Ketua",
    ),
    ("speaker", "Dewi Sari {} CEO", "Dewi Sari", "selaku sebagai"),
    ("apa", "{} laba Rp5 juta.", None, "mencatat membukukan meraih mengalami"),
    ("apa", "{} Rp5 juta tahun ini.", None, "pendapatan penjualan"),
    ("apa", "{} baik.", None, "kinerja performa"),
    ("apa", "kinerja {}.", None, "positif negatif baik buruk meningkat menurun"),
    ("kapan", "{} tahun 2024", ", Periode: {} tahun 2024", "pada untuk sepanjang di"),
    ("kapan", "pada {} Q1", ", Periode: pada {} Q1", "kuartal semester periode tahun"),
    ("kapan", "{} 2024", ", Periode: {} 2024", "Januari Februari Maret April Mei Juni"),
    (
        "kapan",
        "{} 2024",
        ", Periode: {} 2024",
        "Juli Agustus September Oktober November Desember",
    ),
    ("di_mana", "{} pada Kota Baru", "Kota Baru", "kantor gedung pusat"),
    ("mengapa", "{} hujan.", None, "karena disebabkan didorong berkat akibat lantaran"),
    ("mengapa", "{} adalah hujan.", None, "faktor alasan"),
    ("mengapa", "faktor {} hujan.", None, "adalah ialah yakni"),
    ("mengapa", "{} ini dipengaruhi hujan.", None, "hal peningkatan penurunan"),
    ("mengapa", "hal ini {}.", None, "karena disebabkan dipengaruhi"),
    ("bagaimana", "{} cara baru.", None, "melalui dengan berkat lewat"),
    ("bagaimana", "lewat {} baru.", None, "strategi pendekatan metode cara upaya"),
    ("bagaimana", "{} yang dilakukan.", None, "upaya langkah tindakan inisiatif"),
    ("bagaimana", "langkah yang {}.", None, "dilakukan diterapkan"),
    (
        "bagaimana",
        "{} operasional.",
        None,
        "efisiensi optimalisasi peningkatan penguatan",
    ),
    ("bagaimana", "efisiensi {}.", None, "operasional kinerja strategi"),
    ("company", "AB: MAJU {} X", "Maju (AB)", "CATAT PADA RAIH MENCATAT Tbk MERAIH"),
]


def test_every_cue_word(spark):
    cases = [
        (column, template.format(cue), (expected_template or template).format(cue))
        for column, template, expected_template, cues in CUES
        for cue in cues.split()
    ]
    articles_df = articles(
        spark, *[article(i, text, text) for i, (_, text, _) in enumerate(cases)]
    )
    actual = (
        summary.with_answers(articles_df, {column for column, *_ in CUES})
        .orderBy("article_id")
        .collect()
    )
    assert [row[column] for row, (column, *_) in zip(actual, cases)] == [
        expected for *_, expected in cases
    ]
