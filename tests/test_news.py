"""All articles, companies and speakers in these tests are synthetic."""

import json
import random
import time

import duckdb
import pytest

from bursalens.news import coverage, cues, jobs, models, summary, themes
from bursalens.news.articles import union_feeds
from bursalens.plans import news_sql
from bursalens.sources.literals import literal_table
from tests.comparison import assert_matches_sql
from tests.samples import article, articles, at, collect_sorted_rows

# Each case is (title, body, date, expected answers that override the defaults).
EXAMPLE_ARTICLES = {
    "first rules": (
        "ABCD: MAJU JAYA CATAT LABA NAIK",
        "PT Maju Jaya Tbk. membukukan laba Rp1,2 triliun pada kuartal I 2025. Laba naik karena permintaan "
        "kuat, kata Budi Santoso di Jakarta Selatan. Perseroan tumbuh melalui strategi digital.",
        "2025-04-18",
        {
            "apa": "membukukan laba Rp1,2 triliun pada kuartal I 2025.",
            "siapa": "Maju Jaya (ABCD), Narasumber: Budi Santoso",
            "kapan": "2025-04-18, Periode: pada kuartal I 2025",
            "di_mana": "Jakarta Selatan",
            "mengapa": "karena permintaan kuat,",
            "bagaimana": "melalui strategi digital.",
        },
    ),
    "second rules": (
        "Saham bank menguat",
        "Pendapatan PT Sinar Abadi (SNAB) mencapai Rp500 miliar sepanjang tahun 2024. Siti Aminah selaku "
        "Direktur hadir. Faktor utama adalah ekspor. Langkah yang dilakukan mencakup ekspansi.",
        "2025-04-19",
        {
            "apa": "Pendapatan PT Sinar Abadi (SNAB) mencapai Rp500 miliar sepanjang tahun 2024.",
            "siapa": "PT Sinar Abadi (, Narasumber: Siti Aminah",
            "kapan": "2025-04-19, Periode: sepanjang tahun 2024",
            "mengapa": "Faktor utama adalah ekspor.",
            "bagaimana": "Langkah yang dilakukan mencakup ekspansi.",
        },
    ),
    "third rules and a cue inside a word": (
        "Bursa: investor waspada",
        "Kinerja emiten positif hingga Maret 2025. Hal ini dipengaruhi suku bunga. Efisiensi biaya "
        "operasional berlanjut. Ada kantor pada Menara Satu.",
        None,
        {
            "apa": "Kinerja emiten positif hingga Maret 2025.",
            "siapa": "Investor Was (BURSA)",
            "kapan": ", Periode: Maret 2025",
            "di_mana": "Menara Satu",
            "mengapa": "Hal ini dipengaruhi suku bunga.",
            "bagaimana": "Efisiensi biaya operasional berlanjut.",
        },
    ),
    "all null": (None, None, None, {}),
    "a month as a place and a decimal comma": (
        "WXYZ: PT BANK-KITA Tbk RAIH KONTRAK",
        "Menurut Dewi Lestari, Direktur Utama, harga turun akibat koreksi 2,5 persen di Januari.",
        "2025-04-20",
        {
            "siapa": "Pt Bank-Kita (WXYZ), Narasumber: Menurut Dewi Lestari",
            "di_mana": "Januari",
            "mengapa": "akibat koreksi 2,",
        },
    ),
    "a line feed blocks a gap": (
        "Laporan singkat",
        "Perseroan mencatat\nlaba Rp5 miliar.",
        "2025-04-21",
        {},
    ),
    "a bare dot is an amount": (
        "Ringkasan",
        "Emiten meraih laba. Harga stabil. Pasar tutup.",
        "2025-04-22",
        {"apa": "meraih laba. Harga stabil."},
    ),
    "rule order beats position": (
        "EFGH: RAIH KONTRAK",
        "Alasan utama adalah cuaca. Harga naik karena stok tipis.",
        "2025-04-23",
        {"siapa": " (EFGH)", "mengapa": "karena stok tipis."},
    ),
}


def default_answers(title=None, day=None):
    values = (
        title or "",
        cues.NO_COMPANY,
        day or "",
        cues.NO_LOCATION,
        cues.NO_CAUSE,
        cues.NO_STRATEGY,
    )
    return dict(zip(summary.ANSWER_LABELS, values))


def make_stock_feed(spark, *rows):
    return union_feeds(articles(spark, *rows), articles(spark))


@pytest.mark.parametrize(
    "title, body, day, answers", EXAMPLE_ARTICLES.values(), ids=EXAMPLE_ARTICLES
)
def test_extracts_answers_from_example_articles(spark, title, body, day, answers):
    result_df = summary.with_answers(
        articles(spark, article(1, title, body, day))
    ).select(*summary.ANSWER_LABELS)
    assert result_df.first().asDict() == default_answers(title, day) | answers


def test_linear_time_rules_match_reference_sql_on_random_cues(spark):
    cue_groups = [
        (cues.REPORTING_VERBS, cues.PROFIT, ["Rp1.5", "2,", "7"]),
        (cues.REVENUE, ["Rp1.5", "2,", "7"], cues.PERIODS),
        (cues.PERFORMANCE, cues.SENTIMENT_WORDS),
        (cues.TIME_PREPOSITIONS, cues.PERIODS, ["2024", "q3", "20"], cues.MONTHS),
        (cues.CAUSAL_CONNECTORS, cues.REASONS, cues.COPULAS),
        (cues.RESULTS, cues.CAUSED_BY),
        (cues.METHOD_PREPOSITIONS, cues.METHOD_NOUNS),
        (
            cues.ACTIONS,
            cues.ACTION_QUALIFIERS,
            cues.IMPROVEMENTS,
            cues.IMPROVEMENT_TARGETS,
        ),
        (cues.SPEECH_VERBS, ["Ani"], ["Bé", "Budi"], cues.ROLE_CONNECTORS, cues.ROLES),
        (["di", "𝐛di"], cues.LOCATION_NOUNS, ["pada"], ["Ani", "ANI"]),
        (["PT"], ["Tbk", "("], ["Ani"]),
    ]
    separators = [
        " ",
        " ",
        " ",
        "",
        "  ",
        "\n",
        " \r\n\n",
        "\xa0",
        " ",
        ".",
        ",",
        " x ",
        "é",
        "İ",
        "_",
        "📈",
    ]
    rng = random.Random(0)

    def make_random_text(cue_group, max_tokens):
        tokens = [
            rng.choice(rng.choice(cue_group)) for _ in range(rng.randint(0, max_tokens))
        ]
        mixed_case_tokens = [
            token.upper() if rng.random() < 0.1 else token for token in tokens
        ]
        return "".join(token + rng.choice(separators) for token in mixed_case_tokens)

    headline_cues = (cues.HEADLINE_TERMINATORS, ["catat", ""], ["maju", "o'neil"])
    rows = [
        article(
            n,
            rng.choice(["Ab:", "ABCDE: ", "A:", ""])
            + make_random_text(headline_cues, 4),
            make_random_text(cue_group, 14),
        )
        for n, cue_group in enumerate(cue_groups * 1_500)
    ]
    rows = [(n, title.replace("İ", ""), *rest) for n, title, *rest in rows]
    duckdb_conn = duckdb.connect()
    duckdb_conn.register("stock_news", articles(spark, *rows).toArrow())
    duckdb_conn.register("market_news", articles(spark).toArrow())
    result_df = summary.with_summary(make_stock_feed(spark, *rows).repartition(4))
    assert_matches_sql(
        result_df.select("feed", "article_id", "summary"),
        duckdb_conn,
        news_sql.NESTED_SUMMARIES,
    )


def test_long_near_matches_are_fully_scanned_within_time_limit(spark):
    near_matches = [
        "mencatat laba 1 ",
        "penjualan 12 tahun ",
        "faktor adalah karena ",
        "di tahun mei ",
        "PT Maju ",
    ]
    near_matches += [
        "dengan cara upaya yang dilakukan ",
        "kinerja baik ",
        " ",
        "\n",
        "7",
        "a",
        "Kota ",
        "📈 x",
    ]
    rows = [
        article(
            n,
            f"AB: x{fragment * 20_000}y\nz",
            f"penjualan 1 di {fragment * 20_000}!\nNaik lantaran cuaca.",
        )
        for n, fragment in enumerate(near_matches)
    ]
    start_time = time.monotonic()
    result_rows = (
        summary.with_answers(articles(spark, *rows).repartition(4))
        .select(*summary.ANSWER_LABELS)
        .collect()
    )
    assert {row.mengapa for row in result_rows} == {"lantaran cuaca."}
    assert time.monotonic() - start_time < 60


def test_malformed_payloads_yield_blanks_and_empty_objects_yield_defaults(spark):
    # Deliberately corrupted payloads.
    malformed_payloads = ["{bad", "[1]", "null", '"{}"', "", None]
    payloads = [
        *malformed_payloads,
        "{}",
        '{"Judul": "x", "judul": "caf\\u00e9", "tanggal_artikel": 20240131}',
    ]
    messages_df = literal_table(
        spark, enumerate(payloads), "payload_id bigint, payload string"
    )
    assert [
        row[1:] for row in collect_sorted_rows(summary.summarize_payloads(messages_df))
    ] == [
        *[(False, *[""] * 6)] * len(malformed_payloads),
        (True, *default_answers().values()),
        (True, *default_answers("café", "20240131").values()),
    ]


def test_summary_job_overwrites_target_and_preserves_all_columns(spark, tmp_path):
    feed_df = articles(spark, article(1, "Judul"), article(2)).selectExpr(
        "*", "'wire' AS origin"
    )
    assert jobs.run_summaries(spark, feed_df, str(tmp_path)) == 2
    assert (
        jobs.run_summaries(spark, feed_df.filter("article_id = 1"), str(tmp_path)) == 1
    )

    with pytest.raises(ValueError, match="must not be or hold a source"):
        jobs.run_summaries(spark, str(tmp_path), str(tmp_path))

    (output_row,) = spark.read.parquet(str(tmp_path)).collect()
    assert (output_row.origin, json.loads(output_row.berita_json)) == (
        "wire",
        {"judul": "Judul"},
    )
    assert list(output_row.summary.asDict()) == [
        "Apa",
        "Siapa",
        "Kapan",
        "Di mana",
        "Mengapa",
        "Bagaimana",
    ]
    assert output_row.summary["Di mana"].value == cues.NO_LOCATION


def test_upsert_deduplicates_articles_by_feed_and_url(spark, tmp_path):
    first_df = articles(
        spark, article(9, "old", url="u", scraped="2024-01-01"), article(2, "lone")
    )
    second_df = articles(
        spark, article(3, "new", url="u", scraped="2024-02-01"), article(4, "alone too")
    )
    for feed, batch_df in [
        ("stock", first_df),
        ("stock", second_df),
        ("stock", second_df),
        ("market", first_df.limit(1)),
    ]:
        current_df = jobs.run_upsert(spark, batch_df, feed, str(tmp_path))
    assert collect_sorted_rows(current_df, "feed", "article_id", "versions", "apa") == [
        ("market", 9, 1, "old"),
        ("stock", 2, 1, "lone"),
        ("stock", 3, 2, "new"),
        ("stock", 4, 1, "alone too"),
    ]


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    code_template = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 OR id % 100 = 2 THEN 'WARM' ELSE {} END"
    rare_code_expr = "translate(lpad(id, 5, '0'), '0123456789', 'ABCDEFGHIJ')"
    titles_df = spark.range(90_000).selectExpr(
        "'stock' AS feed", f"{code_template.format(rare_code_expr)} || ': x' AS judul"
    )
    assert collect_sorted_rows(coverage.frequent_codes(titles_df)) == [
        ("stock", "HOT", pytest.approx(30_000, abs=450), 90_000),
        ("stock", "WARM", pytest.approx(1_200, abs=450), 90_000),
    ]


def test_groups_differently_worded_clauses_into_one_theme(spark):
    bodies = [
        "Naik karena musim hujan.",
        "Faktor utama adalah MUSIM\xa0HUJAN yang panjang.",
        "Hal ini dipengaruhi musim hujan, dengan cara ekspansi.",
        "Turun akibat selisih kurs.",
        "Karena itu, tidak ada isi.",
        None,
    ]
    rows = [article(n, body=body) for n, body in enumerate(bodies)]
    themes_df = themes.find_recurring_themes(make_stock_feed(spark, *rows))
    assert collect_sorted_rows(themes_df, "kind", "theme", "articles", "share") == [
        ("cause", "musim hujan", 3, 0.75),
        ("cause", "selisih kurs", 1, 0.25),
        ("strategy", "ekspansi", 1, 1.0),
    ]


def test_identical_text_gets_same_prediction_regardless_of_feed(spark):
    holdout_rows = [
        article(2, "laba emiten"),
        article(3, "kurs rupiah"),
        article(4),
        article(5, "", ""),
    ]
    stock_df = articles(
        spark, article(1, "laba emiten naik", scraped="2023-01-01"), *holdout_rows
    )
    market_df = articles(
        spark, article(1, "kurs rupiah naik", scraped="2023-01-01"), *holdout_rows
    )
    predictions = collect_sorted_rows(
        models.predict_feed(union_feeds(stock_df, market_df), at("2024-01-01"))
    )

    assert [row[1:] for row in predictions[:4]] == [row[1:] for row in predictions[4:]]
    assert [row[3] for row in predictions[:2]] == ["stock", "market"]
    assert predictions[2][2] == predictions[3][2]
