import math
from datetime import date

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from bursalens.filings import entities, imputation, jobs, models, quality
from bursalens.filings.cleaning import typed_filings
from bursalens.filings.indicators import ENRICHED_COLUMNS, INDICATORS, enrich
from bursalens.filings.measures import CASH_CHANGE, FINANCING, REVENUE
from bursalens.sources.literals import literal_table
from bursalens.sources.locations import Location
from tests.samples import at, make_filing, make_filings_df, collect_sorted_rows


def test_enrich_computes_indicators(spark):
    typical_fields = {
        "revenue": 1000,
        "pretax": "200",
        "operating": 300,
        "investing": -100,
        "financing": 50,
        "GeneralAndAdministrativeExpenses": 80,
        "OtherOperatingExpenses": 20,
        "CommissionIncome": 30,
        "CommissionExpenses": 10,
        "Cash": 40,
        "Assets": 2000,
    }
    cases = [
        (typical_fields, (250, 0.2, 0.3, 0.2, -1 / 3, 0.1, 20, 0.02, "Untung")),
        ({"pretax": 5}, (0, 5e9, 0, 0, 0, 0, 0, 0, "Untung")),
        ({"Cash": None}, (0, 0, 0, 0, 0, 0, 0, 0, "Rugi")),
        ({"pretax": "NaN", "revenue": "n/a"}, (0, 0, 0, 0, 0, 0, 0, 0, "Rugi")),
        ({"pretax": 1, "revenue": -1e-9}, (0, None, None, 0, 0, None, 0, 0, "Untung")),
    ]
    source_df = make_filings_df(
        spark,
        *[
            make_filing(filing_id, **fields)
            for filing_id, (fields, _) in enumerate(cases)
        ],
    )
    actual = collect_sorted_rows(enrich(source_df), "filing_id", *INDICATORS)
    assert [row[1:] for row in actual] == [
        pytest.approx(expected) for _, expected in cases
    ]
    assert collect_sorted_rows(
        enrich(source_df, epsilon=0).filter("filing_id = 1"), "ProfitMargin"
    ) == [(None,)]


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_valid_numbers_and_nulls_invalid_values(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = [7, -0.5, 10**30, " 12 ", "+3.50", "1.2E+3", "-1e-9", ".5", "5.", "007"]
    invalid = [
        "",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        10**400,
        "1,000",
        "(500)",
        "Rp500",
        "12d",
        "0x1p3",
    ]
    invalid += ["1_000", "1 2", "١٢", True, [1], {"value": 1}, None]
    source_df = make_filings_df(
        spark, *[make_filing(n, Cash=value) for n, value in enumerate(valid + invalid)]
    )
    actual = [
        cash
        for _, cash in collect_sorted_rows(
            typed_filings(source_df), "filing_id", "Cash"
        )
    ]
    assert actual == [*map(float, valid), *[None] * len(invalid)]


@pytest.fixture
def mixed(spark):
    # Synthetic mix of valid and deliberately invalid documents.
    documents = [
        '{"Cash": 0, "Assets": "x", "Equity": null, "Notes": {"a": [1], "a": 2}}',
        '{"Cash": "5", "Assets": [1], "Audited": true}',
        '{"cash": 1, "Prior": {"Cash": 1}}',
        '{"Cash": 1',
        '[{"Cash": 1}]',
        None,
    ]
    return make_filings_df(
        spark,
        *[
            (filing_id, document, at("2024-01-01"))
            for filing_id, document in enumerate(documents)
        ],
    )


def test_every_document_is_parsed_or_rejected_with_reason(mixed):
    assert collect_sorted_rows(enrich(mixed), "filing_id") == [(0,), (1,)]
    reasons = [
        reason for _, reason in collect_sorted_rows(quality.rejected_documents(mixed))
    ]
    assert reasons == [
        "no_measure",
        "not_a_json_object",
        "not_a_json_object",
        "no_document",
    ]


def test_audit_distinguishes_missing_null_unparseable_and_zero_values(mixed):
    audit = {
        row[0]: row[1:] for row in collect_sorted_rows(quality.audit_measures(mixed))
    }
    assert audit["Cash"] == (0, 0, 2, 0, 1)
    assert audit["Assets"] == (0, 0, 0, 2, 0)
    assert audit["Equity"] == (1, 1, 0, 0, 0)


def test_schema_report_includes_non_filing_json_objects(mixed):
    report_df = quality.schema_report(mixed)
    assert (
        collect_sorted_rows(report_df.filter("stage = 'clean'"), "row_count")
        == [(2,)] * 26
    )
    assert collect_sorted_rows(
        report_df.filter("stage = 'raw' AND row_count = 1"), "field_name", "field_type"
    ) == [
        ("Assets", "array"),
        ("Assets", "string"),
        ("Audited", "boolean"),
        ("Cash", "number"),
        ("Cash", "string"),
        ("Equity", "null"),
        ("Notes", "object"),
        ("Prior", "object"),
        ("cash", "number"),
    ]


def test_transform_job_appends_from_json_lines_and_tabular_sources(spark, tmp_path):
    (tmp_path / "export.jsonl").write_text(
        '{"EntityCode": "A", "Cash": 1}\n{"EntityCode": "B"}\n'
    )
    schema = "_id string, EntityCode string, Cash int"
    tabular_df = literal_table(spark, [("x", "C", 2), ("y", "D", None)], schema)
    for source in (
        Location(str(tmp_path / "export.jsonl"), "text"),
        tabular_df,
        tabular_df,
    ):
        jobs.run_transform(spark, source, str(tmp_path / "target"))

    output_df = spark.read.parquet(str(tmp_path / "target"))
    assert output_df.columns == list(ENRICHED_COLUMNS)
    assert collect_sorted_rows(output_df, "EntityCode", "Cash", "Assets") == [
        ("A", 1, 0),
        ("C", 2, 0),
        ("C", 2, 0),
    ]


def test_analysis_rerun_overwrites_reports(spark, mixed, tmp_path):
    without_ids_df = mixed.select("filing_json")
    assert (
        jobs.run_analysis(spark, without_ids_df, str(tmp_path))[
            "filing_ratio_report"
        ].count()
        == 2
    )
    reports = jobs.run_analysis(spark, make_filings_df(spark), str(tmp_path))
    fixed_row_counts = {
        "describe_filings": 26,
        "describe_ratios": 7,
        "ratio_correlation_matrix": 25,
    }
    assert {name: df.count() for name, df in reports.items()} == dict.fromkeys(
        jobs.REPORTS, 0
    ) | fixed_row_counts


def test_upsert_applies_restatements_and_rejects_invalid_keys(spark, tmp_path):
    initial_df = make_filings_df(
        spark, make_filing(5, "2024-02-01", code="a", period="2023-12-31", pretax=1)
    )
    updates_df = make_filings_df(
        spark,
        make_filing(2, "2024-03-01", code="A", period="2023-12-31", Cash=1),
        make_filing(3, code="", period="2023-12-31", Cash=1),
        make_filing(4, code="A", period="31/12/2023", Cash=1),
    )
    for batch_df in (initial_df, updates_df, updates_df):
        current_df = jobs.run_upsert(
            spark, batch_df, str(tmp_path / "current"), str(tmp_path / "rejects")
        )
    assert collect_sorted_rows(
        current_df, "entity_code", "filing_id", "versions", "IsProfitable"
    ) == [("A", 2, 2, "Rugi")]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")), "filing_id"
    ) == [(3,), (4,)]


def test_prior_year_match_requires_same_month_and_day(spark):
    profits = {
        "2022-02-28": 1,
        "2023-02-28": 2,
        "2024-02-29": 3,
        "2025-02-28": -4,
        "2027-02-28": 0,
    }
    rows = [
        make_filing(n, code="A", period=day, pretax=profits[day])
        for n, day in enumerate(profits)
    ]
    filings_df = enrich(make_filings_df(spark, *rows))
    trend = collect_sorted_rows(
        entities.profit_trend(filings_df), "period_end", "prior_pretax", "streak"
    )
    assert trend[1] == (date(2023, 2, 28), 1, 2)
    assert [row[1:] for row in trend[2:]] == [(None, 3), (None, 1), (None, 2)]


def test_links_entity_codes_transitively_by_non_empty_name(spark):
    code_name_pairs = [
        ("d", "x"),
        ("C", "X"),
        ("C", "y"),
        ("B", "Y"),
        ("B", ""),
        ("A", ""),
        ("A", None),
        ("", "x"),
    ]
    rows = [
        make_filing(n, code=code, name=name, Cash=1)
        for n, (code, name) in enumerate(code_name_pairs)
    ]
    groups_df = entities.group_linked_entities(enrich(make_filings_df(spark, *rows)))
    assert collect_sorted_rows(groups_df) == [
        ("A", "A", 1, 2),
        ("B", "B", 3, 5),
        ("C", "B", 3, 5),
        ("D", "B", 3, 5),
    ]


def test_classifier_has_no_leakage_from_profit_or_future_labels(spark):
    def predict_probabilities(holdout_profit):
        train_rows = [
            make_filing(n, "2023-01-01", pretax=n - 10, operating=n - 10, Assets=99)
            for n in range(21)
        ]
        holdout_rows = [
            make_filing(
                30 + n,
                operating=cash_flow,
                Assets=99,
                pretax=holdout_profit,
                TaxBenefitExpenses=holdout_profit,
            )
            for n, cash_flow in enumerate((-9, 9))
        ]
        predictions_df = models.predict_profitability(
            enrich(make_filings_df(spark, *train_rows, *holdout_rows)), at("2024-01-01")
        )
        return [
            probability
            for _, probability in collect_sorted_rows(
                predictions_df, "filing_id", "probability"
            )
        ]

    low, high = predict_probabilities(holdout_profit=500)
    assert low < 0.5 < high
    assert predict_probabilities(holdout_profit=-500) == pytest.approx([low, high])


def test_models_run_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    rows = [
        make_filing(n, f"202{n}-06-01", revenue=10, pretax=n - 1, operating=n)
        for n in range(6)
    ]
    filings_df = enrich(make_filings_df(spark, *rows)).repartition(2)
    assert (
        len(models.predict_profitability(filings_df, at("2024-01-01")).collect()) == 2
    )
    assert len(models.peer_clusters(filings_df).collect()) == 6


def test_classifier_handles_single_class_training_data(spark):
    source_df = make_filings_df(
        spark, make_filing(1, "2023-01-01", pretax=-1), make_filing(2, pretax=1)
    )
    predictions_df = models.predict_profitability(enrich(source_df), at("2024-01-01"))
    assert collect_sorted_rows(predictions_df) == [
        (2, "Untung", pytest.approx(1 / 3), "Rugi")
    ]


def test_imputes_missing_measures_with_each_method(spark):
    bank_rows = [
        make_filing(n, Sector="Bank", Assets=100 * n, Cash=5 * n, Equity=math.sin(n))
        for n in range(1, 13)
    ]
    incomplete_rows = [
        make_filing(
            20,
            Sector="Bank",
            Assets=1000,
            Equity=3,
            operating=5,
            investing=-2,
            **{CASH_CHANGE: 10},
        ),
        make_filing(21, Sector="Tiny", Assets=200, Cash="n/a"),
    ]
    estimates_df = imputation.impute_missing(
        typed_filings(make_filings_df(spark, *bank_rows, *incomplete_rows))
    )
    actual = {
        row[:2]: row[2:5]
        for row in collect_sorted_rows(estimates_df.filter("filing_id >= 20"))
    }

    assert len(actual) == (24 - 5) + (24 - 1)
    assert actual[20, FINANCING] == (7, "identity", None)
    assert actual[20, REVENUE] == (0, "not_applicable", None)
    assert actual[20, "Cash"] == (pytest.approx(50), "sector_ratio", "Assets")
    assert actual[21, "Cash"] == (pytest.approx(10), "market_ratio", "Assets")
    assert actual[21, REVENUE] == (None, "none", None)
