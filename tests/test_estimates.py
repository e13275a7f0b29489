"""Validate named queries with no SQL equivalent against brute force, error bounds or held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from bursalens.filings import charts, imputation
from bursalens.filings.cleaning import typed_filings
from bursalens.filings.indicators import LABEL, RATIOS
from bursalens.filings.measures import FINANCING, PRETAX, REVENUE
from bursalens.filings.reports import CORRELATED_RATIOS
from bursalens.news import cues
from bursalens.plans import (
    filings,
    filings_sql,
    inputs,
    news,
    news_sql,
    prices,
    prices_sql,
)
from tests import brute_force
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture(scope="module")
def enriched(duck):
    return duck.sql(filings_sql.ENRICHED_FILINGS_WITH_ID).df()


@pytest.fixture
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow().to_pandas()


def test_approx_active_tickers_are_within_tolerance(run, duck):
    expected = {}
    for interval, unit in {
        "daily": "day",
        "monthly": "month",
        "yearly": "year",
    }.items():
        counts_sql = f"""WITH {prices_sql.BARS} SELECT date_trunc('{unit}', bar_day)::DATE, count(*),
            count(DISTINCT ticker) FROM bars WHERE volume > 0 GROUP BY 1"""
        for period, bar_count, ticker_count in duck.sql(counts_sql).fetchall():
            expected[interval, period] = (
                bar_count,
                pytest.approx(ticker_count, rel=0.05, abs=2),
            )
    assert {
        row[:2]: row[2:]
        for row in run(prices.approx_active_tickers).itertuples(index=False)
    } == expected


def test_analysis_job_report_row_counts_match_sql(run, duck):
    row_counts = dict(run(filings.filings_analysis_job).to_numpy())
    assert len(row_counts) == 11
    assert row_counts == {
        name: len(duck.sql(SQL_BY_QUERY[getattr(filings, name)])) for name in row_counts
    }


def test_approx_percentiles_are_within_rank_error_bound(run, enriched):
    percentiles_pdf = run(filings.approx_ratio_percentiles)
    assert len(percentiles_pdf) == len(RATIOS) * 2 * 5
    for name, label, percent, n, estimate in percentiles_pdf.itertuples(index=False):
        values = brute_force.finite_values(enriched[name][enriched[LABEL] == label])
        assert n == len(values)
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * n - 1


def test_binned_densities_approximate_exact_densities(run, duck):
    exact_pdf = duck.sql(filings_sql.DENSITY_CURVES).df()
    joined_pdf = exact_pdf.merge(
        run(filings.approx_ratio_density), "outer", ["ratio_name", LABEL, "point_no"]
    )
    assert joined_pdf.x_y.to_numpy() == pytest.approx(joined_pdf.x_x.to_numpy())
    for _, curve in joined_pdf.groupby(["ratio_name", LABEL]):
        assert (
            curve.density_y - curve.density_x
        ).abs().max() <= 0.002 * curve.density_x.max()


def test_sigma_clipping_matches_brute_force(run, enriched):
    assert {
        row[0]: row[1:]
        for row in run(filings.ratio_sigma_clipping).itertuples(index=False)
    } == {
        name: pytest.approx(brute_force.sigma_clip(enriched[name]), 1e-9)
        for name in RATIOS
    }


def test_principal_components_reconstruct_correlation_matrix(run, enriched):
    components_pdf = run(filings.ratio_principal_components)
    ratio_names = list(CORRELATED_RATIOS)
    eigenvectors = (
        components_pdf.pivot(index="ratio_name", columns="component", values="loading")
        .loc[ratio_names]
        .to_numpy()
    )
    eigenvalues = components_pdf.groupby("component").eigenvalue.first().to_numpy()

    assert list(eigenvalues) == sorted(eigenvalues, reverse=True)
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(5), abs=1e-9)
    assert (eigenvectors * eigenvalues) @ eigenvectors.T == pytest.approx(
        enriched[ratio_names].dropna().corr().to_numpy()
    )


def test_stratified_sample_approximates_population_distribution(run, enriched):
    sample_pdf = run(filings.scatter_point_sample)
    population_pdf = enriched.dropna(subset=list(charts.PAIR_PLOT_RATIOS))
    for label, stratum in population_pdf.groupby(LABEL):
        stratum_sample = sample_pdf[sample_pdf[LABEL] == label]
        assert (
            len(stratum_sample)
            == len(set(stratum_sample.filing_id) & set(stratum.filing_id))
            == min(len(stratum), 200)
        )
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))
        for name in ("filing_id", *charts.PAIR_PLOT_RATIOS):
            sample_values, stratum_values = stratum_sample[name], stratum[name]
            cdf_diffs = [
                (sample_values <= value).mean() - (stratum_values <= value).mean()
                for value in stratum_values
            ]
            assert np.abs(cdf_diffs).max() <= 0.2


def test_peer_clusters_have_low_within_cluster_variance(run, enriched):
    clusters_pdf = run(filings.filing_peer_clusters)
    assert sorted(clusters_pdf.filing_id) == sorted(
        enriched.filing_id[enriched[REVENUE] > 0]
    )
    assert set(clusters_pdf.cluster_no) == {0, 1, 2, 3}

    features = clusters_pdf[["margin", "cash_flow", "expense"]]
    centroids = features.groupby(clusters_pdf.cluster_no).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster_no].sum()
        <= 0.6 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_profitability_classifier_meets_auc_threshold(run):
    predictions_pdf = run(filings.profitability_classifier)
    profit_scores, loss_scores = (
        predictions_pdf.probability[predictions_pdf[LABEL] == label].to_numpy()
        for label in ("Untung", "Rugi")
    )
    assert (np.sign(profit_scores[:, None] - loss_scores).mean() + 1) / 2 >= 0.75
    assert (
        (predictions_pdf.probability >= 0.5) == (predictions_pdf.predicted == "Untung")
    ).all()


def test_imputation_outperforms_zero_fill_on_masked_measures(spark, data_dir):
    measures = [PRETAX, FINANCING, "Cash", "Equity"]
    ground_truth_df = typed_filings(inputs.documents(spark, data_dir))
    masked_columns = {
        name: when(col("filing_id") % 8 != n, col(name))
        for n, name in enumerate(measures)
    }
    estimates_df = imputation.impute_missing(
        ground_truth_df.withColumns(masked_columns)
    )
    actuals_df = ground_truth_df.unpivot(
        "filing_id", measures, "measure", "actual"
    ).where("actual != 0")
    grouped_by_measure = estimates_df.join(
        actuals_df, ["filing_id", "measure"]
    ).groupBy("measure")

    # Filling with zero has a relative error of exactly 1.
    median_errors = dict(
        grouped_by_measure.agg(
            expr("median(abs(coalesce(estimate, 0) / actual - 1))")
        ).collect()
    )
    assert median_errors.keys() == set(measures) and max(median_errors.values()) < 0.4


def test_feed_classifier_meets_accuracy_threshold(run):
    predictions_pdf = run(news.news_feed_classifier)
    assert predictions_pdf.probability.between(0, 1).all()
    assert (predictions_pdf.predicted == predictions_pdf.feed).mean() >= 0.85


def test_approx_frequent_codes_are_within_error_bounds(run, duck):
    codes_pdf = duck.sql(
        f"WITH {news_sql.ARTICLES} SELECT feed, code FROM articles WHERE code NOT NULL"
    ).df()
    frequent_pdf = run(news.approx_frequent_news_codes).set_index(["feed", "code"])
    for (feed, code), count in codes_pdf.value_counts().items():
        total = (codes_pdf.feed == feed).sum()
        if (feed, code) in frequent_pdf.index:
            assert count >= 0.005 * total
            assert list(frequent_pdf.loc[feed, code]) == [
                pytest.approx(count, abs=0.005 * total),
                total,
            ]
        else:
            assert count < 0.01 * total


def test_mention_rank_matches_brute_force_pagerank(run, duck):
    cited_codes_sql = r"unnest(regexp_extract_all(konten, '\(([A-Z]{2,5})\)', 1))"
    pairs = duck.sql(
        f"WITH {news_sql.ARTICLES} SELECT DISTINCT code, {cited_codes_sql} FROM articles"
    ).fetchall()
    edges = [
        (source, target) for source, target in pairs if source not in (None, target)
    ]
    ranks_pdf = run(news.company_mention_rank).set_index("code")

    assert ranks_pdf.score.to_dict() == pytest.approx(
        brute_force.page_rank(edges), 1e-8
    )
    assert ranks_pdf.cited_by.to_dict() == {
        code: sum(code == target for _, target in edges) for code in ranks_pdf.index
    }


def test_top_themes_cover_most_extracted_causes(run, duck):
    cause_count = (duck.sql(news_sql.CAUSES).df().mengapa != cues.NO_CAUSE).sum()
    themes_pdf = run(news.news_cause_themes)
    assert themes_pdf.groupby("kind").share.sum().to_dict() == pytest.approx(
        {"cause": 1, "strategy": 1}
    )
    assert (
        0.9 * cause_count
        <= themes_pdf.articles[themes_pdf.kind == "cause"].nlargest(20).sum()
        <= cause_count
    )
