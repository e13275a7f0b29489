"""Named queries on filings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from bursalens.filings import (
    charts,
    entities,
    imputation,
    jobs,
    models,
    quality,
    quarters,
    reports,
    restatements,
)
from bursalens.filings.cleaning import clean_filings, typed_filings
from bursalens.filings.indicators import INDICATORS, RATIOS, enrich
from bursalens.filings.measures import IDENTIFIERS, MEASURES
from bursalens.plans import inputs
from bursalens.plans.inputs import DOCUMENTS_CUTOFF
from bursalens.sources import locations
from bursalens.sources.workspace import create_temp_folder


def filings_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job against an empty target and return the cleaned, enriched filings."""
    target_path = create_temp_folder(spark, "filings")
    jobs.run_transform(spark, inputs.path(data_dir, "xbrl_filings"), target_path)
    return locations.read(spark, target_path)


def filings_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and return the row count of each report it writes."""
    report_dfs = jobs.run_analysis(
        spark,
        inputs.path(data_dir, "xbrl_filings"),
        create_temp_folder(spark, "reports"),
    )
    row_count_dfs = [
        report_df.select(lit(name).alias("report"), count("*").alias("row_count"))
        for name, report_df in report_dfs.items()
    ]
    return reduce(DataFrame.union, row_count_dfs)


def filings_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing per company and period after an initial load and an incremental upsert."""
    output_dir = create_temp_folder(spark, "filings")
    documents_df = inputs.table(spark, data_dir, "xbrl_filings")
    initial_df, incremental_df = inputs.split_at_cutoff(
        documents_df, "ingested_at", DOCUMENTS_CUTOFF
    )
    jobs.run_upsert(spark, initial_df, f"{output_dir}/current", f"{output_dir}/rejects")
    return jobs.run_upsert(
        spark, incremental_df, f"{output_dir}/current", f"{output_dir}/rejects"
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each filing's measures to numbers, with null for missing or unparseable values."""
    return typed_filings(inputs.documents(spark, data_dir)).select(
        "filing_id", *IDENTIFIERS, *MEASURES
    )


def filing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine indicators for each filing ID."""
    return inputs.filings(spark, data_dir).select("filing_id", *INDICATORS)


def filings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten filings, before missing values are filled."""
    return quality.preview(inputs.table(spark, data_dir, "xbrl_filings"))


def filings_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document fields and types before and after cleaning."""
    return quality.schema_report(inputs.documents(spark, data_dir))


def filings_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, null, unparseable and explicit zero values of each measure."""
    return quality.audit_measures(inputs.documents(spark, data_dir))


def rejected_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents dropped during cleaning, with the rejection reason."""
    return quality.rejected_documents(inputs.documents(spark, data_dir))


def cash_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings whose cash flows do not sum to the reported change in cash."""
    return quality.cash_flow_mismatches(inputs.documents(spark, data_dir))


def filing_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's company name, profitability label, ratios and net commission."""
    return reports.ratio_report(inputs.filings(spark, data_dir))


def filing_ratios_without_epsilon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six ratios without epsilon, so a missing denominator gives null instead of a huge value."""
    return enrich(inputs.documents(spark, data_dir), epsilon=0.0).select(
        "filing_id", "EntityCode", *RATIOS
    )


def low_cash_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings whose cash is nonzero and below 5% of assets."""
    low_cash_df = reports.filter_low_cash(inputs.filings(spark, data_dir))
    return low_cash_df.select(
        "filing_id", *IDENTIFIERS, "Cash", "Assets", "CashToAssetRatio"
    )


def describe_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the identifiers and the zero-filled measures."""
    return reports.describe_filings(inputs.filings(spark, data_dir))


def describe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the ratios and net commission."""
    return reports.describe_ratios(inputs.filings(spark, data_dir))


def count_by_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable and loss-making filings."""
    return reports.count_by_profitability(inputs.filings(spark, data_dir))


def ratio_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of five ratios for a heatmap."""
    return reports.correlation_matrix(inputs.filings(spark, data_dir))


def ratio_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the five heatmap ratios."""
    return reports.principal_components(inputs.filings(spark, data_dir))


def approx_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles of each ratio per profitability label."""
    return reports.ratio_percentiles(inputs.filings(spark, data_dir))


def ratio_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's statistics after iteratively dropping values beyond three standard deviations."""
    return reports.sigma_clipped_ratio_stats(inputs.filings(spark, data_dir))


def profit_margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of profit margin on a logarithmic scale."""
    return charts.margin_histogram(inputs.filings(spark, data_dir))


def cash_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 15-bin histogram of the low cash-to-asset ratios."""
    return charts.cash_histogram(inputs.filings(spark, data_dir))


def margin_cash_flow_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's scatter plot point of profit margin against operating cash flow ratio."""
    return charts.scatter_points(inputs.filings(spark, data_dir))


def ratio_pair_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for a pair plot of three ratios."""
    return charts.pair_points(inputs.filings(spark, data_dir))


def scatter_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 points per profitability label."""
    return charts.sample_plot_points(inputs.filings(spark, data_dir))


def ratio_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density curves for the pair plot."""
    return charts.density_curves(inputs.filings(spark, data_dir))


def approx_ratio_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the pair plot's kernel density curves from finely binned values."""
    return charts.density_curves(inputs.filings(spark, data_dir), exact=False)


def profit_margin_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of profit margin per profitability label."""
    return charts.margin_boxes(inputs.filings(spark, data_dir))


def profit_margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that are outliers in the profit margin box plot."""
    return charts.margin_outliers(inputs.filings(spark, data_dir))


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quarterly revenue, expenses, profit and cash flows from year-to-date values."""
    return quarters.quarterly_flows(typed_filings(inputs.documents(spark, data_dir)))


def filing_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval and changed measures for each version of a company's report."""
    return restatements.restatement_history(
        clean_filings(inputs.documents(spark, data_dir))
    )


def entity_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's year-over-year profit change and its profit or loss streak."""
    return entities.profit_trend(inputs.filings(spark, data_dir))


def sector_ratio_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profitable company count, median margin and median cash ratio per sector and period."""
    return entities.sector_benchmarks(inputs.filings(spark, data_dir))


def entity_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stock codes that belong to the same company across name and code changes."""
    return entities.group_linked_entities(inputs.filings(spark, data_dir))


def profitability_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on filings before the cutoff and predict the probability that each later one reports a profit."""
    return models.predict_profitability(
        inputs.filings(spark, data_dir), DOCUMENTS_CUTOFF
    )


def filing_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the filings with premium revenue into four peer groups."""
    return models.peer_clusters(inputs.filings(spark, data_dir))


def missing_measure_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each filing's missing measures from its other measures and its peers."""
    return imputation.impute_missing(typed_filings(inputs.documents(spark, data_dir)))
