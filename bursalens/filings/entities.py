"""Company profit trends, sector benchmarks and entity resolution based on filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, row_number, when

from bursalens.filings.current import (
    FILING_KEY,
    get_current_filings,
    sector_or_unknown,
    upper_or_null,
)
from bursalens.filings.indicators import LABEL
from bursalens.filings.measures import PRETAX, PROFIT, REVENUE
from bursalens.operators.graphs import connected_components
from bursalens.operators.joins import salted_join
from bursalens.operators.quantiles import exact_quantiles
from bursalens.sources.workspace import materialize


def profit_trend(filings: DataFrame) -> DataFrame:
    """Compute each current filing's year-over-year profit change and `streak` of identical labels.

    Filings are deduplicated first, so the windows process one row per company and period end.
    """
    current_filings = get_current_filings(filings, [col(PRETAX).alias("pretax"), LABEL])

    # With dates encoded as yyyyMMdd integers, subtracting 10,000 gives the same day of the prior year.
    day_no = expr(
        "year(period_end) * 10000 + month(period_end) * 100 + day(period_end)"
    )
    entity_window = Window.partitionBy("entity_code").orderBy("day_no")
    prior_year_window = entity_window.rangeBetween(-10_000, -10_000)
    continues_streak = lag(LABEL).over(entity_window).eqNullSafe(col(LABEL))
    flagged = current_filings.withColumn("day_no", day_no).withColumns(
        {
            "prior_pretax": F.max("pretax").over(prior_year_window),
            "place": row_number().over(entity_window).cast("bigint"),
            "continues": continues_streak,
        }
    )
    streak_start = F.max(when(~col("continues"), col("place"))).over(entity_window)
    return flagged.select(
        *FILING_KEY,
        "pretax",
        LABEL,
        "prior_pretax",
        (col("pretax") - col("prior_pretax")).alias("pretax_change"),
        (col("place") - streak_start + 1).alias("streak"),
    )


def sector_benchmarks(filings: DataFrame) -> DataFrame:
    """Compute total and profitable company counts and exact median ratios per sector and period.

    A ratio is included only if its denominator was reported.
    """
    ratio_exprs = {
        "median_margin": f"CASE WHEN {REVENUE} > 0 THEN ProfitMargin END",
        "median_cash_ratio": "CASE WHEN Assets > 0 AND Cash != 0 THEN CashToAssetRatio END",
    }
    ratios = [expr(f"{sql} AS {name}") for name, sql in ratio_exprs.items()]
    companies = get_current_filings(
        filings, [sector_or_unknown().alias("sector"), LABEL, *ratios]
    )
    companies = materialize(companies.drop("entity_code"))

    group_keys = ["sector", "period_end"]
    counts = companies.groupBy(*group_keys).agg(
        count("*").alias("companies"),
        count_if(col(LABEL) == PROFIT).alias("profitable"),
    )
    ratio_values = companies.unpivot(group_keys, list(ratio_exprs), "ratio", "value")
    medians = exact_quantiles(
        ratio_values, [*group_keys, "ratio"], "value", {"median": 0.5}
    )
    pivoted_medians = medians.groupBy(*group_keys).agg(
        *[
            F.max(when(col("ratio") == name, col("median"))).alias(name)
            for name in ratio_exprs
        ]
    )
    return counts.join(pivoted_medians, group_keys, "left")


def group_linked_entities(filings: DataFrame) -> DataFrame:
    """Group stock codes that are linked, directly or transitively, by a shared entity name."""
    code_names = materialize(
        filings.select(
            upper_or_null("EntityCode").alias("code"),
            upper_or_null("EntityName").alias("name"),
        )
        .dropna(subset="code")
        .groupBy("code", "name")
        .agg(count("*").alias("filings"))
    )
    # Linking each code to the minimum code for its name connects them without generating all pairs.
    named_codes = code_names.dropna(subset="name")
    anchors = named_codes.groupBy("name").agg(F.min("code").alias("anchor"))
    edges = salted_join(named_codes, anchors, ["name"], ["code"]).select(
        "code", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "code")

    filing_counts = code_names.groupBy("code").agg(F.sum("filings").alias("filings"))
    members = filing_counts.join(components, "code", "left").selectExpr(
        "code AS entity_code", "coalesce(root, code) AS group_code", "filings"
    )
    group_totals = members.groupBy("group_code").agg(
        count("*").alias("group_codes"), F.sum("filings").alias("group_filings")
    )
    return salted_join(members, group_totals, ["group_code"], ["entity_code"]).select(
        "entity_code", "group_code", "group_codes", "group_filings"
    )
