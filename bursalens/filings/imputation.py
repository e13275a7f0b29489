"""Impute a filing's missing measures, as an alternative to filling them with 0.

The first applicable method is used:

- `identity`: the three cash flows sum to the change in cash, so any one can be derived from the rest.
- `not_applicable`: 0, because the sector rarely reports the measure (e.g. a bank has no premiums).
- `sector_ratio`: a reported measure, the `donor`, multiplied by the sector's ratio between the two.
  The donor is the measure that best predicts the missing one among sector peers.
- `market_ratio`: the same across all sectors, used when the sector has too few filings with both.
- `none`: no method applies, and the estimate is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from bursalens.filings.current import sector_or_unknown
from bursalens.filings.measures import (
    CASH_CHANGE,
    FINANCING,
    INVESTING,
    MEASURES,
    OPERATING,
)
from bursalens.operators.joins import salted_join
from bursalens.sources.workspace import materialize

# With these signs, the measures of a consistent filing sum to 0.
_CASH_IDENTITY = {OPERATING: 1, INVESTING: 1, FINANCING: 1, CASH_CHANGE: -1}
_MOMENTS = ("peers", "xx", "xy", "yy")


def impute_missing(
    filings: DataFrame, min_peers: int = 10, rare_threshold: float = 0.05
) -> DataFrame:
    """Return one row per typed filing and null `measure`, with its `estimate`, `method` and `donor`.

    `fit` is the uncentered R-squared of the measure regressed on the donor across peer filings.
    """
    # Measures are referenced by their index in `amounts` until the final projection.
    amounts = expr(f"array({', '.join(MEASURES)}) AS amounts")
    filings = materialize(
        filings.select("filing_id", sector_or_unknown().alias("sector"), amounts)
    )
    sector_moments = materialize(_co_moments(filings))
    market_moments = sector_moments.groupBy("target", "donor").agg(
        *[F.sum(name).alias(name) for name in _MOMENTS]
    )
    sector_lookup = _rank_donors(
        sector_moments, ["sector"], min_peers, "sector_donors"
    ).join(
        _rare_measures(filings, min_peers, rare_threshold), ["sector", "target"], "full"
    )
    # Small enough to broadcast: one row per measure.
    market_lookup = broadcast(
        _rank_donors(market_moments, [], min_peers, "market_donors")
    )

    missing = _unpivot_measures(filings).filter("amount IS NULL")
    missing = salted_join(
        missing, materialize(sector_lookup), ["sector", "target"], ["filing_id"], "left"
    )
    estimate = coalesce(
        _impute_from_cash_identity(),
        when(col("is_rare"), _estimate_struct(lit(0.0), "not_applicable")),
        _impute_from_donors("sector_donors", "sector_ratio"),
        _impute_from_donors("market_donors", "market_ratio"),
        _estimate_struct(lit(None), "none"),
    )
    imputed = missing.join(market_lookup, "target", "left").withColumn(
        "choice", estimate
    )
    return imputed.select(
        "filing_id", _measure_name(col("target")).alias("measure"), "choice.*"
    )


def _unpivot_measures(filings: DataFrame) -> DataFrame:
    return filings.select("*", posexplode("amounts").alias("target", "amount"))


def _co_moments(filings: DataFrame) -> DataFrame:
    """Sum squares and cross products per sector and measure pair, over filings that report both.

    Amounts are scaled by the filing's largest absolute amount, so large companies do not dominate a ratio.
    """
    scale = expr("greatest(1D, array_max(amounts), -array_min(amounts))")
    return (
        _unpivot_measures(filings.withColumn("size", scale))
        .filter("amount IS NOT NULL")
        .select("*", posexplode("amounts").alias("donor", "donated"))
        .filter("donated IS NOT NULL AND donor != target")
        .selectExpr(
            "sector", "target", "donor", "donated / size AS x", "amount / size AS y"
        )
        .groupBy("sector", "target", "donor")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS peers",
                    "sum(x * x) AS xx",
                    "sum(x * y) AS xy",
                    "sum(y * y) AS yy",
                ),
            )
        )
    )


def _rank_donors(
    moments: DataFrame, group_keys: Sequence[str], min_peers: int, output_column: str
) -> DataFrame:
    """Collect each measure's donors (at most 23) with their least-squares `ratio`, best `fit` first."""
    candidate = expr(
        "struct(coalesce(try_divide(xy * xy, xx * yy), 1D) AS fit, donor, xy / xx AS ratio)"
    )
    return (
        moments.filter((col("peers") >= min_peers) & (col("xx") > 0))
        .groupBy(*group_keys, "target")
        .agg(sort_array(collect_list(candidate), asc=False).alias(output_column))
    )


def _rare_measures(
    filings: DataFrame, min_peers: int, rare_threshold: float
) -> DataFrame:
    is_rare = (count("*") >= min_peers) & (
        count("amount") < rare_threshold * count("*")
    )
    return (
        _unpivot_measures(filings)
        .groupBy("sector", "target")
        .agg(is_rare.alias("is_rare"))
    )


def _measure_name(index: Column) -> Column:
    return lit(list(MEASURES))[index]


def _estimate_struct(value: Column, method: str, model: Column | None = None) -> Column:
    donor, fit = (
        (lit(None), lit(None))
        if model is None
        else (_measure_name(model["donor"]), model["fit"])
    )
    return struct(
        value.cast("double").alias("estimate"),
        lit(method).alias("method"),
        donor.cast("string").alias("donor"),
        fit.cast("double").alias("fit"),
    )


def _impute_from_cash_identity() -> Column:
    signs = {MEASURES.index(name): sign for name, sign in _CASH_IDENTITY.items()}
    cases = []
    for target, target_sign in signs.items():
        terms = [
            f"{-sign * target_sign} * amounts[{index}]"
            for index, sign in signs.items()
            if index != target
        ]
        cases.append(f"WHEN {target} THEN {' + '.join(terms)}")
    estimate = expr(f"CASE target {' '.join(cases)} END")
    return when(estimate.isNotNull(), _estimate_struct(estimate, "identity"))


def _impute_from_donors(donors_column: str, method: str) -> Column:
    def get_amount(model: Column) -> Column:
        return col("amounts")[model["donor"]]

    best = F.slice(
        F.filter(donors_column, lambda model: get_amount(model).isNotNull()), 1, 1
    )
    return get(
        transform(
            best,
            lambda model: _estimate_struct(
                model["ratio"] * get_amount(model), method, model
            ),
        ),
        0,
    )
