"""Classification and clustering models for enriched filings."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bursalens.filings.indicators import LABEL
from bursalens.filings.measures import LOSS, MEASURES, PRETAX, PROFIT, REVENUE
from bursalens.functions.numeric import clip
from bursalens.operators.learning import classify, cluster
from bursalens.sources.workspace import materialize

# Exclude pretax profit and its proxies to avoid target leakage.
PREDICTORS = tuple(
    name
    for name in MEASURES
    if name not in (PRETAX, "ProfitFromOperation", "TaxBenefitExpenses")
)
PEER_RATIOS = {
    "margin": "ProfitMargin",
    "cash_flow": "OperatingCashFlowRatio",
    "expense": "OperatingExpenseRatio",
}


def predict_profitability(filings: DataFrame, train_before: datetime) -> DataFrame:
    """Fit a logistic regression on filings ingested before `train_before`, and score the rest.

    Company sizes differ by orders of magnitude, so each measure is scaled by the filing's largest
    absolute predictor. A cube root transform preserves the sign and gives small flows more weight.
    """
    scale_sql = f"greatest(1D, {', '.join(f'abs({name})' for name in PREDICTORS)})"
    features_sql = ", ".join(f"cbrt({name} / size)" for name in PREDICTORS)
    materialized = materialize(
        filings.select("filing_id", LABEL, "ingested_at", *PREDICTORS)
    )
    examples = materialized.selectExpr("*", f"{scale_sql} AS size").select(
        "filing_id",
        LABEL,
        "ingested_at",
        array_to_vector(expr(f"array({features_sql})")).alias("features"),
    )
    is_train = col("ingested_at") < train_before
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    predictions = classify(
        examples.filter(is_train),
        examples.filter(~is_train),
        estimator,
        LABEL,
        (PROFIT, LOSS),
    )
    return predictions.drop("ingested_at")


def peer_clusters(
    filings: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster filings with positive revenue on three ratios, clipped so outliers do not distort centroids."""
    ratios = [
        clip(col(ratio), -1.0, 1.0).alias(name) for name, ratio in PEER_RATIOS.items()
    ]
    features = filings.filter(col(REVENUE) > 0).select("filing_id", *ratios)
    return cluster(features, list(PEER_RATIOS), num_clusters, seed)
