"""MLlib wrappers with fallbacks for insufficient training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, col, count, exp, lit, when, zip_with

from bursalens.operators.sketches import limit_input_partitions
from bursalens.sources.workspace import materialize

_RANDOM_RESTARTS = 10


def classify(
    train_df: DataFrame,
    inference_df: DataFrame,
    classifier: Estimator,
    label_col: str,
    classes: tuple[str, str],
) -> DataFrame:
    """Fit a binary classifier on `features` and add `probability` and `predicted` to `inference_df`.

    `probability` refers to the first class. If the training data lacks either class, it falls back
    to the Laplace-smoothed class prior.
    """
    positive, negative = classes
    examples = train_df.select(
        "features", (col(label_col) == positive).cast("double").alias("label")
    )
    positive_count, total_count = examples.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if 0 < positive_count < total_count:
        scored_df = _with_probability(
            inference_df, classifier.fit(limit_input_partitions(examples))
        )
    else:
        scored_df = inference_df.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )
    predicted = when(col("probability") >= 0.5, positive).otherwise(negative)
    return scored_df.select(
        *inference_df.columns, "probability", predicted.alias("predicted")
    ).drop("features")


def _with_probability(df: DataFrame, model: Model) -> DataFrame:
    if not isinstance(model, LogisticRegressionModel):
        return model.transform(df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    # This model references the session, which Spark 4.1 cannot serialize to the executors once an
    # Observation has been used in it. Score directly from the coefficients instead.
    weights = model.coefficients.toArray().tolist()
    terms = zip_with(
        vector_to_array("features"), lit(weights), lambda value, weight: value * weight
    )
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return df.withColumn("probability", 1 / (1 + exp(-margin)))


def cluster(
    df: DataFrame, columns: Sequence[str], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add `cluster_no` using k-means on `columns`. No cluster is empty if there are enough distinct points."""
    features = array_to_vector(array(*columns)).alias("features")
    df = materialize(df)
    weighted_df = (
        df.groupBy(*columns).agg(count("*").alias("weight")).select(features, "weight")
    )
    num_clusters = weighted_df.limit(num_clusters).count()
    if num_clusters < 2:
        return df.withColumn("cluster_no", lit(0))

    # Prefer k-means|| initialization, but on small inputs it can find too few centroids.
    initializations = [
        ("k-means||", seed),
        *(("random", seed + attempt) for attempt in range(_RANDOM_RESTARTS)),
    ]
    for init_mode, init_seed in initializations:
        k_means = KMeans(
            k=num_clusters, initMode=init_mode, seed=init_seed, maxIter=100, tol=1e-3
        )
        model = (
            k_means.setWeightCol("weight")
            .setPredictionCol("cluster_no")
            .fit(weighted_df)
        )
        if all(model.summary.clusterSizes):
            break
    return model.transform(df.select("*", features)).drop("features")
