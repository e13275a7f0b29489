"""Classification of articles as company news or market news."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lower, upper

from bursalens.functions.text import or_empty, extract_words
from bursalens.news.articles import BODY, FEEDS, TITLE
from bursalens.operators.learning import classify


def _title_and_body_tokens() -> Column:
    """Return uppercased title tokens and lowercased body tokens, so they form separate features."""
    return concat(
        extract_words(upper(or_empty(TITLE))), extract_words(lower(or_empty(BODY)))
    )


def predict_feed(
    articles: DataFrame, train_before: datetime, num_features: int = 1 << 16
) -> DataFrame:
    """Train a `feed` classifier on articles scraped before `train_before`, and score the rest.

    Uses Naive Bayes on hashed tokens, which needs one pass over the text and no vocabulary.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    features_df = hashing_tf.transform(
        articles.withColumn("terms", _title_and_body_tokens())
    ).select("feed", "article_id", "scraped_at", "features")
    is_train = col("scraped_at") < train_before
    predictions_df = classify(
        features_df.filter(is_train),
        features_df.filter(~is_train),
        NaiveBayes(),
        "feed",
        FEEDS,
    )
    return predictions_df.drop("scraped_at")
