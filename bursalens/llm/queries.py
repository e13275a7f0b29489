"""Named queries over a corpus directory. Each takes a SparkSession and the directory, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, sha2, size

from bursalens.llm import (
    bpe,
    decontamination,
    language_models,
    line_dedup,
    pii,
    quality,
    top_k,
    toxicity,
)
from bursalens.llm.columns import in_fold
from bursalens.llm.minhash import SimilarityConfig
from bursalens.llm.near_duplicates import near_duplicate_groups
from bursalens.llm.term_tables import DOCUMENT_KEY
from bursalens.operators.joins import null_safe_join

# Classifiers predict label 1 for scores at or above this threshold.
PREDICTION_THRESHOLD = 0.3
# Document length bucket. Language and source are excluded to avoid biasing scores by a document's origin.
QUALITY_METADATA = ("floor(log2(n_chars))",)
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.last_sentence_as_answer(
        read_table(spark, data_dir, "benchmark")
    )


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the corpus's BPE vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return bpe.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out a quarter of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return toxicity.score_toxicity(documents, model, PREDICTION_THRESHOLD).select(
        *_prediction_columns(is_held_out), "offending"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models, holding out a seventh of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    unigram_df = language_models.unigram_scores(documents, ~is_held_out)
    ppm_df = language_models.ppm_scores(documents, ~is_held_out)
    score_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    joined_df = null_safe_join(unigram_df, ppm_df, DOCUMENT_KEY, "inner")
    return joined_df.select("doc_id", is_held_out.alias("held_out"), *score_cols)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary()
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items, and the evidence for each."""
    leaks_df = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "leaks",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated_df = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose `vec_id` is a multiple of 100."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's plain PII spans, plus all spans, including obfuscated ones."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    spans_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return spans_df.withColumn(
        "plain", expr("filter(spans, span -> NOT span.disguised)")
    ).select(
        "doc_id",
        *[
            expr(
                f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in pii.KINDS
        ],
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = quality.fit_quality(
        documents,
        read_labels(spark, data_dir, "quality").filter(~is_held_out),
        QUALITY_METADATA,
    )
    return quality.score_quality(documents, model).select(
        *_prediction_columns(is_held_out)
    )


def _prediction_columns(is_held_out: Column) -> list[Column | str]:
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted"),
    ]
