"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return only `DOCUMENT_COLUMNS`. Null text is treated as empty, rows with a null ID
pass through both deduplication stages, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from bursalens.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_duplicates,
    quality,
    queries,
)
from bursalens.llm.stages import run_stages
from bursalens.session import build_session
from bursalens.sources.workspace import materialize_with_cleanup

INPUTS = ("documents", "labels", "benchmark")
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled rows of `docs` and drop low-scoring documents.

    If there are no labels, all documents are kept.
    """
    model = quality.fit_quality(
        docs, queries.read_labels(spark, sf_dir, "quality"), queries.QUALITY_METADATA
    )
    scored_df = quality.score_quality(docs, model, DOCUMENT_COLUMNS)
    return scored_df.filter(col("score") >= queries.PREDICTION_THRESHOLD).drop("score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents and recompute `n_chars`. Documents left empty are kept."""
    deduped_df = line_dedup.apply_bitmaps(
        docs,
        line_dedup.build_keep_bitmaps(docs),
        ("doc_id", "lang", "source", "n_chars"),
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = decontamination.find_leaks(
        docs, queries.read_benchmark_items(spark, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return leaks_df.filter(size("leaks") == 0).drop("leaks")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its `n_tokens`, token `ids` and `decoded` text."""
    encoded_df = bpe.round_trip(docs, queries.vocabulary())
    return encoded_df.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in shared storage.

    A stage's result is removed once the next one is written, so at most two copies of the corpus are stored.
    """

    def run_first_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return queries.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_first_stages(num_stages - 1), sf_dir)
        )

    return run_first_stages(len(STAGES))


def main(arguments: Sequence[str] | None = None) -> None:
    """Convert a corpus to training tokens, saving each stage's table so that a rerun can resume."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help=f"the folder of the tables {', '.join(INPUTS)}"
    )
    parser.add_argument(
        "--target", required=True, help="the folder that gets a table per stage"
    )
    options = parser.parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("bursalens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    run_stages(spark, STAGES, options.corpus, INPUTS, options.target)


if __name__ == "__main__":
    main()
