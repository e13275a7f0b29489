"""Count term frequencies in a corpus and sum per-term values by document, for any vocabulary size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    posexplode_outer,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bursalens.llm import ragged
from bursalens.llm.batches import iter_chunks, map_batches, sanitize_text
from bursalens.llm.terms import Terms

HEAD_TERMS = 500_000
# Composite key that distinguishes documents even when ids are null or shared by different texts.
DOCUMENT_KEY = ("doc_id", "text_key")

Splitter = Callable[[pa.Array], Terms]

_MAX_BUFFERED_TERMS = 1_000_000


def count_terms(documents: DataFrame, tokenize: Splitter, term_type: str) -> DataFrame:
    """Return each `term` with its frequency in all documents (`uses`) and in those flagged `train` (`count`).

    Each task pre-aggregates its counts in a bounded buffer before the shuffle.
    """

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("term", use_threads=False)
        sums = grouped.aggregate([("uses", "sum"), ("count", "sum")])
        return sums.select(["term", "uses_sum", "count_sum"]).rename_columns(
            tables[0].column_names
        )

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffer: list[pa.Table] = []
        for chunk in iter_chunks(batches, "text"):
            terms = tokenize(chunk["text"])
            is_train = np.repeat(
                chunk["train"].to_numpy(zero_copy_only=False), terms.lengths
            )
            total_counts = np.bincount(terms.ids, minlength=len(terms.vocabulary))
            train_counts = np.bincount(terms.ids[is_train], minlength=len(total_counts))
            buffer.append(
                pa.table(
                    {
                        "term": terms.vocabulary,
                        "uses": total_counts,
                        "count": train_counts,
                    }
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_TERMS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_TERMS * 0.6:
                    yield buffer.pop().columns
        if buffer:
            yield merge_counts(buffer).columns

    texts_df = documents.select(
        sanitize_text().alias("text"), coalesce("train", lit(False)).alias("train")
    )
    partial_counts_df = map_batches(
        texts_df, count_partition_terms, f"term {term_type}, uses bigint, count bigint"
    )
    return partial_counts_df.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_per_document(
    documents: DataFrame,
    tokenize: Splitter,
    terms_df: DataFrame,
    value_cols: Sequence[str],
    max_head_terms: int = HEAD_TERMS,
) -> DataFrame:
    """For each `DOCUMENT_KEY`, return `n_terms` and the sums of its terms' `value_cols` in `terms_df`.

    The most frequent (head) terms, up to `max_head_terms`, are broadcast and summed map-side. The
    remaining (tail) terms are joined. That join is not skewed, since every hot key is in the head.
    """
    min_head_frequency = _head_frequency_threshold(terms_df, max_head_terms)
    head_table = (
        terms_df.where(col("uses") >= min_head_frequency)
        .select("term", *value_cols)
        .toArrow()
    )

    def sum_head_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        head_index = pd.Index(head_table["term"].to_numpy())
        # Terms missing from the head get position -1, which selects the appended zero.
        head_values = [
            np.append(head_table[name].to_numpy(), 0.0) for name in value_cols
        ]
        for chunk in iter_chunks(batches, "text"):
            terms = tokenize(chunk["text"])
            head_positions = head_index.get_indexer(
                terms.vocabulary.to_numpy(zero_copy_only=False)
            )
            tail_positions = np.flatnonzero((head_positions < 0)[terms.ids])
            tail_terms = ragged.to_arrow(
                terms.vocabulary.take(terms.ids[tail_positions]),
                tail_positions.searchsorted(terms.offsets),
            )
            head_sums = [terms.total(values[head_positions]) for values in head_values]
            yield chunk["doc_id"], chunk[
                "text_key"
            ], terms.lengths, tail_terms, *head_sums

    texts_df = documents.select(
        "doc_id",
        xxhash64(sanitize_text()).alias("text_key"),
        sanitize_text().alias("text"),
    )
    schema = (
        f"doc_id bigint, text_key bigint, n_terms bigint, tail array<{dict(terms_df.dtypes)['term']}>, "
        + ", ".join(f"head_{name} double" for name in value_cols)
    )
    # Attach the head sums to each document's first exploded row, so that its text is read only once.
    exploded_df = map_batches(texts_df, sum_head_terms, schema).select(
        "*", posexplode_outer("tail").alias("place", "term")
    )
    is_first_row = coalesce(col("place"), lit(0)) == 0
    exploded_df = exploded_df.select(
        *DOCUMENT_KEY,
        "term",
        when(isnull("term"), xxhash64(*DOCUMENT_KEY)).otherwise(0).alias("salt"),
        when(
            is_first_row, struct("n_terms", *[f"head_{name}" for name in value_cols])
        ).alias("own"),
    )
    tail_df = terms_df.where(col("uses") < min_head_frequency).select(
        "term", *value_cols
    )
    tail_df = tail_df.withColumn("salt", isnull("term").cast("bigint"))
    sum_exprs = [
        F.sum(zeroifnull(name) + zeroifnull(f"own.head_{name}")) / count("own")
        for name in value_cols
    ]
    return (
        exploded_df.join(tail_df, ["term", "salt"], "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("own.n_terms"), *sum_exprs)
        .toDF(*DOCUMENT_KEY, "n_terms", *value_cols)
    )


def _head_frequency_threshold(terms_df: DataFrame, max_head_terms: int) -> int:
    """Return the smallest power of two such that at most `max_head_terms` terms have `uses` at or above it."""
    histogram = (
        terms_df.groupBy(length(F.bin("uses")).alias("bits")).agg(count("*")).collect()
    )
    cumulative_terms = 0
    for bit_length, n_terms in sorted(histogram, reverse=True):
        cumulative_terms += n_terms
        if cumulative_terms > max_head_terms:
            return 1 << bit_length
    return 1
