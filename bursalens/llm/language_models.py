"""Score document likelihood with count-based language models trained on the corpus itself.

`ppm_scores` uses byte-level prediction by partial matching (PPM); `unigram_scores` is the word-level
baseline. Both train on the rows that satisfy a condition and score every row, after ASCII
lowercasing. Counts are not pruned, so the count tables grow with the corpus.

A null text is treated as empty and contains only the end marker. A null condition is treated as false,
and with no training rows the distribution is uniform. Duplicate rows all count in training but produce
one result per `DOCUMENT_KEY`. Columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, when

from bursalens.llm import ragged
from bursalens.llm.term_tables import (
    DOCUMENT_KEY,
    HEAD_TERMS,
    count_terms,
    sum_per_document,
)
from bursalens.llm.terms import Terms, split_on_whitespace
from bursalens.sources.workspace import materialize

# Neither byte occurs in UTF-8, so they are safe to use as start and end markers.
_START, _END = 0xFE, 0xFF
_ALPHABET_SIZE = 256
_MAX_ORDER = 6
_MAX_WORD_BYTES = 32


def ppm_scores(
    documents: DataFrame, is_train: Column, order: int = 4, head_terms: int = HEAD_TERMS
) -> DataFrame:
    """Return each document's `score` (log10 probability of its bytes and end marker) and `bits_per_byte`.

    The model is pretrained, so the code length of a byte depends only on the preceding `order` bytes.
    It is therefore computed once per distinct n-gram and then summed per document.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(
            f"A gram must fit a 64-bit number, so the order is 0 to {_MAX_ORDER}."
        )
    extract_ngrams = partial(_byte_ngrams, order=order)
    ngram_counts = materialize(
        count_terms(
            documents.select("text", is_train.alias("train")), extract_ngrams, "bigint"
        )
    )
    ngram_scores = materialize(
        _score_trie_level(ngram_counts, order).select("term", "uses", "log_p")
    )
    bits_per_byte = -col("log_p") / math.log10(2) / col("n_terms")
    document_totals = sum_per_document(
        documents, extract_ngrams, ngram_scores, ["log_p"], head_terms
    )
    return document_totals.select(
        *DOCUMENT_KEY, col("log_p").alias("score"), bits_per_byte.alias("bits_per_byte")
    )


def unigram_scores(
    documents: DataFrame, is_train: Column, head_terms: int = HEAD_TERMS
) -> DataFrame:
    """Return each document's `base_score` under a unigram model with add-one smoothing and one unknown token.

    Tokens are the words plus one end marker. `n_known` is how many of a document's `n_tokens` were seen
    in training, and `train_tokens` is the total number of training tokens. Words over 32 bytes are
    replaced by a 128-bit hash, so `head_terms` bounds the broadcast's byte size as well as its row count.
    """
    term_counts = materialize(
        count_terms(
            documents.select("text", is_train.alias("train")), _tokenize, "string"
        )
    )
    total_tokens, vocabulary_size = term_counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    term_stats = term_counts.selectExpr(
        "term", "uses", "double(count > 0) AS known", "log10(count + 1) AS log_count"
    )
    return sum_per_document(
        documents, _tokenize, term_stats, ["known", "log_count"], head_terms
    ).select(
        *DOCUMENT_KEY,
        col("n_terms").alias("n_tokens"),
        F.round("known").cast("bigint").alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_count")
            - col("n_terms") * math.log10(total_tokens + vocabulary_size + 1)
        ).alias("base_score"),
    )


def _score_trie_level(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Add `log_p`, the log10 probability of each n-gram's last byte given the preceding `depth` bytes.

    Each context trie node is a window partition of at most 256 rows, and at most 256 rows join to the
    same symbol in the parent node, so there are no hot keys.

    A node's escape count is its number of distinct symbols (PPM method C). These symbols are excluded
    after an escape. The parent has seen all of them, so exclusion subtracts their counts from its
    `weight` and leaves shorter contexts unchanged. Escaping from an unseen context has no cost.
    """
    if depth:
        suffix = col("term").bitwiseAND(_ALPHABET_SIZE**depth - 1)
        suffix_counts = ngram_counts.groupBy(suffix.alias("term")).agg(
            F.sum("count").alias("count")
        )
        parent_scores = _score_trie_level(suffix_counts, depth - 1).selectExpr(
            "term AS suffix",
            "count AS parent_count",
            "weight AS parent_weight",
            "log_p AS parent_log_p",
        )
        df = ngram_counts.withColumn("suffix", suffix).join(parent_scores, "suffix")
    else:
        uniform_prior = {
            "parent_count": 1,
            "parent_weight": _ALPHABET_SIZE,
            "parent_log_p": -math.log10(_ALPHABET_SIZE),
        }
        df = ngram_counts.withColumns(
            {name: lit(value) for name, value in uniform_prior.items()}
        )

    context_window = Window.partitionBy("context")
    is_seen = col("count") > 0
    num_symbols = count_if(is_seen).over(context_window)
    weight = F.sum("count").over(context_window) + num_symbols
    excluded_count = F.sum(when(is_seen, col("parent_count"))).over(context_window)
    exclusion_factor = col("parent_weight") / (col("parent_weight") - excluded_count)
    log_p = (
        when(is_seen, log10(col("count") / weight))
        .when(
            num_symbols > 0,
            log10(num_symbols / weight * exclusion_factor) + col("parent_log_p"),
        )
        .otherwise(col("parent_log_p"))
    )
    df = df.withColumn("context", shiftright("term", 8))
    return df.select(
        *ngram_counts.columns, weight.alias("weight"), log_p.alias("log_p")
    )


def _byte_ngrams(texts: pa.Array, order: int) -> Terms:
    """Pack each byte and the end marker into an int64, with the preceding `order` bytes in the higher bits."""
    data, offsets = ragged.utf8_bytes(pc.ascii_lower(texts))
    symbols = np.insert(data, offsets[1:], _END)
    offsets = offsets + np.arange(len(offsets))
    ngrams = symbols.astype(np.int64)
    for lag in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = _START
        ngrams |= np.left_shift(symbols, 8 * lag, dtype=np.int64)
    return Terms.of(pa.array(ngrams), offsets)


def _tokenize(texts: pa.Array) -> Terms:
    """Split each text into words and append an empty-string end marker, which cannot collide with a word."""
    words = split_on_whitespace(texts)
    return Terms(
        words.offsets + np.arange(len(words.offsets)),
        np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
        pa.concat_arrays(
            [_hash_long_words(words.vocabulary), pa.array([""], words.vocabulary.type)]
        ),
    )


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each long word with its hash, prefixed by a space so it cannot collide with a real word."""
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    digests = [
        f" {xxhash.xxh3_128_hexdigest(word.encode())}"
        for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
