import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from bursalens.llm.language_models import _tokenize, ppm_scores, unigram_scores
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_doc_id, corpus, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, generate_text(doc_id)) for doc_id in range(10, 40)],
    (40, "Unseen QUIRKS: ÿ, ß & ð"),
]
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id and doc_id % 2]


def to_padded_bytes(text, order):
    return b"\xfe" * order + (text or "").encode().lower() + b"\xff"


def reference_code_length(text, trie, order):
    """Compute the PPM log10 probability byte by byte, escaping to shorter contexts with symbol exclusion."""
    data, log_prob = to_padded_bytes(text, order), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            symbol_counts = trie.get(data[pos - depth : pos], {})
            denominator = len(symbol_counts) + sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            )
            if symbol_counts:
                log_prob += math.log10(
                    symbol_counts.get(data[pos], len(symbol_counts)) / denominator
                )
            if data[pos] in symbol_counts:
                break
            excluded.update(symbol_counts)
        else:
            log_prob -= math.log10(256 - len(excluded))
    return log_prob


@pytest.mark.parametrize("order, head_terms", [(0, 0), (4, 100), (2, 1_000_000)])
def test_ppm_scores_match_reference_for_any_broadcast_size(spark, order, head_terms):
    trie = defaultdict(Counter)
    for data in (to_padded_bytes(text, order) for text in TRAINING_TEXTS):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                trie[data[pos - depth : pos]][data[pos]] += 1

    scores_df = ppm_scores(
        corpus(spark, ROWS), col("doc_id") % 2 == 1, order, head_terms
    )
    assert collect_by_doc_id(scores_df, "score") == pytest.approx(
        {doc_id: reference_code_length(text, trie, order) for doc_id, text in ROWS}
    )


@pytest.mark.parametrize("head_terms", [20, 1_000_000])
def test_unigram_scores_match_reference_for_any_broadcast_size(spark, head_terms):
    def split_tokens(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in TRAINING_TEXTS for token in split_tokens(text))
    actual = unigram_scores(
        corpus(spark, ROWS), col("doc_id") % 2 == 1, head_terms
    ).collect()
    assert len(actual) == len(set(ROWS))
    for row in actual:
        frequencies = [counts[token] for token in split_tokens(dict(ROWS)[row.doc_id])]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert row[2:] == (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
            pytest.approx(score),
        )


def test_handles_empty_training_set_and_empty_input(spark):
    single_doc_df = corpus(spark, [(1, "ab")])
    empty_df = corpus(spark, [])
    assert ppm_scores(
        single_doc_df, lit(False), 1
    ).first().bits_per_byte == pytest.approx(8)
    assert unigram_scores(single_doc_df, lit(False)).first()[2:] == (2, 0, 0, 0)
    assert (
        ppm_scores(empty_df, lit(True), 1).count()
        == unigram_scores(empty_df, lit(True)).count()
        == 0
    )


def test_long_tokens_stay_distinct_without_inflating_vocabulary(spark):
    long_prefix = "é" * 50_000
    rows = [
        (1, f"{long_prefix}a {long_prefix}A"),
        (2, f"{long_prefix}a {long_prefix}b {long_prefix}"),
    ]
    assert collect_by_doc_id(
        unigram_scores(corpus(spark, rows), col("doc_id") == 1), "n_known"
    ) == {1: 3, 2: 2}
    assert _tokenize(pa.array([text for _, text in rows])).vocabulary.nbytes < 200
