"""Document- and sentence-level toxicity detection using multiple-instance learning.

Each sentence gets a logistic score, and the scores are combined per document with a noisy-OR:
P = 1 - prod(1 - p). Labels are only available at document level. With a noisy-OR, a single sentence
can explain a positive label, so the other sentences in a toxic document are not penalised.

Sentences are split at a line feed, or at `.`, `!` or `?` followed by whitespace. The features are
words and word prefixes, so inflected forms share weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, log, zeroifnull

from bursalens.llm import ragged
from bursalens.llm.batches import map_texts
from bursalens.llm.term_tables import count_terms
from bursalens.llm.terms import Terms, split_on_whitespace_and_punctuation, hash_strings
from bursalens.llm.training import (
    MAX_BYTES,
    MAX_DOCUMENTS,
    Adam,
    sample_labelled_documents,
    sigmoid,
    softplus,
)
from bursalens.sources import workspace

_STEM_LENGTHS = (4, 5, 6, 7)
# A sample has so many features that some reach roughly _CHANCE_EVIDENCE by chance alone.
_MIN_EVIDENCE = 4.0
_CHANCE_EVIDENCE = 8.0
_SPARSITY = 1.5
_INITIAL_BIAS = -6.0
_LEARNING_RATE = 0.15
_STEPS = 600
_SCORES_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's logit is `bias` plus the `weights` of the `cues` (hashed features) it contains."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_cues: int = 4096,
    ridge: float = 0.03,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of labelled documents (see `sample_labelled_documents`).

    Spark selects the `max_cues` features most over-represented in toxic documents and encodes each
    document as (sentence, cue) index pairs. Non-negative weights are then fitted on the driver. An L1
    penalty drops cues that may be spurious, while the L2 penalty `ridge` spreads weight over the
    well-supported ones, so an insult gets weight even if it only co-occurred with others. If there
    are no toxic examples, the model has no cues.
    """
    with workspace.scope():
        sample_df = sample_labelled_documents(
            documents, labels, max_documents, max_bytes
        )
        cues, evidence = _select_candidate_cues(sample_df, max_cues)

        def encode_bags(texts: pa.Array) -> Sequence:
            sentences, offsets = _split_sentences(texts)
            sentence_ids, cue_ids = _find_cues(sentences, cues)
            cue_offsets = sentence_ids.searchsorted(offsets)
            local_ids = sentence_ids - offsets[ragged.parent_indices(cue_offsets)]
            return (
                np.diff(offsets),
                ragged.to_arrow(local_ids, cue_offsets),
                ragged.to_arrow(cue_ids, cue_offsets),
            )

        schema = "sentences bigint, places array<int>, cues array<int>"
        bags = (
            map_texts(sample_df, ["rank", "label"], encode_bags, schema)
            .toArrow()
            .sort_by("rank")
        )
    weights, bias = _fit_noisy_or(bags, evidence, ridge)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    offending_from: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, toxicity `score` and `offending` sentence spans, without a shuffle.

    Offending sentences score at least `offending_from`. Spans are end-exclusive code point offsets.
    Null or empty text has no sentences and scores 0. Each row is scored independently, on its text alone.
    """

    def score_batch(texts: pa.Array) -> Sequence:
        sentences, offsets = _split_sentences(texts)
        sentence_ids, cue_ids = _find_cues(sentences, model.cues)
        logits = model.bias + np.bincount(
            sentence_ids, model.weights[cue_ids], len(sentences)
        )
        probs = sigmoid(logits)

        offending = np.flatnonzero(probs >= offending_from)
        span_offsets = offending.searchsorted(offsets)
        char_offsets = ragged.lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        doc_starts = char_offsets[offsets[ragged.parent_indices(span_offsets)]]
        fields = [
            char_offsets[offending] - doc_starts,
            char_offsets[offending + 1] - doc_starts,
            probs[offending],
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return 1 - np.exp(-ragged.reduce(softplus(logits), offsets)), ragged.to_arrow(
            spans, span_offsets
        )

    return map_texts(documents, keep, score_batch, _SCORES_SCHEMA)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into a flat array of sentences, and return it with per-text offsets."""
    data, offsets = ragged.utf8_bytes(texts)
    prev = data[:-1]
    is_terminator = (prev == ord(".")) | (prev == ord("!")) | (prev == ord("?"))
    boundaries = np.union1d(
        offsets,
        1
        + np.flatnonzero((prev == ord("\n")) | is_terminator & (data[1:] <= ord(" "))),
    )
    return ragged.from_utf8_bytes(data, boundaries), boundaries.searchsorted(offsets)


def _hash_word_features(words: Terms) -> np.ndarray:
    """Return one row per vocabulary word, containing the word's hash and its prefix hashes."""
    columns = [words.hashes()]
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        )
        hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
        columns.append(
            np.where(
                pc.utf8_length(words.vocabulary).to_numpy() >= length,
                hashes,
                columns[0],
            )
        )
    return np.column_stack(columns).view(np.int64)


def _distinct_features(texts: pa.Array) -> Terms:
    words = split_on_whitespace_and_punctuation(texts)
    vocabulary, feature_ids = np.unique(_hash_word_features(words), return_inverse=True)
    text_ids, feature_ids = _distinct_pairs(
        ragged.parent_indices(words.offsets)[:, None], feature_ids[words.ids]
    )
    return Terms(
        text_ids.searchsorted(np.arange(len(texts) + 1)),
        feature_ids,
        pa.array(vocabulary),
    )


def _find_cues(sentences: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence and cue indices of all distinct cue matches, sorted by sentence."""
    words = split_on_whitespace_and_punctuation(sentences)
    features = _hash_word_features(words)
    cue_lookup = pd.Index(cues).get_indexer(features.ravel()).reshape(features.shape)
    matches = np.flatnonzero((cue_lookup >= 0).any(axis=1)[words.ids])
    cue_ids = cue_lookup[words.ids[matches]]
    rows, columns = np.nonzero(cue_ids >= 0)
    return _distinct_pairs(
        words.offsets.searchsorted(matches[rows], "right") - 1, cue_ids[rows, columns]
    )


def _distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(ragged.unique_counts(high << 32 | low)[0], 1 << 32)


def _select_candidate_cues(
    sample_df: DataFrame, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features and their evidence: the log-likelihood ratio of their toxic rate vs. the base rate."""
    toxic_count, total_count = sample_df.selectExpr(
        "count_if(label >= 0.5)", "count(*)"
    ).first()
    prior = (toxic_count + 0.5) / (total_count + 1)
    counts_df = count_terms(
        sample_df.selectExpr("text", "label >= 0.5 AS train"),
        _distinct_features,
        "bigint",
    )
    n_pos = col("count")
    n_neg = col("uses") - col("count")
    n_docs = col("uses")
    evidence = n_pos * log(n_pos / n_docs / prior) + zeroifnull(
        n_neg * log(n_neg / n_docs / (1 - prior))
    )
    candidates_df = counts_df.where(
        (n_pos > prior * n_docs) & (evidence >= _MIN_EVIDENCE)
    )
    rows = (
        candidates_df.select("term", evidence.alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .take(max_cues)
    )
    return np.array([row.term for row in rows], np.int64), np.array(
        [row.evidence for row in rows]
    )


def _fit_noisy_or(
    bags: pa.Table, evidence: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR weights and bias by minimising the regularised log loss.

    Given the hazard h = -log(1 - P), the loss is h for a non-toxic document and -log(1 - exp(-h)) for a toxic one.
    """
    labels = bags["label"].to_numpy()
    bag_sizes = bags["sentences"].to_numpy()
    (local_ids, cue_offsets), (cue_ids, _) = ragged.from_arrow(
        bags["places"]
    ), ragged.from_arrow(bags["cues"])
    sentence_keys, sentence_ids = np.unique(
        ragged.parent_indices(cue_offsets) << 32 | local_ids, return_inverse=True
    )
    doc_ids = sentence_keys >> 32
    # Sentences without a cue all have the same score, so only their count is needed.
    no_cue_counts = bag_sizes - np.bincount(doc_ids, minlength=len(bag_sizes))

    l1_penalty = _SPARSITY * sigmoid(_CHANCE_EVIDENCE - evidence)
    parameters = np.append(np.zeros(len(evidence)), _INITIAL_BIAS)
    weights = parameters[:-1]
    optimiser = Adam(parameters, _LEARNING_RATE)
    for _ in range(_STEPS):
        bias = parameters[-1]
        logits = bias + np.bincount(sentence_ids, weights[cue_ids], len(sentence_keys))
        hazard = no_cue_counts * softplus(bias) + np.bincount(
            doc_ids, softplus(logits), len(bag_sizes)
        )
        hazard_grad = 1 + labels / np.expm1(-np.maximum(hazard, 1e-12))
        logit_grad = hazard_grad[doc_ids] * sigmoid(logits)
        bias_grad = logit_grad.sum() + hazard_grad @ no_cue_counts * sigmoid(bias)
        weight_grad = np.bincount(cue_ids, logit_grad[sentence_ids], len(weights))
        optimiser.step(np.append(weight_grad + l1_penalty + ridge * weights, bias_grad))
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
