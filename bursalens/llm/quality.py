"""Score document quality with a factorisation machine (Rendle, 2010).

Features are hashed words, text structure statistics and hashed metadata. Each has a linear weight and
a short latent factor vector, and a pairwise interaction is the dot product of two such vectors. The sum
over all pairs equals half of (sum of v x)^2 - sum of (v x)^2, so scoring is linear in the feature count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from bursalens.llm import ragged
from bursalens.llm.batches import map_texts
from bursalens.llm.terms import hash_strings, drop_empty_terms
from bursalens.llm.text_structure import structure_statistics
from bursalens.llm.training import (
    MAX_BYTES,
    MAX_DOCUMENTS,
    Adam,
    sample_labelled_documents,
    sigmoid,
)
from bursalens.sources import workspace

_WORD_BUCKETS = 1 << 14
_METADATA_BUCKETS = 1 << 10
_TOTAL_HASH_BUCKETS = _WORD_BUCKETS + _METADATA_BUCKETS
_MAX_DEVIATIONS = 4.0
_BATCH = 64
_STEPS = 300
_LEARNING_RATE = 0.03
_RIDGE = 1e-3


@dataclass(frozen=True)
class SparseFeatures:
    """A feature matrix in CSR format: row `n` is the slice `offsets[n]:offsets[n + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        value_indices = ragged.concat_ranges(self.offsets[row_indices], lengths)
        return SparseFeatures(
            ragged.lengths_to_offsets(lengths),
            self.columns[value_indices],
            self.values[value_indices],
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine. Each row of `parameters` holds a feature's weight and latent factors.

    The hashed features come first, then the statistics, standardised by `centre` and `spread`, and
    finally a bias term. `metadata` holds the SQL expressions whose values are hashed.
    """

    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def complete(
        self, hashed_features: SparseFeatures, statistics: np.ndarray
    ) -> SparseFeatures:
        """Append the standardised statistics and the bias term to each row."""
        standardised = np.clip(
            (statistics - self.centre) / self.spread, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        dense_features = np.column_stack([standardised, np.ones(len(standardised))])
        n_rows, n_dense = dense_features.shape
        row_ends = np.repeat(hashed_features.offsets[1:], n_dense)
        return SparseFeatures(
            hashed_features.offsets + n_dense * np.arange(n_rows + 1),
            np.insert(
                hashed_features.columns,
                row_ends,
                np.tile(_TOTAL_HASH_BUCKETS + np.arange(n_dense), n_rows),
            ),
            np.insert(hashed_features.values, row_ends, dense_features.ravel()),
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_documents: int = MAX_DOCUMENTS // 2,
    max_bytes: int = MAX_BYTES // 2,
) -> QualityModel:
    """Train a quality model on a sample of labelled documents, bounded as in `sample_labelled_documents`.

    `metadata` lists SQL expressions over `documents` to use as categorical features; null is its own category.
    `rank` is the number of latent factors. If there are no labelled documents, every text scores 0.5.
    """

    def featurise_batch(texts: pa.Array, categories: pa.Array) -> Sequence:
        hashed_features, statistics = _extract_features(texts, categories)
        sparse_arrays = [
            ragged.to_arrow(array, hashed_features.offsets)
            for array in (hashed_features.columns, hashed_features.values)
        ]
        return *sparse_arrays, pa.array(list(statistics))

    with workspace.scope():
        sample_df = sample_labelled_documents(
            documents,
            labels,
            max_documents,
            max_bytes,
            categories=_hash_metadata(metadata),
        )
        schema = "columns array<int>, values array<float>, statistics array<double>"
        features_df = map_texts(
            sample_df, ["rank", "label"], featurise_batch, schema, col("categories")
        )
        examples = features_df.toArrow().sort_by("rank")
    return _fit(examples, rank, tuple(metadata))


def score_quality(
    documents: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and a quality `score` between 0 and 1, without a shuffle.

    Null text is treated as empty and scored normally, with all-zero statistics. Rows are scored
    independently, using only their text and the model's metadata expressions.
    """

    def score_batch(texts: pa.Array, categories: pa.Array) -> Sequence:
        features = model.complete(*_extract_features(texts, categories))
        return [sigmoid(factorised_logits(model.parameters, features)[0].astype(float))]

    return map_texts(
        documents, keep, score_batch, "score double", _hash_metadata(model.metadata)
    )


def factorised_logits(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and the sum of its latent factor vectors, weighted by feature value."""
    weighted = parameters[features.columns] * features.values[:, None]
    sums = ragged.reduce(weighted, features.offsets)
    sum_of_squares = ragged.reduce(
        np.einsum("ij,ij->i", weighted[:, 1:], weighted[:, 1:]), features.offsets
    )
    return (
        sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2,
        sums[:, 1:],
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [
        F.hash(lit(expression), expr(expression).cast("string"))
        for expression in metadata
    ]
    return F.array(
        *[pmod(value, _METADATA_BUCKETS) + _WORD_BUCKETS for value in hashes]
    ).cast("array<int>")


def _extract_features(
    texts: pa.Array, categories: pa.Array
) -> tuple[SparseFeatures, np.ndarray]:
    """Return hashed features and structure statistics. A text's word vector has unit L2 norm, as does each category."""
    words = drop_empty_terms(pc.ascii_split_whitespace(texts))
    word_buckets = (
        hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_BUCKETS
    ).astype(np.int64)
    category_buckets, offsets = ragged.from_arrow(categories)
    packed_keys = [
        ragged.parent_indices(words.offsets) << 32 | word_buckets[words.ids],
        ragged.parent_indices(offsets) << 32 | category_buckets,
    ]
    unique_keys, counts = ragged.unique_counts(np.concatenate(packed_keys))
    rows = unique_keys >> 32
    columns = unique_keys.astype(np.int32)
    frequencies = counts / np.where(columns < _WORD_BUCKETS, words.lengths[rows], 1)
    offsets = rows.searchsorted(np.arange(len(texts) + 1))
    return SparseFeatures(
        offsets, columns, np.sqrt(frequencies, dtype=np.float32)
    ), structure_statistics(texts, words)


def _fit(examples: pa.Table, rank: int, metadata: tuple[str, ...]) -> QualityModel:
    n_statistics = _extract_features(pa.array([""]), pa.array([[_WORD_BUCKETS]]))[
        1
    ].shape[1]
    parameters = np.zeros(
        (_TOTAL_HASH_BUCKETS + n_statistics + 1, 1 + rank), np.float32
    )
    if not len(examples):
        return QualityModel(
            parameters, np.zeros(n_statistics), np.ones(n_statistics), metadata
        )

    labels = examples["label"].to_numpy()
    columns, offsets = ragged.from_arrow(examples["columns"])
    hashed_features = SparseFeatures(
        offsets, columns, ragged.from_arrow(examples["values"])[0]
    )
    statistics = ragged.from_arrow(examples["statistics"])[0].reshape(-1, n_statistics)
    model = QualityModel(
        parameters, statistics.mean(axis=0), statistics.std(axis=0) + 0.05, metadata
    )

    rng = np.random.default_rng(0)
    parameters[:, 1:] = rng.normal(0, 0.01, (len(parameters), rank))
    optimiser = Adam(parameters, _LEARNING_RATE)
    for batch_indices in np.resize(rng.permutation(len(labels)), (_STEPS, _BATCH)):
        features = model.complete(
            hashed_features.take(batch_indices), statistics[batch_indices]
        )
        optimiser.step(
            _gradient(parameters, features, labels[batch_indices]) + _RIDGE * parameters
        )
    return model


def _gradient(
    parameters: np.ndarray, features: SparseFeatures, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean log loss. For factor v of a feature with value x, d(logit)/dv = x (sum - v x)."""
    logits, factor_sums = factorised_logits(parameters, features)
    row_indices = ragged.parent_indices(features.offsets)
    weighted_errors = ((sigmoid(logits) - labels) / len(labels))[
        row_indices
    ] * features.values

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(features.columns, values, len(parameters))

    gradient = np.column_stack(
        [
            sum_by_feature(weighted_errors),
            *[
                sum_by_feature(weighted_errors * factor_sum[row_indices])
                for factor_sum in factor_sums.T
            ],
        ]
    )
    gradient[:, 1:] -= (
        parameters[:, 1:] * sum_by_feature(weighted_errors * features.values)[:, None]
    )
    return gradient.astype(parameters.dtype)
