"""Shared classifier training utilities: bounded sampling of labelled texts and an Adam optimiser."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from bursalens.llm.batches import sanitize_text
from bursalens.sources.workspace import materialize

MAX_DOCUMENTS = 20_000
MAX_BYTES = 64 << 20


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    **extra_cols: Column,
) -> DataFrame:
    """Sample deduplicated texts with their mean `label`, any `extra_cols` and a `rank` sort key.

    `labels` has `doc_id` and a `label` of 0 or 1; rows with nulls are dropped. The sample is selected
    by hash and capped at `max_documents` texts and `max_bytes` in total. Only the sampled labels
    are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels_df = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(avg("label").alias("label"))
    sampled_labels_df = mean_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    content = struct(
        sanitize_text().alias("text"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )
    sample_df = materialize(
        documents.select("doc_id", content.alias("content"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy(xxhash64("content.text").alias("rank"))
        .agg(avg("label").alias("label"), F.max("content").alias("content"))
        .select(
            "rank", "label", "content.*", octet_length("content.text").alias("bytes")
        )
    )
    sizes = sample_df.select("rank", "bytes").orderBy("rank").take(max_documents)
    row_limit = sum(
        total <= max_bytes for total in accumulate(row.bytes for row in sizes)
    )
    return sample_df.filter(
        col("rank") <= sizes[row_limit - 1].rank if row_limit else lit(False)
    ).drop("bytes")


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(
        self,
        parameters: np.ndarray,
        learning_rate: float,
        betas: tuple[float, float] = (0.9, 0.99),
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._decays = betas
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = self._decays
        self._steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - beta2**self._steps)) + 1e-8
        self._parameters -= (
            self._rate / (1 - beta1**self._steps) * self._mean / denominator
        )


def softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-logits))
