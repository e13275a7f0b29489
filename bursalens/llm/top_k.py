"""Exact top-k search by integer inner product, using three-phase uniform threshold (TPUT; Cao and Wang, 2004).

The dimensions are split into m bands. Each band ranks the candidates by partial score, and a
candidate's total score is the sum across these m lists.

1. Each tile selects the top entries of its local lists. The k-th highest total across all tiles, t, is
   a safe cutoff: k candidates are known to score at least t.
2. The cutoff is sent to all tiles with its query. A total of t requires at least t / m in some list, so
   only entries that meet this uniform threshold need to be considered.
3. Their remaining partial scores are added, and the exact totals of at least t are ranked.

A tile pairs a block of queries with a block of candidates, both of bounded size. It returns at most
k entries per query regardless of ties, and neither side is ever collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from bursalens.llm import ragged
from bursalens.sources.workspace import materialize

BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 128
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ENTRY_COLUMNS = ("query_id", "vec_id", "score")


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each component x of `embedding`.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_bands: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs use the output schema of `quantize`. Ties go to the smaller id, and a query never matches
    its own id. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Queries are
    deduplicated by id, keeping the greatest vector; candidates are not deduplicated.
    """
    unique_queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.max("vector").alias("query")
    )
    # Many rows may share an id, so assign candidates to blocks by a unique row id to avoid skew.
    indexed_candidates = candidates.select(
        "vec_id", "vector", monotonically_increasing_id().alias("row")
    )
    unique_queries, candidates = materialize(unique_queries), materialize(
        indexed_candidates
    )
    grid_shape = [
        max(1, math.ceil(df.count() / block_rows))
        for df in (unique_queries, candidates)
    ]

    def rank_candidates(queries_df: DataFrame, selector: Callable) -> DataFrame:
        tiles = _group_by_tile(queries_df, "query_id", grid_shape, 0).cogroup(
            _group_by_tile(candidates, "row", grid_shape, 1)
        )
        schema = ", ".join(f"{name} bigint" for name in _ENTRY_COLUMNS)
        entries_df = tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, selector, k, n_bands), schema
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return entries_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    initial_top_k_df = rank_candidates(unique_queries, partial(_list_heads, k + 1))
    cutoffs = materialize(
        initial_top_k_df.filter(col("rank") == k).select(
            "query_id", col("score").alias("cutoff")
        )
    )
    return rank_candidates(
        unique_queries.join(cutoffs, "query_id", "left"), _above_threshold
    )


def _group_by_tile(df: DataFrame, key_col: str, grid_shape: list[int], axis: int):
    """Group rows by tile, hashing each to one block along `axis` and replicating it across the other axis."""
    block_id = pmod(xxhash64(key_col), grid_shape[axis])
    df = df.withColumn(
        "across", explode(sequence(lit(0), lit(grid_shape[1 - axis] - 1)))
    )
    query_block, candidate_block = (
        (col("across"), block_id) if axis else (block_id, col("across"))
    )
    df = df.withColumn(
        "tile", query_block.cast("bigint") * grid_shape[1] + candidate_block
    ).drop("across")
    # Tiles are small in bytes but compute-heavy, so fix the partition count to stop Spark coalescing them.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, "tile").groupBy("tile")


def _list_heads(length: int, lists: list[np.ndarray], _: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(lists[0].shape, bool)
    length = min(length, is_selected.shape[1])
    for scores in lists:
        np.put_along_axis(
            is_selected, scores.argpartition(-length, axis=1)[:, -length:], True, axis=1
        )
    return is_selected


def _above_threshold(lists: list[np.ndarray], cutoffs: np.ndarray) -> np.ndarray:
    meets_threshold = [
        scores * len(lists) >= cutoffs.astype(scores.dtype)[:, None] for scores in lists
    ]
    return np.any(meets_threshold, axis=0) | (cutoffs == _LOWEST)[:, None]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, selector: Callable, k: int, n_bands: int
) -> pa.Table:
    """Return each query's top `k` entries among the candidates that `selector` picks from the per-band scores."""
    entries = [np.empty((len(_ENTRY_COLUMNS), 0), np.int64)]
    if len(queries) and len(candidates):
        query_matrix, candidate_matrix = _exact_matrices(
            queries["query"], candidates["vector"]
        )
        query_ids = queries["query_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        nullable_cutoffs = (
            queries["cutoff"]
            if "cutoff" in queries.column_names
            else pa.nulls(len(queries), pa.int64())
        )
        cutoffs = nullable_cutoffs.fill_null(_LOWEST).to_numpy()
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            band_matrices = [
                np.array_split(matrix, n_bands, axis=1)
                for matrix in (query_matrix[batch], candidate_matrix)
            ]
            band_scores = [left @ right.T for left, right in zip(*band_matrices)]
            rows, columns = np.nonzero(
                selector(band_scores, cutoffs[batch])
                & (query_ids[batch, None] != candidate_ids)
            )
            total_scores = np.clip(
                sum(scores[rows, columns] for scores in band_scores), _LOWEST, _HIGHEST
            ).astype(np.int64)
            batch_entries = np.stack(
                [query_ids[batch][rows], candidate_ids[columns], total_scores]
            )
            entries.append(
                _top_k_per_query(
                    batch_entries[:, total_scores >= cutoffs[batch][rows]], k
                )
            )
    return pa.table(list(np.concatenate(entries, axis=1)), _ENTRY_COLUMNS)


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    query_ids, candidate_ids, total_scores = entries
    sorted_entries = entries[:, np.lexsort((candidate_ids, ~total_scores, query_ids))]
    return sorted_entries[
        :,
        np.arange(len(candidate_ids))
        - sorted_entries[0].searchsorted(sorted_entries[0])
        < k,
    ]


def _exact_matrices(*vector_arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices, using float64 if every score stays exact and Python ints otherwise."""
    flattened = [ragged.from_arrow(vectors) for vectors in vector_arrays]
    n_dims = max(int(np.diff(offsets).max()) for _, offsets in flattened)
    score_bound = n_dims * math.prod(
        np.abs(values.astype(float)).max(initial=0) for values, _ in flattened
    )
    matrices = [np.zeros((len(vectors), n_dims), np.int64) for vectors in vector_arrays]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    return [
        matrix.astype(float if score_bound < 2**48 else object) for matrix in matrices
    ]
