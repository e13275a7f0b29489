import math

import numpy as np
import pytest

from bursalens.llm.top_k import _search_tile, quantize, top_k
from bursalens.sources.literals import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.samples import collect_sorted_rows


def make_quantized_vectors_df(spark, rows):
    return quantize(
        with_conflicting_columns(
            literal_table(spark, rows, "vec_id bigint, embedding array<double>")
        )
    )


@pytest.mark.parametrize("bands, block_rows", [(2, 10_000), (4, 25)])
def test_top_k_matches_brute_force(spark, bands, block_rows):
    embeddings = np.random.default_rng(0).normal(0, 0.01, (600, 7))
    embeddings[::3], embeddings[20] = embeddings[0], 0
    quantized = np.floor(1024 * embeddings).astype(int)
    expected = []
    for query_id in range(0, 600, 20):
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(quantized @ quantized[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:10], 1)
        ]

    vectors_df = make_quantized_vectors_df(spark, enumerate(embeddings.tolist()))
    assert (
        collect_sorted_rows(
            top_k(
                vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, bands, block_rows
            )
        )
        == expected
    )


def test_top_k_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    large_value = 2**20 + 2**-10
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [large_value, -0.0001]),
        (5, []),
        (6, [0.0, 1.0, 9.0]),
        (6, [0.0, 1.0, 9.0]),
        (7, [large_value]),
        (8, [-1e12]),
    ]
    vectors_df = make_quantized_vectors_df(spark, invalid_rows + valid_rows)
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id < 5"), vectors_df), "rank", "vec_id", "score"
    ) == [
        (1, 7, (2**30 + 1) ** 2),
        (2, 5, 0),
        (3, 6, -1024),
        (4, 6, -1024),
        (5, 8, -(2**63)),
    ]
    assert (
        top_k(vectors_df, make_quantized_vectors_df(spark, [])).count()
        == top_k(make_quantized_vectors_df(spark, []), vectors_df).count()
        == 0
    )


def test_duplicate_ids_are_distributed_across_blocks(spark, monkeypatch):
    def search_tile_with_size_check(queries, candidates, *args):
        if len(candidates) > 150:
            raise ValueError(f"A block has {len(candidates)} rows.")
        return _search_tile(queries, candidates, *args)

    monkeypatch.setattr("bursalens.llm.top_k._search_tile", search_tile_with_size_check)
    vectors_df = make_quantized_vectors_df(
        spark, [(0, [1.0]), *[(7, [float(i)]) for i in range(1_000)]]
    )
    result_df = top_k(vectors_df.filter("vec_id = 0"), vectors_df, k=2, block_rows=100)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 7, 999 << 20),
        (0, 2, 7, 998 << 20),
    ]
