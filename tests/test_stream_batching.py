"""Check that each streaming query gives the same result when input arrives out of order across micro-batches."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from bursalens.plans import inputs, streams
from bursalens.sources.locations import Location
from tests.comparison import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY

BATCHES = 3


@pytest.fixture(scope="module")
def shuffled_dir(data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shuffled"))
    for name in inputs.TABLE_SCHEMAS:
        table = pq.read_table(inputs.path(data_dir, name))
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        os.mkdir(inputs.path(output_dir, name))
        for batch_id, row_indices in enumerate(
            np.array_split(shuffled_indices, BATCHES)
        ):
            pq.write_table(
                table.take(row_indices),
                f"{inputs.path(output_dir, name)}/{batch_id}.parquet",
            )
    return output_dir


@pytest.mark.parametrize(
    "query",
    [query for query in SQL_BY_QUERY if query.__module__ == streams.__name__],
    ids=lambda query: query.__name__,
)
def test_result_is_independent_of_batching_and_input_order(
    spark, duck, shuffled_dir, monkeypatch, query
):
    original_path = inputs.path
    read_options = {"maxFilesPerTrigger": "1"}
    monkeypatch.setattr(
        inputs,
        "path",
        lambda *args: Location(original_path(*args), options=read_options),
    )
    assert_matches_sql(query(spark, shuffled_dir), duck, SQL_BY_QUERY[query])
