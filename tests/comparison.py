"""Helpers for comparing Spark results against DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bursalens.plans import inputs


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in inputs.TABLE_SCHEMAS:
        connection.read_parquet(inputs.path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(result_df, connection, sql):
    assert_same_table(result_df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_table(actual, expected):
    """Assert equal schemas and rows, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual, expected = _sort_table(_flatten_table(actual)), _sort_table(
        _flatten_table(expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            # Allow rounding error in sums that cancel to near zero. Densities are legitimately
            # tiny, so they get no absolute tolerance.
            atol = 0 if name == "density" else 1e-12
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, atol, err_msg=name
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(mismatches)} values differ in {name}, such as {mismatches[:3]}"
            )


def _normalize_type(data_type):
    if pa.types.is_timestamp(data_type):
        return "timestamp" if data_type.tz else "timestamp_ntz"
    return str(data_type)


def _flatten_table(table):
    """Flatten structs into columns and explode arrays with their positions. An empty array yields a null."""
    for field in table.schema:
        if pa.types.is_struct(field.type):
            return _flatten_table(table.flatten())
        if pa.types.is_list(field.type):
            lists = table[field.name].combine_chunks()
            table = table.append_column("length", lists.value_lengths())
            lists = pc.if_else(
                pc.equal(lists.value_lengths(), 0), pa.scalar([None], lists.type), lists
            )
            parent_indices = pc.list_parent_indices(lists).to_numpy()
            positions = np.arange(len(parent_indices)) - np.searchsorted(
                parent_indices, parent_indices
            )
            exploded = table.drop_columns(field.name).take(parent_indices)
            exploded = exploded.append_column("position", pa.array(positions))
            return _flatten_table(exploded.append_column(field.name, lists.flatten()))
    return table


def _sort_table(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(pc.field(field.name), "ascending") for field in sort_fields])
