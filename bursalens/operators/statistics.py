"""Multi-column summary statistics, each computed in a single pass that emits a few rows per task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    reverse,
    stddev_samp,
    when,
)

from bursalens.functions.numeric import is_finite, pearson
from bursalens.sources.literals import literal_table


def unpivot_finite_values(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot `columns` to one row per finite `value`, with the source column's name in `name_col`."""
    return df.unpivot(list(id_cols), list(columns), name_col, "value").filter(
        is_finite(col("value"))
    )


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    for name in columns:
        df = df.filter(is_finite(col(name)))
    return df


def summary_aggregates(value: Column | str) -> list[Column]:
    """Return aggregate expressions for `mean`, sample `stddev`, `min_value` and `max_value`."""
    return [
        avg(value).alias("mean"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it keeps every column listed in a report on empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def describe(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per column: `n`, plus summary statistics if numeric or the min and max if a string."""
    fields = [
        "column_name",
        "n",
        "mean",
        "stddev",
        "min_value",
        "max_value",
        "min_text",
        "max_text",
    ]
    numeric_template = (
        "'{0}', count({0}), avg({0}), stddev_samp({0}), min({0}), max({0}), null, null"
    )
    string_template = "'{0}', count({0}), null, null, null, null, min({0}), max({0})"
    row_exprs = [
        *map(string_template.format, string_cols),
        *map(numeric_template.format, numeric_cols),
    ]
    summary = df.selectExpr(f"stack({len(row_exprs)}, {', '.join(row_exprs)})").toDF(
        *fields
    )
    return summary if string_cols else summary.drop("min_text", "max_text")


def explode_column_pairs(
    df: DataFrame, id_cols: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Explode each row into one row per column pair, with `x_name`, `y_name`, `x` and `y`."""
    stack_args = ", ".join(f"'{x}', '{y}', `{x}`, `{y}`" for x, y in pairs)
    return df.selectExpr(
        *id_cols, f"stack({len(pairs)}, {stack_args}) AS (x_name, y_name, x, y)"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair, over the `n` rows where both are finite."""
    upper_triangle = list(combinations_with_replacement(columns, 2))
    both_finite = is_finite(col("x")) & is_finite(col("y"))
    correlations = (
        explode_column_pairs(append_null_row(df.select(*columns)), [], upper_triangle)
        .withColumns({axis: when(both_finite, col(axis)) for axis in ("x", "y")})
        .groupBy("x_name", "y_name")
        .agg(count("x").alias("n"), pearson("x", "y").alias("correlation"))
    )
    names = array("x_name", "y_name")
    symmetric_df = correlations.withColumn(
        "names", explode(array_distinct(array(names, reverse(names))))
    )
    return symmetric_df.selectExpr(
        "names[0] AS x_name",
        "names[1] AS y_name",
        "n",
        "if(x_name = y_name, sign(correlation), correlation) AS correlation",
    )


def principal_components(
    df: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Compute PCA eigenvalues and loadings from the correlation matrix of the all-finite rows.

    Spark computes the matrix, and only its entries are collected to the driver. The result is empty
    if any column is constant.
    """
    schema = f"component int, {name_col} string, eigenvalue double, loading double"
    matrix_entries = correlation_matrix(
        filter_finite_rows(df, columns), columns
    ).collect()
    correlations = {
        (entry.x_name, entry.y_name): entry.correlation for entry in matrix_entries
    }
    if None in correlations.values():
        return literal_table(df.sparkSession, [], schema)

    eigenvalues, eigenvectors = np.linalg.eigh(
        [[correlations[x, y] for y in columns] for x in columns]
    )
    loadings = []
    for component, index in enumerate(np.argsort(-eigenvalues), 1):
        # An eigenvector's sign is arbitrary, so make its largest-magnitude entry positive for reproducibility.
        eigenvector = eigenvectors[:, index] * np.sign(
            max(eigenvectors[:, index], key=abs)
        )
        loadings += [
            (component, column, max(float(eigenvalues[index]), 0.0), float(loading))
            for column, loading in zip(columns, eigenvector)
        ]
    return literal_table(df.sparkSession, loadings, schema)
