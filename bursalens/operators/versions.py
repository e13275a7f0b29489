"""Upserts that keep the latest version of each key and count its versions.

Superseded versions are appended to separate partitions (`is_current=false`) and never rewritten. They
provide an audit trail and let a merge detect rows that were already processed. Batches may therefore
be replayed, overlap or arrive out of order. A merge writes only inserted or updated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from bursalens.operators.joins import null_safe_join
from bursalens.operators.membership import with_keys, without_keys
from bursalens.sources.keyed_table import KeyedTable, TableLayout
from bursalens.sources.workspace import materialize


def versioned_layout(
    schema: str,
    key: tuple[str, ...],
    partition_by: tuple[str, ...] = (),
    bucket_by: tuple[str, ...] = (),
    buckets: int = 1,
) -> TableLayout:
    """Build the table layout for `upsert_latest` by adding version-tracking columns to `schema`."""
    versioned_schema = f"{schema}, versions bigint, copies bigint, is_current boolean"
    return TableLayout(
        versioned_schema,
        key,
        partition_by,
        bucket_by,
        buckets,
        replaceable="is_current",
    )


def upsert_latest(table: KeyedTable, df: DataFrame, order: Sequence[str]) -> None:
    """Upsert `df`, marking the row with the highest `order` values for each key as current.

    Rows with the same key and order values are duplicates of one version, and each duplicate within a
    batch is counted. A version redelivered in another batch is not counted again.
    `df` is read several times, so `materialize` it first if it is expensive to compute.
    """

    def merge_fn(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return _compute_changed_rows(existing_df, incoming_df, table.layout.key, order)

    table.merge(df, merge_fn, result_keys="some")


def read_current_rows(table: KeyedTable) -> DataFrame:
    """Return the current row for each key, with its `versions` count."""
    return table.read().filter("is_current").drop("copies", "is_current")


def _compute_changed_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the rows to insert or update for the incoming keys.

    Most keys have a single row, which is current by definition, so only duplicate keys need ranking.
    They are found by key hash, so that this shuffle carries one number per row. A hash collision only
    causes unnecessary ranking. Rows with unique keys reach the table's writer without a shuffle.
    """
    df = incoming_df.unionByName(
        existing_df.select(*incoming_df.columns, "copies"), allowMissingColumns=True
    )
    df = df.withColumn("key_hash", xxhash64(*key))
    duplicate_hashes_df = materialize(
        df.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    hash_count = duplicate_hashes_df.count()

    unique_df = without_keys(df, duplicate_hashes_df, count=hash_count).withColumns(
        {"copies": lit(1), "versions": lit(1), "is_current": lit(True)}
    )
    ranked_df = _rank_versions(
        with_keys(df, duplicate_hashes_df, hash_count).drop("key_hash"), key, order
    )
    state_cols = [*key, *order, "copies", "versions", "is_current"]
    return unique_df.drop("key_hash").unionByName(
        null_safe_join(
            ranked_df, existing_df.select(state_cols), state_cols, "left_anti"
        )
    )


def _rank_versions(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per version, flag each key's latest as current and set its `versions` count.

    `copies` is populated for existing rows and null for incoming rows.
    """
    payload_cols = [name for name in df.columns if name not in (*key, *order, "copies")]
    copy_count = greatest(F.max("copies"), count_if(isnull("copies"))).alias("copies")
    versions_df = materialize(
        df.groupBy(*key, *order).agg(
            copy_count, *[first(name).alias(name) for name in payload_cols]
        )
    )
    latest_df = versions_df.groupBy(*key).agg(
        F.max(struct(*order)).alias("latest"), F.sum("copies").alias("versions")
    )
    ranked_df = null_safe_join(versions_df, latest_df, key, "inner")
    is_current = struct(*order) == col("latest")
    tracking_cols = {
        "is_current": is_current,
        "versions": when(is_current, col("versions")),
    }
    return ranked_df.withColumns(tracking_cols).drop("latest")
