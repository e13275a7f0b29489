"""Upsert and merge by key on a partitioned Parquet table that stays readable with `spark.read.parquet`.

Partitioning by key would create millions of small files, so keys share partitions. New rows are staged
in the table's layout. If a partition contains none of their keys, the staged files are moved in and its
existing files are untouched. A partition that contains a replaced key gets a dynamic partition overwrite
with one of its new files; the remaining new files and the retained rows are then moved in. Retained rows
are copied without a shuffle, except for the few false positives from filtering on a very large key set.

All data is staged before the table is modified. If a writer fails after staging, reads raise until
the next write or `repair` completes the commit. Concurrent writers are not supported.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, pmod
from pyspark.sql.types import StructType

from bursalens.operators.membership import with_keys, without_keys
from bursalens.sources import tasks, workspace
from bursalens.sources.filesystem import TempDirectory, HadoopPath
from bursalens.sources.literals import literal_table

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# Spark's readers skip names that start with an underscore.
_BUCKET_COUNT = "_buckets"
_COLUMNS = "_columns"
_RECEIPTS = "_batches"
_STAGING = "_staging"
_ADDING, _REPLACING = "adding", "replacing"
_READY = "_READY"
_REPLACED = "_REPLACED"
_PUBLISHED = "_PUBLISHED"
# Placeholder for a null value in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Enough shuffle partitions that large table partitions rarely collide. Above this, shuffle writes buffer and spill.
_MIN_WRITE_SLOTS = 200


@dataclass(frozen=True)
class TableLayout:
    """The schema and physical layout of a keyed table.

    Attributes:
        schema: The table schema as a DDL string.
        key: The upsert key columns. Keys need not be unique and may contain nulls.
        partition_by: Low-cardinality partition columns, functionally dependent on the key.
        bucket_by: Columns hashed to split each partition into buckets, functionally dependent on the key.
        buckets: The default number of buckets, which the table's first writer can override.
        even_buckets: Whether the row count per `bucket_by` value is bounded, so there are no hot keys.
        replaceable: A boolean column. Rows where it is false are append-only and partitioned separately.
        sort_by: The sort order within each file, which lets lookups skip most Parquet pages.
    """

    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 1
    even_buckets: bool = False
    replaceable: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def mark(self) -> str:
        return f"{zlib.crc32(self.schema.encode()):08x}"

    def is_at(self, spark: SparkSession, path: str) -> bool:
        return (HadoopPath(spark, path) / _COLUMNS / self.mark).exists()


@dataclass(frozen=True)
class Batch:
    """Identifies a batch for exactly-once merging by a unique `name` and a `checksum` of its rows."""

    name: str
    checksum: str


@dataclass
class _KeyLookup:
    """A lookup result: the `keys`, their `count`, the rows in their partitions (`beside`) and the matches (`found`).

    `exact` is true if the write contains all of the keys.
    """

    keys: DataFrame
    count: int
    beside: DataFrame
    found: DataFrame
    exact: bool = True


class KeyedTable:
    """A keyed Parquet table at `path`, which need not exist yet.

    `buckets` is fixed by the first write. Replacing a key rewrites its bucket within one partition, so
    choose enough buckets to limit a rewrite to a few files. The bucket count does not limit parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self._root = HadoopPath(spark, path)
        if set((self._root / _COLUMNS).names()) - {layout.mark}:
            raise ValueError(f"{path} holds another kind of table.")
        self._names = StructType.fromDDL(layout.schema).names
        self._partitions = [
            *layout.partition_by,
            *(["bucket"] if layout.bucket_by else []),
        ]
        self._folders = [
            *([layout.replaceable] if layout.replaceable else []),
            *self._partitions,
        ]
        bucket_markers = (self._root / _BUCKET_COUNT).names()
        self.buckets = (
            int(bucket_markers[0]) if bucket_markers else buckets or layout.buckets
        )

    def has_rows(self) -> bool:
        return self._root.has_data()

    def read(self) -> DataFrame:
        return self._scan().select(self._names)

    def find(self, **values: Column) -> DataFrame:
        """Return the rows that match the given literal values, using partition pruning."""
        if self.layout.bucket_by and values.keys() >= set(self.layout.bucket_by):
            values["bucket"] = self._bucket(
                *[values[name] for name in self.layout.bucket_by]
            )
        df = self._scan()
        for name, value in values.items():
            df = df.filter(col(name) == value)
        return df.select(self._names)

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Return all stored rows in the partitions that `df` maps to. Only partition IDs and counts are collected."""
        pruned_df, _ = self._scan_beside(self._scan(), self._with_bucket(df))
        return pruned_df.select(self._names)

    def in_folder_order(self, df: DataFrame) -> DataFrame:
        """Add `bucket` and range-partition `df` so each task covers few table partitions and no key is split."""
        return tasks.repartition_by_range(
            self._with_bucket(df), *dict.fromkeys([*self._folders, *self.layout.key])
        )

    def replace(self, df: DataFrame) -> None:
        """Upsert `df`, replacing all stored rows for each of its keys. Other keys are unchanged."""
        with self.replacing(df):
            pass

    @contextmanager
    def replacing(
        self,
        df: DataFrame,
        gathered: bool = False,
        prior_lookup: _KeyLookup | None = None,
    ) -> Iterator[HadoopPath]:
        """Run `replace` as a context manager that yields between staging and committing.

        Yields the staging directory. The caller can read it with `read_staged` and add hidden files,
        such as a report, which are committed if and only if the rows are. Set `gathered` to skip
        the shuffle when each task of `df` already covers few table partitions.
        `merge` passes `prior_lookup` to reuse its own key lookup.
        """
        self.repair()
        staging_dir = TempDirectory(self.spark, str(self._root / _STAGING), "change")
        try:
            df = df.select(self._names)
            self._writer(
                self._with_bucket(df) if gathered else self._gathered(df)
            ).parquet(str(staging_dir / _ADDING))
            yield staging_dir / _ADDING
            self._stage_rewrites(staging_dir, prior_lookup)
        except Exception:
            staging_dir.remove()
            raise
        for marker in (
            self._root / f"{_BUCKET_COUNT}/{self.buckets}",
            self._root / f"{_COLUMNS}/{self.layout.mark}",
        ):
            if not marker.exists():
                marker.touch()
        (staging_dir / _READY).touch()
        self._publish(staging_dir)
        staging_dir.remove(first=_READY)

    def read_staged(self, staging_dir: HadoopPath) -> DataFrame:
        return self._read_folder(staging_dir).select(self._names)

    def merge(
        self,
        df: DataFrame,
        combine: CombineFn,
        batch: Batch | None = None,
        gathered: bool = False,
        result_keys: Literal["any", "same", "some"] = "any",
    ) -> None:
        """Upsert `combine(existing_df, df)`, where `existing_df` holds the stored rows for the keys in `df`.

        `df` is evaluated several times, so `materialize` it first if it is expensive. A failed job
        cannot tell whether its merge was committed. To make retries safe, either use an idempotent
        `combine` or pass a `batch`, which is skipped if it was already merged.

        The keys that `combine` returns need a second lookup, unless `result_keys` guarantees that they
        equal the keys of `df` ("same") or are a subset of them ("some"). In those cases the stored rows
        are materialized before being passed to `combine`.
        """
        self.repair()
        if batch and (checksums := (self._root / _RECEIPTS / batch.name).names()):
            if checksums != [batch.checksum]:
                raise ValueError(
                    f"The batch {batch.name} was merged before, with other rows."
                )
            return
        reuse_lookup = result_keys != "any" and self.has_rows()
        table = self._with_small_scans() if reuse_lookup else self
        with workspace.scope(), table._search(self._with_bucket(df)) as lookup:
            if reuse_lookup:
                lookup.found = workspace.materialize(lookup.found, self.spark)
                lookup.exact = result_keys == "same"
            combined_df = combine(lookup.found.select(self._names), df)
            with self.replacing(
                combined_df, gathered, lookup if reuse_lookup else None
            ) as staging_dir:
                if batch:
                    (staging_dir / f"{_RECEIPTS}/{batch.name}/{batch.checksum}").touch()

    def repair(self) -> None:
        """Complete any interrupted commit."""
        for staging_dir in self._unfinished():
            self._publish(staging_dir)
            (staging_dir / _PUBLISHED).touch()

    def _unfinished(self) -> list[HadoopPath]:
        staging_dirs = [
            self._root / f"{_STAGING}/{name}"
            for name in (self._root / _STAGING).names()
        ]
        return [
            path
            for path in staging_dirs
            if (path / _READY).exists() and not (path / _PUBLISHED).exists()
        ]

    def _stage_rewrites(
        self, staging_dir: HadoopPath, prior_lookup: _KeyLookup | None
    ) -> None:
        """For each partition with a replaced key, reserve one new file for the overwrite and stage retained rows."""
        if not (self.has_rows() and (staging_dir / _ADDING).has_data()):
            return
        replaceable = self.layout.replaceable or "true"
        prefix = f"{replaceable}=true/" if self.layout.replaceable else ""
        if prior_lookup and prior_lookup.exact:
            lookup_context = nullcontext(prior_lookup)
        else:
            staged_df = self._read_folder(staging_dir / _ADDING).filter(replaceable)
            # An empty string partition value is read back as null, so the prior lookup would not cover that key.
            reuse_lookup = prior_lookup and not any(
                _NULL_PARTITION_VALUE in file for file in staged_df.inputFiles()
            )
            lookup_context = self._with_small_scans()._search(
                staged_df, within=prior_lookup if reuse_lookup else None
            )
        with lookup_context as lookup:
            stale_partitions = [
                partition_id
                for partition_id, _ in self._labels(
                    lookup.found.filter(replaceable)
                ).collect()
            ]
            if not stale_partitions:
                return
            partition_dirs = self._partition_folders(lookup.beside)
            for subdir in (
                prefix + partition_dirs[partition_id]
                for partition_id in stale_partitions
            ):
                first_file = min(
                    file
                    for file in (staging_dir / f"{_ADDING}/{subdir}").names()
                    if file.endswith(".parquet")
                )
                (staging_dir / f"{_ADDING}/{subdir}/{first_file}").move_into(
                    staging_dir / f"{_REPLACING}/{subdir}/{first_file}"
                )
            existing_df = lookup.beside.filter(replaceable).filter(
                self._label().isin(stale_partitions)
            )
            retained_df = without_keys(
                existing_df, lookup.keys, self._gathered, lookup.count
            )
            self._writer(retained_df).parquet(str(staging_dir / _ADDING), "append")

    @contextmanager
    def _search(
        self, df: DataFrame, within: _KeyLookup | None = None
    ) -> Iterator[_KeyLookup]:
        """Look up the keys of `df` using partition pruning. `df` must already have its `bucket` column.

        If an earlier lookup `within` covers all the keys, only the rows it matched are read.
        """
        existing_df = within.beside if within else self._scan()
        with self._keys_beside(existing_df, df) as candidate_keys_df:
            pruned_df, key_count = self._scan_beside(existing_df, candidate_keys_df)
            keys_df = candidate_keys_df.select(*self.layout.key)
            yield _KeyLookup(
                keys_df,
                key_count,
                pruned_df,
                with_keys(within.found if within else pruned_df, keys_df, key_count),
            )

    @contextmanager
    def _keys_beside(
        self, existing_df: DataFrame, df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the keys of `df` that fall in a partition of `existing_df` and so may already exist.

        The keys are written out and counted; otherwise Spark would shuffle the table before learning their size.
        """
        if not self.has_rows():
            yield self._keys(df).limit(0)
            return
        keys_df = self._keys(
            df.filter(self._label().isin(list(self._partition_folders(existing_df))))
        )
        temp_dir = TempDirectory(self.spark, str(self._root / _STAGING), "keys")
        try:
            keys_df.write.parquet(str(temp_dir), "append")
            yield existing_df.sparkSession.read.schema(keys_df.schema).parquet(
                str(temp_dir)
            )
        finally:
            temp_dir.remove()

    def _with_small_scans(self) -> KeyedTable:
        return KeyedTable(
            tasks.small_scans(self.spark), str(self._root), self.layout, self.buckets
        )

    def _publish(self, staging_dir: HadoopPath) -> None:
        if (staging_dir / _REPLACING).exists() and not (
            staging_dir / _REPLACED
        ).exists():
            self._overwrite_partitions(
                self._with_small_scans()._read_folder(staging_dir / _REPLACING)
            )
            (staging_dir / _REPLACED).touch()
        (staging_dir / _ADDING).move_into(self._root)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            str(self._root), "overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(*self._folders, *self.layout.sort_by)
        # Cap the row group size, since a row group cannot be split across read tasks.
        return sorted_df.write.partitionBy(self._folders).option(
            "parquet.block.size", tasks.TASK_BYTES
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle each table partition's rows into few tasks to avoid writing small files."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = tasks.estimate_task_count(df) or shuffle_partitions
        if self.layout.even_buckets and (
            num_tasks % self.buckets == 0 or self.buckets % num_tasks == 0
        ):
            # Buckets use the same hash as Spark's shuffle, so they align with the shuffle partitions.
            # Spark skips this shuffle if the rows were just grouped by the same columns.
            return self._with_bucket(
                tasks.repartition_by_key(df, *self.layout.bucket_by)
            )
        # Rebalancing coalesces small partitions into one task and splits skewed ones across several.
        return self._with_bucket(df).hint(
            "rebalance", max(shuffle_partitions, _MIN_WRITE_SLOTS), *self._folders
        )

    def _scan(self) -> DataFrame:
        if self._unfinished():
            raise RuntimeError(
                f"A write to {self._root} is unfinished. If its job has stopped, run it again."
            )
        return self._read_folder(self._root)

    def _scan_beside(
        self, existing_df: DataFrame, df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return `existing_df` pruned to the partitions of `df`, and the row count of `df` from the same pass."""
        partition_counts = self._labels(df).collect() if self.has_rows() else []
        return existing_df.filter(
            self._label().isin([partition_id for partition_id, _ in partition_counts])
        ), sum(count for _, count in partition_counts)

    def _partition_folders(self, scan_df: DataFrame) -> dict[str, str]:
        """Map each partition ID to its directory, based on the input files of `scan_df`."""
        depth, partition_dirs = len(self._partitions), {}
        # Decode twice: file paths are URIs, and partition values are also escaped in directory names.
        for segments in {
            tuple(unquote(file).split("/")[-depth - 1 : -1])
            for file in scan_df.inputFiles()
        }:
            values = [unquote(segment.partition("=")[2]) for segment in segments]
            partition_dirs[
                "/".join(value for value in values if value != _NULL_PARTITION_VALUE)
            ] = "/".join(segments)
        return partition_dirs

    def _read_folder(self, directory: HadoopPath) -> DataFrame:
        schema = self.layout.schema + (", bucket int" if self.layout.bucket_by else "")
        if not directory.has_data():
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(str(directory))

    def _keys(self, df: DataFrame) -> DataFrame:
        return df.select(
            *dict.fromkeys([*self.layout.key, *self._partitions])
        ).distinct()

    def _label(self) -> Column:
        return concat_ws("/", *self._partitions)

    def _labels(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._partitions)
            .count()
            .filter("count > 0")
            .select(self._label(), "count")
        )

    def _bucket(self, *columns: Column | str) -> Column:
        return pmod(F.hash(*columns), self.buckets)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket_by = self.layout.bucket_by
        return df.withColumn("bucket", self._bucket(*bucket_by)) if bucket_by else df
