"""Job sources and sinks. A plain path is treated as Parquet; use a `Location` for any other format."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from bursalens.sources.filesystem import HadoopPath

PARSE_PARTITIONS = "spark.bursalens.parsePartitions"

_FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")
# Matches the entries Spark writes to a table directory, including checksum files.
_TABLE_FILE_PATTERN = re.compile(r"\.?(part-\d{5,}\b.*|_SUCCESS(\.crc)?|_temporary)")
_NUM_KEY_RANGES = 32


@dataclass(frozen=True)
class Location:
    """A Spark data source. Connectors configured entirely through options need no path."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


LocationLike = str | Location
# Batch jobs also accept a DataFrame that the caller has already filtered or transformed.
Source = LocationLike | DataFrame


def _to_location(location: LocationLike) -> Location:
    return location if isinstance(location, Location) else Location(location)


def read(
    spark: SparkSession, source: Source, schema: StructType | str | None = None
) -> DataFrame:
    """Read a source with `schema`, inferring it if omitted. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    location = _to_location(source)
    return spark.read.load(location.path, location.format, schema, **location.options)


def infer_source_schema(spark: SparkSession, source: Source) -> StructType:
    """Infer a source's schema. Return an empty schema for an empty source or a headerless CSV."""
    try:
        schema = read(spark, source).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()
    return StructType() if "_c0" in schema.names else schema


def read_stream(
    spark: SparkSession, source: LocationLike, schema: StructType | str
) -> DataFrame:
    """Stream a source as new files arrive. The `maxBytesPerTrigger` option controls the micro-batch size."""
    location = _to_location(source)
    path = location.path
    if path and HadoopPath(spark, path).is_file():
        # File streams accept only directories and globs, so express a single file as a glob.
        parent_dir, slash, name = path.rpartition("/")
        path = f"{parent_dir}{slash}{{{name}}}"
    return spark.readStream.load(path, location.format, schema, **location.options)


def append(df: DataFrame, target: LocationLike) -> None:
    location = _to_location(target)
    df.write.save(location.path, location.format, "append", **location.options)


def filter_by_key_ranges(
    table_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter `table_df` to a few ranges of the integer `key` that cover its values in `keys_df`.

    IDs mostly increase over time, so the scan can skip older files. An outlying old ID gets its
    own range, which avoids scanning everything in between.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return table_df.limit(0)
    width = (max_key - min_key) // _NUM_KEY_RANGES + 1
    ranges = (
        keys_df.groupBy(expr(f"{key} div {width}"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return table_df.filter(
        reduce(or_, [col(key).between(lower, upper) for _, lower, upper in ranges])
    )


def filter_new_rows(df: DataFrame, target: str, key: str) -> DataFrame:
    """Return the rows whose integer `key` is not in the target Parquet table. Evaluates `df` several times."""
    spark = df.sparkSession
    if not HadoopPath(spark, target).has_data():
        return df
    existing_keys_df = filter_by_key_ranges(
        read(spark, target, df.select(key).schema), df, key
    )
    return df.join(existing_keys_df, key, "left_anti").select(df.columns)


def append_new(df: DataFrame, target: str, key: str) -> None:
    """Idempotently append the rows whose `key` is not already in the target."""
    append(filter_new_rows(df, target, key), target)


def overwrite(
    df: DataFrame, target: LocationLike, sources: Iterable[Source] = ()
) -> None:
    """Overwrite a table after validating the target against the input files of `df` and any other `sources`."""
    location = _to_location(target)
    validate_overwrite_target(df.sparkSession, target, [df, *sources])
    df.write.save(location.path, location.format, "overwrite", **location.options)


def validate_overwrite_target(
    spark: SparkSession, target: LocationLike, sources: Iterable[Source]
) -> None:
    """Reject a target that contains a source or non-table files, since Spark clears it before reading."""
    location, sources = _to_location(target), list(sources)
    overlaps_source = location in [
        _to_location(source) for source in sources if not isinstance(source, DataFrame)
    ]
    names = []
    if location.path and location.format.lower() in _FILE_FORMATS:
        target_dir = HadoopPath(spark, location.path)
        names, target_prefix = (
            target_dir.names(),
            target_dir.canonical().rstrip("/") + "/",
        )
        paths = {path for source in sources for path in _source_paths(source)}
        overlaps_source |= any(
            f"{HadoopPath(spark, path).canonical()}/".startswith(target_prefix)
            for path in paths
        )
    if overlaps_source:
        raise ValueError(
            "The target is cleared before the source is read, so it must not be or hold a source."
        )
    if unexpected_names := [
        name for name in names if not _TABLE_FILE_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{location.path} holds {unexpected_names[0]}, so it is no table to replace."
        )


def _source_paths(source: Source) -> set[str]:
    """Return the source's path or, for a DataFrame, one file per input directory."""
    if isinstance(source, DataFrame):
        return set(
            {
                file.rpartition("/")[0]: unquote(file) for file in source.inputFiles()
            }.values()
        )
    return {_to_location(source).path} - {None}


def spread(df: DataFrame) -> DataFrame:
    """Repartition text before parsing, using the partition count in the `PARSE_PARTITIONS` setting.

    Text compresses so well that one file can take a single task minutes to parse. If there are enough
    files or splits to saturate the cluster, omit the setting to skip the shuffle.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(num_partitions)) if num_partitions else df
