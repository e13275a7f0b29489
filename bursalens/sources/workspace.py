"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bursalens.sources.filesystem import TempDirectory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scoped_folders: ContextVar[list[TempDirectory] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )


def create_temp_folder(spark: SparkSession, name: str) -> str:
    """Create an empty directory on shared storage, deleted when its `scope` or the application exits."""
    temp_dir = TempDirectory(spark, _get_checkpoint_dir(spark), f"bursalens-{name}")
    if (scoped_dirs := _scoped_folders.get()) is None:
        temp_dir.remove_at_exit()
    else:
        scoped_dirs.append(temp_dir)
    return str(temp_dir)


@contextmanager
def scope() -> Iterator[None]:
    """Delete the block's intermediate results on exit so that they do not accumulate.

    DataFrames backed by these results must not be used afterwards.
    """
    temp_dirs: list[TempDirectory] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to temporary storage for reuse and reload them in `read_session` or their own session.

    Parquet allows column pruning and gives the planner an accurate size when it decides
    whether to broadcast the result.
    """
    spark = read_session or rows.sparkSession
    return _write_and_reload(rows, create_temp_folder(spark, "rows"), spark)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate results it created."""
    temp_dir = create_temp_folder(spark, "rows")
    with scope():
        return _write_and_reload(compute(), temp_dir, spark)


def _write_and_reload(
    rows: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return read_session.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage between iterations with a reliable checkpoint."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_temp_folder(spark, "checkpoints"))
    return rows.checkpoint()
