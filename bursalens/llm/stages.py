"""Run pipeline stages with checkpointing, so that an interrupted job can resume after its last completed stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from bursalens.llm.queries import read_table
from bursalens.sources import locations
from bursalens.sources.filesystem import HadoopPath
from bursalens.sources.workspace import scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUTS, _FINISHED = "_inputs", "_finished"

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    input_tables: Sequence[str],
    target: str,
) -> DataFrame:
    """Apply `stages` in order to the first of `input_tables`, writing each output to `target/<stage name>`.

    Stages completed by a previous run are skipped unless an upstream stage was rerun. Raises ValueError
    if `target` was initialised with different input files or stages. Returns the final stage's output.
    """
    input_dfs = [read_table(spark, data_dir, name) for name in input_tables]
    root = HadoopPath(spark, target)
    _register_inputs(root, _fingerprint(input_dfs, [name for name, _ in stages]))

    def read_stage_output(name: str) -> DataFrame:
        return spark.read.parquet(str(root / name))

    def get_marker_path(name: str, source_df: DataFrame) -> HadoopPath:
        """Return the stage's completion marker path, which changes if its input or output files are rewritten."""
        return (
            root
            / _FINISHED
            / _fingerprint([source_df, read_stage_output(name)], [name])
        )

    documents = input_dfs[0]
    for name, stage in stages:
        if not ((root / name).has_data() and get_marker_path(name, documents).exists()):
            with scope():
                locations.overwrite(
                    stage(spark, documents, data_dir), str(root / name), input_dfs
                )
            get_marker_path(name, documents).touch()
        documents = read_stage_output(name)
        log.info("%s: %d rows", name, documents.count())
    return documents


def _fingerprint(dfs: Sequence[DataFrame], stage_names: Sequence[str]) -> str:
    """Hash `stage_names` with the path, size and modification time of each file that has rows. Reads no data columns."""
    file_hash = xxhash64(
        *map(lit, stage_names),
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    file_hashes_df = reduce(
        DataFrame.union, [df.select(file_hash.alias("file")) for df in dfs]
    )
    return (
        file_hashes_df.distinct()
        .selectExpr("hex(coalesce(bit_xor(file), 0))")
        .first()[0]
    )


def _register_inputs(root: HadoopPath, fingerprint: str) -> None:
    if set((root / _INPUTS).names()) - {fingerprint}:
        raise ValueError(
            f"{root} was begun from other inputs or stages. Name a new target."
        )
    (root / _INPUTS / fingerprint).touch()
