"""Apply vectorised functions to text on executors, in Arrow chunks of about 1 MiB."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitize_text(text_col: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, casting the columns it yields to `schema`.

    With long texts, Spark's default batch size uses hundreds of megabytes of off-heap memory, so a
    smaller size is set on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(list(columns), arrow_schema.names).cast(
                arrow_schema
            ).to_batches(1 << 16)
        # Python workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    documents: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[..., Sequence],
    schema: str,
    *args: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `keep_cols` and the output columns of `func(texts, *args)` for each row."""
    fields = [*documents.select(*keep_cols).schema, *StructType.fromDDL(schema)]
    inputs = [
        column.alias(f"_input_{n}") for n, column in enumerate((sanitize_text(), *args))
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches, "_input_0", chunk_bytes):
            yield *chunk.columns[: len(keep_cols)], *func(
                *chunk.columns[len(keep_cols) :]
            )

    return map_batches(
        documents.select(*keep_cols, *inputs), process_partition, StructType(fields)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `chunk_bytes` of text, not counting each slice's first row."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[text_col]).to_numpy() + _ROW_BYTES)
            // chunk_bytes
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
