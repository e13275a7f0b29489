"""Deduplicate boilerplate lines, such as menus and licence notices, across documents using only Spark SQL.

Lines are compared by a 128-bit hash of their key: the line with ASCII whitespace trimmed and ASCII
letters lowercased. Duplicates are identified from hashes and positions and recorded in a small bitmap
per document, so detection shuffles no text.

A null or empty text is treated as one empty line. Rows that share a `doc_id` count as one document,
but each gets its own result. Rows with a null id are excluded from deduplication and left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    flatten,
    isnull,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from bursalens.llm import id_filter
from bursalens.llm.columns import ascii_lower
from bursalens.sources.workspace import materialize, materialize_with_cleanup

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ("hash_high", "hash_low")
_MAX_HOT_LINES = 100_000


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    slice_rows: int = 500,
) -> DataFrame:
    """Return `doc_id`, `text_key` and the keep bitmap for each document with lines to drop.

    A line whose key has at least `min_length` code points and appears in at least `min_documents`
    documents is kept only in the document with the largest id. The bitmap is run-length encoded: `flips`
    lists the zero-based line numbers at which it toggles between keep and drop, starting with keep.

    Occurrences are range-partitioned by hash and sorted by descending `doc_id`, then position, so the
    first row of each window identifies the document that keeps the line. To limit skew, a line with more
    than `slice_rows` occurrences is salted into slices that can go to different partitions, and its
    `keeper` is broadcast. Only the 100,000 most frequent lines are salted; any other line accounts for
    too small a fraction of the rows to cause skew and stays in one window.
    """

    def compute_bitmaps() -> DataFrame:
        duplicates = _find_duplicate_lines(
            materialize(_get_line_occurrences(documents, min_length)),
            min_documents,
            slice_rows,
        )
        drop_positions = duplicates.groupBy("doc_id", "text_key").agg(
            collect_set("position").alias("positions")
        )
        return drop_positions.select(
            "doc_id", "text_key", _run_boundaries(col("positions")).alias("flips")
        )

    return materialize_with_cleanup(documents.sparkSession, compute_bitmaps)


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Drop the flagged lines and return each row's `keep` columns, `text`, `n_lines` and `n_dropped`.

    Texts with no lines to drop are returned unchanged, so null stays null. A bit filter on the integer
    ids in `bitmaps` lets these texts bypass the join, so the shuffle is mostly limited to texts that change.
    """
    texts = documents.select(
        *dict.fromkeys([*keep, "doc_id", "text"]), xxhash64("text").alias("text_key")
    )
    flips = coalesce("flips", array().cast("array<int>"))
    df = id_filter.left_join(texts, bitmaps, ["doc_id", "text_key"]).withColumn(
        "lines", _split_lines()
    )
    df = df.withColumn("edges", concat(array(lit(0)), flips, array(size("lines"))))

    boundaries = col("edges")
    run_indices = sequence(lit(0), size(boundaries) - 2, lit(2))
    kept_runs = transform(
        run_indices,
        lambda i: F.slice(
            "lines", boundaries[i] + 1, boundaries[i + 1] - boundaries[i]
        ),
    )
    return df.withColumn("kept", flatten(kept_runs)).select(
        *keep,
        when(isnull("flips"), col("text"))
        .otherwise(array_join("kept", "\n"))
        .alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        (size("lines") - size("kept")).cast("bigint").alias("n_dropped"),
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _get_line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", "text", xxhash64("text").alias("text_key")
    )
    lines = texts.select(
        "doc_id", "text_key", posexplode(_split_lines()).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE)))
    normalized_lines = lines.filter(length("line") >= min_length).withColumn(
        "key", ascii_lower(col("line"))
    )
    hash_cols = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return normalized_lines.select(*hash_cols, "doc_id", "text_key", "position")


def _find_duplicate_lines(
    occurrences: DataFrame, min_documents: int, slice_rows: int
) -> DataFrame:
    """Return the occurrences of duplicated lines, excluding those in the document that keeps each line."""
    hot_lines = broadcast(_find_hot_lines(occurrences, slice_rows))
    salt = pmod(xxhash64("doc_id", "position"), coalesce("slices", lit(1)))
    salted_df = occurrences.join(hot_lines, list(_HASH_COLUMNS), "left").withColumn(
        "slice", salt
    )
    salted_df = salted_df.repartitionByRange(*_HASH_COLUMNS, "slice")

    window = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy(
        desc("doc_id"), "position"
    )
    is_new_document = ~lag("doc_id").over(window).eqNullSafe(col("doc_id"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated_df = salted_df.withColumn("opens_document", is_new_document).withColumns(
        {
            "keeper": coalesce("keeper", first("doc_id").over(unbounded_window)),
            "holders": coalesce(
                "holders", count_if("opens_document").over(unbounded_window)
            ),
        }
    )
    return annotated_df.filter(
        (col("holders") >= min_documents) & (col("doc_id") != col("keeper"))
    )


def _find_hot_lines(occurrences: DataFrame, slice_rows: int) -> DataFrame:
    """Return each hot line's salt count (`slices`), largest `doc_id` (`keeper`) and document count (`holders`)."""
    slice_counts = occurrences.groupBy(*_HASH_COLUMNS).agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    hot_lines = (
        slice_counts.filter("slices > 1")
        .orderBy(desc("slices"), *_HASH_COLUMNS)
        .limit(_MAX_HOT_LINES)
    )
    return (
        occurrences.join(broadcast(hot_lines), list(_HASH_COLUMNS))
        .groupBy(*_HASH_COLUMNS, "slices")
        .agg(F.max("doc_id").alias("keeper"), count_distinct("doc_id").alias("holders"))
    )


def _run_boundaries(positions: Column) -> Column:
    """Return the sorted starts (inclusive) and ends (exclusive) of the runs of consecutive `positions`."""
    next_positions = transform(positions, lambda position: position + 1)
    return sort_array(
        concat(
            array_except(positions, next_positions),
            array_except(next_positions, positions),
        )
    )
