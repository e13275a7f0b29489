"""Benchmark decontamination: find documents that contain benchmark items.

Items are split into entries of at most 64 words and stored in a BM25 index. Documents are split into
128-word passages with a stride of 64, so every copied entry is fully contained in some passage. Each
passage queries the index, and the retrieved candidates are verified by word n-gram overlap with the
item's question and answer. Case and punctuation are ignored.

A null text, question or answer is treated as empty. Items with fewer than five words or a null id
never match. If several items share an id, the best match is reported. Each document row is evaluated
independently, regardless of its other columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    substr,
    xxhash64,
)

from bursalens.llm import id_filter, ragged
from bursalens.llm.batches import map_texts, sanitize_text
from bursalens.llm.terms import split_on_whitespace_and_punctuation
from bursalens.llm.wand import Bm25Index
from bursalens.sources.workspace import materialize, materialize_with_cleanup

INDEX_BYTES = 8 << 20

_ENTRY_WORDS, _RUN_WORDS = 64, 5
_TEXT_HASH_COLUMNS = ("_hash_high", "_hash_low")
_LEAKS_SCHEMA = "array<struct<item_id: bigint, bm25: double, question_overlap: double, answer_overlap: double>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Attributes:
        min_score: Minimum BM25 score for a passage to retrieve an entry, as a fraction of the
            entry's score against itself.
        min_overlap: Minimum fraction of a retrieved item's words covered by shared 5-grams.
            A question or answer with fewer than five words is treated as a single n-gram.
        sure_words: Number of covered words that confirms a leak regardless of item length.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    sure_words: int = 30


def last_sentence_as_answer(benchmark: DataFrame) -> DataFrame:
    """Convert `item_id` and `text` rows, such as a completion test, to items with the last sentence as answer."""
    text = coalesce("text", lit(""))
    question = regexp_extract(text, r"(?s)^.*[.?!:]\s(?=\S)", 0)
    return benchmark.select(
        "item_id",
        question.alias("question"),
        substr(text, length(question) + 1).alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    keep: Sequence[str] = ("doc_id",),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each row's `keep` columns and `leaks`, the verified items with their scores and overlaps.

    `items` must have `item_id`, `question` and `answer`. The index is sent to the executors to avoid
    shuffling the corpus. If the item text exceeds `index_bytes`, items are sharded by hash into several
    indexes, each with its own term statistics. Each additional shard costs a pass that materializes
    only its hits, so a task holds a single index regardless of benchmark size.
    """
    items = (
        items.where("item_id IS NOT NULL")
        .select(
            col("item_id").cast("bigint"),
            *[sanitize_text(name).alias(name) for name in ("question", "answer")],
        )
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 8)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / index_bytes)

    def build_index(shard: int) -> _ItemIndex:
        return _ItemIndex(
            items.where(pmod(xxhash64("item_id"), num_shards) == shard).toArrow(), rule
        )

    df = documents.select(*dict.fromkeys([*keep, "text"]))
    leaks = array().cast(_LEAKS_SCHEMA)
    if num_shards > 1:
        df = _with_hits(df, map(build_index, range(1, num_shards)))
        leaks = coalesce("_hits", leaks)
    df = map_texts(
        df.withColumn("leaks", leaks),
        [*keep, "leaks"],
        build_index(0).leaks,
        f"_found {_LEAKS_SCHEMA}",
    )
    return df.select(*keep, sort_array(concat("leaks", "_found")).alias("leaks"))


def _with_hits(documents: DataFrame, indexes: Iterable[_ItemIndex]) -> DataFrame:
    """Add `_hits` from all `indexes`, or null if none. Identical texts share hits via a 128-bit hash join key."""
    hashed_df = documents.withColumns(
        {
            name: xxhash64(lit(seed), "text")
            for seed, name in enumerate(_TEXT_HASH_COLUMNS)
        }
    )

    def search_index(index: _ItemIndex) -> DataFrame:
        leaks_df = map_texts(
            hashed_df, _TEXT_HASH_COLUMNS, index.leaks, f"leaks {_LEAKS_SCHEMA}"
        )
        return materialize(
            leaks_df.select(*_TEXT_HASH_COLUMNS, explode("leaks").alias("leak"))
        )

    def search_all_indexes() -> DataFrame:
        hits = reduce(DataFrame.union, map(search_index, indexes))
        best_hits = hits.groupBy(*_TEXT_HASH_COLUMNS, "leak.item_id").agg(
            F.max("leak").alias("leak")
        )
        return best_hits.groupBy(*_TEXT_HASH_COLUMNS).agg(
            collect_list("leak").alias("_hits")
        )

    return id_filter.left_join(
        hashed_df,
        materialize_with_cleanup(documents.sparkSession, search_all_indexes),
        _TEXT_HASH_COLUMNS,
    )


class _ItemIndex:
    def __init__(self, items: pa.Table, rule: LeakRule):
        rows = items.sort_by(
            [(name, "ascending") for name in items.column_names]
        ).to_pylist()
        tokens = split_on_whitespace_and_punctuation(
            pa.array(
                [row[field] for row in rows for field in ("question", "answer")],
                pa.string(),
            )
        )
        self._rule = rule
        self._item_ids = [row["item_id"] for row in rows]
        self._vocabulary = pd.Index(tokens.vocabulary.to_numpy(zero_copy_only=False))
        self._words = tokens.ids
        self._part_offsets = tokens.offsets

        starts = tokens.offsets[:-1:2]
        lengths = np.diff(tokens.offsets[::2])
        entry_counts = np.where(
            lengths >= _RUN_WORDS, -(-lengths // _ENTRY_WORDS), lengths > 0
        )
        self._item_of = item_indices = ragged.parent_indices(
            ragged.lengths_to_offsets(entry_counts)
        )
        entry_starts = (
            starts[item_indices]
            + ragged.concat_ranges(0 * entry_counts, entry_counts)
            * lengths[item_indices]
            // entry_counts[item_indices]
        )
        self._index = Bm25Index(tokens.ids, np.append(entry_starts, len(tokens.ids)))

    def leaks(self, texts: pa.Array) -> Sequence:
        tokens = split_on_whitespace_and_punctuation(texts)
        word_ids = self._vocabulary.get_indexer(
            tokens.vocabulary.to_numpy(zero_copy_only=False)
        )[tokens.ids]
        leaks: list[dict] = [{} for _ in range(len(texts))]
        for (text_idx, item_idx), hits in groupby(
            sorted(self._retrieve(word_ids, tokens.offsets)), itemgetter(0, 1)
        ):
            _, _, starts, scores = zip(*hits)
            text_word_ids = word_ids[
                tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]
            ]
            # Widen each passage, since the rest of the question or its answer may fall just outside it.
            context_windows = [
                text_word_ids[
                    max(start - _ENTRY_WORDS, 0) : start + 3 * _ENTRY_WORDS
                ].tolist()
                for start in set(starts)
            ]
            if overlaps := self._verify(item_idx, context_windows):
                leak = (self._item_ids[item_idx], min(max(scores), 1.0), *overlaps)
                leaks[text_idx][leak[0]] = max(leak, leaks[text_idx].get(leak[0], leak))
        return [
            pa.array(
                [list(text_leaks.values()) for text_leaks in leaks],
                pa.list_(_LEAK_ARROW_TYPE),
            )
        ]

    def _retrieve(self, word_ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Query the index with every passage and return (text index, item index, passage start, score) per hit."""
        passage_counts = np.maximum((np.diff(offsets) - 1) // _ENTRY_WORDS, 1)
        text_indices = ragged.parent_indices(ragged.lengths_to_offsets(passage_counts))
        starts = _ENTRY_WORDS * ragged.concat_ranges(0 * passage_counts, passage_counts)
        positions = (offsets[text_indices] + starts)[:, None] + np.arange(
            2 * _ENTRY_WORDS
        )
        passages = np.append(word_ids, -1)[
            np.where(positions < offsets[text_indices + 1, None], positions, -1)
        ]
        passage_indices, entry_indices, scores = self._index.search(
            passages, self._rule.min_score
        )
        return zip(
            text_indices[passage_indices].tolist(),
            self._item_of[entry_indices].tolist(),
            starts[passage_indices].tolist(),
            scores.tolist(),
        )

    def _verify(self, item_idx: int, passages: list[list[int]]) -> list[float] | None:
        """Return the question and answer overlap ratios, or None if the overlap is below the leak threshold."""
        start, answer_start, end = self._part_offsets[2 * item_idx : 2 * item_idx + 3]
        parts = (
            self._words[start:answer_start].tolist(),
            self._words[answer_start:end].tolist(),
        )
        overlap_counts = [
            _count_words_in_shared_ngrams(part, passages) for part in parts
        ]
        min_words = max(
            min(self._rule.min_overlap * (end - start), self._rule.sure_words),
            _RUN_WORDS,
        )
        return (
            [count / max(len(part), 1) for count, part in zip(overlap_counts, parts)]
            if sum(overlap_counts) >= min_words
            else None
        )


def _count_words_in_shared_ngrams(
    item_part: list[int], passages: list[list[int]]
) -> int:
    ngram_size = min(_RUN_WORDS, len(item_part))

    def iter_ngrams(word_ids: list[int]) -> Iterator[tuple]:
        return zip(*[word_ids[shift:] for shift in range(ngram_size)])

    passage_ngrams = {ngram for passage in passages for ngram in iter_ngrams(passage)}
    return len(
        {
            start + shift
            for start, ngram in enumerate(iter_ngrams(item_part))
            if ngram in passage_ngrams
            for shift in range(ngram_size)
        }
    )
