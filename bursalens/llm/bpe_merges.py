"""Apply ranked BPE merge rules to words."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Repeatedly scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD = 64

_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Merges:
    """BPE merge table: rank `r` merges the two token IDs packed in `pairs[r]` into `results[r]`."""

    pairs: pd.Index
    results: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs get -1, which wraps to `_NO_MERGE` as uint32."""
        packed = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(packed.ravel())
            .astype(np.uint32)
            .reshape(packed.shape)
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols, lowest rank first, breaking ties by leftmost position.

        Returns the token array and the token count per word. Each word keeps its original start offset.
        """
        tokens, lengths = symbols.copy(), np.diff(offsets)
        for word_id in np.flatnonzero(lengths > SHORT_WORD):
            merged = self._merge_long(symbols[offsets[word_id] : offsets[word_id + 1]])
            (
                tokens[offsets[word_id] : offsets[word_id] + len(merged)],
                lengths[word_id],
            ) = merged, len(merged)
        for word_ids, merged in self._merge_short(symbols, offsets):
            (
                tokens[offsets[word_ids, None] + np.arange(merged.shape[1])],
                lengths[word_ids],
            ) = (merged, merged.shape[1])
        return tokens, lengths

    def _merge_short(
        self, flat_symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and symbols of fully merged short words, grouped by symbol count.

        Each word is a row in a symbol matrix and in a matrix of adjacent-pair ranks. Each iteration
        merges the lowest-ranked pair in every row and recomputes the two neighbouring ranks. The rows
        are then one symbol shorter, and words with that initial length are appended to the batch.
        """
        lengths = np.diff(offsets)
        max_length = min(lengths.max(initial=1), SHORT_WORD)
        word_ids = np.empty(0, np.intp)
        symbols = np.empty((0, max_length), flat_symbols.dtype)
        ranks = np.empty((0, max_length - 1), np.uint32)
        for length in range(max_length, 1, -1):
            new_word_ids = np.flatnonzero(lengths == length)
            new_symbols = flat_symbols[offsets[new_word_ids, None] + np.arange(length)]
            word_ids = np.concatenate([word_ids, new_word_ids])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self.ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_ids)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield word_ids[~can_merge], symbols[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(length) != merge_pos[:, None])
            word_ids = word_ids[can_merge]
            merge_pos = merge_pos[can_merge]
            symbols = symbols[keep_mask].reshape(len(word_ids), length - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_ids), length - 2)
            symbols[np.arange(len(word_ids)), merge_pos] = self.results[
                min_ranks[can_merge]
            ]
            for pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pos >= 0) & (pos < length - 2))
                ranks[rows, pos[rows]] = self.ranks(
                    symbols[rows, pos[rows]], symbols[rows, pos[rows] + 1]
                )
        yield word_ids, symbols

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge a long word using a doubly linked list of symbols and a min-heap of candidate pairs."""
        symbols, length = word.tolist(), len(word)
        ranks = [*self.ranks(word[:-1], word[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self.results[rank]), None
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < length:
                    packed = symbols[left] << 32 | symbols[next_pos[left]]
                    ranks[left] = (
                        self.pairs.get_loc(packed)
                        if packed in self.pairs
                        else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]
