"""BM25 inverted index with score-threshold search using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from bursalens.llm import ragged

BLOCK_POSTINGS = 8

_K1, _B = 1.2, 0.75
# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-4


class Bm25Index:
    """Inverted index where entry `n` contains `terms[offsets[n]:offsets[n + 1]]`. Term IDs are contiguous from 0.

    A score is an entry's BM25 for the query's distinct terms, normalised by the entry's BM25 against
    itself, so the same threshold works for short and long entries.

    Posting IDs are ordered by entry and then by term. Cursors are posting IDs, so sorting them also
    sorts them by entry. A trailing sentinel posting marks an exhausted posting list.
    """

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, block_size: int = BLOCK_POSTINGS
    ):
        self.entry_count = len(offsets) - 1
        lengths = np.diff(offsets)
        posting_keys, term_freq = ragged.unique_counts(
            ragged.parent_indices(offsets) << 32 | terms
        )
        entry, term = np.divmod(posting_keys, 1 << 32)
        doc_freq = np.bincount(term)
        idf = np.log1p((self.entry_count - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[entry] * self.entry_count / max(len(terms), 1)
        weight = (
            idf[term]
            * term_freq
            * (_K1 + 1)
            / (term_freq + _K1 * (1 - _B + _B * relative_length))
        )
        weight /= np.bincount(entry, weight)[entry]

        self._end = len(posting_keys)
        postings = np.lexsort((entry, term))
        list_offsets = ragged.lengths_to_offsets(doc_freq)
        is_block_start = (
            np.arange(self._end) - list_offsets[term[postings]]
        ) % block_size == 0
        block_offsets = np.append(np.flatnonzero(is_block_start), self._end)
        block = ragged.parent_indices(block_offsets)[postings.argsort()]

        self._entry = np.append(entry, self.entry_count)
        self._weight = np.append(weight, 0)
        self._list_max = np.append(
            ragged.reduce(weight[postings], list_offsets, np.maximum)[term], 0
        ).astype(np.float32)
        self._block_max = np.append(
            ragged.reduce(weight[postings], block_offsets, np.maximum)[block], 0
        )
        self._block_last = np.append(
            entry[postings][block_offsets[1:] - 1][block], self.entry_count
        )
        self._entry_end = entry.searchsorted(
            np.arange(self.entry_count), "right"
        ).astype(np.int32)
        # Sentinel-terminated posting lists, keyed by (term, entry) for binary search.
        self._listed = np.insert(postings, list_offsets[1:], self._end).astype(np.int32)
        self._list_key = np.append(term, 0) << 32
        self._keys = (
            np.repeat(np.arange(len(doc_freq)), doc_freq + 1) << 32
            | self._entry[self._listed]
        )
        self._first = np.append(postings[list_offsets[:-1]], self._end).astype(np.int32)
        self._next = np.full(self._end + 1, self._end, np.int32)
        self._next[postings] = self._listed[
            np.flatnonzero(self._listed != self._end) + 1
        ]

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every (query, entry, score) with a score of at least `threshold`, which must be positive.

        Each row of `queries` contains term IDs, with -1 for no term. Queries advance in lockstep. Each
        finds its pivot, the first entry where the summed list upper bounds reach the threshold, and
        scores it only if the summed block upper bounds do too. Otherwise it skips to the earliest
        end of those blocks.
        """
        cursors = np.sort(
            np.pad(self._first[queries], ((0, 0), (0, 1)), constant_values=self._end)
        )
        cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = self._end
        query_ids = np.arange(len(queries))
        min_entry = np.zeros(len(queries), np.int64)
        results = [(query_ids[:0], query_ids[:0], np.empty(0))]
        while len(query_ids):
            cursors.sort()
            cursors = cursors[:, : cursors.min(axis=0).searchsorted(self._end) + 1]
            can_match = (
                self._list_max.take(cursors).cumsum(axis=1)
                >= threshold - _SCORE_TOLERANCE
            )
            pivot = np.maximum(
                self._entry[
                    cursors[np.arange(len(query_ids)), can_match.argmax(axis=1)]
                ],
                min_entry,
            )
            is_active = can_match[:, -1] & (pivot < self.entry_count)
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
            pivot = pivot[is_active]

            scores, min_entry = self._visit(cursors, pivot, threshold)
            hits = scores >= threshold
            results.append((query_ids[hits], pivot[hits], scores[hits]))
        return tuple(map(np.concatenate, zip(*results)))

    def _visit(
        self, cursors: np.ndarray, pivot: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors past their pivots in place. Return the pivot scores and next candidate entries."""
        needs_advance = cursors < self._entry_end[pivot, None]
        counts = needs_advance.argmin(axis=1)
        offsets = ragged.lengths_to_offsets(counts)
        target = np.repeat(pivot, counts)
        postings = self._seek(cursors[needs_advance], target)
        is_candidate = (
            ragged.reduce(self._block_max.take(postings), offsets)
            >= threshold - _SCORE_TOLERANCE
        )

        on_pivot = np.flatnonzero(self._entry.take(postings) == target)
        query_indices = ragged.parent_indices(offsets)[on_pivot]
        should_score = is_candidate[query_indices]
        scores = np.bincount(
            query_indices[should_score],
            self._weight[postings[on_pivot[should_score]]],
            len(pivot),
        )

        min_block_end = ragged.reduce(
            self._block_last.take(postings), offsets, np.minimum
        )
        next_list_entry = self._entry[cursors[np.arange(len(pivot)), counts]]
        postings[on_pivot] = self._next[postings[on_pivot]]
        cursors[needs_advance] = postings
        return scores, np.where(
            is_candidate, pivot + 1, np.minimum(min_block_end + 1, next_list_entry)
        )

    def _seek(self, postings: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Advance each posting to the first one in its list at or after the `target` entry.

        This is usually the next posting, so that is tried before falling back to binary search.
        """
        postings = np.where(
            self._entry.take(postings) < target, self._next.take(postings), postings
        )
        lagging = np.flatnonzero(self._entry.take(postings) < target)
        postings[lagging] = self._listed[
            self._keys.searchsorted(self._list_key[postings[lagging]] | target[lagging])
        ]
        return postings
