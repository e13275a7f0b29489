"""Shingling, MinHash signatures and the pairwise comparisons that a task runs within one tile."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from bursalens.llm import ragged
from bursalens.llm.terms import split_on_whitespace

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature array<int>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts as near duplicates by the Jaccard similarity of their shingle sets.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text becomes a single shingle.
        percent: Minimum Jaccard similarity for a link, as a percentage.
        coordinates: Length of the MinHash signature.
        miss_chance: Allowed false negative probability for a pair exactly at the similarity threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_chance: float = 1e-5

    @property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf)))

    @property
    def prefix_length(self) -> int:
        """Number of leading coordinates within which a candidate pair must collide, under any shared ordering."""
        return self.coordinates - self.min_matches + 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_on_whitespace(texts)
    # Zero-pad short texts to the length of one shingle.
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    word_hashes = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], pad_lengths), 0
    )
    shingles = word_hashes
    for shift in range(1, shingle_words):
        mixed = shingles[:-1] * _HASH_MULTIPLIER
        shingles = (mixed ^ mixed >> 29) + word_hashes[shift:]
    spans = pairwise(ragged.lengths_to_offsets(words.lengths + pad_lengths).tolist())
    return [
        _distinct(shingles[start : max(start, end - shingle_words + 1)])
        for start, end in spans
    ]


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> Sequence:
    """Compute the `SKETCH_SCHEMA` columns. Identical shingle sets have the same 128-bit fingerprint."""
    hash_sets = shingle_sets(texts, similarity.shingle_words)
    shingles = np.concatenate(hash_sets)
    offsets = ragged.lengths_to_offsets([len(hashes) for hashes in hash_sets])
    signatures = np.empty((len(hash_sets), similarity.coordinates), np.int32)
    for coordinate in range(similarity.coordinates):
        # An odd multiplier permutes the hashes. The low 32 bits of the minimum product are still uniform.
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", coordinate) | 1)
        signatures[:, coordinate] = ragged.reduce(
            shingles * multiplier, offsets, np.minimum
        ).astype(np.int32)
    signature_array = ragged.to_arrow(
        signatures.ravel(), similarity.coordinates * np.arange(len(offsets))
    )
    return (
        np.diff(offsets),
        [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
        signature_array,
    )


def per_tile(
    compare: Callable[..., Iterator[tuple]], batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Group consecutive rows by tile (the first column) and call `compare` on each group's other columns.

    Most tiles have only a few rows, so transfer overhead would dominate a grouped map UDF.
    """
    numpy_batches = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    tiles = groupby(
        (row for batch in numpy_batches for row in zip(*batch)), itemgetter(0)
    )
    results = (
        (tile, *result)
        for tile, rows in tiles
        for result in compare(*list(zip(*rows))[1:])
    )
    while batch := list(islice(results, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]


def count_collisions(
    min_matches: int,
    percent: int,
    nodes,
    labels,
    turns,
    probes,
    earlier,
    sizes,
    signatures,
    doc_ids,
    text_keys,
) -> Iterator[tuple]:
    """Yield (node, label, doc id, text key, partners found as a probe) for each node in a candidate pair.

    Each probe is compared with the non-probe rows that have a higher `turns` value, unless their set
    sizes rule out a link. Collisions are counted directly from the signatures, so the probe's longer
    posting lists need not be scanned. A pair that also collides in one of the probe's `earlier` posting
    lists is handled there instead.
    """
    node_ids, turns, probes, sizes, signatures = map(
        np.array, (nodes, turns, probes, sizes, signatures)
    )
    row_by_node, partners = {}, {}
    for probe in np.flatnonzero(probes):
        passes_size_filter = (100 * sizes >= percent * sizes[probe]) & (
            100 * sizes[probe] >= percent * sizes
        )
        eligible_rows = np.flatnonzero(
            passes_size_filter & ~probes & (turns > turns[probe])
        )
        collisions = signatures[eligible_rows] == signatures[probe]
        candidate_rows = eligible_rows[
            (collisions.sum(axis=1) >= min_matches)
            & ~collisions[:, earlier[probe]].any(axis=1)
        ]
        if len(candidate_rows):
            partners[nodes[probe]] = node_ids[candidate_rows]
            row_by_node.update((nodes[row], row) for row in (probe, *candidate_rows))
    for node, row in row_by_node.items():
        yield node, labels[row], doc_ids[row], text_keys[row], partners.get(
            node, node_ids[:0]
        )


def confirm_links(
    similarity: SimilarityConfig, nodes, labels, partners, texts
) -> Iterator[tuple]:
    """Yield edges between labels, verified by exact Jaccard similarity. Already connected pairs are skipped.

    `nodes` must be sorted. Every edge merges two components, so a tile yields fewer edges than it has rows.
    """
    hash_sets = shingle_sets(
        pa.array(texts, pa.large_string()), similarity.shingle_words
    )
    sizes = np.array([len(hashes) for hashes in hash_sets])
    nodes = np.array(nodes)
    components = np.array(labels)
    for probe, probe_hashes in enumerate(hash_sets):
        candidate_rows = nodes.searchsorted(partners[probe])
        candidate_rows = candidate_rows[components[candidate_rows] != components[probe]]
        if not len(candidate_rows):
            continue
        candidate_hashes = np.concatenate([hash_sets[row] for row in candidate_rows])
        is_shared = (
            probe_hashes.take(probe_hashes.searchsorted(candidate_hashes), mode="clip")
            == candidate_hashes
        )
        intersection_sizes = ragged.reduce(
            is_shared, ragged.lengths_to_offsets(sizes[candidate_rows])
        )
        is_similar = 100 * intersection_sizes >= similarity.percent * (
            sizes[probe] + sizes[candidate_rows] - intersection_sizes
        )
        for component in set(components[candidate_rows[is_similar]]):
            yield components[probe], component
            components[components == component] = components[probe]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
