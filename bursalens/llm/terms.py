"""Tokenize a chunk of texts into dictionary-encoded terms, so each distinct term is processed once per chunk."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bursalens.llm import ragged

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_PUNCTUATION = "[¡«»¿‐-‧]"


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms. Text `n` consists of `vocabulary[ids[offsets[n]:offsets[n + 1]]]`."""

    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, values: pa.Array, offsets: np.ndarray) -> Terms:
        encoded = pc.dictionary_encode(values)
        return cls(
            offsets, encoded.indices.to_numpy().astype(np.intp), encoded.dictionary
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary term."""
        return hash_strings(self.vocabulary)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by vocabulary id, over the terms of each text."""
        return ragged.reduce(values[self.ids], self.offsets)


def hash_strings(values: pa.Array) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def drop_empty_terms(term_lists: pa.ListArray) -> Terms:
    """Build `Terms` from tokenized texts, dropping empty strings."""
    values = term_lists.flatten()
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    offsets = ragged.lengths_to_offsets(is_non_empty)[
        ragged.lengths_to_offsets(term_lists.value_lengths().to_numpy())
    ]
    return Terms.of(values.filter(is_non_empty), offsets)


def split_on_whitespace(texts: pa.Array) -> Terms:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return drop_empty_terms(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_on_whitespace_and_punctuation(texts: pa.Array) -> Terms:
    """Lowercase the texts and split on whitespace and punctuation."""
    data, offsets = ragged.utf8_bytes(texts)
    cleaned_texts = ragged.from_utf8_bytes(
        data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets
    )
    cleaned_texts = pc.replace_substring_regex(
        cleaned_texts, _TYPOGRAPHIC_PUNCTUATION, " "
    )
    return drop_empty_terms(pc.utf8_split_whitespace(pc.utf8_lower(cleaned_texts)))
