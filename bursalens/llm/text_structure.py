"""Text structure statistics that distinguish prose from menus and from all-caps, symbol-heavy or repetitive text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bursalens.llm import ragged
from bursalens.llm.terms import Terms, drop_empty_terms

_PROSE_PUNCTUATION = ".,;:'\"-?()"


def _byte_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_SYMBOL_MASK = _byte_mask(string.punctuation) & ~_byte_mask(_PROSE_PUNCTUATION)
_DIGIT = _byte_mask(string.digits)
_STOP = _byte_mask(".?")


def structure_statistics(texts: pa.Array, words: Terms) -> np.ndarray:
    """Return one row of statistics per text, given its unnormalised `words`. Empty text yields all zeros."""
    lines = drop_empty_terms(pc.split_pattern(texts, "\n"))
    data, offsets = ragged.utf8_bytes(words.vocabulary)
    word_features = (
        np.minimum(np.diff(offsets), 40),
        pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False),
        pc.utf8_is_title(words.vocabulary).to_numpy(zero_copy_only=False),
        pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False),
        ragged.reduce(_SYMBOL_MASK[data], offsets, np.logical_or),
        ragged.reduce(_DIGIT[data], offsets, np.logical_or),
        _STOP[data[offsets[1:] - 1]],
    )

    text_indices = ragged.parent_indices(words.offsets)
    text_word_keys, local_ids, word_counts = np.unique(
        text_indices << 32 | words.ids, return_inverse=True, return_counts=True
    )
    text_word_offsets = (text_word_keys >> 32).searchsorted(np.arange(len(texts) + 1))
    # Local ids are unique to each text, so a bigram that spans two texts never counts as a repeat.
    bigrams, bigram_counts = ragged.unique_counts(local_ids[:-1] << 32 | local_ids[1:])
    repetition_counts = (
        ragged.reduce(word_counts - 1, text_word_offsets),
        ragged.reduce(word_counts - 1, text_word_offsets, np.maximum),
        np.bincount(text_word_keys[bigrams >> 32] >> 32, bigram_counts - 1, len(texts)),
        np.bincount(text_indices[1:][np.diff(local_ids) == 0], minlength=len(texts)),
    )
    text_line_keys, line_counts = ragged.unique_counts(
        ragged.parent_indices(lines.offsets) << 32 | lines.ids
    )
    per_word_averages = (
        np.column_stack([*map(words.total, word_features), *repetition_counts])
        / np.maximum(words.lengths, 1)[:, None]
    )
    return np.column_stack(
        [
            per_word_averages,
            np.bincount(text_line_keys >> 32, line_counts - 1, len(texts))
            / np.maximum(lines.lengths, 1),
            np.log1p(lines.lengths),
            np.log1p(words.lengths),
            np.log1p(np.minimum(words.lengths, 50)),
        ]
    )
