"""Helpers for ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list with `ufunc` (sum by default). Empty lists reduce to 0."""
    is_non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][is_non_empty])
    result = np.zeros((len(is_non_empty), *values.shape[1:]), reduced.dtype)
    result[is_non_empty] = reduced
    return result


def unique_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their counts."""
    return np.unique(keys, return_counts=True)


def to_arrow(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_arrow(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's UTF-8 bytes, along with its offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of `utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
