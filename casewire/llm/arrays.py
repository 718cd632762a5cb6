"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_bounded_slices(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Split a string or list array into row slices of about `target_size` bytes or elements.

    Processing one slice at a time keeps task memory independent of Spark's batch size.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(row_offsets // target_size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(values)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the list offsets. Null lists are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from elements and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, is_word_start: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each byte flagged by `is_word_start`. The split is zero-copy and lossless.

    Returns the words and each text's offset into them. The predicate may look one byte ahead, so
    its result for the last byte of each text is ignored.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(is_word_start(data), True)
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, offsets
    )


def mix_hash64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit keys to well-distributed uint64 values. Each seed gives an independent hash."""
    # The increment and multipliers of the SplitMix64 generator.
    state = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)
