"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence ``i`` is the slice from ``bounds[i]`` to ``bounds[i + 1]``.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and bounds of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its bounds."""
    offsets = np.ascontiguousarray(bounds if len(bounds) else [0], np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed ^= mixed >> np.uint64(32)
        mixed *= _GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``window_size`` values."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].astype(np.uint64)
    for shift in range(1, window_size):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes


def factorize_windows(
    ids: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Dictionary-encode the windows at ``starts``. Two windows share a code if and only if they are equal."""
    if not len(starts):
        return np.empty(0, np.int32)
    windows = np.ascontiguousarray(sliding_window_view(ids, window_size)[starts])
    packed = pa.Array.from_buffers(
        pa.binary(window_size * ids.itemsize),
        len(starts),
        [None, pa.py_buffer(windows)],
    )
    return packed.dictionary_encode().indices.to_numpy()


def distinct_counts(
    sequence_ids: np.ndarray, codes: np.ndarray, n_sequences: int
) -> np.ndarray:
    """Count the distinct 32-bit codes in each sequence."""
    pairs = np.sort(sequence_ids << 32 | codes)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_sequences
    )
