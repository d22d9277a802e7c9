"""Word shingle sets for MinHash signatures and exact comparison."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellferry.llm import arrays
from cellferry.llm.words import Words

# A posting key packs a signature value with its coordinate, which occupies this many low bits. The
# high bits of a minimum hash are mostly zeros, so shifting them out loses little information.
COORDINATE_BITS = 8
MAX_COORDINATES = 1 << COORDINATE_BITS


class Shingles:
    """The shingles of ``width`` consecutive words in a batch of ASCII-lowercased texts.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        self._words = words = Words(pc.ascii_lower(texts))
        self._width = width
        pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        self._padding = np.repeat(words.bounds[1:], pad_lengths)
        self._counts = np.maximum(words.counts + pad_lengths - width + 1, 0)
        self._bounds = arrays.lengths_to_bounds(self._counts)
        self._starts = arrays.ranges(
            arrays.lengths_to_bounds(words.counts + pad_lengths)[:-1], self._counts
        )

    @cached_property
    def _classes(self) -> np.ndarray:
        """An integer id for each shingle, derived from its exact words rather than a hash."""
        return arrays.factorize_windows(
            np.insert(self._words.ids, self._padding, -1), self._starts, self._width
        )

    def set_sizes(self) -> np.ndarray:
        return arrays.distinct_counts(
            arrays.owners(self._counts), self._classes, len(self._counts)
        )

    def sets(self) -> list[set[int]]:
        """Return each text's set of shingle ids. Ids are only comparable within this batch."""
        return [
            set(shingle_ids.tolist())
            for shingle_ids in np.split(self._classes, self._bounds[1:-1])
        ]

    def posting_keys(self, n_coordinates: int) -> pa.ListArray:
        """Return each text's MinHash signature as one key per coordinate, or no keys if it has no shingles."""
        padded_hashes = np.insert(self._words.hashes, self._padding, 0)
        hashes = arrays.mix64(
            arrays.rolling_hashes(padded_hashes, self._width)[self._starts]
        )
        text_starts = self._bounds[:-1][self._counts > 0]
        coordinates = np.arange(n_coordinates, dtype=np.uint64)
        signatures = np.empty((len(text_starts), n_coordinates), np.uint64)
        permuted = np.empty_like(hashes)
        for coordinate, multiplier in enumerate(arrays.mix64(coordinates + 1) | 1):
            signatures[:, coordinate] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), text_starts
            )
        keys = (signatures << COORDINATE_BITS | coordinates).view(np.int64)
        return pa.ListArray.from_arrays(
            arrays.lengths_to_bounds(self._counts > 0) * n_coordinates, keys.ravel()
        )
