"""Vectorized word tokenization for batches of texts."""

from collections.abc import Iterator
from functools import cached_property
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellferry.llm import arrays

# Lookup tables marking which byte values can be part of a word. All non-ASCII bytes are included.
NON_SPACE = bytes(chr(byte) not in whitespace for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in ascii_letters + digits for byte in range(256)
)
ALPHABETIC = bytes(byte > 127 or chr(byte) in ascii_letters for byte in range(256))

_NOTHING, _SPACE = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _as_bytes(words)), np.uint64, len(words)
    )


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    A word is a maximal run of bytes in ``alphabet``. A null text has no words. ``data`` holds the
    texts' bytes with a space after each text, and ``starts``, ``stops`` and ``text_starts`` are
    byte offsets into it. Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        data, self.text_starts = arrays.flatten_bytes(
            pc.binary_join_element_wise(texts, _NOTHING, _SPACE)
        )
        self.data = data.tobytes()
        is_word_byte = np.frombuffer(self.data.translate(alphabet), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def values(self) -> pa.Array:
        """The bytes of each word."""
        words_and_separators = arrays.to_binary_array(self.data, self._edges)
        return words_and_separators.take(np.arange(0, 2 * len(self), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary)[self.ids]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return arrays.ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        data, bounds = arrays.flatten_bytes(
            pc.binary_join_element_wise(self.values, _NOTHING, _SPACE)
        )
        return data.tobytes(), bounds

    def phrases(self, starts: np.ndarray, width: int | np.ndarray) -> Iterator[bytes]:
        """Return the ``width`` words beginning at each start index, joined by single spaces."""
        if not len(starts):
            return iter(())
        data, bounds = self._single_spaced
        spans = zip(
            bounds[starts].tolist(), (bounds[starts + width] - 1).tolist(), strict=True
        )
        return (data[start:stop] for start, stop in spans)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Return each text's words selected by ``mask``, joined by single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            arrays.lengths_to_bounds(mask)[self.bounds], self.values.filter(mask)
        )
        return pc.binary_join(word_lists, _SPACE).cast(pa.string())
