"""Batch encoding and decoding of byte strings with a byte-level BPE vocabulary."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellferry.llm import arrays

# Token ids are packed contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Bytes that a byte-level vocabulary maps to their own code points; the rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}

# The final UTF-8 byte of each whitespace character. U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}

# Lookup tables for the bytes before and after a position where the pre-tokenizer always splits: a
# space or newline after non-whitespace, and a punctuation mark after a letter.
_WORD_BREAK_TABLES = [
    tuple(bytes(byte in byte_set for byte in range(256)) for byte_set in byte_sets)
    for byte_sets in (
        (set(range(256)) - _WHITESPACE_LAST_BYTES, b" \n"),
        (ascii_letters.encode(), b".,;:!?#$%&*"),
    )
]

# Limits for the per-task token cache: the number of words, and the size of each word in bytes.
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_BYTES = 32

_WORDS_PER_CALL = 256


def find_word_breaks(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of the word breaks within each text.

    The pre-tokenizer splits at these offsets regardless of context, so tokenizing the segments
    between breaks produces the same tokens as tokenizing the whole text.
    """
    is_break = np.zeros(len(data) + 1, bool)
    for tables in _WORD_BREAK_TABLES:
        before_mask, after_mask = (
            np.frombuffer(data.translate(table), bool) for table in tables
        )
        is_break[1:-1] |= before_mask[:-1] & after_mask[1:]
    is_break[bounds] = True
    return np.flatnonzero(is_break)


def _spellings(vocab: dict[str, int], added_tokens: list[dict]) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    added = {token["id"]: token["content"].encode() for token in added_tokens}
    bytes_by_id = added | {
        token_id: bytes(map(_BYTE_OF_SYMBOL.__getitem__, token))
        for token, token_id in vocab.items()
        if token_id not in added
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


class Vocabulary:
    """A vocabulary loaded once from a ``tokenizers`` library file and broadcast to the executors.

    The tokenizer must be a byte-level BPE that does not modify the text. Truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or any(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            or not _BYTE_OF_SYMBOL.keys() <= model["vocab"].keys()
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(
                find_word_breaks(token["content"].encode(), np.zeros(1, int)).any()
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that splits at words and keeps the text as it is"
            )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Workers reuse a broadcast across tasks, whereas each newly built tokenizer leaks a cache.
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._spellings = spark.sparkContext.broadcast(
            _spellings(model["vocab"], added_tokens)
        )

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The length in bytes of each token's text."""
        return np.diff(arrays.flatten_bytes(self._spellings.value)[1])

    @cached_property
    def _memo(self) -> dict[bytes, bytes]:
        return {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 string into token ids, packed as :data:`ID_TYPE`."""
        data, bounds = arrays.flatten_bytes(texts)
        breaks = find_word_breaks(data.tobytes(), bounds)
        words = arrays.to_binary_array(data, breaks).dictionary_encode()
        packed_ids, word_bounds = arrays.flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return arrays.to_binary_array(
            packed_ids, word_bounds[np.searchsorted(breaks, bounds)]
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each packed id sequence to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        id_bytes, bounds = arrays.flatten_bytes(packed_ids)
        if (bounds % ID_TYPE.itemsize).any():
            raise ValueError(f"a token id has {ID_TYPE.itemsize} bytes")
        ids = id_bytes.view(ID_TYPE)
        token_bytes = self._spellings.value
        data, token_bounds = arrays.flatten_bytes(
            token_bytes.take(pa.array(ids, mask=ids >= len(token_bytes)))
        )
        texts = arrays.to_binary_array(data, token_bounds[bounds // ID_TYPE.itemsize])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding only the cache misses."""
        word_bytes = words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._memo.get, word_bytes))
        miss_indices = [
            index for index, cached_ids in enumerate(packed_ids) if cached_ids is None
        ]
        encoded_misses = self._encode_words(
            words.take(np.array(miss_indices, np.int64))
        ).to_numpy(zero_copy_only=False)
        for index, ids in zip(miss_indices, encoded_misses, strict=True):
            packed_ids[index] = ids
            if (
                len(self._memo) < _MAX_CACHED_WORDS
                and len(word_bytes[index]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._memo[word_bytes[index]] = ids
        return pa.array(packed_ids, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode multiple words per tokenizer call, concatenating those that a word break still separates."""
        data, bounds = arrays.flatten_bytes(words)
        forced_splits = np.setdiff1d(
            bounds, find_word_breaks(data.tobytes(), bounds[:1]), assume_unique=True
        )
        chunks = arrays.to_binary_array(
            data, np.union1d(forced_splits, bounds[::_WORDS_PER_CALL])
        )
        # A task has a single core, so the library's thread pool would only busy-wait.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = (
            self._tokenizer.value.encode_batch_fast(
                [chunk.decode()], add_special_tokens=False
            )[0]
            for chunk in chunks.to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        token_offsets = np.searchsorted(
            arrays.lengths_to_bounds(self.token_sizes[ids]), bounds
        )
        return arrays.to_binary_array(ids, token_offsets * ID_TYPE.itemsize)
