"""Byte-pair encoding and decoding, with token caching based on content-defined chunking.

A rolling hash splits each text into chunks, so a passage is split the same way wherever it appears.
Chunks that occur more than once in the corpus are encoded once and broadcast. Concatenating the chunk
tokens gives a draft tokenization of each text. A chunk boundary may fall inside a word, so a growing
window around each boundary is re-encoded until the new tokens match the draft at both ends. The result
is identical to encoding the whole text, and the documents are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, log2, pmod

from cellferry.llm import arrays
from cellferry.llm.batches import with_computed_columns, iter_slices, to_valid_utf8
from cellferry.llm.vocabulary import ID_TYPE, Vocabulary, find_word_breaks
from cellferry.llm.words import hash_words
from cellferry.sources.files import materialize, scratch_scope

CHUNK_BYTES = 512
MAX_SHARED_BYTES = 16 << 20

# Rolling hash window size in bytes. Also the minimum distance between content-defined split points.
_HASH_WINDOW = 16

# Gear hash lookup table: one pseudorandom number per byte value.
_GEAR_TABLE = arrays.mix64(np.arange(1, 257)).astype(np.uint32)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    and_decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    max_shared_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Tokenize each full text and add ``n_tokens`` and ``token_ids``. No special tokens are inserted.

    Token ids are packed into one binary value for training data loaders: ``numpy.frombuffer(ids, "<u4")``.
    ``and_decode`` also adds the output of :func:`decode_tokens`, without a second Python worker per task.

    Existing columns with the same names are overwritten. Null text is treated as empty and has no tokens.
    A special token string in the text is encoded as that token. Tokens depend only on the row's text, so
    null document ids and duplicate rows need no special handling. Empty input returns no rows.

    ``chunk_bytes`` is the average chunk size. ``max_shared_bytes`` limits the broadcast: the most
    frequent chunks are cached up to that many bytes of text, and the rest are encoded at each occurrence.
    Neither setting affects the result.
    """
    texts_df = docs.select(to_valid_utf8(text_column).alias("text"))
    shared_chunks_df = encode_shared_chunks(
        texts_df, vocabulary, chunk_bytes, max_shared_bytes
    )
    encoder = _ChunkEncoder(vocabulary, shared_chunks_df, chunk_bytes)

    def encode_batch(texts: pa.Array) -> dict:
        columns = encoder.encode(texts)
        return (
            columns | {"decoded_text": vocabulary.decode(columns["token_ids"])}
            if and_decode
            else columns
        )

    schema = "n_tokens long, token_ids binary" + (
        ", decoded_text string" if and_decode else ""
    )
    return with_computed_columns(docs, to_valid_utf8(text_column), encode_batch, schema)


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into ``decoded_text``, overwriting it if present.

    Null decodes to an empty string. Unknown ids are skipped, and invalid UTF-8 sequences are replaced
    with U+FFFD.
    """
    packed_ids = col(ids_column)
    return with_computed_columns(
        docs,
        packed_ids,
        lambda ids: {"decoded_text": vocabulary.decode(ids)},
        "decoded_text string",
    )


def chunk_bounds(data: np.ndarray, bounds: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Return chunk offsets: text boundaries, plus character boundaries with a rolling hash below the threshold."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _HASH_WINDOW:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2
    offsets = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    offsets = offsets[
        (data[offsets] & 0xC0 != 0x80) & (np.diff(offsets, prepend=0) >= _HASH_WINDOW)
    ]
    text_starts = bounds[np.searchsorted(bounds, offsets, side="right") - 1]
    return np.union1d(offsets[offsets - text_starts >= 2 * _HASH_WINDOW], bounds)


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    return hash_words(chunks).view(np.int64)


def _iter_chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            data, bounds = arrays.flatten_bytes(batch["text"][row_slice])
            offsets = chunk_bounds(data, bounds, chunk_bytes)
            chunks = arrays.to_binary_array(data, offsets).cast(pa.binary())
            yield pa.record_batch(
                {
                    "hash": _hash_chunks(chunks),
                    "size": np.diff(offsets),
                    "chunk": chunks,
                }
            )


@scratch_scope()
def _most_frequent_chunk_hashes(
    texts_df: DataFrame, chunk_bytes: int, max_bytes: int
) -> np.ndarray:
    """Return the hashes of the most frequent duplicate chunks, up to a total chunk size of ``max_bytes``.

    Chunks are ranked in bins, by frequency and then by part of their hash, to avoid sorting them all
    in a single task.
    """

    def compute_chunk_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            chunks.drop_columns("chunk")
            for chunks in _iter_chunk_batches(batches, chunk_bytes)
        )

    duplicates_df = materialize(
        texts_df.mapInArrow(compute_chunk_sizes, "hash long, size long")
        .groupBy("hash", "size")
        .count()
        .where(f"count > 1 AND size >= {_HASH_WINDOW}")
        .withColumn("bin", floor(4 * log2("count")) * 256 + pmod("hash", lit(256)))
    )
    bins_df = duplicates_df.groupBy("bin").agg(F.sum("size").alias("bytes"))
    cumulative_df = bins_df.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(desc("bin")))
    )
    selected_df = duplicates_df.join(
        cumulative_df.where(col("bytes") <= max_bytes), "bin", "left_semi"
    )
    return np.unique(selected_df.select("hash").toArrow()["hash"].to_numpy())


def encode_shared_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, max_bytes: int
) -> DataFrame:
    """Return each distinct shared ``chunk`` with its ``hash`` and packed token ``ids``."""
    broadcast_hashes = texts_df.sparkSession.sparkContext.broadcast(
        _most_frequent_chunk_hashes(texts_df, chunk_bytes, max_bytes)
    )

    def filter_shared_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashes = pd.Index(broadcast_hashes.value)
        for chunks in _iter_chunk_batches(batches, chunk_bytes):
            yield chunks.filter(
                hashes.get_indexer(chunks["hash"].to_numpy()) >= 0
            ).select(["chunk"])

    def encode_batch(chunks: pa.Array) -> dict:
        return {"hash": _hash_chunks(chunks), "ids": vocabulary.encode(chunks)}

    chunks_df = texts_df.mapInArrow(filter_shared_chunks, "chunk binary").distinct()
    return with_computed_columns(
        chunks_df, col("chunk"), encode_batch, "hash long, ids binary"
    )


class _ChunkEncoder:
    """Text encoder that reuses broadcast tokens for shared chunks and encodes the rest on demand."""

    def __init__(
        self, vocabulary: Vocabulary, shared_chunks_df: DataFrame, chunk_bytes: int
    ):
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes
        self._shared = shared_chunks_df.sparkSession.sparkContext.broadcast(
            shared_chunks_df.toArrow().sort_by("hash").combine_chunks()
        )

    def encode(self, texts: pa.Array) -> dict:
        data, bounds = arrays.flatten_bytes(texts)
        chunk_offsets = chunk_bounds(data, bounds, self._chunk_bytes)
        draft = _DraftTokenization(
            self._vocabulary,
            data,
            bounds,
            self._chunk_ids(arrays.to_binary_array(data, chunk_offsets)),
        )
        draft.repair(np.setdiff1d(chunk_offsets, bounds))
        token_offsets = np.searchsorted(draft.edges, bounds)
        return {
            "n_tokens": np.diff(token_offsets),
            "token_ids": arrays.to_binary_array(
                draft.ids, token_offsets * ID_TYPE.itemsize
            ),
        }

    def _chunk_ids(self, chunks: pa.Array) -> np.ndarray:
        """Return the concatenated token ids. Cached chunks are looked up by hash and verified by content."""
        cache = self._shared.value
        indices = np.searchsorted(cache["hash"].to_numpy(), _hash_chunks(chunks))
        candidates = cache.take(pa.array(indices, mask=indices == len(cache)))
        cache_hits = pc.equal(candidates["chunk"], chunks).fill_null(False).to_numpy()
        uncached_ids = iter(
            self._vocabulary.encode(chunks.filter(~cache_hits)).to_pylist()
        )
        lookups = zip(cache_hits, candidates["ids"].to_pylist(), strict=True)
        return np.frombuffer(
            b"".join(
                ids if is_cached else next(uncached_ids) for is_cached, ids in lookups
            ),
            ID_TYPE,
        )


class _DraftTokenization:
    """Provisional tokens for a batch of texts. Token ``i`` spans bytes ``edges[i]`` to ``edges[i + 1]``."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        bounds: np.ndarray,
        ids: np.ndarray,
    ):
        self._vocabulary = vocabulary
        self._data = data
        self._bounds = bounds
        self._breaks = find_word_breaks(data.tobytes(), bounds)
        self._set(ids)

    def repair(self, chunk_offsets: np.ndarray) -> None:
        """Re-encode the words around each chunk boundary, doubling the margin until both ends converge.

        An end has converged if its outermost word's tokens are unchanged, or if it is at a text boundary.
        """
        bound_indices = np.searchsorted(self._bounds, chunk_offsets)
        first_break, last_break = (
            np.searchsorted(self._breaks, self._bounds[indices])
            for indices in (bound_indices - 1, bound_indices)
        )
        prev_break = np.searchsorted(self._breaks, chunk_offsets) - 1
        next_break = np.searchsorted(self._breaks, chunk_offsets, side="right")
        pending, margin = np.arange(len(chunk_offsets)), 1
        while len(pending):
            starts = np.maximum(prev_break - margin, first_break)[pending]
            stops = np.minimum(next_break + margin, last_break)[pending]
            is_new_range = starts >= np.concatenate([[0], stops[:-1]])
            starts = starts[is_new_range]
            stops = stops[np.roll(is_new_range, -1)]
            changed_offsets = self._reencode(self._breaks[starts], self._breaks[stops])
            unconverged = self._disagrees(
                changed_offsets, starts, end=starts
            ) | self._disagrees(changed_offsets, stops - 1, end=stops)
            pending = pending[unconverged[np.cumsum(is_new_range) - 1]]
            margin = 2 * margin

    def _set(self, ids: np.ndarray) -> None:
        self.ids, self.edges = ids, arrays.lengths_to_bounds(
            self._vocabulary.token_sizes[ids]
        )

    def _reencode(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Re-encode disjoint byte ranges and return the token boundaries that were added or removed."""
        byte_offsets = np.column_stack([starts, stops]).ravel()
        reencoded = self._vocabulary.encode(
            arrays.to_binary_array(self._data, byte_offsets)[::2]
        )
        token_offsets = np.concatenate(
            [[0], np.searchsorted(self.edges, byte_offsets), [len(self.ids)]]
        )
        unchanged = arrays.to_binary_array(self.ids, token_offsets * ID_TYPE.itemsize)[
            ::2
        ]
        indices = np.arange(len(unchanged) + len(reencoded))
        interleaved = pa.concat_arrays([unchanged, reencoded]).take(
            indices // 2 + indices % 2 * len(unchanged)
        )
        changed_mask = np.zeros(len(self._data) + 1, bool)
        changed_mask[self.edges] = True
        self._set(arrays.flatten_bytes(interleaved)[0].view(ID_TYPE))
        changed_mask[self.edges] ^= True
        return np.flatnonzero(changed_mask)

    def _disagrees(
        self, changed_offsets: np.ndarray, word_indices: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Flag words that contain a changed token boundary, unless their ``end`` is a text boundary."""
        counts = np.searchsorted(
            changed_offsets, self._breaks[word_indices + 1]
        ) - np.searchsorted(changed_offsets, self._breaks[word_indices])
        return (counts > 0) & ~np.isin(self._breaks[end], self._bounds)
