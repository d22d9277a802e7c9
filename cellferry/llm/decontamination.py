"""Detect and remove benchmark contamination in training documents using n-gram overlap.

Texts are normalised by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. The
benchmark n-gram hashes are broadcast. Each task looks up the hash of every sliding window in its
documents and verifies the few candidate matches against the n-gram text. The documents are read
once and not shuffled.

If the benchmark is too large to broadcast, it is joined with the windows instead, with the same result.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from cellferry.llm import arrays
from cellferry.llm.batches import (
    with_computed_columns,
    text_digest,
    iter_slices,
    temp_column_name,
    to_valid_utf8,
)
from cellferry.llm.words import ALPHANUMERIC, Words
from cellferry.sources.files import materialize

MAX_BROADCAST_BYTES = 128 << 20

# Estimated memory overhead per n-gram in a task, excluding its text.
_ENTRY_BYTES = 250

_FIELDS = "n_words long, n_hit long, item_ids array<string>, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram: int = 13,
    min_hit_percent: int = 5,
    *,
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are part of a matching benchmark n-gram.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``ngram`` words yields
    a single n-gram, and an item with no words yields none. Rows that share an id are treated as one
    item. Items with a null id still match but are omitted from ``item_ids``.

    Returns every row of ``docs`` with these columns added or overwritten:

    - ``n_words``, ``n_hit``: the total and matched word counts;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``clean_text``: the text with each span of matched words removed;
    - ``contaminated``: whether at least one word, and at least ``min_hit_percent`` of all words, matched.

    The result depends only on the row's full text, so null ids and duplicate rows need no special
    handling. Null or empty text has no words and is left unchanged. An empty benchmark matches nothing,
    and empty input returns no rows.
    """
    if ngram < 1:
        raise ValueError("an n-gram has at least one word")
    items_df = benchmark.select(
        col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    )
    ngrams_df = items_df.mapInArrow(
        lambda batches: _extract_item_ngrams(batches, ngram),
        "item_id string, width int, hash long, words binary",
    )
    entry_bytes = length("words") + zeroifnull(octet_length("item_id")) + _ENTRY_BYTES
    estimated_bytes, widths = ngrams_df.agg(
        F.sum(entry_bytes), collect_set("width")
    ).first()
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        scanned_df = with_computed_columns(
            docs, to_valid_utf8(text_column), _NgramSet(ngrams_df).scan, _FIELDS
        )
    else:
        scanned_df = _scan_with_join(docs, text_column, ngrams_df, widths)
    n_hit, n_words = col("n_hit"), col("n_words")
    return scanned_df.drop("contaminated").withColumns(
        {
            "clean_text": coalesce("clean_text", to_valid_utf8(text_column)),
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram: int = 13,
    min_hit_percent: int = 5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    wrapped_df = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    return (
        find_contamination(wrapped_df, benchmark, ngram, min_hit_percent)
        .where("NOT contaminated")
        .select("row.*")
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _hash_windows(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    return arrays.rolling_hashes(words.hashes, width)[starts].view(np.int64)


def _window_columns(
    words: Words, starts: np.ndarray, width: int
) -> dict[str, pa.Array | np.ndarray]:
    return {
        "width": np.full(len(starts), width, np.int32),
        "hash": _hash_windows(words, starts, width),
        "words": pa.array(words.phrases(starts, width), pa.binary()),
    }


def _extract_item_ngrams(
    batches: Iterator[pa.RecordBatch], ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = _tokenize_lowercase(batch["text"][row_slice])
            widths = np.minimum(words.counts, ngram)
            for width in np.unique(widths[widths > 0]).tolist():
                starts = words.window_starts(width)
                starts = starts[widths[words.owners[starts]] == width]
                item_ids = batch["item_id"][row_slice].take(words.owners[starts])
                yield pa.record_batch(
                    {"item_id": item_ids, **_window_columns(words, starts, width)}
                )


class _NgramSet:
    """Broadcast benchmark n-grams. Each task builds its lookup tables lazily."""

    def __init__(self, ngrams_df: DataFrame):
        self._ngrams = ngrams_df.sparkSession.sparkContext.broadcast(
            ngrams_df.toArrow()
        )

    @cached_property
    def _hashes_by_width(self) -> dict[int, pd.Index]:
        widths, hashes = (
            self._ngrams.value[name].to_numpy() for name in ("width", "hash")
        )
        return {
            width: pd.Index(np.unique(hashes[widths == width]))
            for width in np.unique(widths).tolist()
        }

    @cached_property
    def _items_by_words(self) -> dict[bytes, list[str | None]]:
        items = defaultdict(list)
        ngrams = self._ngrams.value
        for phrase, item_id in zip(
            ngrams["words"].to_pylist(), ngrams["item_id"].to_pylist(), strict=True
        ):
            items[phrase].append(item_id)
        return dict(items)

    def scan(self, texts: pa.Array) -> dict:
        words = _tokenize_lowercase(texts)
        hit_mask = np.zeros(len(words), bool)
        matched_phrases: list[set[bytes]] = [set() for _ in range(len(texts))]
        for width, hashes in self._hashes_by_width.items():
            starts = words.window_starts(width)
            candidates = starts[
                hashes.get_indexer(_hash_windows(words, starts, width)) >= 0
            ]
            for start, phrase in zip(
                candidates.tolist(), words.phrases(candidates, width), strict=True
            ):
                if phrase in self._items_by_words:
                    hit_mask[start : start + width] = True
                    matched_phrases[words.owners[start]].add(phrase)
        item_ids = [
            sorted(
                {
                    item_id
                    for phrase in phrases
                    for item_id in self._items_by_words[phrase]
                }
                - {None}
            )
            for phrases in matched_phrases
        ]
        return {"item_ids": item_ids, **_build_scan_result(texts, words, hit_mask)}


def _scan_with_join(
    docs: DataFrame, text_column: str, ngrams_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Join the sliding windows of each distinct text to the benchmark n-grams on hash, width and words."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = _tokenize_lowercase(batch["text"][row_slice])
                for width in widths:
                    starts = words.window_starts(width)
                    text_indices = words.owners[starts]
                    position_columns = {
                        "digest": batch["digest"][row_slice].take(text_indices),
                        "start": starts - words.bounds[text_indices],
                    }
                    yield pa.record_batch(
                        position_columns | _window_columns(words, starts, width)
                    )

    def apply_matches(rows: pa.StructArray) -> dict:
        texts = rows.field("text")
        spans = rows.field("places")
        words = _tokenize_lowercase(texts)
        starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
        starts = starts + words.bounds[pc.list_parent_indices(spans).to_numpy()]
        hit_mask = arrays.interval_mask(starts, starts + lengths, len(words))
        return {
            "item_ids": rows.field("item_ids").fill_null([]),
            **_build_scan_result(texts, words, hit_mask),
        }

    text = to_valid_utf8(text_column)
    matches_column = temp_column_name()
    matches_df = (
        docs.select(text_digest(text).alias("digest"), text.alias("text"))
        .dropDuplicates(["digest"])
        .mapInArrow(
            extract_windows,
            "digest binary, start long, width int, hash long, words binary",
        )
        .join(ngrams_df, ["hash", "width", "words"])
        .groupBy("digest")
        .agg(
            collect_set(struct("start", "width")).alias("places"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select(struct("*").alias(matches_column))
    )
    joined_df = docs.join(
        materialize(matches_df),
        text_digest(text) == col(f"{matches_column}.digest"),
        "left",
    )
    input_struct = struct(
        text.alias("text"), f"{matches_column}.places", f"{matches_column}.item_ids"
    )
    return with_computed_columns(joined_df, input_struct, apply_matches, _FIELDS).drop(
        matches_column
    )


def _build_scan_result(texts: pa.Array, words: Words, hit_mask: np.ndarray) -> dict:
    """Return word counts and texts with matched spans removed. ``clean_text`` is null if nothing matched."""
    n_hit = arrays.segment_sums(hit_mask, words.bounds)
    clean_texts: list[str | None] = [None] * len(texts)
    for row in np.flatnonzero(n_hit).tolist():
        word_start, word_stop = words.bounds[row : row + 2]
        span_bounds = word_start + np.flatnonzero(
            np.diff(hit_mask[word_start:word_stop], prepend=False, append=False)
        )
        match_starts = words.starts[span_bounds[0::2]] - words.text_starts[row]
        match_stops = words.stops[span_bounds[1::2] - 1] - words.text_starts[row]
        data = texts[row].as_py().encode()
        clean_ranges = zip([0, *match_stops], [*match_starts, len(data)], strict=True)
        clean_texts[row] = b"".join(
            data[start:end] for start, end in clean_ranges
        ).decode()
    return {"n_words": words.counts, "n_hit": n_hit, "clean_text": clean_texts}
