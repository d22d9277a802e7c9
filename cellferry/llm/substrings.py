"""Remove passages repeated anywhere in a corpus using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. A single shuffle partitions the documents into
shards of a few megabytes, and three passes reuse its output:

1. **Find candidates.** Each window is represented by its *anchor*, the minimum hash of its n-grams of
   half the window length. Equal windows have equal anchors, and adjacent windows usually share one,
   so counting anchors prunes most of the corpus at a tenth of the cost of counting windows.
2. **Confirm.** Windows with repeated anchors are counted by the 128-bit digest of their text.
   A shard emits each of its distinct windows once, with the position of one occurrence.
3. **Remove.** Each shard compiles its confirmed passages into an automaton, streams all its
   documents through it, and removes the matches.

An automaton contains only patterns that can occur in its shard. Its size is therefore bounded
regardless of how much of the corpus is duplicated, and each document is scanned by only one automaton.
A passage that appears in a third of all documents costs one row per window and shard, not per occurrence.
"""

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from cellferry.llm import arrays
from cellferry.llm.batches import iter_slices, to_valid_utf8
from cellferry.llm.words import Words

SHARD_BYTES = 4 << 20

_RESULT_FIELDS = "n_words long, n_removed long, removed array<struct<start: long, stop: long>>, text string"

# The automaton searches a node's edges linearly. Encoding each word as two symbols, the first from
# an alphabet of this size, keeps the root from having an edge for every word.
_FIRST_SYMBOLS = 64


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and any within the same document. Repeats are detected in the input, not in the text
    that remains after removal.

    Returns one row per input row: its id, ``n_words``, ``n_removed``, ``removed`` (half-open ranges of
    word indices) and ``text`` (the remaining words, joined by single spaces). Other columns are ignored
    regardless of their names. Null text is treated as empty, and long text is processed in full. Ids
    are passed through, so they may be null or non-unique; duplicate rows count as repeated text. Empty
    input returns no rows. ``shard_bytes`` bounds per-task memory and never affects the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts_df = docs.select(
        col(id_column).alias("id"),
        coalesce(to_valid_utf8(text_column), lit("")).alias("text"),
    )
    counted_df = texts_df.mapInArrow(
        _aggregate_duplicate_rows, StructType([*texts_df.schema]).add("copies", "long")
    )
    shard_id = pmod(
        xxhash64("id", "text"), lit(_shard_count(texts_df, shard_bytes))
    ).cast("int")
    sharded_df = counted_df.withColumn("shard", shard_id)

    def group_by_shard():
        """Group by shard, reusing the shuffle with the fresh attribute ids each side of a cogroup needs."""
        return sharded_df.toDF(*sharded_df.columns).groupBy("shard")

    anchors_df = group_by_shard().applyInArrow(
        lambda rows: _find_candidate_anchors(rows, window),
        "shard int, key long, repeated boolean",
    )
    candidate_groups = group_by_shard().cogroup(
        _filter_repeated_keys(anchors_df).groupBy("shard")
    )
    windows_df = candidate_groups.applyInArrow(
        lambda rows, keys: _describe(rows, keys, window),
        "shard int, key binary, repeated boolean, start int, opens boolean",
    )
    confirmed_groups = group_by_shard().cogroup(
        _filter_repeated_keys(windows_df).drop("key").groupBy("shard")
    )
    cleaned_df = confirmed_groups.applyInArrow(
        lambda rows, starts: _remove_confirmed_passages(rows, starts, window),
        StructType(
            [*counted_df.drop("text").schema, *StructType.fromDDL(_RESULT_FIELDS)]
        ),
    )
    exploded_df = cleaned_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select(
        col("id").alias(id_column), "n_words", "n_removed", "removed", "text"
    )


def _shard_count(texts_df: DataFrame, shard_bytes: int) -> int:
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    return max(
        math.ceil(total_bytes / shard_bytes),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )


def _aggregate_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows with equal id and text into counts, since hashing cannot spread them across shards."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 2 * SHARD_BYTES):
            grouped = pa.Table.from_batches([batch[row_slice]]).group_by(
                ["id", "text"], use_threads=False
            )
            counts = grouped.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()


def _filter_repeated_keys(keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key repeats within their shard or also appears in another shard.

    The input rows are partial counts, with at most one row per key and shard.
    """
    n_shards = count("*").over(Window.partitionBy("key"))
    return (
        keys_df.withColumn("repeated", col("repeated") | (n_shards > 1))
        .where("repeated")
        .drop("repeated")
    )


class _Shard:
    """A shard's distinct texts, sorted so that word indices are stable across passes."""

    def __init__(self, rows: pa.Table):
        distinct_texts = (
            rows.group_by("text", use_threads=False)
            .aggregate([("copies", "sum")])
            .sort_by("text")
        )
        self.number = rows["shard"][0]
        self.texts = distinct_texts["text"].combine_chunks()
        self.words = Words(self.texts)
        self.in_copied_text = np.repeat(
            distinct_texts["copies_sum"].to_numpy() > 1, self.words.counts
        )

    def table(self, key: pa.Array | np.ndarray, **columns: np.ndarray) -> pa.Table:
        return pa.table(
            {"shard": pa.repeat(self.number, len(key)), "key": key, **columns}
        )


def _find_candidate_anchors(rows: pa.Table, window: int) -> pa.Table:
    """Return the shard's distinct anchors, flagging those that repeat within the shard."""
    shard = _Shard(rows)
    hashes, _, anchors = _compute_anchors(shard.words, window)
    sorted_hashes = np.sort(
        np.concatenate([hashes, hashes[shard.in_copied_text[: len(hashes)]]])
    )
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    distinct_anchors = pc.unique(anchors)
    return shard.table(
        distinct_anchors,
        repeated=pc.is_in(distinct_anchors, pa.array(duplicate_hashes)),
    )


def _describe(rows: pa.Table, repeated_anchors: pa.Table, window: int) -> pa.Table:
    """Return the digest and first position of each distinct window that has a repeated anchor."""
    shard = _Shard(rows)
    _, starts, anchors = _compute_anchors(shard.words, window)
    starts = starts[
        pc.is_in(anchors, repeated_anchors["key"]).to_numpy(zero_copy_only=False)
    ]
    digests = map(xxhash.xxh3_128_digest, shard.words.phrases(starts, window))
    encoded_digests = pa.array(
        digests, pa.binary(), size=len(starts)
    ).dictionary_encode()
    window_ids = encoded_digests.indices.to_numpy()
    _, first_indices, counts = np.unique(
        window_ids, return_index=True, return_counts=True
    )
    return shard.table(
        encoded_digests.dictionary,
        repeated=(counts > 1) | shard.in_copied_text[starts[first_indices]],
        start=starts[first_indices].astype(np.int32),
        opens=_is_passage_start(starts, window_ids, counts),
    )


def _remove_confirmed_passages(
    rows: pa.Table, confirmed_windows: pa.Table, window: int
) -> pa.Table:
    """Remove the words matched by the automaton of confirmed passages from each row."""
    shard = _Shard(rows)
    words = shard.words
    match_starts = _find_phrase_occurrences(
        words, _phrase_starts(confirmed_windows, window), window
    )
    removed_mask = arrays.interval_mask(match_starts, match_starts + window, len(words))
    results = pa.table(
        {
            "n_words": words.counts,
            "n_removed": arrays.segment_sums(removed_mask, words.bounds),
            "removed": _word_ranges(words, removed_mask),
            "text": words.joined(~removed_mask),
        }
    ).take(pc.index_in(rows["text"], shard.texts))
    return results.add_column(0, "id", rows["id"]).add_column(
        1, "copies", rows["copies"]
    )


def _compute_anchors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the half-window n-gram hash at each word, and the start and anchor of each window."""
    ngram_size = (window + 1) // 2
    hashes = arrays.rolling_hashes(words.hashes, ngram_size).view(np.int64)
    min_hashes = hashes[: max(len(words) - window + 1, 0)].copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(min_hashes, hashes[shift : shift + len(min_hashes)], out=min_hashes)
    starts = words.window_starts(window)
    return hashes, starts, min_hashes[starts]


def _phrase_starts(confirmed_windows: pa.Table, window: int) -> np.ndarray:
    """Return the start indices of the fewest windows that cover each confirmed passage.

    Fixed-length phrases keep the scan linear even when a passage overlaps itself.
    """
    confirmed_windows = confirmed_windows.sort_by("start")
    starts = confirmed_windows["start"].to_numpy()
    is_passage_start = confirmed_windows["opens"].to_numpy() | (
        np.diff(starts, prepend=-2) != 1
    )
    offsets = starts - starts[is_passage_start][np.cumsum(is_passage_start) - 1]
    return starts[(offsets % window == 0) | np.roll(is_passage_start, -1)]


def _find_phrase_occurrences(
    words: Words, phrase_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the starting word index of every occurrence of the phrases in any text."""
    if not len(phrase_starts):
        return np.empty(0, np.int64)
    second_symbols, first_symbols = np.divmod(words.ids, _FIRST_SYMBOLS)
    symbols = np.column_stack([first_symbols, second_symbols + _FIRST_SYMBOLS]) + 1
    encoded_text = symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in phrase_starts.tolist():
        automaton.add_word(encoded_text[2 * start : 2 * (start + window)])
    automaton.make_automaton()
    last_indices = np.fromiter(
        (last_symbol // 2 for last_symbol, _ in automaton.iter(encoded_text)), np.int64
    )
    first_indices = last_indices - window + 1
    return first_indices[words.owners[first_indices] == words.owners[last_indices]]


def _is_passage_start(
    starts: np.ndarray, window_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Flag the distinct windows, ordered by first occurrence, that are not always paired with the previous one.

    Windows that only occur together form a passage. Every occurrence of a passage is therefore
    complete, and phrases taken from the first occurrence cover all the others.
    """
    is_consecutive = (np.diff(starts) == 1) & (np.diff(window_ids) == 1)
    pair_counts = np.bincount(window_ids[1:][is_consecutive], minlength=len(counts))
    return (pair_counts != counts) | (pair_counts != np.roll(counts, 1))


def _word_ranges(words: Words, mask: np.ndarray) -> pa.Array:
    """Return each text's maximal runs of words selected by ``mask``, as half-open word ranges within that text."""
    labels = np.where(mask, words.owners, -1)
    first_indices = np.flatnonzero(mask & (np.diff(labels, prepend=-1) != 0))
    last_indices = np.flatnonzero(mask & (np.diff(labels, append=-1) != 0))
    text_starts = words.bounds[words.owners[first_indices]]
    runs = pa.StructArray.from_arrays(
        [first_indices - text_starts, last_indices + 1 - text_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_indices, words.bounds), runs)
