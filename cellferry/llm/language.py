"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016). A word in any language's vocabulary is scored by its log frequency in
each language. An out-of-vocabulary word gets the mean score of its longest n-grams found in the
model. A feature unseen in a language gets a floor value below every observed frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, log, when

from cellferry.llm import arrays
from cellferry.llm.batches import (
    SLICE_BYTES,
    with_computed_columns,
    iter_slices,
    to_valid_utf8,
)
from cellferry.llm.words import ALPHABETIC, Words, hash_words
from cellferry.sources.files import materialize, scratch_scope

UNDETERMINED = "und"

# Sentinel order for whole-word features. The order of an n-gram is its length.
_WHOLE_WORD = 0

# Pseudocount for unseen features, relative to the total count of the largest language.
_UNSEEN_COUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier that stores a gain (log frequency above the floor) per feature and language.

    ``entries`` holds three parallel arrays sorted by the first: feature hash, language index and gain.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    entries: Broadcast

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1 to every row.

        The score is the language's probability among the trained languages, times the fraction of words
        with a known feature, so it is 0 for an unknown script. Ties are broken alphabetically. Text that
        is null or has no letters is labelled ``und`` with score 0, as is all text if the model has no
        languages.

        Existing columns with the same names are overwritten. The result depends only on the row's full
        text, so null ids and duplicate rows need no special handling. Empty input returns no rows.
        """
        return with_computed_columns(
            docs,
            to_valid_utf8(text_column),
            self._predict,
            "lang_pred string, score double",
        )

    def _predict(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = _tokenize_letters(texts)
        gains = self._word_gains(words.vocabulary)
        total_gains = np.column_stack(
            [
                np.bincount(words.owners, column[words.ids], len(texts))
                for column in gains.T
            ]
        )
        n_words = np.maximum(words.counts, 1)
        # Words in a text are strongly correlated, so scale by the square root of the word count.
        logits = total_gains / np.sqrt(n_words)[:, None]
        coverage = (
            arrays.segment_sums(gains.any(axis=1)[words.ids], words.bounds) / n_words
        )
        confidence = coverage / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = np.array(self.languages, object)[logits.argmax(axis=1)]
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": confidence * has_letter,
        }

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Compute each word's gain per language, backing off to the first order with a known feature."""
        _, entry_languages, entry_gains = self.entries.value
        features, offsets, lengths = self._index
        gains = np.zeros((len(vocabulary), len(self.languages)))
        pending = np.arange(len(vocabulary))
        for order in (_WHOLE_WORD, *range(self.longest_ngram, 0, -1)):
            word_indices, hashes = _extract_features(vocabulary.take(pending), order)
            feature_indices = features.get_indexer(hashes)
            word_indices = word_indices[feature_indices >= 0]
            feature_indices = feature_indices[feature_indices >= 0]
            n_known = np.bincount(word_indices, minlength=len(pending))
            entry_indices = arrays.ranges(
                offsets[feature_indices], lengths[feature_indices]
            )
            word_indices = np.repeat(word_indices, lengths[feature_indices])
            np.add.at(
                gains,
                (pending[word_indices], entry_languages[entry_indices]),
                entry_gains[entry_indices] / n_known[word_indices],
            )
            pending = pending[n_known == 0]
        return gains

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """The distinct feature hashes, with each one's start offset and entry count in ``entries``."""
        features, offsets, lengths = np.unique(
            self.entries.value[0], return_index=True, return_counts=True
        )
        return pd.Index(features), offsets, lengths


@scratch_scope()
def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    longest_ngram: int = 5,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Train a language identifier from the word and n-gram counts of labelled documents.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time they
    occur. If there are no usable rows, the model has no languages.

    Frequencies are computed over all the text. ``max_entries`` limits the size of the model, which is
    broadcast at 16 bytes per entry. Each language and order gets an equal quota for its most frequent
    features. Pruned words back off to their n-grams, like unseen words.
    """
    labelled_df = docs.select(
        col(language_column).cast("string").alias("lang"),
        to_valid_utf8(text_column).alias("text"),
    ).dropna()
    counts_df = materialize(
        labelled_df.mapInArrow(_count_words, "lang string, word binary, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            lambda batches: _count_features(batches, longest_ngram),
            "lang string, order int, key long, n long",
        )
        .groupBy("lang", "order", "key")
        .agg(F.sum("n").alias("n"))
    )
    n_languages = counts_df.select("lang").distinct().count()
    max_features = max_entries // max(n_languages * (longest_ngram + 1), 1)
    if not max_features:
        raise ValueError(
            f"{max_entries} entries are too few for {n_languages} languages"
        )
    entries = _select_top_features(counts_df, max_features).toArrow().sort_by("key")
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    language_indices = pc.index_in(entries["lang"], pa.array(languages, pa.string()))
    columns = tuple(
        column.to_numpy()
        for column in (entries["key"], language_indices, entries["gain"])
    )
    return LanguageModel(
        tuple(languages),
        longest_ngram,
        docs.sparkSession.sparkContext.broadcast(columns),
    )


def _select_top_features(counts_df: DataFrame, max_features: int) -> DataFrame:
    """Return the gains of the most frequent features, at most ``max_features`` per language and order.

    Thresholds come from a histogram of the counts, so no task sorts a language's vocabulary. There is
    one threshold per language and order, so their number never exceeds the model's entry limit.
    """
    window_spec = Window.partitionBy("lang", "order")
    thresholds_df = (
        counts_df.groupBy("lang", "order", "n")
        .agg(count("*").alias("features"))
        .withColumn("rank", F.sum("features").over(window_spec.orderBy(desc("n"))))
        .groupBy("lang", "order")
        .agg(
            F.min(when(col("rank") <= max_features, col("n"))).alias("least"),
            F.sum(col("n") * col("features")).alias("total"),
        )
        .withColumn(
            "floor", _UNSEEN_COUNT / F.max("total").over(Window.partitionBy("order"))
        )
    )
    gain = log(col("n") / col("total") / col("floor")).cast("float")
    top_features_df = counts_df.join(broadcast(thresholds_df), ["lang", "order"]).where(
        "n >= least"
    )
    return top_features_df.select("key", "lang", gain.alias("gain"))


def _tokenize_letters(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase sequences of letters and combining marks."""
    letters = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    return Words(pc.utf8_lower(letters), ALPHABETIC)


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word indices and the hashes of all features of the given order.

    Words are padded with a space on each side before extracting n-grams, except for unigrams.
    """
    if order == _WHOLE_WORD:
        return np.arange(len(words)), hash_words(words).view(np.int64)
    padding = " " if order > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        arrays.flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    counts = np.maximum(lengths - order + 1, 0)
    starts = arrays.ranges(arrays.lengths_to_bounds(lengths)[:-1], counts)
    return arrays.owners(counts), arrays.rolling_hashes(
        arrays.mix64(code_points), order
    )[starts].view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 4 * SLICE_BYTES):
            words = _tokenize_letters(batch["text"][row_slice])
            languages = batch["lang"][row_slice].dictionary_encode()
            language_indices = languages.indices.to_numpy().astype(np.int64)[
                words.owners
            ]
            packed_keys, counts = np.unique(
                language_indices << 32 | words.ids, return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(packed_keys >> 32),
                    "word": words.vocabulary.take(packed_keys & 0xFFFFFFFF).cast(
                        pa.binary()
                    ),
                    "n": counts,
                }
            )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order in range(_WHOLE_WORD, longest_ngram + 1):
            word_indices, hashes = _extract_features(batch["word"], order)
            features = pa.table(
                {
                    "lang": batch["lang"].take(word_indices),
                    "key": hashes,
                    "n": batch["n"].take(word_indices),
                }
            )
            counts = features.group_by(["lang", "key"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            orders = pa.array(np.full(len(counts), order, np.int32))
            yield from counts.add_column(1, "order", orders).rename_columns(
                {"n_sum": "n"}
            ).to_batches()
