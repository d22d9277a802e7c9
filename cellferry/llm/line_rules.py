"""Line-level quality filters that clean a document and reject it if too much is removed.

A line is removed if it lacks prose punctuation, or if it is navigation or boilerplate. A good document
with an occasional menu or notice loses only those lines, while a document made up of such lines is
rejected. Documents that are too short or too repetitive are always rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellferry.llm import arrays
from cellferry.llm.batches import with_computed_columns, to_valid_utf8
from cellferry.llm.words import Words

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

# Terminal punctuation, and the closing quotes and brackets that may follow it.
_SENTENCE_MARK = r"[.!?…。！？؟।]"
_LINE_END = rf"""({_SENTENCE_MARK}|[:;])["'”’»)\]]*\s*$"""

# Separators between menu or breadcrumb entries.
_MENU_SEPARATOR = r"\||\s[>»›·•/]\s"

# Lines that contain only a link or button label.
_NAVIGATION_LABEL = (
    r"(?i)^\W*(home|menu|search|share|next( page)?|previous( page)?|back to top|read more|click here"
    r"|skip to (main )?content|log ?in|log ?out|sign (in|up|out)|about us|contact us|page \d+ of \d+)\W*$"
)

# Phrases from legal notices, consent banners and other site boilerplate.
_BOILERPLATE = (
    r"(?i)all rights reserved|©|copyright (\(c\)|\d{4})|(licensed|released) under |terms of (use|service)"
    r"|privacy policy|cookie (policy|settings)|uses? cookies|enable javascript|javascript is (disabled|required)"
    r"|subscribe to our|follow us on|lorem ipsum"
)

_REPEAT_WINDOW = 3

_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, "
    "lost_chars long, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters."""

    # Lines up to this many words must end in punctuation and are checked for boilerplate. Longer lines
    # are paragraphs, which only need terminal punctuation somewhere and may contain boilerplate phrases.
    short_line_words: int = 20
    # Maximum number of symbols and runs of repeated exclamation or question marks per word in a line.
    max_noise_per_word: float = 0.5
    # A line with two or more separators is a menu if its entries average at most this many words.
    max_menu_entry_words: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Remove low-quality lines from each full text and flag the documents that pass the filters.

    Lines are split on ``\\n`` and words on ASCII whitespace. Returns every row with these columns
    added or overwritten:

    - input metrics: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram
      that occurs more than once);
    - cleaning results: ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines`` (a
      line may fail several rules), ``lost_chars`` (the removed lines' ``word_chars``), ``clean_text``;
    - ``base_failed``: whether the input is too short or too repetitive;
    - ``kept``: whether ``base_failed`` is false and at most ``max_lost_percent`` was removed.

    The result depends only on the row's text, so null ids and duplicate rows need no special handling.
    Null text is treated as empty: all its counts are 0 and it is rejected. Values exactly at a threshold
    pass. Empty input returns no rows.
    """
    rules = rules or QualityRules()
    metrics_df = with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        lambda texts: _clean_texts(texts, rules),
        _FIELDS,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return metrics_df.drop("base_failed", "kept").withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _clean_texts(texts: pa.Array, rules: QualityRules) -> dict:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    bounds = lines_by_text.offsets.to_numpy()
    words = Words(lines)
    word_chars = _count_word_chars(words)
    n_symbols = _count_bytes(words, bytes(byte in SYMBOLS for byte in range(256)))
    failures = _line_failures(lines, words.counts, n_symbols, rules)
    drop_mask = np.logical_or.reduce(list(failures.values()))

    text_indices = arrays.owners(np.diff(bounds))
    has_words = words.counts > 0
    line_ids = lines.dictionary_encode().indices.to_numpy()
    n_distinct_lines = arrays.distinct_counts(
        text_indices[has_words], line_ids[has_words], len(texts)
    )
    clean_lines = pa.ListArray.from_arrays(
        arrays.lengths_to_bounds(~drop_mask)[bounds], lines.filter(~drop_mask)
    )
    line_metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "lost_chars": word_chars * drop_mask,
        **{f"n_{rule}_lines": failed for rule, failed in failures.items()},
    }
    return {
        **{
            name: arrays.segment_sums(values, bounds)
            for name, values in line_metrics.items()
        },
        "n_dup_lines": arrays.segment_sums(has_words, bounds) - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words.ids, words.bounds[bounds]),
        "clean_text": pc.binary_join(clean_lines, "\n"),
    }


def _line_failures(
    lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Return a boolean mask of the failing lines for each rule. Blank lines pass every rule."""

    def has_match(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    is_short = n_words <= rules.short_line_words
    lacks_punctuation = (n_words > 0) & ~np.where(
        is_short, has_match(_LINE_END), has_match(_SENTENCE_MARK)
    )
    is_noisy = (
        n_symbols + count_matches(r"[!?]{2,}") > rules.max_noise_per_word * n_words
    )
    n_separators = count_matches(_MENU_SEPARATOR)
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_entry_words * (n_separators + 1)
    )
    return {
        "punctuation": lacks_punctuation | is_noisy,
        "navigation": is_menu | has_match(_NAVIGATION_LABEL),
        "boilerplate": is_short & has_match(_BOILERPLATE),
    }


def _count_bytes(words: Words, lookup_table: bytes) -> np.ndarray:
    """Count the bytes in each text whose entry in ``lookup_table`` is set."""
    positions = np.flatnonzero(np.frombuffer(words.data.translate(lookup_table), bool))
    return np.diff(np.searchsorted(positions, words.text_starts))


def _count_word_chars(words: Words) -> np.ndarray:
    n_continuation_bytes = _count_bytes(
        words, bytes(byte & 0xC0 == 0x80 for byte in range(256))
    )
    return (
        arrays.segment_sums(words.stops - words.starts, words.bounds)
        - n_continuation_bytes
    )


def _count_repeated_words(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    n_windows = np.maximum(np.diff(bounds) - _REPEAT_WINDOW + 1, 0)
    starts = arrays.ranges(bounds[:-1], n_windows)
    packed_keys = arrays.owners(n_windows) << 32 | arrays.factorize_windows(
        word_ids, starts, _REPEAT_WINDOW
    )
    ngram_ids = pa.array(packed_keys).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return arrays.segment_sums(
        arrays.interval_mask(
            repeat_starts, repeat_starts + _REPEAT_WINDOW, len(word_ids)
        ),
        bounds,
    )
