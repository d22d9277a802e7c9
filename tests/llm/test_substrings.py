"""Test substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter

import pytest

from cellferry.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    doc_words = [split_words(text) for _, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for words in doc_words
        for i in range(len(words) - window + 1)
    )
    results = Counter()
    for (doc_id, _), words in zip(rows, doc_words, strict=True):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = frozenset(
            i + offset for i in starts for offset in range(window)
        )
        clean_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[
            doc_id, len(words), len(removed_positions), removed_positions, clean_text
        ] += 1
    return results


def outcomes(clean_df):
    return Counter(
        (
            doc_id,
            n_words,
            n_removed,
            frozenset(i for span in spans for i in range(*span)),
            text,
        )
        for doc_id, n_words, n_removed, spans, text in clean_df.collect()
    )


@pytest.mark.parametrize("shard_bytes", [20_000, 1 << 30])
def test_removes_full_and_partial_repeats_at_any_offset(spark, shard_bytes):
    passage = generate_text(0, 120).split()
    spans = [(0, 120), (0, 120), (10, 60), (40, 75), (86, 120), (85, 120)] * 5
    texts = [
        f"{generate_text(i, 50)} {'  '.join(passage[start:end])}\n{generate_text(-i, 9)}"
        for i, (start, end) in enumerate(spans, 1)
    ]
    rows = with_edge_case_rows(
        [*texts, f"{generate_text(77, 40)} twice {generate_text(77, 40)}"]
    )
    docs_df = with_conflicting_columns(create_df(spark, rows), "n_words", "removed")
    assert outcomes(
        remove_repeated_passages(docs_df, 35, shard_bytes=shard_bytes)
    ) == brute_force_substring_dedup(rows, 35)


@pytest.mark.parametrize("window", [1, 8, 13])
def test_removes_overlapping_repeats_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 40))))
        for doc_id in range(120)
    ]
    assert outcomes(
        remove_repeated_passages(create_df(spark, rows), window)
    ) == brute_force_substring_dedup(rows, window)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []
