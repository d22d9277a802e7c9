"""Test decontamination against brute-force n-gram matching."""

import re
from collections import Counter, defaultdict

import pytest

from cellferry.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import count_plan_operators
from tests.llm.corpus import (
    ascii_lower,
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (3, "Two, words?"),
    (4, None),
    (5, "?!"),
    (None, "12345"),
]


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items):
    ngrams = defaultdict(set)
    words = normalise_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, normalise_words(item)) for item_id, item in items):
        for start in range(max(len(item) - 12, bool(item))):
            ngrams[tuple(item[start : start + 13])].add(item_id)
    for ngram_size in set(map(len, ngrams)):
        for start in range(len(words) - ngram_size + 1):
            if ids := ngrams.get(tuple(words[start : start + ngram_size])):
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.update(ids)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"]
)
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    question_words = QUESTION.split()
    texts = [
        QUESTION.upper().replace(" ", " - "),
        " ".join(question_words[:12]),
        f"{generate_text(2, 247)} {' '.join(question_words[:13])}",
        f"{generate_text(2, 248)} {' '.join(question_words[:13])}",
        f"Déjà vu: {QUESTION} Et après.",
    ]
    rows = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "n_hit", "contaminated", "hash", "words"
    )
    flagged_df = find_contamination(
        docs_df,
        create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = flagged_df.collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in actual
    ) == Counter(
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in rows
    )
    assert [row.clean_text for row in actual if row.doc_id == 5] == [
        "Déjà vu: . Et après."
    ]
    assert all(row.clean_text == row.text for row in actual if not row.n_hit)


def test_drop_contaminated_scans_once_without_shuffle(spark):
    docs_df = create_df(spark, [(1, QUESTION), (2, generate_text(3, 40)), (3, None)])
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    assert (
        count_plan_operators(clean_df, "Exchange"),
        count_plan_operators(clean_df, "ArrowEvalPython"),
    ) == (0, 1)
    assert sorted(clean_df.collect()) == [(2, generate_text(3, 40)), (3, None)]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            create_df(spark, [(1, QUESTION)]), create_df(spark, [], ITEM_SCHEMA)
        )
        .first()
        .n_hit
        == 0
    )
