"""Test line-level and document-level quality filtering."""

from cellferry.llm.line_rules import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

ARTICLE = f"{generate_text(1, 60)}\n\n{generate_text(2, 60)}"


def run_quality_rules(spark, texts, rules=None):
    return sorted(
        apply_quality_rules(create_df(spark, enumerate(texts)), rules).collect()
    )


def test_removes_failing_line_and_keeps_document(spark):
    expected_counts = {
        "A caption without an end": (1, 0, 0),
        "BUY!! NOW!! CHEAP!!": (1, 0, 0),
        "win$$$ big### today.": (1, 0, 0),
        "News | World news | Sport.": (0, 1, 0),
        "Read more…": (0, 1, 0),
        "© 2020 Example. All rights reserved.": (0, 0, 1),
        "This site uses cookies.": (0, 0, 1),
    }
    actual = run_quality_rules(
        spark, [f"{line}\n{ARTICLE}" for line in expected_counts]
    )
    assert [
        (r.n_punctuation_lines, r.n_navigation_lines, r.n_boilerplate_lines)
        for r in actual
    ] == [*expected_counts.values()]
    assert all(row.kept and row.clean_text == ARTICLE for row in actual)


def test_preserves_prose_resembling_low_quality_lines(spark):
    lines = [
        'He said "it costs $5 & more."\r',
        f"{generate_text(3, 30)} The privacy policy changed",
        "これは文です。",
    ]
    assert all(
        row.kept and row.clean_text == row.text
        for row in run_quality_rules(spark, [f"{ARTICLE}\n{x}" for x in lines])
    )


def test_rejects_documents_exceeding_loss_limit_or_failing_base_rules(spark):
    actual = run_quality_rules(
        spark,
        [
            ARTICLE.replace(" ", " | "),
            generate_text(1, 49),
            generate_text(1, 50),
            f"{ARTICLE} {ARTICLE}",
        ],
    )
    assert [row.base_failed for row in actual] == [False, True, False, True]
    assert [row.kept for row in actual] == [False, False, True, False]


def test_max_lost_percent_is_inclusive(spark):
    actual = run_quality_rules(
        spark,
        ["stays.\ngoes", "stays.\ngoing"],
        QualityRules(min_words=1, max_lost_percent=40),
    )
    assert [row.kept for row in actual] == [True, False]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = with_edge_case_rows([])
    actual = apply_quality_rules(
        with_conflicting_columns(create_df(spark, rows), "kept", "N_WORDS")
    ).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert (
        actual[0].text,
        actual[0].clean_text,
        actual[0].n_words,
        actual[0].kept,
    ) == (None, "", 0, False)
    assert run_quality_rules(spark, []) == []
