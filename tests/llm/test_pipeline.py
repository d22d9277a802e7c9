"""Test the corpus pipeline with documents that target each stage. The credential is a dummy value."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from cellferry.sources.files import materialize
from tests.helpers import write_rows
from tests.llm.corpus import (
    replace_random_words,
    create_df,
    generate_text,
    with_conflicting_columns,
)

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(50, 40)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    write_rows(
        tmp_path / "benchmark.parquet",
        [(1, QUESTION)],
        StructType.fromDDL("item_id long, text string"),
    )
    write_rows(tmp_path / "documents.parquet", [], StructType.fromDDL(INPUT_SCHEMA))
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, corpus_dir):
    texts = {
        1: generate_text(1, 200),
        2: generate_text(2, 200_000),
        3: f"{generate_text(3, 50)} password: hunter2hunter2 {generate_text(4, 50)}",
        None: generate_text(5, 80),
        10: None,
        11: "",
        12: "404 !!!",
        20: generate_text(1, 200),
        21: replace_random_words(generate_text(1, 200), 1, 2),
        30: f"{generate_text(6, 100)} {QUESTION}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, rows[0]], INPUT_SCHEMA),
        "score",
        "kept",
        "secrets",
        "token_ids",
    )
    expected_ids = Counter([*texts, 1])
    columns = docs_df.columns
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [1, 20, 21], [30], []], strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected_ids -= Counter(removed_ids)
        assert (
            docs_df.columns == columns
            and Counter(row.doc_id for row in docs_df.collect()) == expected_ids
        )

    texts[3] = texts[3].replace("hunter2hunter2", "[REDACTED]")
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs_df.collect()
    )
    tokenized = (
        corpus_pipeline.tokenize(spark, docs_df, corpus_dir)
        .select("n_tokens", "round_trips")
        .collect()
    )
    assert len(tokenized) == 4 and all(
        row.n_tokens and row.round_trips for row in tokenized
    )


def test_all_null_row_passes_every_stage_without_language_labels(spark, corpus_dir):
    docs_df = create_df(spark, [(None,) * 5], INPUT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert docs_df.select("doc_id", "token_ids", "round_trips").collect() == [
        (None, b"", True)
    ]


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
