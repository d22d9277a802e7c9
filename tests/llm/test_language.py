"""Test language identification on held-out documents and edge cases."""

import pytest

from cellferry.llm import queries
from cellferry.llm.language import train_language_model
from tests.helpers import read_rows
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

TRAINING_SCHEMA = "lang string, text string"
SOFT = "la lé li lo ma mé mi mo"
HARD = "kra tsch zug pft grä kro"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("soft", generate_text(1, 3000, SOFT) + " zugzugzugzugzug" * 9),
        ("hard", generate_text(2, 3000, HARD)),
    ]
    rows += [rows[0], (None, generate_text(3, 99)), ("digits", "123"), ("none", None)]
    return train_language_model(
        with_conflicting_columns(create_df(spark, rows, TRAINING_SCHEMA), "word", "n")
    )


def predict_languages(spark, model, texts):
    predictions_df = model.identify(create_df(spark, enumerate(texts)))
    return [(row.lang_pred, row.score) for row in sorted(predictions_df.collect())]


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    predictions = queries.language_id(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.95 * len(is_correct) > 0
    )


def test_prefers_known_words_and_backs_off_to_char_ngrams(spark, model):
    predictions = predict_languages(
        spark, model, ["ZUGZUGZUGZUGZUG", "zugkrazugkratschpft", "xéx", "«KRA»"]
    )
    assert [language for language, _ in predictions] == ["soft", "hard", "soft", "hard"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    predictions = predict_languages(
        spark, model, [None, "", "12 ½ € …", "\u0301", "日本語"]
    )
    assert model.languages == ("hard", "soft")
    assert predictions == [("und", 0.0)] * 4 + [("hard", 0.0)]


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, [("b", "same words"), ("a", "same words")], TRAINING_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["words"]) == [("a", 0.5)]


def test_scores_all_edge_case_rows(spark, model):
    rows = with_edge_case_rows([])
    predictions = (
        model.identify(with_conflicting_columns(create_df(spark, rows), "score"))
        .select("score")
        .collect()
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_model_respects_max_entries(spark):
    rows = [
        ("soft", generate_text(1, 3000, SOFT)),
        ("hard", generate_text(2, 3000, HARD)),
    ]
    small_model = train_language_model(
        create_df(spark, rows, TRAINING_SCHEMA), max_entries=240
    )
    assert 0 < len(small_model.entries.value[0]) <= 240
    assert (
        predict_languages(spark, small_model, [generate_text(4, 20, SOFT)])[0][0]
        == "soft"
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    assert predict_languages(
        spark, train_language_model(create_df(spark, [], TRAINING_SCHEMA)), ["word"]
    ) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
