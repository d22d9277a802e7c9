"""Test the quality classifier against its mathematical definitions and on held-out labels."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellferry.llm import queries
from cellferry.llm.quality_model import (
    FourierFeatures,
    fit_isotonic_regression,
    train_quality_model,
    with_statistics,
)
from tests.helpers import read_rows
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

TRAINING_SCHEMA = "quality int, text string"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=0)(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.04


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=7))
def test_isotonic_fit_matches_max_min_of_weighted_means(points):
    values, weights = map(np.array, zip(*points, strict=True))
    expected = [
        max(
            min(
                np.average(values[start:end], weights=weights[start:end])
                for end in range(i + 1, len(values) + 1)
            )
            for start in range(i + 1)
        )
        for i in range(len(values))
    ]
    assert fit_isotonic_regression(values, weights) == pytest.approx(expected)


def test_model_matches_closed_form_ridge_and_scores_edge_case_rows(spark):
    rows = [
        (
            i % 2,
            (
                generate_text(i, 60)
                if i % 2
                else generate_text(i, 60).replace(" ", "$$$ ")
            ),
        )
        for i in range(60)
    ]
    rows += [rows[0], (None, "unlabelled"), (7, "off scale"), (1, None)]
    training_df = with_statistics(create_df(spark, rows, TRAINING_SCHEMA))
    model = train_quality_model(training_df)
    labelled = training_df.where("quality IN (0, 1)").toArrow()
    features = model.features(labelled["statistics"].combine_chunks())
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(257),
        features.T @ labelled["quality"].to_numpy(),
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)

    edge_case_rows = with_edge_case_rows(
        [generate_text(101, 60), generate_text(101, 60).replace(" ", "$$$ ")]
    )
    docs_df = with_conflicting_columns(
        create_df(spark, edge_case_rows), "statistics", "score"
    )
    scores = [
        row.score
        for row in model.score(with_statistics(docs_df)).select("score").collect()
    ]
    assert len(scores) == len(edge_case_rows) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] > 0.9 and scores[1] < 0.1


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.5), ([(1, "only good")], 1.0), ([(0, "tie"), (1, "tie")], 0.5)],
)
def test_insufficient_labels_produce_constant_score(spark, rows, score):
    model = train_quality_model(
        with_statistics(create_df(spark, rows, TRAINING_SCHEMA))
    )
    assert (
        model.score(with_statistics(create_df(spark, [(1, "text")]))).first().score
        == score
    )
    assert model.score(with_statistics(create_df(spark, []))).collect() == []


def test_held_out_recall_meets_threshold_for_each_class(spark):
    dataset_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(dataset_dir, "labels")}
    predictions = [
        row
        for row in queries.quality_classifier(spark, dataset_dir).collect()
        if row.held_out
    ]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in predictions
            if labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
