"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the standardised
statistics with a fixed-size linear model. Each partition computes a partial sum of the normal
equations, Spark aggregates them, and only the resulting small system is solved on the driver.
Isotonic regression of the labels on leave-one-out scores then maps each score to a probability.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, stddev_pop

from cellferry.llm import arrays
from cellferry.llm.batches import with_computed_columns, to_valid_utf8
from cellferry.llm.words import Words
from cellferry.sources.files import materialize, scratch_scope

# Character classes whose share of a text's bytes is used as a statistic.
_CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^_~\\",
    "separators": "|<>[]{}/",
    "line_breaks": "\n",
}

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "distinct_words",
    "stuttered_words",
    *_CHARACTER_KINDS,
)

# Calibration bins per unit of ridge score, over the range [-0.5, 1.5].
_SCORE_STEPS = 500


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``statistics`` column with the values in :data:`STATISTICS`, computed over the full text.

    An existing ``statistics`` column is replaced. Null text is treated as empty and yields all zeros.
    No other column is read, so null ids and duplicate rows need no special handling. Empty input
    returns no rows.
    """
    return with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        _compute_statistics,
        "statistics array<double>",
    )


def _compute_statistics(texts: pa.Array) -> dict:
    words = Words(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_starts)
    byte_counts = np.bincount(
        arrays.owners(n_bytes) << 8 | np.frombuffer(words.data, np.uint8),
        minlength=256 * len(texts),
    ).reshape(-1, 256)
    is_consecutive_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    # The square root spreads out small ratios, where prose and low-quality text first differ.
    char_ratios = (
        np.sqrt(byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes)
        for chars in _CHARACTER_KINDS.values()
    )
    values = np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(
                arrays.segment_sums(words.stops - words.starts, words.bounds) / n_words
            ),
            arrays.distinct_counts(words.owners, words.ids, len(texts)) / n_words,
            arrays.segment_sums(is_consecutive_repeat, words.bounds) / n_words,
            *char_ratios,
        ]
    )
    offsets = np.arange(len(texts) + 1) * len(STATISTICS)
    return {"statistics": pa.ListArray.from_arrays(offsets, values.ravel())}


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, plus an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for a kernel with standard deviations ``bandwidths``, one per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), n_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __len__(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        samples = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        cosines = np.cos((samples - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(samples))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with a monotonic calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1 to the output of :func:`with_statistics`.

        An existing ``score`` column is replaced. The score depends only on the statistics, so null and
        empty texts are also scored, and identical texts get identical scores.
        """

        def predict_probabilities(statistics: pa.ListArray) -> dict:
            ridge_scores = self.features(statistics) @ self.weights
            return {
                "score": np.interp(ridge_scores, self.knots, self.probabilities).round(
                    9
                )
            }

        return with_computed_columns(
            doc_stats, col("statistics"), predict_probabilities, "score double"
        )


@scratch_scope()
def train_quality_model(
    examples: DataFrame,
    label_column: str = "quality",
    *,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows from :func:`with_statistics` that have a label in [0, 1].

    Rows with null or out-of-range labels are ignored; duplicate and conflicting rows each count.
    With no labelled rows every score is 0.5, and with a single class every score is that class.
    ``bandwidth`` is the kernel width in standard deviations of each statistic.
    """
    label = col(label_column).cast("double").alias("label")
    labelled = materialize(
        examples.select("statistics", label).where("label BETWEEN 0 AND 1")
    )
    means, stds = _compute_mean_and_std(labelled)
    features = FourierFeatures.draw(means, bandwidth * stds, n_features, seed)
    gram, moments = _normal_equations(labelled, features)
    # Avoid LU decomposition: it deadlocks in OpenBLAS 0.3.30 after a fork, such as the one that launches the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments
    return QualityModel(
        features, weights, *_calibrate(labelled, features, weights, inverse)
    )


def _compute_mean_and_std(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean (0 if undefined) and standard deviation (1 if undefined or near zero)."""
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    means, stds = labelled.agg(
        array(*(coalesce(avg(column), lit(0.0)) for column in columns)),
        array(*(coalesce(stddev_pop(column), lit(0.0)) for column in columns)),
    ).first()
    return np.array(means), np.where(np.array(stds) > 1e-9, stds, 1.0)


def _normal_equations(
    labelled: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` over all rows by aggregating one partial sum per partition."""
    shape = (len(features), len(features) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            total += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy()]
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = labelled.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    augmented_matrix = np.zeros(shape)
    augmented_matrix.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _calibrate(
    labelled: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve from leave-one-out scores to labels."""

    def compute_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
            scores = np.clip(
                (feature_matrix @ weights - leverage * labels) / (1 - leverage),
                -0.5,
                1.5,
            )
            yield pa.record_batch(
                {
                    "step": np.rint(scores * _SCORE_STEPS).astype(np.int32),
                    "label": labels,
                }
            )

    bins = (
        labelled.mapInArrow(compute_leave_one_out_scores, "step int, label double")
        .groupBy("step")
        .agg(avg("label").alias("mean"), count("*").alias("rows"))
        .toArrow()
        .sort_by("step")
    )
    if not len(bins):
        return np.zeros(1), np.full(1, 0.5)
    return bins["step"].to_numpy() / _SCORE_STEPS, fit_isotonic_regression(
        bins["mean"].to_numpy(), bins["rows"].to_numpy()
    )


def fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``values``, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        weighted_sum, total_weight, length = value * weight, weight, 1
        while pools and pools[-1][0] * total_weight > weighted_sum * pools[-1][1]:
            prev_sum, prev_weight, prev_length = pools.pop()
            weighted_sum, total_weight, length = (
                weighted_sum + prev_sum,
                total_weight + prev_weight,
                length + prev_length,
            )
        pools.append((weighted_sum, total_weight, length))
    return np.repeat(
        [weighted_sum / total_weight for weighted_sum, total_weight, _ in pools],
        [length for _, _, length in pools],
    )
