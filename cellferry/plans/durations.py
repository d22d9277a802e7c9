"""Predict copy task durations from past runs.

A task's duration is a startup cost plus costs per byte, per row and per fetch, scaled by the speed of
its host. The logarithm of this sum is smooth in the logarithms of the inputs, so a ridge regression
on the log inputs, their products and the host fits it well, in one pass over the attempts.
"""

import logging
import math
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    exp,
    lit,
    ln,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from cellferry.plans.runs import SUCCEEDED
from cellferry.sources.files import Draft, Location
from cellferry.sources.parts import next_part_location, list_parts

log = logging.getLogger(__name__)

# Amounts of work that take about as long as task startup. Below these, the log features flatten out.
_BYTES_UNIT = 5e7
_ROWS_UNIT = 5e4
_FETCHES_UNIT = 2e3

# Hash buckets to allocate per host, to keep collisions rare.
_SLOTS_PER_HOST = 16

_RIDGE_PENALTY = 0.005

_REGRESSION_FOLDER = "regression"
_TRAINING_FILE = "training.json"


@dataclass(frozen=True)
class TrainingStats:
    """The mean and range of the log durations in the training data, and its distinct host count."""

    mean: float
    least: float
    greatest: float
    hosts: int


@dataclass(frozen=True)
class ErrorMetrics:
    """Root mean square of ln(predicted / actual), for the model and for a constant baseline."""

    model: float | None
    constant: float | None


@dataclass(frozen=True)
class DurationModel:
    """Predicts a task's duration in seconds from features available before it starts.

    If the training durations don't vary, ``regression`` is ``None`` and the model predicts a constant.
    """

    regression: LinearRegressionModel | None
    training: TrainingStats

    @classmethod
    def fit(cls, attempts: DataFrame) -> "DurationModel":
        """Train on the output of :func:`get_timed_attempts`."""
        labelled = attempts.withColumn("label", ln("duration_s"))
        stats_row = labelled.agg(
            avg("label"), F.min("label"), F.max("label"), count_distinct("host")
        ).first()
        stats = TrainingStats(*(value or 0 for value in stats_row))
        if stats.least == stats.greatest:
            return cls(None, stats)
        return cls(
            LinearRegression(regParam=_RIDGE_PENALTY).fit(
                _with_features(labelled, stats.hosts)
            ),
            stats,
        )

    @classmethod
    def load(cls, folder: Location) -> "DurationModel":
        """Load the latest model version from ``folder``."""
        version_dir = list_parts(folder)[-1]
        regression_dir = version_dir / _REGRESSION_FOLDER
        regression = (
            LinearRegressionModel.load(regression_dir.path)
            if regression_dir.exists()
            else None
        )
        return cls(
            regression, TrainingStats(**(version_dir / _TRAINING_FILE).read_json())
        )

    def save(self, folder: Location) -> None:
        """Publish the model as the latest version in ``folder``."""
        version_dir = next_part_location(folder)
        with Draft(folder) as staging:
            if self.regression:
                self.regression.save((staging.folder / _REGRESSION_FOLDER).path)
            (staging.folder / _TRAINING_FILE).write_json(asdict(self.training))
            staging.publish(version_dir)

    def predict(self, tasks: DataFrame, max_extrapolation: float = 10.0) -> DataFrame:
        """Add ``predicted_s``, clamped to within a factor of ``max_extrapolation`` of the training range.

        A quadratic fit is unreliable far from its training data. Pass ``math.inf`` to disable clamping.
        """
        if self.regression is None:
            return tasks.withColumn("predicted_s", lit(math.exp(self.training.mean)))
        log_margin = math.log(max_extrapolation)
        low = self.training.least - log_margin
        high = self.training.greatest + log_margin
        seconds = exp(F.least(F.greatest("prediction", lit(low)), lit(high)))
        predictions = self.regression.transform(
            _with_features(tasks, self.training.hosts)
        )
        return predictions.select(*tasks.columns, seconds.alias("predicted_s"))

    def errors(self, predictions: DataFrame) -> ErrorMetrics:
        """Evaluate predictions for held-out attempts against a geometric mean baseline."""
        actual = ln("duration_s")
        estimates = (ln("predicted_s"), lit(self.training.mean))
        rmse_df = predictions.agg(
            *(sqrt(avg((estimate - actual) ** 2)) for estimate in estimates)
        )
        metrics = ErrorMetrics(*rmse_df.first())
        log.info(
            "held-out error %s, against %s for a constant guess",
            metrics.model,
            metrics.constant,
        )
        return metrics


def get_timed_attempts(attempts: DataFrame) -> DataFrame:
    """Return the distinct successful attempts with a finite, positive duration."""
    duration = col("duration_s")
    is_valid = (col("status") == SUCCEEDED) & (duration > 0) & (duration < math.inf)
    return attempts.where(is_valid).distinct()


def _with_features(tasks: DataFrame, n_hosts: int) -> DataFrame:
    """Add the ``features`` vector. A missing byte or row count is imputed from the other and flagged."""

    def scale_or_null(name: str, unit: float) -> Column:
        return when(col(name) >= 0, col(name) / unit)

    scaled_bytes = scale_or_null("input_bytes", _BYTES_UNIT)
    scaled_rows = scale_or_null("input_rows", _ROWS_UNIT)
    imputed_rows = coalesce(scaled_rows, scaled_bytes, lit(1.0))
    fetches = (
        imputed_rows
        * (_ROWS_UNIT / _FETCHES_UNIT)
        / F.greatest("scanner_caching", lit(1))
    )
    log_features = [
        log1p(coalesce(scaled_bytes, imputed_rows)),
        log1p(imputed_rows),
        log1p(fetches),
    ]
    flags = [scaled_bytes.isNull(), scaled_rows.isNull(), zeroifnull("salt_bytes") > 0]
    numeric_features = [
        *log_features,
        *(
            left * right
            for left, right in combinations_with_replacement(log_features, 2)
        ),
        *(flag.cast("double") for flag in flags),
    ]
    tasks = tasks.withColumn("_numbers", array_to_vector(array(*numeric_features)))
    host_hasher = FeatureHasher(
        inputCols=["host"],
        outputCol="_host",
        numFeatures=_SLOTS_PER_HOST * max(n_hosts, 1),
    )
    assembler = VectorAssembler(inputCols=["_numbers", "_host"], outputCol="features")
    size_hint = VectorSizeHint(
        inputCol="_numbers", size=len(numeric_features), handleInvalid="optimistic"
    )
    return assembler.transform(size_hint.transform(host_hasher.transform(tasks)))
