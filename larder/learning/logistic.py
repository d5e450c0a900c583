"""Multinomial logistic regression, fitted by MLlib."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from larder.learning.training_set import TrainingSet, softmax
from larder.session import run_concurrently


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and class, and one intercept per class."""

    weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return class probabilities as the softmax of the logits."""
        return softmax(points @ self.weights + self.intercepts)


@dataclass(frozen=True)
class LogisticRegression:
    """L2-regularised logistic regression, minimising the summed log loss plus half the sum of squared weights."""

    max_iterations: int = 1_000

    name = "Logistic Regression"
    description = "multinomial logistic regression with an L2 penalty"

    def fit(self, training_set: TrainingSet) -> list[LinearModel]:
        """Fit one model per held-out fold."""
        fit_jobs = [
            partial(self._fit_without, training_set, fold)
            for fold in training_set.left_out
        ]
        return run_concurrently(training_set.points.rows.sparkSession, fit_jobs)

    def _fit_without(
        self, training_set: TrainingSet, held_out_fold: int
    ) -> LinearModel:
        train_df = training_set.points.rows.where(f"fold != {held_out_fold}")
        row_count = train_df.count()
        if training_set.classes == 1 or row_count == 0:
            return LinearModel(
                np.zeros((training_set.points.width, training_set.classes)),
                np.zeros(training_set.classes),
            )
        # Set the class count explicitly, or MLlib would infer too few when the training rows lack the last class.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": training_set.classes}
        }
        label = expr("double(label)").alias("label", metadata=label_metadata)
        estimator = classification.LogisticRegression(
            family="multinomial",
            maxIter=self.max_iterations,
            regParam=1 / row_count,
            standardization=False,
        )
        model = estimator.fit(
            train_df.select(array_to_vector("point").alias("features"), label)
        )
        return LinearModel(
            model.coefficientMatrix.toArray().T,
            np.nan_to_num(model.interceptVector.toArray()),
        )
