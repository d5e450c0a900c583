"""The training set and the model and learner protocols shared by all classifiers."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from larder.learning.passes import PointSet

NO_FOLD = -1


@dataclass(frozen=True)
class TrainingSet:
    """Points with a ``label`` from 0 to ``classes`` - 1 and a cross-validation ``fold``.

    A learner fits one model per held-out fold in ``left_out``, using the rows of all other folds.
    ``NO_FOLD`` denotes the model trained on all rows.
    """

    points: PointSet
    classes: int
    left_out: np.ndarray
    seed: int


class Model(Protocol):
    """A fitted classifier, implemented as a dataclass of NumPy arrays."""

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per standardised point."""


class Learner(Protocol):
    """A classification algorithm and its hyperparameters."""

    name: str
    description: str

    def fit(self, training: TrainingSet) -> list[Model]:
        """Fit one model per held-out fold."""


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
