"""A support vector machine with an RBF kernel, which MLlib does not provide.

The exact kernel matrix has an entry for every pair of rows. It is approximated using a fixed number of
landmark rows (the Nyström method), giving a linear model with one feature per landmark. Each one-vs-rest
classifier minimises the squared hinge loss by Newton's method (Chapelle 2007), in about a dozen passes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np

from larder.learning.passes import Batch
from larder.learning.training_set import TrainingSet

log = logging.getLogger(__name__)

_MAX_STEPS = 50
_TOLERANCE = 1e-3
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class KernelMachine:
    """A fitted kernel SVM. Each class has one weight per landmark and an intercept."""

    landmarks: np.ndarray
    gamma: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return class probabilities. Under squared hinge loss, a margin estimates ``2 * p - 1`` (Zhang 2004)."""
        margins = (
            _rbf_kernel(points, self.landmarks, self.gamma) @ self.weights
            + self.intercepts
        )
        scores = np.maximum(margins + 1, 1e-6)
        return scores / scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class _FeatureMap:
    """Maps points to features whose dot products approximate the kernel, plus an intercept column."""

    landmarks: np.ndarray
    gamma: np.ndarray
    whitening: np.ndarray

    @classmethod
    def through(cls, landmarks: np.ndarray, gamma: float) -> _FeatureMap:
        """Build a map that is exact on the landmarks, dropping degenerate components caused by duplicates."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        whitening = eigenvectors / np.sqrt(
            np.where(eigenvalues > _MIN_EIGENVALUE, eigenvalues, np.inf)
        )
        return cls(landmarks, np.array(gamma), whitening)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                _rbf_kernel(points, self.landmarks, self.gamma) @ self.whitening,
                np.ones(len(points)),
            ]
        )


@dataclass(frozen=True)
class SupportVectorMachine:
    """An SVM learner. ``cost`` is the regularisation parameter C, and gamma is ``1 / (n_features * X.var())``."""

    cost: float = 10.0
    landmark_count: int = 128

    name = "Support Vector Machine"
    description = "one-vs-rest squared-hinge machines; the radial kernel is approximated by the Nyström method"

    def fit(self, training: TrainingSet) -> list[KernelMachine]:
        """Fit a one-vs-rest model for each held-out fold."""
        log.warning(
            "The radial kernel is approximated through %d landmark rows",
            self.landmark_count,
        )
        feature_maps = list(
            map(
                _FeatureMap.through,
                _select_landmarks(training, self.landmark_count),
                _compute_gammas(training),
            )
        )
        weights = self._minimise(training, feature_maps)
        return [
            KernelMachine(
                feature_map.landmarks,
                feature_map.gamma,
                feature_map.whitening @ coefs[:, :-1].T,
                coefs[:, -1],
            )
            for feature_map, coefs in zip(feature_maps, weights)
        ]

    def _minimise(
        self, training: TrainingSet, feature_maps: list[_FeatureMap]
    ) -> np.ndarray:
        """Return the optimised weights, indexed by model and class, with the intercept last.

        On the active set (rows inside the margin), the objective is a ridge regression. One Gram
        matrix therefore gives the objective, the Newton step, and the minimum for that active set.
        A step that increases the objective is halved.
        """
        num_weights = self.landmark_count + 1
        left_out = training.left_out
        penalty = np.diag(np.r_[np.ones(num_weights - 1), 1e-6]) / (2 * self.cost)
        best_weights = weights = np.zeros(
            (len(feature_maps), training.classes, num_weights)
        )
        best_objective = np.full(best_weights.shape[:2], np.inf)
        for _ in range(_MAX_STEPS):
            grams = training.points.total(
                lambda batch: _compute_active_set_grams(
                    batch, feature_maps, left_out, weights
                )
            )
            hessian = grams[..., :-1, :-1] + penalty
            rhs = grams[..., :-1, -1]
            objective = (weights * (np.matvec(hessian, weights) - 2 * rhs)).sum(
                axis=-1
            ) + grams[..., -1, -1]
            newton_weights = np.linalg.solve(hessian, rhs[..., None])[..., 0]
            active_set_minimum = grams[..., -1, -1] - (newton_weights * rhs).sum(
                axis=-1
            )
            improved = (objective <= best_objective)[..., None]
            best_weights = np.where(improved, weights, best_weights)
            best_objective = np.minimum(objective, best_objective)
            weights = np.where(improved, newton_weights, (best_weights + weights) / 2)
            if np.all(
                best_objective - active_set_minimum
                <= _TOLERANCE * np.maximum(best_objective, 1)
            ):
                return best_weights
        log.warning(
            "The support vector machine has not converged after %d steps", _MAX_STEPS
        )
        return best_weights


def _compute_gammas(training: TrainingSet) -> list[float]:
    """Compute gamma as ``1 / (n_features * X.var())`` over each model's training rows."""
    left_out = training.left_out

    def compute_power_sums(batch: Batch) -> np.ndarray:
        powers = np.column_stack(
            [(batch["point"] ** power).sum(axis=1) for power in range(3)]
        )
        return (batch["fold"] != left_out[:, None]) @ powers

    sums = training.points.total(compute_power_sums)
    variances = (
        mean_square - mean**2
        for _, mean, mean_square in sums / np.maximum(sums[:, :1], 1)
    )
    return [
        1 / (training.points.width * variance) if variance > 1e-12 else 1.0
        for variance in variances
    ]


def _select_landmarks(training: TrainingSet, count: int) -> list[np.ndarray]:
    """Sample each model's ``count`` training rows with the lowest draws, repeating rows if there are too few."""

    def sample_per_fold(*candidates: np.ndarray) -> np.ndarray:
        rows = np.vstack(candidates)
        rows = rows[np.unique(rows[:, 0], return_index=True)[1]]
        return np.vstack(
            [rows[rows[:, 1] == fold][:count] for fold in np.unique(rows[:, 1])]
        )

    def sample_batch(batch: Batch) -> np.ndarray:
        return sample_per_fold(
            np.column_stack([batch["draw"], batch["fold"], batch["point"]])
        )

    sample = training.points.total(sample_batch, merge=sample_per_fold)
    sample = sample[sample[:, 0].argsort()]
    return [
        np.resize(sample[sample[:, 1] != fold, 2:], (count, training.points.width))
        for fold in training.left_out
    ]


def _rbf_kernel(
    points: np.ndarray, landmarks: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ landmarks.T
        + np.square(landmarks).sum(axis=1)
    )
    return np.exp(-gamma * squared_distances)


def _compute_active_set_grams(
    batch: Batch,
    feature_maps: list[_FeatureMap],
    left_out: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the Gram matrix of features and target over the rows inside the margin, per model and class."""
    num_models, num_classes, num_weights = weights.shape
    grams = np.empty((num_models, num_classes, num_weights + 1, num_weights + 1))
    for model_index, (feature_map, fold) in enumerate(zip(feature_maps, left_out)):
        train_mask = batch["fold"] != fold
        features = feature_map(batch["point"][train_mask])
        targets = np.where(
            batch["label"][train_mask] == np.arange(num_classes)[:, None], 1.0, -1.0
        )
        for label, active_mask in enumerate(
            targets * (weights[model_index] @ features.T) < 1
        ):
            rows = np.column_stack([features[active_mask], targets[label, active_mask]])
            grams[model_index, label] = rows.T @ rows
    return grams
