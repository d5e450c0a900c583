"""Single-machine reference implementations of the ML steps that the tests compare the library against."""

import numpy as np
import pandas as pd

from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from tests.helpers import read_parquet_rows


def read_complete_foods(data_dir: str, labelled: bool = True) -> pd.DataFrame:
    foods = (
        pd.DataFrame(read_parquet_rows(data_dir, "labelled_food"))
        .set_index("fdc_id")
        .sort_index()
    )
    foods = foods[np.isfinite(to_feature_matrix(foods)).all(axis=1)]
    return (
        foods.dropna(subset=LABEL_COLUMN).astype({LABEL_COLUMN: int})
        if labelled
        else foods
    )


def to_feature_matrix(foods: pd.DataFrame) -> np.ndarray:
    return foods[list(FEATURE_COLUMNS)].to_numpy(float)


def standardise(values: np.ndarray, fitted_on: np.ndarray | None = None) -> np.ndarray:
    fitted_on = values if fitted_on is None else fitted_on
    return (values - fitted_on.mean(axis=0)) / np.where(
        np.ptp(fitted_on, axis=0) > 0, fitted_on.std(axis=0), 1
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(points - other, axis=1) for other in other_points]
    )


def class_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def nearest_mean_accuracy(points: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(
        np.unique(labels)[
            pairwise_distances(points, class_means(points, labels)).argmin(axis=1)
        ]
        == labels
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return np.square(
        points - class_means(points, labels)[np.unique(labels, return_inverse=True)[1]]
    ).sum()


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    labels = None
    for _ in range(max_iter):
        previous_labels, labels = labels, pairwise_distances(points, centroids).argmin(
            axis=1
        )
        centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else c
                for k, c in enumerate(centroids)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over ``n_init`` k-means runs with greedy k-means++ initialisation."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            candidates = rng.choice(
                points, 4, p=squared_distances / squared_distances.sum()
            )
            costs = np.minimum(
                squared_distances[:, None], pairwise_distances(points, candidates) ** 2
            ).sum(axis=0)
            centroids = np.vstack([centroids, candidates[costs.argmin()]])
        inertias.append(inertia(points, run_lloyd_kmeans(points, centroids)[0]))
    return min(inertias)


def silhouette(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        intra_distance = distance_sums[label] / max(sizes[label] - 1, 1)
        inter_distance = np.delete(distance_sums / sizes, label).min()
        if sizes[label] > 1 and max(intra_distance, inter_distance) > 0:
            scores[i] = (inter_distance - intra_distance) / max(
                intra_distance, inter_distance
            )
    return scores


def find_best_split(
    bins: np.ndarray, targets: np.ndarray, min_samples_leaf: int = 1
) -> tuple[float, int, int]:
    """Return (gain, feature, threshold) for the split that most reduces the sum of squared errors."""

    def sse(values: np.ndarray) -> float:
        return np.square(values - values.mean(axis=0)).sum()

    candidates = [
        (
            sse(targets)
            - sse(targets[column <= threshold])
            - sse(targets[column > threshold]),
            feature,
            threshold,
        )
        for feature, column in enumerate(bins.T)
        for threshold in np.unique(column)
        if min(np.sum(column <= threshold), np.sum(column > threshold))
        >= min_samples_leaf
    ]
    return max(candidates, default=(0.0, 0, 0))
