"""Shared utilities for tree classifiers: quantile ranks, node arrays and split finding.

Each value is replaced by its *rank*, an integer derived from its feature's quantiles. Every node builds
its own bin grid over the rank range allowed by its ancestors' splits. Each split therefore refines the
bins of its descendants, so a tree can approximate any threshold.
"""

import sys
from dataclasses import dataclass
from functools import reduce

import numpy as np

from larder.functions.sql import literal, aliased_columns
from larder.learning.training_set import TrainingSet

BINS = 32
RANKS = 2**30

# Sentinel threshold that no rank exceeds, so every row goes to the left child.
NO_CUT = RANKS

_QUANTILES = 1_024
_SKETCH_ACCURACY = 10_000
_VISITS_PER_STEP = 65_536


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as flat node arrays.

    A row moves from a node to ``child``, or to ``child + 1`` if its rank for ``feature`` exceeds ``cut``.
    A leaf is its own child. ``values`` holds a row of class scores for each node, and ``gains`` holds
    the total split gain of each feature.
    """

    quantiles: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    @property
    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The node arrays used by ``traverse_trees``."""
        return self.feature, self.cut, self.child

    def leaf_sums(self, points: np.ndarray) -> np.ndarray:
        """Sum each point's leaf values across all trees."""
        return leaf_sums(
            self.links, self.roots, self.values, quantile_ranks(points, self.quantiles)
        )


def fit_quantiles(training: TrainingSet) -> np.ndarray:
    """Estimate feature quantiles for each held-out fold from the remaining folds. Labels are not used."""
    percentiles = literal(np.linspace(0, 1, _QUANTILES + 1))
    quantiles_df = (
        training.points.rows.selectExpr(
            "*", f"posexplode({literal(training.left_out)}) AS (fit, left_out)"
        )
        .where("fold != left_out")
        .selectExpr("fit", "posexplode(point) AS (axis, value)")
        .groupBy("fit", "axis")
        .agg(
            *aliased_columns(
                quantiles=f"percentile_approx(value, {percentiles}, {_SKETCH_ACCURACY})"
            )
        )
    )
    quantiles = np.zeros(
        (len(training.left_out), training.points.width, _QUANTILES + 1)
    )
    for model_index, feature_index, values in quantiles_df.collect():
        quantiles[model_index, feature_index] = values
    return quantiles


def quantile_ranks(points: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Map feature values to ranks, spacing distinct quantiles evenly and interpolating linearly between them."""
    ranks = [
        np.interp(
            values,
            unique_quantiles,
            np.linspace(0, RANKS - 1, len(unique_quantiles)).round(),
        )
        for unique_quantiles, values in zip(map(np.unique, quantiles), points.T)
    ]
    return np.column_stack(ranks).round().astype(np.int32)


def root_rank_ranges(num_roots: int, num_features: int) -> np.ndarray:
    """Return the full, inclusive rank range for each root and feature."""
    return np.tile(np.array([0, RANKS - 1], np.int32), (num_roots, num_features, 1))


def child_rank_ranges(
    rank_ranges: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return the rank ranges of each node's left and right children, interleaved."""
    child_ranges = rank_ranges.repeat(2, axis=0)
    left_indices = 2 * np.arange(len(rank_ranges))
    (
        child_ranges[left_indices, feature, 1],
        child_ranges[left_indices + 1, feature, 0],
    ) = (threshold, threshold + 1)
    return child_ranges


def compute_bin_grids(rank_ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``low`` and ``shift`` for each rank range, such that a rank falls in bin ``(rank - low) >> shift``."""
    return rank_ranges[..., 0], np.frexp(
        (rank_ranges[..., 1] - rank_ranges[..., 0]) // BINS
    )[1].astype(np.int8)


def bin_upper_bound(bins: np.ndarray, rank_ranges: np.ndarray) -> np.ndarray:
    """Return the highest rank in the given bin of each rank range."""
    low, shift = compute_bin_grids(rank_ranges)
    return low + ((bins + 1) << shift) - 1


def traverse_trees(
    links: tuple,
    nodes: np.ndarray,
    ranks: np.ndarray,
    row_indices: np.ndarray,
    max_levels: int = sys.maxsize,
) -> np.ndarray:
    """Return the node each row reaches from ``nodes``, stopping at a leaf or after ``max_levels`` levels.

    ``row_indices`` selects rows of ``ranks`` and is broadcast against ``nodes``.
    """
    (feature, threshold, child), row_offsets, flat_ranks = (
        links,
        row_indices * ranks.shape[1],
        ranks.ravel(),
    )
    for _ in range(max_levels):
        next_nodes = child.take(nodes) + (
            flat_ranks.take(row_offsets + feature.take(nodes)) > threshold.take(nodes)
        )
        if (next_nodes == nodes).all():
            return next_nodes
        nodes = next_nodes
    return nodes


def leaf_sums(
    links: tuple, roots: np.ndarray, values: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """For each row of ``ranks``, sum the ``values`` of the leaves it reaches from all ``roots``."""
    batch_size = max(1, _VISITS_PER_STEP // max(1, len(roots)))
    sums = np.empty((len(ranks), values.shape[1]))
    for start in range(0, len(ranks), batch_size):
        row_indices = np.arange(start, min(start + batch_size, len(ranks)))
        sums[row_indices] = values.take(
            traverse_trees(links, roots[:, None], ranks, row_indices), axis=0
        ).sum(axis=0, dtype=np.float64)
    return sums


def find_best_splits(
    target_sums: np.ndarray, weights: np.ndarray, counts: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate feature, last left bin and gain of the split that minimises each node's squared error.

    ``counts[bin, node, candidate]`` holds a bin's row count, ``weights`` its total weight, and
    ``target_sums[bin, class, node, candidate]`` its weighted target sum. With one-hot targets, the gain is the
    decrease in Gini impurity times the node's weight. It is 0 if no split leaves ``min_leaf`` rows on both sides.
    """
    total_weight = weights.sum(axis=0)
    total_count = counts.sum(axis=0)
    mean = target_sums.sum(axis=0) / np.maximum(total_weight, 1)
    left_weight = np.zeros_like(total_weight)
    left_count = np.zeros_like(total_weight)
    left_residual = np.zeros_like(mean)
    gains = np.zeros((*total_weight.shape, BINS - 1))
    for split_bin in range(BINS - 1):
        left_weight += weights[split_bin]
        left_count += counts[split_bin]
        left_residual += target_sums[split_bin] - weights[split_bin] * mean
        # Sum one class at a time so that floating-point rounding does not depend on the other nodes in the batch.
        gain_numerator = reduce(np.add, np.square(left_residual)) * total_weight
        is_valid = np.minimum(left_count, total_count - left_count) >= min_leaf
        np.divide(
            gain_numerator,
            left_weight * (total_weight - left_weight),
            out=gains[..., split_bin],
            where=is_valid,
        )
    gains = gains.reshape(len(total_weight), -1)
    candidate, split_bin = np.divmod(gains.argmax(axis=1), BINS - 1)
    return candidate, split_bin, gains.max(axis=1)
