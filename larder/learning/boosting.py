"""Multiclass gradient-boosted trees; MLlib's implementation supports only binary classification.

Each tree is fitted to the softmax residuals of all classes at once, and its leaf values are one Newton step
per class. Trees are grown sequentially, one level per pass, so every split is chosen from the current
round's residuals. The fits for all folds share each pass.

Running scores are cached with the rows, so a pass traverses only the current tree. It skips finalised leaves and
uses histogram subtraction: only the smaller child of a split is aggregated, and the larger child's histograms are
its parent's minus its sibling's. The split feature is the exception, because its bin grid is now finer. Splits do
not depend on the Hessians, which would nearly double the histogram size, so a final pass sums them per leaf.

Each task handles as few fits as possible, so extra folds add few histograms. A fit's histograms are packed and
shuffled to a single task that chooses the splits, and only the splits are collected to the driver. This shuffle is
skipped when the table is small enough for one task per fit. Shuffle files are cleaned up after each tree: if left
to the garbage collector, the files from a thousand levels accumulate to many times the size of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil
from operator import iadd, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from larder.learning import trees
from larder.learning.packed_histograms import PackedHistograms, pack_histograms, unpack
from larder.learning.passes import Batch, deterministic_uniforms
from larder.learning.training_set import TrainingSet, softmax
from larder.learning.trees import (
    BINS,
    NO_CUT,
    Trees,
    find_best_splits,
    traverse_trees,
    quantile_ranks,
)

# Number of rounds between full recomputations of the running scores from the trees. This truncates the RDD lineage
# like a checkpoint, without leaving a copy of every fit's rows on disk each time.
_ROUNDS_PER_LINEAGE = 20

# Below this many rows, aggregating them is faster than shuffling an extra task's histograms.
MIN_TASK_ROWS = 25_000

_MIN_GAIN = 1e-12

# Partial histograms are keyed by the first source partition they cover; parent histograms use this sentinel key.
_PARENTS = -1


class _Block(NamedTuple):
    """A batch of rows for one fit, with the index of its source partition."""

    fit: int
    partition: int
    rows: Batch


class _LeafSplits(NamedTuple):
    """Best split per active leaf, with the row count and residual sums of the left child and of the whole leaf."""

    feature: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    whole: np.ndarray


class BoostedTrees(Trees):
    """Tree ensemble whose leaf values are summed into class scores."""

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return class probabilities as the softmax of the summed leaf values."""
        return softmax(self.leaf_sums(points))


@dataclass(frozen=True)
class GradientBoosting:
    """Stochastic gradient boosting: each tree is trained on its own random ``subsample`` of the rows."""

    tree_count: int = 150
    max_depth: int = 7
    learning_rate: float = 0.1
    subsample: float = 0.8
    leaf_penalty: float = 1.0

    name = "Gradient Boosting"
    description = f"softmax boosting with one tree for all classes per round; each node cuts on {BINS} bins of its own"

    def fit(self, training: TrainingSet) -> list[BoostedTrees]:
        """Fit one ensemble per held-out fold."""
        fits = list(zip(training.left_out, trees.fit_quantiles(training)))
        ensembles = [
            _Ensemble(self, quantiles, training.classes) for _, quantiles in fits
        ]
        (unscored_rdd, needs_shuffle), cached_rdds = (
            _build_blocks_by_fit(training, fits),
            [],
        )
        try:
            for tree in range(self.tree_count):
                rows, trees_to_add = (
                    (cached_rdds[-1], [tree - 1])
                    if tree % _ROUNDS_PER_LINEAGE
                    else (unscored_rdd, range(tree))
                )
                rows = rows.map(
                    partial(
                        _add_tree_scores,
                        [
                            list(map(ensemble.tree_at, trees_to_add))
                            for ensemble in ensembles
                        ],
                    )
                )
                cached_rdds.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                self._grow(rows, ensembles, tree, needs_shuffle)
                _fit_leaf_values(rows, ensembles, needs_shuffle)
                if tree:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return [ensemble.model() for ensemble in ensembles]

    def _grow(
        self,
        rows: RDD[_Block],
        ensembles: list[_Ensemble],
        tree: int,
        needs_shuffle: bool,
    ) -> None:
        """Grow one tree in every ensemble, level by level."""
        for ensemble in ensembles:
            ensemble.plant(tree)
        parent_hists = None
        for _ in range(self.max_depth):
            active_ensembles = {
                fit: ensemble
                for fit, ensemble in enumerate(ensembles)
                if len(ensemble.leaves)
            }
            if not active_ensembles:
                break
            partial_hists = rows.mapPartitions(
                partial(
                    _compute_histograms,
                    {
                        fit: ensemble.level()
                        for fit, ensemble in active_ensembles.items()
                    },
                )
            )
            complete_hists = partial(
                _complete_histograms,
                {
                    fit: (ensemble.parent_features, ensemble.width)
                    for fit, ensemble in active_ensembles.items()
                },
            )
            if needs_shuffle:
                packed_hists = partial_hists.mapValues(_pack_entry)
                entries = (
                    packed_hists.union(parent_hists) if parent_hists else packed_hists
                )
                leaf_hists = (
                    entries.partitionBy(len(ensembles), int)
                    .mapValues(_unpack_entry)
                    .mapPartitions(complete_hists)
                )
                best_splits, parent_hists = leaf_hists.mapValues(
                    _best
                ).collect(), leaf_hists.mapValues(_select_parent_histograms).mapValues(
                    _pack_entry
                )
            else:
                leaf_hists = list(
                    complete_hists(partial_hists.collect() + (parent_hists or []))
                )
                best_splits = [(fit, _best(hists)) for fit, hists in leaf_hists]
                parent_hists = [
                    (fit, _select_parent_histograms(hists, splits))
                    for (fit, hists), (_, splits) in zip(leaf_hists, best_splits)
                ]
            for fit, splits in best_splits:
                active_ensembles[fit].split(splits)
        if needs_shuffle and parent_hists:
            # Cleanup follows the lineage through all levels and stops at the cached rows.
            parent_hists.cleanShuffleDependencies(blocking=True)


class _Ensemble:
    """Training state for one fit: its trees in heap order and the active ``leaves`` of the current tree.

    ``leaves`` lists the smaller children of the latest splits, followed by their siblings in the same order.
    """

    def __init__(
        self, settings: GradientBoosting, quantiles: np.ndarray, classes: int
    ) -> None:
        self.settings = settings
        self.quantiles = quantiles
        self.width = len(quantiles)
        self.classes = classes
        shape = (settings.tree_count, 2 ** (settings.max_depth + 1) - 1)
        self.feature = np.zeros(shape, np.int16)
        self.cut = np.full(shape, NO_CUT, np.int32)
        self.child = np.tile(np.arange(shape[1], dtype=np.int32), (shape[0], 1))
        self.values, self.gains = np.zeros((*shape, classes), np.float32), np.zeros(
            self.width
        )
        self.plant(0)

    def plant(self, tree: int) -> None:
        """Initialise a new tree with the root as its only active leaf."""
        self.tree, self.leaves, self.spans = (
            tree,
            np.zeros(1, int),
            trees.root_rank_ranges(1, self.width),
        )
        self.parent_features, self.residuals = np.empty(0, int), np.zeros(
            self.values.shape[1:]
        )

    def tree_at(self, tree: int) -> tuple[tuple, np.ndarray]:
        """Return a tree's structure, as ``(feature, cut, child)`` arrays, and its node values."""
        return (self.feature[tree], self.cut[tree], self.child[tree]), self.values[tree]

    def level(self) -> partial:
        """Return ``_sum_residuals`` bound to the active leaves."""
        return partial(
            _sum_residuals,
            links=self.tree_at(self.tree)[0],
            sample=(self.tree, self.settings.subsample),
            leaves=self.leaves,
            parent_features=self.parent_features,
            grids=trees.compute_bin_grids(self.spans),
        )

    def last_pass(self) -> partial:
        """Return ``_sum_hessians`` bound to the fully grown tree."""
        return partial(
            _sum_hessians,
            links=self.tree_at(self.tree)[0],
            sample=(self.tree, self.settings.subsample),
        )

    def split(self, splits: _LeafSplits) -> None:
        """Record the residual sums of the active leaves, split those with enough gain and finalise the rest."""
        feature, last_bin, gain, left_stats, total_stats = splits
        leaf_idx = np.arange(len(self.leaves))
        should_split = gain > _MIN_GAIN
        child_stats = np.hstack([left_stats, total_stats - left_stats])[
            should_split
        ].reshape(-1, total_stats.shape[1])
        parents = self.leaves[should_split]
        threshold = trees.bin_upper_bound(last_bin, self.spans[leaf_idx, feature])[
            should_split
        ]
        feature = feature[should_split]
        children = (2 * parents[:, None] + [1, 2]).ravel()
        self.residuals[np.r_[self.leaves, children]] = np.vstack(
            [total_stats, child_stats]
        )[:, 1:]
        self.feature[self.tree, parents], self.cut[self.tree, parents] = (
            feature,
            threshold,
        )
        self.child[self.tree, parents] = children[::2]
        np.add.at(self.gains, feature, gain[should_split])

        smaller_idx = 2 * np.arange(len(parents)) + (
            child_stats[1::2, 0] < child_stats[::2, 0]
        )
        order = np.r_[smaller_idx, smaller_idx ^ 1]
        self.leaves, self.spans = (
            children[order],
            trees.child_rank_ranges(self.spans[should_split], feature, threshold)[
                order
            ],
        )
        self.parent_features = feature

    def finish(self, hessians: np.ndarray) -> None:
        """Set each node's value in the fully grown tree to its Newton step, given the per-leaf ``hessians``."""
        child = self.child[self.tree]
        parents = np.flatnonzero(child != np.arange(len(child)))
        for parent in parents[::-1]:
            hessians[parent] = hessians[child[parent]] + hessians[child[parent] + 1]
        nodes = np.r_[0, child[parents], child[parents] + 1]
        learning_rate = self.settings.learning_rate
        self.values[self.tree, nodes] = (
            learning_rate
            * self.residuals[nodes]
            / (hessians[nodes] + self.settings.leaf_penalty)
        )

    def model(self) -> BoostedTrees:
        """Build a ``BoostedTrees`` model from all trees."""
        roots = np.arange(len(self.child), dtype=np.int32) * self.child.shape[1]
        return BoostedTrees(
            quantiles=self.quantiles,
            roots=roots,
            feature=self.feature.ravel(),
            cut=self.cut.ravel(),
            child=(self.child + roots[:, None]).ravel(),
            values=self.values.reshape(-1, self.classes),
            gains=self.gains,
        )


def _fit_leaf_values(
    rows: RDD[_Block], ensembles: list[_Ensemble], needs_shuffle: bool
) -> None:
    """Aggregate the Hessians and set the leaf values of each ensemble's current tree."""
    hessians_rdd = rows.mapPartitions(
        partial(
            _compute_histograms,
            {fit: ensemble.last_pass() for fit, ensemble in enumerate(ensembles)},
        )
    )
    if needs_shuffle:
        hessians_rdd = hessians_rdd.partitionBy(len(ensembles), int).mapPartitions(
            _merge_histograms_by_fit
        )
    for fit, partial_sums in _group_by_fit(hessians_rdd.collect()).items():
        ensembles[fit].finish(_sum_histograms(partial_sums))
    if needs_shuffle:
        hessians_rdd.cleanShuffleDependencies(blocking=True)


def _build_blocks_by_fit(
    training: TrainingSet, fits: list[tuple[int, np.ndarray]]
) -> tuple[RDD[_Block], bool]:
    """Build the training rows for each (held-out fold, quantiles) pair, with quantile ``ranks`` and zero ``scores``.

    Return the blocks sorted by fit, and a flag indicating whether a fit may span multiple tasks.
    """
    points = training.points
    num_classes = training.classes
    num_partitions = points.blocks.getNumPartitions()
    needs_shuffle = points.count > MIN_TASK_ROWS
    num_tasks = (
        min(num_partitions, ceil(len(fits) * points.count / MIN_TASK_ROWS))
        if needs_shuffle
        else len(fits)
    )

    def key_blocks_by_fit(
        partition: int, blocks: Iterable[Batch]
    ) -> Iterator[tuple[tuple, Batch]]:
        for block_idx, block in enumerate(blocks):
            for fit, (held_out_fold, quantiles) in enumerate(fits):
                point, label, draw = (
                    block[name][block["fold"] != held_out_fold]
                    for name in ("point", "label", "draw")
                )
                yield (fit, partition, block_idx), {
                    "ranks": quantile_ranks(point, quantiles),
                    "label": label,
                    "draw": draw,
                }

    def get_target_partition(key: tuple) -> int:
        return (
            (key[0] * num_partitions + key[1])
            * num_tasks
            // (len(fits) * num_partitions)
        )

    def init_scores(entry: tuple[tuple, Batch]) -> _Block:
        (fit, partition, _), rows = entry
        return _Block(
            fit,
            partition,
            rows | {"scores": np.zeros((len(rows["label"]), num_classes))},
        )

    sorted_rdd = points.blocks.mapPartitionsWithIndex(
        key_blocks_by_fit
    ).repartitionAndSortWithinPartitions(num_tasks, get_target_partition)
    return sorted_rdd.map(init_scores), needs_shuffle


def _add_tree_scores(added: list[list[tuple]], block: _Block) -> _Block:
    score_updates = (
        values[_find_leaves(links, block.rows["ranks"])]
        for links, values in added[block.fit]
    )
    return block._replace(
        rows=block.rows | {"scores": sum(score_updates, block.rows["scores"])}
    )


def _find_leaves(links: tuple, ranks: np.ndarray) -> np.ndarray:
    return traverse_trees(links, np.zeros(1, np.int32), ranks, np.arange(len(ranks)))


def _compute_histograms(
    levels: dict[int, partial], blocks: Iterable[_Block]
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(fit, (first_partition, histograms))`` for each active fit that has rows in this task."""
    for fit, fit_blocks in groupby(
        (block for block in blocks if block.fit in levels), itemgetter(0)
    ):
        partition_hists = (
            (
                partition,
                reduce(iadd, (levels[fit](block.rows) for block in partition_blocks)),
            )
            for partition, partition_blocks in groupby(fit_blocks, itemgetter(1))
        )
        first_partition, first_hists = next(partition_hists)
        yield fit, (
            first_partition,
            reduce(iadd, (hists for _, hists in partition_hists), first_hists),
        )


def _pack_entry(piece: tuple[int, np.ndarray]) -> tuple[int, PackedHistograms]:
    return piece[0], pack_histograms(piece[1])


def _unpack_entry(piece: tuple[int, PackedHistograms]) -> tuple[int, np.ndarray]:
    return piece[0], unpack(piece[1])


def _group_by_fit(
    pieces: Iterable[tuple[int, tuple]],
) -> dict[int, dict[int, np.ndarray]]:
    hists_by_fit = defaultdict(dict)
    for fit, (key, hists) in pieces:
        hists_by_fit[fit][key] = hists
    return hists_by_fit


def _sum_histograms(hists_by_key: dict[int, np.ndarray]) -> np.ndarray:
    """Sum histograms in key order so that tie-breaking does not depend on task completion order."""
    return reduce(iadd, (hists_by_key[key] for key in sorted(hists_by_key)))


def _merge_histograms_by_fit(
    pieces: Iterable[tuple[int, tuple]],
) -> Iterator[tuple[int, tuple]]:
    return (
        (fit, (min(hists_by_key), _sum_histograms(hists_by_key)))
        for fit, hists_by_key in _group_by_fit(pieces).items()
    )


def _complete_histograms(
    layouts: dict[int, tuple], pieces: Iterable[tuple[int, tuple]]
) -> Iterator[tuple[int, np.ndarray]]:
    """Merge each active fit's partial histograms and derive the larger siblings' by subtraction.

    Each result covers all active leaves and is indexed by statistic, bin, leaf and feature.
    """
    hists_by_fit = _group_by_fit(pieces)
    for fit in hists_by_fit.keys() & layouts.keys():
        hists_by_key, (parent_features, num_features) = hists_by_fit[fit], layouts[fit]
        parent_hists = hists_by_key.pop(_PARENTS, 0)
        num_pairs = len(parent_features)
        merged_hists = _sum_histograms(hists_by_key)
        smaller_hists, rebinned_hists = np.split(
            merged_hists, [merged_hists.shape[2] - num_pairs], axis=2
        )
        smaller_hists = smaller_hists.reshape(len(merged_hists), BINS, -1, num_features)
        larger_hists = parent_hists - smaller_hists[:, :, :num_pairs]
        larger_hists[:, :, np.arange(num_pairs), parent_features] = rebinned_hists
        # Zero out the floating-point error that subtraction leaves in empty bins.
        yield fit, np.concatenate(
            [smaller_hists, larger_hists * (larger_hists[0] > 0)], axis=2
        )


def _best(sums: np.ndarray) -> _LeafSplits:
    counts = sums[0]
    residuals = sums[1:].swapaxes(0, 1)
    leaf_idx = np.arange(sums.shape[2])
    feature, last_bin, gain = find_best_splits(residuals, counts, counts, min_leaf=1)
    cumulative_sums = sums[:, :, leaf_idx, feature].cumsum(axis=1)
    return _LeafSplits(
        feature,
        last_bin,
        gain,
        cumulative_sums[:, last_bin, leaf_idx].T,
        cumulative_sums[:, -1].T,
    )


def _select_parent_histograms(
    sums: np.ndarray, splits: _LeafSplits | None = None
) -> tuple[int, np.ndarray]:
    return _PARENTS, sums[:, :, (splits or _best(sums)).gain > _MIN_GAIN]


def _sum_residuals(
    rows: Batch,
    links: tuple,
    sample: tuple,
    leaves: np.ndarray,
    parent_features: np.ndarray,
    grids: tuple,
) -> np.ndarray:
    """Sum the counts and residuals of the sampled rows by bin and histogram."""
    (tree, sample_fraction), (lower_bounds, shifts), num_features = (
        sample,
        grids,
        rows["ranks"].shape[1],
    )
    needs_hist = np.arange(num_features) == parent_features[:, None]
    needs_hist = np.vstack(
        [np.ones((len(leaves) - len(needs_hist), num_features), bool), needs_hist]
    )
    leaf_idx_by_node = np.full(len(links[0]), -1)
    leaf_idx_by_node[leaves] = np.arange(len(leaves))
    leaf_idx = leaf_idx_by_node[_find_leaves(links, rows["ranks"])]
    (sampled_idx,) = np.nonzero(
        (leaf_idx >= 0) & (deterministic_uniforms(rows["draw"], tree) < sample_fraction)
    )
    probs = softmax(rows["scores"][sampled_idx]).T
    residuals = (rows["label"][sampled_idx] == np.arange(len(probs))[:, None]) - probs

    row_idx, feature = np.nonzero(needs_hist[leaf_idx[sampled_idx]])
    grid_idx = leaf_idx[sampled_idx][row_idx] * num_features + feature
    num_hists = needs_hist.sum()
    bins = (
        rows["ranks"].take(sampled_idx[row_idx] * num_features + feature)
        - lower_bounds.take(grid_idx)
    ) >> shifts.take(grid_idx)
    flat_idx = bins * num_hists + (needs_hist.cumsum() - 1).take(grid_idx)
    row_stats = [np.ones(len(sampled_idx)), *residuals]
    sums = [
        np.bincount(flat_idx, stat.take(row_idx), BINS * num_hists)
        for stat in row_stats
    ]
    return np.array(sums, np.float64).reshape(len(row_stats), BINS, num_hists)


def _sum_hessians(rows: Batch, links: tuple, sample: tuple) -> np.ndarray:
    """Sum the diagonal Hessians of the sampled rows by leaf node and class."""
    tree, sample_fraction = sample
    (sampled_idx,) = np.nonzero(
        deterministic_uniforms(rows["draw"], tree) < sample_fraction
    )
    leaves = traverse_trees(links, np.zeros(1, np.int32), rows["ranks"], sampled_idx)
    probs = softmax(rows["scores"][sampled_idx]).T
    return np.array(
        [
            np.bincount(leaves, hessians, len(links[0]))
            for hessians in probs * (1 - probs)
        ],
        np.float64,
    ).T
