"""The tree-growing step: build histograms, find the best Gini splits and create child nodes.

The step is the same whether a node's rows are distributed across the cluster or local to one task. Bootstrap samples
and candidate features are seeded by each row's random draw and each node's ID, so trees do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp, factorial, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larder.learning.forest_models import ROOT, left_child_indices
from larder.learning.passes import Batch, numpy_to_arrow_lists, deterministic_uniforms
from larder.learning.trees import (
    BINS,
    NO_CUT,
    find_best_splits,
    child_rank_ranges,
    bin_upper_bound,
    traverse_trees,
    compute_bin_grids,
)

NODES_SCHEMA = "tree bigint, node bigint, feature bigint, cut bigint, gain double, shares array<float>"

# Maximum number of node histograms held in memory at once.
NODES_PER_STEP = 1_024

_MIN_GAIN = 1e-9

# Poisson bootstrap: each row's sample count follows Poisson(1). The CDF is truncated because the probability of
# higher counts is below double precision.
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(20)])


class OpenNodes(NamedTuple):
    """Nodes that may still split. ``rows`` is an upper bound on each row count; a node's *slot* is its array index."""

    tree: np.ndarray
    node: np.ndarray
    rows: np.ndarray
    spans: np.ndarray


class RowAssignments(NamedTuple):
    """Assignments of sample rows to node slots, with each row's bootstrap count for that tree."""

    row: np.ndarray
    slot: np.ndarray
    copies: np.ndarray


class Splits(NamedTuple):
    """Best split per slot. ``left`` (left child) and ``whole`` (parent) hold the class weights, then the row count."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    whole: np.ndarray


def take_entries[Columns: tuple](
    columns: Columns, indexer: np.ndarray | slice
) -> Columns:
    """Apply the same indices, mask or slice to every column."""
    return type(columns)(*(column[indexer] for column in columns))


def concat_entries[Columns: tuple](parts: Sequence[Columns]) -> Columns:
    """Concatenate the parts column by column."""
    return type(parts[0])(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class Grower:
    """Tree hyperparameters and split logic. Tree IDs are consecutive across fits, with ``tree_count`` per fit."""

    tree_count: int
    max_depth: int
    min_split: int
    min_leaf: int
    randomised: bool
    classes: int
    seed: int

    def copies(self, draws: np.ndarray, tree: int) -> np.ndarray:
        """Return how many times each row appears in the tree's bootstrap sample."""
        if not self.randomised:
            return np.ones(len(draws))
        return _POISSON_CDF.searchsorted(
            deterministic_uniforms(draws, tree % self.tree_count)
        ).astype(np.float64)

    def histograms(
        self, nodes: OpenNodes, sample: Batch, assignments: RowAssignments
    ) -> np.ndarray:
        """Build histograms indexed by bin, class, slot and candidate feature. The last class index holds row counts."""
        candidates = self._candidates(nodes)
        num_slots = len(nodes.node)
        lower_bounds, shifts = compute_bin_grids(
            np.take_along_axis(nodes.spans, candidates[..., None], axis=1)
        )
        row_offsets = assignments.row * sample["ranks"].shape[1]
        labels = sample["label"].take(assignments.row)
        counts = np.empty((BINS, self.classes + 1, candidates.shape[1], num_slots))
        for candidate_idx, (feature, lower_bound, shift) in enumerate(
            zip(candidates.T, lower_bounds.T, shifts.T)
        ):
            ranks = sample["ranks"].take(row_offsets + feature.take(assignments.slot))
            bins = (ranks - lower_bound.take(assignments.slot)) >> shift.take(
                assignments.slot
            )
            flat_indices = (bins * self.classes + labels) * num_slots + assignments.slot
            weights = np.bincount(
                flat_indices, assignments.copies, BINS * self.classes * num_slots
            )
            counts[:, :-1, candidate_idx] = weights.reshape(
                BINS, self.classes, num_slots
            )
            counts[:, -1, candidate_idx] = np.bincount(
                bins * num_slots + assignments.slot, None, BINS * num_slots
            ).reshape(BINS, num_slots)
        return counts.swapaxes(2, 3)

    def best(self, nodes: OpenNodes, histograms: np.ndarray) -> Splits:
        """Find the split with the largest decrease in Gini impurity for each node."""
        weights = histograms[:, :-1]
        slots = np.arange(len(nodes.node))
        candidate_idx, split_bin, gain = find_best_splits(
            weights, weights.sum(axis=1), histograms[:, -1], self.min_leaf
        )
        feature = self._candidates(nodes)[slots, candidate_idx]
        cumulative_stats = histograms[:, :, slots, candidate_idx].cumsum(axis=0)
        threshold = bin_upper_bound(split_bin, nodes.spans[slots, feature])
        return Splits(
            feature,
            threshold,
            gain,
            cumulative_stats[split_bin, :, slots],
            cumulative_stats[-1].T,
        )

    def divide(
        self, nodes: OpenNodes, splits: Splits
    ) -> tuple[list[pa.RecordBatch], OpenNodes, np.ndarray]:
        """Apply the splits that satisfy the minimum gain and node size.

        Returns the finalised nodes, the children that may split further, and the slots of each node's left and
        right child (-1 if the child is a leaf or does not exist).
        """
        is_split = (splits.gain > _MIN_GAIN) & (splits.whole[:, -1] >= self.min_split)
        child_stats = np.hstack([splits.left, splits.whole - splits.left]).reshape(
            -1, self.classes + 1
        )
        child_ids = (2 * nodes.node[:, None] + [0, 1]).ravel()
        rank_ranges = child_rank_ranges(nodes.spans, *splits[:2])
        children = OpenNodes(
            nodes.tree.repeat(2),
            child_ids,
            child_stats[:, -1].astype(np.int64),
            rank_ranges,
        )
        can_split = (np.count_nonzero(child_stats[:, :-1], axis=1) > 1) & (
            children.rows >= self.min_split
        )
        is_open = is_split.repeat(2) & can_split & (child_ids < 2**self.max_depth)
        is_leaf = is_split.repeat(2) & ~is_open
        threshold = np.where(is_split, splits.cut, NO_CUT)
        finalised = [
            _nodes_to_record_batch(
                nodes,
                splits.whole,
                is_split * splits.feature,
                threshold,
                is_split * splits.gain,
            ),
            _nodes_to_record_batch(
                take_entries(children, is_leaf), child_stats[is_leaf]
            ),
        ]
        return (
            finalised,
            take_entries(children, is_open),
            np.where(is_open, is_open.cumsum() - 1, -1),
        )

    def finish(
        self, nodes: OpenNodes, sample: Batch, assignments: RowAssignments
    ) -> Iterator[pa.RecordBatch]:
        """Grow and yield the complete subtrees rooted at ``nodes``. ``sample`` must contain all of their rows."""
        pending = list(iter_node_batches(nodes, assignments))
        while pending:
            _, nodes, assignments = pending.pop()
            splits = self.best(nodes, self.histograms(nodes, sample, assignments))
            finalised, children, child_slots = self.divide(nodes, splits)
            yield from finalised
            ranks = sample["ranks"].take(
                assignments.row * sample["ranks"].shape[1]
                + splits.feature.take(assignments.slot)
            )
            slots = child_slots.take(
                2 * assignments.slot + (ranks > splits.cut.take(assignments.slot))
            )
            pending += iter_node_batches(
                children,
                take_entries(
                    assignments._replace(slot=slots), np.flatnonzero(slots >= 0)
                ),
            )

    def _candidates(self, nodes: OpenNodes) -> np.ndarray:
        features = np.arange(nodes.spans.shape[1])
        if not self.randomised:
            return np.tile(features, (len(nodes.node), 1))
        seeds = np.array([self.seed])
        for stream in (nodes.tree % self.tree_count, nodes.node):
            seeds = deterministic_uniforms(seeds, stream).view(np.int64)
        return deterministic_uniforms(seeds[:, None], features).argsort(axis=1)[
            :, : isqrt(len(features))
        ]


@dataclass(frozen=True)
class PartialForest:
    """The finalised top levels of a set of trees, used to route rows to the frontier nodes in ``ends``."""

    grower: Grower
    ends: OpenNodes
    roots: dict[int, int]
    links: tuple[np.ndarray, np.ndarray, np.ndarray]
    slots: np.ndarray

    @classmethod
    def of(
        cls,
        grower: Grower,
        finalised: Sequence[pa.RecordBatch],
        frontier: OpenNodes,
        pending_nodes: OpenNodes,
    ) -> PartialForest:
        """Build a partial forest from finalised and open nodes. Only ``frontier`` nodes are assigned slots."""
        open_nodes = concat_entries([frontier, pending_nodes])
        leaf_defaults = {
            "feature": np.zeros_like(open_nodes.node),
            "cut": np.full_like(open_nodes.node, NO_CUT),
        }
        tree_ids, node_ids, feature, threshold = (
            np.concatenate(
                [
                    (open_nodes._asdict() | leaf_defaults)[name],
                    *(batch[name].to_numpy() for batch in finalised),
                ]
            )
            for name in ("tree", "node", "feature", "cut")
        )
        order = np.lexsort((node_ids, tree_ids))
        roots = np.flatnonzero(node_ids[order] == ROOT)
        slots = np.where(order < len(frontier.node), order, -1)
        links = (
            feature[order].astype(np.int16),
            threshold[order].astype(np.int32),
            left_child_indices(node_ids[order], threshold[order]),
        )
        return cls(
            grower, frontier, dict(zip(tree_ids[order][roots], roots)), links, slots
        )

    def visits(self, sample: Batch, tree_ids: np.ndarray) -> Iterator[RowAssignments]:
        """Yield the rows that reach a frontier node for each given tree in the sample's fit, in tree ID order."""
        for tree_id in np.unique(
            tree_ids[tree_ids // self.grower.tree_count == sample["fit"][0]]
        ):
            bootstrap_counts = self.grower.copies(sample["draw"], tree_id)
            row_indices = np.flatnonzero(bootstrap_counts)
            slots = self.slots.take(
                traverse_trees(
                    self.links,
                    np.array([self.roots[tree_id]]),
                    sample["ranks"],
                    row_indices,
                )
            )
            yield take_entries(
                RowAssignments(row_indices, slots, bootstrap_counts[row_indices]),
                np.flatnonzero(slots >= 0),
            )


def iter_node_batches(
    nodes: OpenNodes, assignments: RowAssignments
) -> Iterator[tuple[np.ndarray, OpenNodes, RowAssignments]]:
    """Yield non-empty nodes in bounded batches of (original slots, nodes, assignments with batch-local slots)."""
    has_rows = np.bincount(assignments.slot, minlength=len(nodes.node)) > 0
    nonempty_slots = np.flatnonzero(has_rows)
    dense_slots = (has_rows.cumsum() - 1).take(assignments.slot)
    for start in range(0, len(nonempty_slots), NODES_PER_STEP):
        batch_assignments = assignments._replace(slot=dense_slots - start)
        if len(nonempty_slots) > NODES_PER_STEP:
            batch_assignments = take_entries(
                batch_assignments,
                np.flatnonzero(
                    (batch_assignments.slot >= 0)
                    & (batch_assignments.slot < NODES_PER_STEP)
                ),
            )
        slots = nonempty_slots[start : start + NODES_PER_STEP]
        yield slots, take_entries(nodes, slots), batch_assignments


def _nodes_to_record_batch(
    nodes: OpenNodes, stats: np.ndarray, *split: np.ndarray
) -> pa.RecordBatch:
    """Convert nodes to ``NODES_SCHEMA`` rows. ``split`` is the feature, threshold and gain; omit it for leaves."""
    feature, threshold, gain = split or (
        np.full(len(stats), value) for value in (0, NO_CUT, 0.0)
    )
    class_probs = (stats[:, :-1] / stats[:, :-1].sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    split_columns = {"feature": feature, "cut": threshold, "gain": gain}
    return pa.record_batch(
        {
            "tree": nodes.tree,
            "node": nodes.node,
            **split_columns,
            "shares": numpy_to_arrow_lists(class_probs),
        }
    )
