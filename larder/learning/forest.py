"""Distributed training of random forests and decision trees of any size, growing the trees of all folds together.

Training has two phases, as in PLANET (Panda et al. 2009):

1. Nodes with too many rows for one task are split using histograms computed per partition and summed in Spark.
   One pass handles one level of every tree and fold. These top nodes form the *partial forest*.
2. Rows are then shuffled once by fold, tree and node. Each task grows its subtrees to completion and writes their
   nodes as rows. A training row appears in most trees, so it is stored once per fold and only its index is shuffled.

The number of passes therefore depends on the depth of the partial forest, not the number of trees or folds. MLlib's
forest has no minimum node size for splitting, makes a pass for every few thousand nodes, and must fit in driver memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import batched, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.learning.forest_growth import (
    NODES_SCHEMA,
    PartialForest,
    Grower,
    OpenNodes,
    Splits,
    iter_node_batches,
    concat_entries,
    take_entries,
)
from larder.learning.forest_models import (
    MAX_DEPTH,
    ROOT,
    Forest,
    StoredForest,
    append_nodes,
    load_forests,
)
from larder.learning.passes import (
    Batch,
    as_batch,
    numpy_to_arrow_lists,
    arrow_to_numpy,
    buffer_batches,
    group_by_key,
    concat_batches,
)
from larder.learning.row_lists import (
    ROW_BATCHES_SCHEMA,
    RowBatchStore,
    lists_in_scratch,
)
from larder.learning.training_set import TrainingSet
from larder.learning.trees import BINS, fit_quantiles, root_rank_ranges, quantile_ranks
from larder.sources.scratch import cached, resolve_output_folder
from larder.sources.small_tables import create_local_df

# Approximate total rows per subtree task. The target shrinks towards the minimum if cores would otherwise be idle.
MAX_TASK_ROWS = 2**20
MIN_TASK_ROWS = 2**12

# The partial forest is sent to every task, so trees are trained in batches that keep it within this node count.
# One batch fits 200 trees on 900 million rows. None of these limits affects the resulting trees.
MAX_CROWN_NODES = 2**22

_NODES_PER_SPLIT_TASK = 64
_SAMPLE_SCHEMA = "fit int, ranks array<int>, label int, draw bigint"
_SPLITS_SCHEMA = "slot bigint, feature bigint, cut bigint, gain double, left array<double>, whole array<double>"


@dataclass(frozen=True)
class RandomForest:
    """Random forest learner using Gini impurity, bootstrap samples and sqrt(num_features) candidates per split.

    A row sampled multiple times is weighted by its count, but counts once towards ``min_split`` and ``min_leaf``.
    """

    tree_count: int = 200
    max_depth: int = 20
    min_split: int = 5
    min_leaf: int = 2
    randomised: bool = True

    name = "Random Forest"
    description = (
        f"Gini trees on bootstrap samples; each node cuts on {BINS} bins of its own"
    )

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_DEPTH}")

    def fit(self, training_set: TrainingSet) -> list[Forest | StoredForest]:
        """Fit one forest per held-out fold."""
        grower = Grower(
            **asdict(self), classes=training_set.classes, seed=training_set.seed
        )
        quantiles = fit_quantiles(training_set)
        max_large_nodes = sum(
            min(2**depth, training_set.points.count // MAX_TASK_ROWS)
            for depth in range(self.max_depth)
        )
        tree_batches = batched(
            range(len(quantiles) * self.tree_count),
            max(1, MAX_CROWN_NODES // (1 + 2 * max_large_nodes)),
        )
        id_exprs = (
            f"int(tree div {self.tree_count}) AS fit",
            f"int(tree % {self.tree_count}) AS tree",
        )
        folder = resolve_output_folder(training_set.points.rows.sparkSession)
        with cached(_rank_samples(training_set, quantiles)) as samples_df:
            for tree_ids in tree_batches:
                with lists_in_scratch(folder.spark) as row_store:
                    nodes_df = _grow(
                        grower,
                        samples_df,
                        _create_root_nodes(np.array(tree_ids), training_set),
                        row_store,
                    )
                    append_nodes(
                        folder, nodes_df.selectExpr(*id_exprs, "* EXCEPT (tree)")
                    )
        return load_forests(folder, quantiles, training_set.classes)


@dataclass(frozen=True)
class DecisionTree(RandomForest):
    """Decision tree learner using Gini impurity on all rows and features."""

    tree_count: int = 1
    max_depth: int = 15
    min_split: int = 10
    min_leaf: int = 1
    randomised: bool = False

    name = "Decision Tree"
    description = f"one Gini tree; each node cuts on {BINS} bins of its own"


def _create_root_nodes(tree_ids: np.ndarray, training_set: TrainingSet) -> OpenNodes:
    row_counts = np.full_like(tree_ids, training_set.points.count)
    rank_ranges = root_rank_ranges(len(tree_ids), training_set.points.width)
    return OpenNodes(tree_ids, np.full_like(tree_ids, ROOT), row_counts, rank_ranges)


def _rank_samples(training_set: TrainingSet, quantiles: np.ndarray) -> DataFrame:
    """Emit each row once per fit that trains on it, with that fit's quantile ranks, ordered by fit per partition."""
    fits = list(zip(training_set.left_out, quantiles))

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numpy_batches = list(map(as_batch, batches))
        for fit_id, (held_out_fold, fold_quantiles) in enumerate(fits):
            for batch in numpy_batches:
                points, labels, draws = (
                    batch[name][batch["fold"] != held_out_fold]
                    for name in ("point", "label", "draw")
                )
                columns = {
                    "ranks": numpy_to_arrow_lists(
                        quantile_ranks(points, fold_quantiles)
                    ),
                    "label": labels,
                    "draw": draws,
                }
                yield pa.record_batch(
                    {"fit": np.full(len(points), fit_id, np.int32), **columns}
                )

    return training_set.points.rows.mapInArrow(rank_partition, _SAMPLE_SCHEMA)


def _grow(
    grower: Grower, samples_df: DataFrame, nodes: OpenNodes, row_store: RowBatchStore
) -> DataFrame:
    """Grow trees from the given roots and return all nodes. The top levels are built eagerly, the subtrees lazily."""
    spark, finalised = samples_df.sparkSession, []
    rows_per_task = min(
        max(nodes.rows.sum() // spark.sparkContext.defaultParallelism, MIN_TASK_ROWS),
        MAX_TASK_ROWS,
    )
    while (is_large := nodes.rows > rows_per_task).any():
        large_nodes = take_entries(nodes, is_large)
        pending_nodes = take_entries(nodes, ~is_large)
        slots, splits = _find_splits_from_histograms(
            samples_df, PartialForest.of(grower, finalised, large_nodes, pending_nodes)
        )
        if len(slots):
            newly_finalised, children, _ = grower.divide(
                take_entries(large_nodes, slots), splits
            )
            finalised = finalised + newly_finalised
            pending_nodes = concat_entries([pending_nodes, children])
        nodes = pending_nodes
    frontier = take_entries(nodes, np.lexsort((nodes.node, nodes.tree)))
    nodes_df = _grow_subtrees_in_tasks(
        samples_df,
        PartialForest.of(grower, finalised, frontier, take_entries(frontier, slice(0))),
        rows_per_task,
        row_store,
    )
    if finalised:
        top_nodes = pa.Table.from_batches(finalised).sort_by("tree").combine_chunks()
        nodes_df = nodes_df.union(spark.createDataFrame(top_nodes, NODES_SCHEMA))
    return nodes_df


def _find_splits_from_histograms(
    samples_df: DataFrame, partial_forest: PartialForest
) -> tuple[np.ndarray, Splits | None]:
    """Return the slots of the non-empty frontier nodes and their best splits."""
    grower = partial_forest.grower
    frontier = partial_forest.ends

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sample in _rebatch_by_fit(batches):
            for assignments in partial_forest.visits(sample, frontier.tree):
                for slots, nodes, batch_assignments in iter_node_batches(
                    frontier, assignments
                ):
                    histograms = np.moveaxis(
                        grower.histograms(nodes, sample, batch_assignments), 2, 0
                    ).reshape(len(slots), -1)
                    yield pa.record_batch(
                        {
                            "slot": slots,
                            "histogram": numpy_to_arrow_lists(
                                histograms.astype(np.int32)
                            ),
                        }
                    )

    def select_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_slot = {}
        for batch in map(as_batch, batches):
            for slot, histogram in zip(batch["slot"], batch["histogram"]):
                sums_by_slot[slot] = sums_by_slot.get(slot, 0.0) + histogram
        slots = np.array(list(sums_by_slot))
        histograms = np.reshape(
            list(sums_by_slot.values()), (len(slots), BINS, grower.classes + 1, -1)
        )
        splits = grower.best(
            take_entries(frontier, slots), np.moveaxis(histograms, 0, 2)
        )
        stats = {
            "left": numpy_to_arrow_lists(splits.left),
            "whole": numpy_to_arrow_lists(splits.whole),
        }
        yield pa.record_batch({"slot": slots, **splits._asdict(), **stats})

    num_node_groups = ceil(len(frontier.node) / _NODES_PER_SPLIT_TASK)
    best_splits = (
        samples_df.mapInArrow(compute_histograms, "slot bigint, histogram array<int>")
        .selectExpr("*", f"slot div {_NODES_PER_SPLIT_TASK} AS chooser")
        .repartition(
            min(
                num_node_groups,
                4 * samples_df.sparkSession.sparkContext.defaultParallelism,
            ),
            "chooser",
        )
        .groupBy("chooser")
        .applyInArrow(select_best_splits, _SPLITS_SCHEMA)
        .toArrow()
    )
    if not len(best_splits):
        return np.empty(0, int), None
    slots, *columns = (
        arrow_to_numpy(column.combine_chunks()) for column in best_splits.columns
    )
    return slots, Splits(*columns)


def _grow_subtrees_in_tasks(
    samples_df: DataFrame,
    partial_forest: PartialForest,
    rows_per_task: int,
    row_store: RowBatchStore,
) -> DataFrame:
    """Grow the subtrees of the frontier nodes, which must be sorted. Each task handles adjacent nodes of one fit."""
    if not len(partial_forest.ends.node):
        return create_local_df(samples_df.sparkSession, [], NODES_SCHEMA)
    row_offsets = partial_forest.ends.rows.cumsum() - partial_forest.ends.rows
    fit_ids = partial_forest.ends.tree // partial_forest.grower.tree_count
    task_by_slot = np.unique(
        row_offsets // rows_per_task + fit_ids, return_inverse=True
    )[1].astype(np.int32)

    def group_rows_by_task(sample: Batch) -> Iterator[tuple[int, np.ndarray]]:
        last_task_by_row = np.full(len(sample["fit"]), -1)
        for assignments in partial_forest.visits(sample, partial_forest.ends.tree):
            task_ids = task_by_slot.take(assignments.slot)
            unsent = np.flatnonzero(task_ids != last_task_by_row.take(assignments.row))
            last_task_by_row[assignments.row] = task_ids
            yield from group_by_key(task_ids[unsent], assignments.row[unsent])

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sample in _rebatch_by_fit(batches):
            yield from row_store.of(
                pa.record_batch(
                    sample | {"ranks": numpy_to_arrow_lists(sample["ranks"])}
                ),
                group_rows_by_task(sample),
            )

    def grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if entries := [entry for batch in batches for entry in batch.to_pylist()]:
            sample = concat_batches(map(as_batch, row_store.rows(entries)))
            is_task_slot = task_by_slot == entries[0]["task"]
            assignments_by_tree = partial_forest.visits(
                sample, partial_forest.ends.tree[is_task_slot]
            )
            assignments = concat_entries(
                [
                    take_entries(tree_rows, is_task_slot[tree_rows.slot])
                    for tree_rows in assignments_by_tree
                ]
            )
            yield from partial_forest.grower.finish(
                partial_forest.ends, sample, assignments
            )

    partitioned_df = samples_df.mapInArrow(
        route_rows, ROW_BATCHES_SCHEMA
    ).repartitionById(int(task_by_slot[-1]) + 1, "task")
    return partitioned_df.mapInArrow(grow_subtrees, NODES_SCHEMA)


def _rebatch_by_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """Regroup a partition's rows into large batches of bounded size, each belonging to a single fit."""
    keyed_batches = (
        (fit_id, batch.filter(batch["fit"].to_numpy() == fit_id))
        for batch in batches
        for fit_id in np.unique(batch["fit"])
    )
    for _, fit_batches in groupby(keyed_batches, key=lambda pair: pair[0]):
        for buffered in buffer_batches(
            (batch for _, batch in fit_batches), MAX_TASK_ROWS
        ):
            yield concat_batches(map(as_batch, buffered))
