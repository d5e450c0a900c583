"""Forest storage as tables with one row per node, and the models that predict from them.

Within a tree, the root has ID 1 and the children of node ``n`` are ``2n`` and ``2n + 1``, so rows written by
different tasks combine into one tree without renumbering.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from larder.functions.sql import aliased_columns
from larder.learning.trees import NO_CUT, Trees, leaf_sums, quantile_ranks
from larder.sources.folders import Folder
from larder.sources.small_tables import create_local_df

ROOT = 1

# Node IDs must fit in 63 bits.
MAX_DEPTH = 62

# Forests are held in memory if their combined size is within this limit. Larger ones are read in groups of trees,
# and reading a group uses about this much memory.
GROUP_BYTES = 2**27

# Approximate memory needed to decode and sort a group, as a multiple of its final size.
_READ_MEMORY_FACTOR = 8

_STORED_NODES_SCHEMA = "tree int, node bigint, feature bigint, cut bigint, gain double, shares array<float>"


class TreeGroup(NamedTuple):
    """Trees that are read together: either a whole folder, or selected ``trees`` from a list of files."""

    source: str | list[str]
    trees: tuple[int, ...] = ()

    def read(self, filesystem: FileSystem) -> pa.Table:
        """Read the group's nodes from Parquet."""
        filters = [("tree", "in", self.trees)] if self.trees else None
        return pq.read_table(
            self.source,
            filters=filters,
            filesystem=filesystem,
            partitioning=None,
            use_threads=False,
        )


@dataclass(frozen=True)
class Forest(Trees):
    """In-memory trees with class probabilities per node. The tree IDs in ``numbers`` skip trees with empty samples."""

    numbers: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, quantiles: np.ndarray, classes: int) -> Forest:
        """Build a forest from a node table containing complete trees."""
        nodes = nodes.take(
            np.lexsort((nodes["node"].to_numpy(), nodes["tree"].to_numpy()))
        )
        node_ids, feature, threshold, gain = (
            nodes[name].to_numpy() for name in ("node", "feature", "cut", "gain")
        )
        return cls(
            quantiles=quantiles,
            roots=np.flatnonzero(node_ids == ROOT).astype(np.int32),
            feature=feature.astype(np.int16),
            cut=threshold.astype(np.int32),
            child=left_child_indices(node_ids, threshold),
            values=nodes["shares"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, classes),
            gains=np.bincount(feature, gain, len(quantiles)),
            numbers=nodes["tree"].to_numpy()[node_ids == ROOT],
        )

    def parts(self) -> Iterator[Forest]:
        """Yield all trees as a single group, in tree ID order."""
        yield self

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf class probabilities, averaged across trees."""
        return normalize_votes(self.leaf_sums(points))


@dataclass(frozen=True)
class StoredForest:
    """A forest backed by the node table at ``location``. Tasks read it directly, one group of trees at a time."""

    quantiles: np.ndarray
    gains: np.ndarray
    classes: int
    location: str
    store: FileSystem
    groups: list[TreeGroup]

    @classmethod
    def at(
        cls, folder: Folder, quantiles: np.ndarray, gains: np.ndarray, classes: int
    ) -> StoredForest:
        """Open a forest from a node table partitioned by ``group``."""
        filesystem, path = folder.in_arrow()
        group_ids = sorted(
            int(name.removeprefix("group="))
            for name in folder.names()
            if name.startswith("group=")
        )
        groups = [TreeGroup(f"{path}/group={group_id}") for group_id in group_ids]
        return cls(quantiles, gains, int(classes), folder.path, filesystem, groups)

    def parts(self) -> Iterator[Forest]:
        """Load and yield the trees one group at a time, in tree ID order."""
        for group in self.groups:
            yield Forest.of(group.read(self.store), self.quantiles, self.classes)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf class probabilities, averaged across trees."""
        ranks = quantile_ranks(points, self.quantiles)
        votes = np.zeros((len(points), self.classes))
        for group in self.parts():
            votes += leaf_sums(group.links, group.roots, group.values, ranks)
        return normalize_votes(votes)


def append_nodes(folder: Folder, nodes: DataFrame) -> None:
    """Append nodes to a Parquet table partitioned by ``fit``. These files back the forests while they are in use."""
    sorted_df = nodes.sortWithinPartitions("fit", "tree", "node")
    sorted_df.write.parquet(
        folder.path, mode="append", partitionBy="fit", compression="zstd"
    )


def load_forests(
    folder: Folder, quantiles: np.ndarray, classes: int
) -> list[Forest | StoredForest]:
    """Load one model per ``fit`` from a node table, given each fit's quantiles. Only small tables are collected."""
    nodes_df = folder.spark.read.schema(f"{_STORED_NODES_SCHEMA}, fit int").parquet(
        folder.path
    )
    agg_exprs = aliased_columns(
        nodes="count(*)", files="collect_set(_metadata.file_name)"
    )
    tree_stats = sorted(nodes_df.groupBy("fit", "tree").agg(*agg_exprs).collect())
    max_in_memory_nodes = GROUP_BYTES // (40 + 4 * classes)
    node_offsets = np.cumsum([0, *(row.nodes for row in tree_stats)])
    if node_offsets[-1] <= max_in_memory_nodes:
        node_table = nodes_df.toArrow()
        fit_ids = node_table["fit"].to_numpy()
        return [
            Forest.of(node_table.filter(fit_ids == fit_id), fold_quantiles, classes)
            for fit_id, fold_quantiles in enumerate(quantiles)
        ]

    (filesystem, path), groups, gains = (
        folder.in_arrow(),
        [[] for _ in quantiles],
        np.zeros(quantiles.shape[:2]),
    )
    stats_with_group_ids = zip(
        tree_stats, node_offsets * _READ_MEMORY_FACTOR // max_in_memory_nodes
    )
    for (fit_id, _), group_stats in groupby(
        stats_with_group_ids, key=lambda pair: (pair[0].fit, pair[1])
    ):
        group_stats = [row for row, _ in group_stats]
        files = sorted(
            {f"{path}/fit={fit_id}/{name}" for row in group_stats for name in row.files}
        )
        groups[fit_id].append(TreeGroup(files, tuple(row.tree for row in group_stats)))
    for fit_id, feature, gain in (
        nodes_df.groupBy("fit", "feature").sum("gain").collect()
    ):
        gains[fit_id, feature] = gain
    return [
        StoredForest(
            fold_quantiles,
            gains[fit_id],
            classes,
            folder.path_of(f"fit={fit_id}"),
            filesystem,
            groups[fit_id],
        )
        for fit_id, fold_quantiles in enumerate(quantiles)
    ]


def read_nodes(folder: Folder) -> DataFrame:
    """Read the nodes of a stored forest. ``group`` is null until the forest has been saved."""
    return folder.spark.read.schema(f"{_STORED_NODES_SCHEMA}, group int").parquet(
        folder.path
    )


def read_grouped_nodes(spark: SparkSession, forest: StoredForest) -> DataFrame:
    """Read the nodes of a stored forest with ``group`` populated, whether or not it has been saved."""
    nodes_df = read_nodes(Folder(spark, forest.location))
    if tree_group_pairs := [
        (tree_id, group_id)
        for group_id, group in enumerate(forest.groups)
        for tree_id in group.trees
    ]:
        return nodes_df.drop("group").join(
            broadcast(create_local_df(spark, tree_group_pairs, "tree int, group int")),
            "tree",
        )
    return nodes_df


def left_child_indices(node: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Return each node's left child index (its own for a leaf). Requires complete trees sorted by tree and node."""
    indices = np.arange(len(node), dtype=np.int32)
    indices[cut != NO_CUT] = np.flatnonzero(node != ROOT)[::2]
    return indices


def normalize_votes(votes: np.ndarray) -> np.ndarray:
    """Convert votes to probabilities, uniform if there are none. Trees with empty samples have no nodes or votes."""
    totals = votes.sum(axis=1, keepdims=True)
    return np.divide(
        votes, totals, out=np.full_like(votes, 1 / votes.shape[1]), where=totals > 0
    )
