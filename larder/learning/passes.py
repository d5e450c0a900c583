"""Aggregation passes over cached points: tasks map batches of NumPy arrays to mergeable partial results.

As in MLlib's own learners, the batches are a cached RDD and ``treeReduce`` merges the results, because a fit
makes hundreds of passes and planning a query for each would cost more than the pass itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from math import ceil, log
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from larder.operators.features import Scaler
from larder.operators.sampling import SEED, random_draw
from larder.sources.scratch import cached, checkpoint

Batch = dict[str, np.ndarray]
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 2_000_000
BLOCK_ROWS = 10_000
MERGE_FAN_IN = 32


@dataclass(frozen=True)
class PointSet:
    """Evenly partitioned, cached rows with a feature array ``point`` and a pseudo-random 64-bit ``draw``."""

    rows: DataFrame
    count: int
    width: int
    partitions: int

    @cached_property
    def blocks(self) -> RDD[Batch]:
        """The rows as an RDD of columnar batches of bounded size."""
        return self.rows.rdd.mapPartitions(_rows_to_batches)

    def total(
        self, statistic: Callable[[Batch], np.ndarray], merge: MergeFunction = iadd
    ) -> np.ndarray:
        """Aggregate a statistic over all batches. Its size must not depend on the rows."""
        return tree_reduce(self.blocks.map(statistic), merge)


def build_point_rows(
    foods: DataFrame, scaler: Scaler, *columns: str, seed: int = SEED
) -> DataFrame:
    """Select each food's standardised ``point``, its random ``draw`` and any extra SQL ``columns``."""
    draw_expr = random_draw("fdc_id", "learning", seed)
    return foods.selectExpr(
        f"{scaler.point()} AS point", f"{draw_expr} AS draw", *columns
    )


@contextmanager
def point_set(
    foods: DataFrame, scaler: Scaler, *columns: str, seed: int = SEED
) -> Iterator[PointSet]:
    """Standardise and cache the foods that ``scaler`` was fitted on, with any extra SQL ``columns``.

    Rows are repartitioned round-robin, so even a heavily duplicated food causes no skew. They are
    checkpointed before caching, so losing an executor only requires re-reading its partitions.
    """
    row_count = scaler.fitted_rows
    parallelism = foods.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(parallelism, ceil(row_count / MIN_PARTITION_ROWS)),
        ceil(row_count / MAX_PARTITION_ROWS),
    )
    points_df = build_point_rows(foods, scaler, *columns, seed=seed)
    with cached(
        checkpoint(points_df.repartition(num_partitions).sortWithinPartitions("draw"))
    ) as cached_df:
        points = PointSet(
            cached_df, cached_df.count(), len(scaler.features), num_partitions
        )
        with cached(points.blocks):
            yield points


def tree_reduce(statistics: RDD[np.ndarray], merge: MergeFunction = iadd) -> np.ndarray:
    """Merge the arrays with ``treeReduce``, choosing a depth that limits the fan-in at each level."""
    return statistics.treeReduce(
        merge, depth=max(1, ceil(log(statistics.getNumPartitions(), MERGE_FAN_IN)))
    )


def as_batch(batch: pa.RecordBatch) -> Batch:
    """Convert an Arrow batch to NumPy arrays keyed by column name."""
    return {
        name: arrow_to_numpy(column)
        for name, column in zip(batch.schema.names, batch.columns)
    }


def concat_batches(batches: Iterable[Batch]) -> Batch:
    """Concatenate the batches of a bounded-size partition. Return an empty dict if there are none."""
    batches = list(batches)
    return {
        name: np.concatenate([batch[name] for batch in batches])
        for name in (batches[0] if batches else ())
    }


def buffer_batches(batches: Iterable[Sized], rows: int) -> Iterator[list]:
    """Buffer consecutive batches into lists, flushing once the row count reaches ``rows`` or the input ends."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group values by key in ascending key order, preserving input order within each group."""
    order = keys.argsort(kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return zip(keys[group_starts].tolist(), np.split(values[order], group_starts[1:]))


def arrow_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length lists."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy()


def numpy_to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def deterministic_uniforms(draws: np.ndarray, streams: np.ndarray | int) -> np.ndarray:
    """Generate uniform values in (0, 1) that depend only on ``draws`` and ``streams``, broadcast together.

    A row therefore gets the same random numbers in every pass and on every retry. Uses SplitMix64 mixing.
    """
    bits = draws.astype(np.uint64) + (
        np.atleast_1d(streams).astype(np.uint64) + 1
    ) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits >> 12) + 0.5) / 2.0**52


def _rows_to_batches(rows: Iterable[Row]) -> Iterator[Batch]:
    for block in batched(rows, BLOCK_ROWS):
        yield dict(zip(block[0].asDict(), map(np.array, zip(*block))))
