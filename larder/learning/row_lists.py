"""Share rows across tasks without shuffling a copy for each task.

Each batch is written once to scratch storage, and each task receives a bitmap selecting the rows it needs.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from larder.errors import SetupError
from larder.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# ``content`` holds a row bitmap for the batch file at ``piece``, or the serialised rows if ``piece`` is null.
ROW_BATCHES_SCHEMA = "task int, piece string, content binary"

# Maximum read amplification (rows read per row needed). Sparser selections are sent inline.
MAX_READ_PER_ROW = 64


@dataclass(frozen=True)
class RowBatchStore:
    """A ``folder`` of batch files on the shared filesystem ``store``. Without a store, rows are always sent inline."""

    store: FileSystem | None = None
    folder: str = ""

    def of(
        self, batch: pa.RecordBatch, requests: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``ROW_BATCHES_SCHEMA`` records for requests given as (task, distinct row indices) pairs.

        Consecutive requests from a task are merged to avoid inlining rows from a batch file it already reads.
        Each attempt writes its own file, so an abandoned task attempt cannot corrupt its retry.
        """
        path = None
        for task, task_requests in groupby(requests, itemgetter(0)):
            row_indices = np.concatenate([indices for _, indices in task_requests])
            if self.store is not None and len(row_indices) * MAX_READ_PER_ROW >= len(
                batch
            ):
                source = path = path or self._write(batch)
                row_mask = np.zeros(len(batch), bool)
                row_mask[row_indices] = True
                content = _serialize_batch(
                    pa.record_batch({"is_wanted": row_mask}), "zstd"
                )
            else:
                source = None
                content = _serialize_batch(batch.take(row_indices))
            columns = (
                pa.array([task], pa.int32()),
                pa.array([source], pa.string()),
                pa.array([content.to_pybytes()]),
            )
            yield pa.record_batch(list(columns), ["task", "piece", "content"])

    def rows(self, records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        """Resolve a task's ``ROW_BATCHES_SCHEMA`` records to rows, loading one batch at a time."""
        for record in records:
            content = _deserialize_batch(record["content"])
            if record["piece"]:
                with self.store.open_input_file(record["piece"]) as file:
                    content = _deserialize_batch(file.read_buffer()).filter(
                        content["is_wanted"]
                    )
            yield content

    def _write(self, batch: pa.RecordBatch) -> str:
        path = f"{self.folder}/{uuid.uuid4().hex}.arrows"
        with self.store.open_output_stream(path) as file:
            file.write(_serialize_batch(batch))
        return path


@contextmanager
def lists_in_scratch(spark: SparkSession) -> Iterator[RowBatchStore]:
    """Yield a ``RowBatchStore`` backed by a new scratch folder that is deleted on exit."""
    scratch = resolve_output_folder(spark)
    try:
        filesystem, folder = scratch.in_arrow()
    except SetupError as error:
        log.warning(
            "Shuffling a copy of each row for every task that needs it, as %s", error
        )
        yield RowBatchStore()
        return
    filesystem.create_dir(folder)
    try:
        yield RowBatchStore(filesystem, folder)
    finally:
        try:
            filesystem.delete_dir(folder)
        except OSError as error:
            log.warning("The scratch folder %s stays, as %s", folder, error)


def _serialize_batch(
    batch: pa.RecordBatch, compression: str | None = None
) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def _deserialize_batch(content: bytes | pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(content).read_next_batch()
