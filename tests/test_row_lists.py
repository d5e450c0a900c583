"""Tests that a task's row selection is encoded in about one bit per row of the record batch."""

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from larder.learning.row_lists import RowBatchStore

ROW_COUNT = 100_000


def test_task_receives_only_its_rows_at_one_bit_per_row_across_multiple_selections(
    tmp_path,
):
    buckets = np.random.default_rng(0).integers(0, 100, ROW_COUNT)
    batch_store = RowBatchStore(LocalFileSystem(), str(tmp_path))
    batch = pa.record_batch({"number": np.arange(ROW_COUNT), "lot": buckets})
    selections = [
        (0, buckets < 60),
        (0, buckets == 60),
        (0, buckets == 61),
        (1, buckets == 99),
        (0, buckets == 62),
        (2, buckets > 90),
    ]
    entries = pa.Table.from_batches(
        batch_store.of(
            batch, ((task, np.flatnonzero(mask)) for task, mask in selections)
        )
    ).to_pylist()
    for task, mask in enumerate([buckets <= 62, buckets == 99, buckets > 90]):
        received = pa.Table.from_batches(
            batch_store.rows(entry for entry in entries if entry["task"] == task)
        )
        assert received.sort_by("number").to_pydict() == batch.filter(mask).to_pydict()
    assert [entry["task"] for entry in entries] == [0, 1, 0, 2]
    assert len(entries[0]["content"]) < ROW_COUNT / 8 + 1_000
