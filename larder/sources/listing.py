"""Distributed file listing into a DataFrame. The driver makes no per-file calls and never holds the file names.

Tasks use PyArrow file systems because Spark's built-in readers keep the listing on the driver and skip
files that are empty or whose names start with an underscore or a dot.
"""

from __future__ import annotations

import io
import logging
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from math import ceil
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from larder.errors import InputError, SetupError
from larder.sources.folders import Folder, escape_glob, path_exists
from larder.sources.scratch import resolve_output_folder, staged
from larder.sources.small_tables import create_local_df

log = logging.getLogger(__name__)

# Maximum size of a file split.
PIECE_BYTES = 4 << 20

_TASKS_PER_CORE = 4
_MAX_FILES_PER_TASK = 4_096

_ENTRY_SCHEMA = "folder string, file_name string, path string, size bigint, modified_at timestamp_ntz, is_file boolean"
_ENTRIES_PER_BATCH = 10_000

# Matches the checksum sidecar that Hadoop creates for every file it writes to local disk.
_IS_CHECKSUM = "file_name LIKE '.%.crc'"


class ReadableFileSystem(Protocol):
    """The subset of the PyArrow file system interface that tasks need to read listed files."""

    def open_input_file(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""


@dataclass(frozen=True)
class FileListing:
    """Metadata for files that tasks can open through ``store``.

    Each row has the file's ``path`` in that file system, ``size``, ``modified_at`` (UTC), ``file_name`` and
    ``folder``. The folder is relative to the listing root and is empty for top-level files.
    """

    store: ReadableFileSystem
    files: DataFrame

    def where(self, condition: str) -> FileListing:
        """Filter the listing by a SQL condition."""
        return replace(self, files=self.files.where(condition))

    def task_count(self) -> int:
        """Return the number of read tasks, based on the settings Spark uses to partition its own file scans.

        Spark's file open cost is several megabytes, which would create a task for every few dozen small files.
        Here that cost only applies until every core has a few tasks.
        """
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        conf = self._settings()
        file_count, total_bytes = self.files.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        cost = total_bytes + file_count * conf.filesOpenCostInBytes()
        task_bytes = conf.filesMaxPartitionBytes()
        min_tasks = max(
            min(cores, cost // PIECE_BYTES),
            min(_TASKS_PER_CORE * cores, ceil(cost / task_bytes)),
        )
        return max(
            1,
            min_tasks,
            ceil(total_bytes / task_bytes),
            ceil(file_count / _MAX_FILES_PER_TASK),
        )

    def pieces(self, num_partitions: int) -> DataFrame:
        """Split each file into one or more byte ranges (``start``, ``end``), spread evenly across partitions.

        The ranges depend only on file size, so they are deterministic across passes and retries.
        """
        split_bytes = min(PIECE_BYTES, self._settings().filesMaxPartitionBytes())
        offsets_df = self.files.selectExpr(
            "*", f"explode(sequence(0, greatest(size - 1, 0), {split_bytes}L)) AS start"
        )
        return offsets_df.selectExpr(
            "*", f"least(start + {split_bytes}, size) AS end"
        ).repartition(num_partitions)

    def from_file(self, func: Callable, result_type: str, *columns: str) -> Column:
        """Return a column that calls ``func`` with the open file at each row's ``path`` and the ``columns`` values."""
        file_system = self.store
        arrow_type = to_arrow_type(DataType.fromDDL(result_type))

        def apply_to_file(path: str, *args: object) -> object:
            with io.BufferedReader(file_system.open_input_file(path)) as stream:
                return func(stream, *args)

        def apply_to_batch(*arrays: pa.Array) -> pa.Array:
            return pa.array(
                map(apply_to_file, *(array.to_pylist() for array in arrays)), arrow_type
            )

        return arrow_udf(apply_to_batch, result_type)("path", *columns)

    def _settings(self):
        return self.files.sparkSession._jsparkSession.sessionState().conf()


def list_files(root: Folder, depth: int | None = 0) -> FileListing:
    """List files under ``root``, recursing ``depth`` levels (unlimited if None). If ``root`` is a file, list only it.

    Empty and hidden files are included. Each directory level runs as one job, with its folders spread across tasks.
    """
    if not path_exists(root.spark, root.path):
        raise InputError(f"{root.path} does not exist")
    (file_system, root_path), schema = _ensure_executor_access(root), to_arrow_schema(
        StructType.fromDDL(_ENTRY_SCHEMA)
    )
    is_folder = root.exists()

    def list_entries(folder: str, path: str) -> Iterator[tuple]:
        for entry in file_system.get_file_info(
            FileSelector(path) if is_folder else [path]
        ):
            if entry.type in (FileType.File, FileType.Directory):
                yield folder, entry.base_name, entry.path, entry.size, (
                    entry.mtime_ns or 0
                ) // 1000, entry.is_file

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in list_entries(**row)
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema)

    folders_df = create_local_df(
        root.spark, [("", root_path)], "folder string, path string"
    )
    levels = []
    while True:
        levels.append(staged(folders_df.mapInArrow(list_folders, _ENTRY_SCHEMA)))
        subfolders_df = levels[-1].where("NOT is_file")
        if len(levels) - 1 == depth or not (subfolder_count := subfolders_df.count()):
            break
        folders_df = subfolders_df.selectExpr(
            "concat_ws('/', nullif(folder, ''), file_name) AS folder", "path"
        )
        folders_df = folders_df.repartition(
            min(subfolder_count, root.spark.sparkContext.defaultParallelism)
        )
    return FileListing(
        file_system,
        reduce(DataFrame.union, levels)
        .where(f"is_file AND NOT {_IS_CHECKSUM}")
        .drop("is_file"),
    )


def _ensure_executor_access(root: Folder) -> tuple[FileSystem, str]:
    """Return a folder's PyArrow file system and path. If only Spark can read it, tasks first copy it to scratch."""
    try:
        return root.in_arrow()
    except SetupError as error:
        log.warning(
            "Reading a copy, which lacks hidden and empty files and allows 2 GB a file, as %s",
            error,
        )
    (parent, name), scratch = posixpath.split(
        root.qualified_path()
    ), resolve_output_folder(root.spark)
    files_df = root.spark.read.load(
        escape_glob(root.path), "binaryFile", recursiveFileLookup=True
    )
    scratch.write_files(
        "copy",
        files_df.selectExpr(f"substr(path, {len(parent) + 2}) AS path", "content"),
    )
    return scratch.child(f"copy/{name}").in_arrow()
