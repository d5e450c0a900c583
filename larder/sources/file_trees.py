"""Read folders on disk or in object storage as input for the delivery jobs, without loading a whole file in one task."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from larder.errors import InputError
from larder.functions import delimited
from larder.functions.sql import case_when, literal, aliased_columns
from larder.sources.byte_ranges import read_first_records, is_utf8
from larder.sources.csv_files import CsvFiles
from larder.sources.deliveries import EMPTY, LOADED, UNREADABLE
from larder.sources.folders import Folder
from larder.sources.listing import FileListing, list_files
from larder.sources.scratch import staged

_FILE_COLUMNS = (
    "file_id",
    "folder",
    "file_name",
    "table_name",
    "arrived_at",
    "encoding",
    "row_count",
    "status",
)


@dataclass(frozen=True)
class DeliveryTree:
    """A folder with one subfolder per delivery."""

    root: Folder

    def records(self, tables: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Read the ``<table>.csv`` files in the format of ``parse_file_records``, but with gaps in ``record_no``.

        ``arrived_at`` is the file's modification time, and file IDs are assigned in path order. Only file-level
        metadata and statuses are staged; records are not materialized until the caller does so.
        """
        listing = list_files(_require_folder(self.root), depth=1).where("folder != ''")
        is_table_file = f"array_contains({literal([f'{table}.csv' for table in tables])}, file_name)"
        table_files = CsvFiles.traced(listing.where(is_table_file))
        aggregations = aliased_columns(rows="count(*)", too_long="any(_too_long)")
        file_stats_df = (
            table_files.records([], "file_no").groupBy("file_no").agg(*aggregations)
        )
        status_expr = case_when(
            [("problem IS NOT NULL OR too_long", UNREADABLE), ("rows IS NULL", EMPTY)],
            LOADED,
        )
        files_df = staged(
            table_files.files.join(file_stats_df, "file_no", "left")
            .selectExpr(
                "*",
                "substring_index(file_name, '.', 1) AS table_name",
                f"{status_expr} AS status",
            )
            .selectExpr("*", f"IF(status = '{LOADED}', rows, 0) AS row_count")
            .withColumnsRenamed({"file_no": "file_id", "modified_at": "arrived_at"})
        )
        skipped_files_df = listing.files.where(f"NOT {is_table_file}").selectExpr(
            "folder", "file_name", "modified_at AS arrived_at"
        )
        records_df = replace(
            table_files, files=files_df.where(f"status = '{LOADED}'")
        ).records(columns, *_FILE_COLUMNS)
        return (
            files_df.select(*_FILE_COLUMNS)
            .unionByName(
                skipped_files_df.selectExpr("*", "0L AS row_count"),
                allowMissingColumns=True,
            )
            .selectExpr("*", "0L AS record_no")
            .unionByName(
                records_df.drop("_too_long").withColumnRenamed("_order", "record_no"),
                allowMissingColumns=True,
            )
        )


def build_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files with their relative ``file_path``, size and encoding."""
    return _with_encoding(
        list_files(_require_folder(Folder(spark, folder)), depth=None)
    ).selectExpr(
        "concat_ws('/', nullif(folder, ''), file_name) AS file_path",
        "size AS size_bytes",
        "IF(is_utf8, 'utf-8', 'latin-1') AS encoding",
    )


def read_for_profiling(spark: SparkSession, folder: str, records: int) -> DataFrame:
    """Read a folder's delimited files into a *files* table, as UTF-8 and limited to ``records`` data records each."""

    def read_head_as_utf8(stream: BinaryIO, file_name: str, all_utf8: bool) -> bytes:
        head_bytes = read_first_records(
            stream, all_utf8, records + 1, b"\t" if file_name.endswith(".tsv") else b","
        )
        return head_bytes if all_utf8 else head_bytes.decode("latin-1").encode()

    root = _require_folder(Folder(spark, folder))
    listing = list_files(root).where(delimited.IS_TABULAR)
    folder_name = posixpath.basename(root.qualified_path())
    content_col = listing.from_file(read_head_as_utf8, "binary", "file_name", "is_utf8")
    return _with_encoding(listing).select(
        *aliased_columns(folder=literal(folder_name)),
        "file_name",
        content_col.alias("file_bytes"),
    )


def _with_encoding(listing: FileListing) -> DataFrame:
    """Add an ``is_utf8`` flag that is true if the whole file is valid UTF-8. Byte ranges are checked in parallel."""
    num_tasks = listing.task_count()
    ranges_df = listing.pieces(num_tasks).withColumn(
        "is_utf8", listing.from_file(is_utf8, "boolean", "start", "end")
    )
    return (
        ranges_df.repartition(num_tasks, "path")
        .groupBy(listing.files.columns)
        .agg(*aliased_columns(is_utf8="every(is_utf8)"))
    )


def _require_folder(folder: Folder) -> Folder:
    if not folder.exists():
        raise InputError(f"{folder.path} is not a folder")
    return folder
