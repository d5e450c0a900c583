"""Folders on any Hadoop-compatible file system, with helpers for reading and writing named job outputs."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession

from larder.errors import SetupError

# Standard CSV: quotes are escaped by doubling; whitespace, backslashes and line breaks are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Folder:
    """A folder of named tables and files.

    Each write overwrites only the output with that name and leaves the rest of the folder intact.
    """

    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{str(self.path).rstrip('/')}/{name}"

    def qualified_path(self) -> str:
        """Return the folder's absolute path, including the file system scheme."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        return file_system.makeQualified(path).toString()

    def child(self, name: str) -> Folder:
        """Return a subfolder, which may not exist yet."""
        return Folder(self.spark, self.path_of(name))

    def exists(self) -> bool:
        """Return whether this path is an existing directory."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        return file_system.isDirectory(path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return path_exists(self.spark, self.path_of(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def in_arrow(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path that executors use to access this folder."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        uri = quote(
            file_system.makeQualified(path).toUri().toString(), safe=punctuation
        )
        try:
            return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        except (pa.ArrowException, OSError) as error:
            raise SetupError(
                f"tasks cannot open {self.path} through PyArrow: {error}"
            ) from error

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Snappy-compressed Parquet table and read it back to truncate the input's lineage."""
        path = self.path_of(name)
        df.write.parquet(
            path, mode="overwrite", partitionBy=list(partition_by), compression="snappy"
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a table of any size as UTF-8 CSV part files, each with a header. Nulls become empty fields."""
        df.write.options(**CSV_DIALECT).csv(
            self.path_of(name), mode="overwrite", lineSep="\n"
        )

    def write_report(
        self, name: str, summary_df: DataFrame, *sort_columns: str | Column
    ) -> None:
        """Write a summary as a single sorted CSV part file. Its size must not grow with the input data."""
        report_df = summary_df.repartition(1)
        self.write_csv(
            name,
            (
                report_df.sortWithinPartitions(*sort_columns)
                if sort_columns
                else report_df
            ),
        )

    def write_lines(self, name: str, lines_df: DataFrame, *sort_columns: str) -> None:
        """Write a summary's ``text`` column as a single sorted plain-text part file."""
        text_df = (
            lines_df.repartition(1).sortWithinPartitions(*sort_columns).select("text")
        )
        text_df.write.mode("overwrite").text(self.path_of(name))

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write one JSON record per line."""
        df.write.json(self.path_of(name), mode="overwrite")

    def write_files(self, name: str, files_df: DataFrame) -> int:
        """Write each row's ``content`` (bytes or text) to ``<name>/<path>`` and return the file count.

        Tasks write the files directly because Spark's writer cannot set file names and would commit one
        partition per file from a single process. Task retries are idempotent.
        """
        file_system, base_path = self.child(name).in_arrow()
        file_system.create_dir(base_path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    path = f"{base_path}/{row['path']}"
                    file_system.create_dir(posixpath.dirname(path))
                    with file_system.open_output_stream(
                        path, compression=None
                    ) as stream:
                        stream.write(row["content"])
                yield pa.record_batch({"files": [batch.num_rows]})

        counts_df = files_df.selectExpr(
            "path", "binary(content) AS content"
        ).mapInArrow(write_partition, "files bigint")
        return counts_df.selectExpr("coalesce(sum(files), 0)").first()[0]

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path_of(name))
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path_of(name))
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(location))


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for a location, using the application's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
