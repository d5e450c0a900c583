"""Decompress files on executors so that they can be read by byte range.

Compressed streams are not splittable, so a single task decompresses each file in chunks to scratch space.
Parsing is then distributed across the cluster.
"""

from __future__ import annotations

import io
import sys
import uuid
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

from larder.functions.sql import literal
from larder.sources.listing import PIECE_BYTES, FileListing, ReadableFileSystem
from larder.sources.scratch import resolve_output_folder, staged

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Supported file extensions, mapped to PyArrow codec names.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_IS_COMPRESSED = "file_name RLIKE " + literal(
    rf"\.(?:{'|'.join(CODECS)}|deflate|lz4|snappy|xz|zip)\z"
)
_DECOMPRESSION_RESULT_SCHEMA = "struct<path: string, size: bigint, problem: string>"


def decompress_files(listing: FileListing) -> FileListing:
    """Return the listing with each compressed file's ``path`` and ``size`` replaced by those of a decompressed copy.

    ``source`` holds every file's original path. A file that cannot be decompressed has size 0 and an error message
    in ``problem``. Uncompressed files are not copied.
    """
    files_df = listing.files.selectExpr("*", "path AS source")
    uncompressed_df = files_df.where(f"NOT {_IS_COMPRESSED}").selectExpr(
        "*", "string(NULL) AS problem"
    )
    compressed_listing = FileListing(listing.store, files_df.where(_IS_COMPRESSED))
    if compressed_listing.files.isEmpty():
        return FileListing(listing.store, uncompressed_df)
    file_systems = _DecompressionFileSystems(
        listing.store, *resolve_output_folder(files_df.sparkSession).in_arrow()
    )
    file_systems.scratch.create_dir(file_systems.copies)
    copy_col = compressed_listing.from_file(
        file_systems.unpack, _DECOMPRESSION_RESULT_SCHEMA, "source"
    )
    decompressed_df = staged(
        compressed_listing.files.repartition(
            compressed_listing.task_count()
        ).withColumn("copy", copy_col)
    )
    return FileListing(
        file_systems,
        uncompressed_df.unionByName(
            decompressed_df.selectExpr("* EXCEPT (path, size, copy)", "copy.*")
        ),
    )


@dataclass(frozen=True)
class _DecompressionFileSystems:
    """The source and scratch file systems. ``copies`` is the scratch folder for decompressed files."""

    originals: ReadableFileSystem
    scratch: FileSystem
    copies: str

    def open_input_file(self, path: str) -> pa.NativeFile:
        """Open a source file or a decompressed copy."""
        return (
            self.scratch if path.startswith(f"{self.copies}/") else self.originals
        ).open_input_file(path)

    def unpack(self, stream: BinaryIO, source: str) -> tuple[str, int, str | None]:
        """Decompress one file. Each attempt writes to a unique path, so an abandoned task cannot corrupt its retry."""
        codec = CODECS.get(source.rpartition(".")[2])
        output_path = f"{self.copies}/{uuid.uuid4().hex}"
        if codec is None:
            return (
                source,
                0,
                f"is compressed in a format other than {', '.join(CODECS.values())}",
            )
        input_stream = pa.CompressedInputStream(
            _StorageErrorTrackingReader(stream), codec
        )
        with self.scratch.open_output_stream(
            output_path, compression=None
        ) as output_stream:
            while True:
                try:
                    chunk = input_stream.read(PIECE_BYTES)
                except OSError:
                    return source, 0, "is compressed, but damaged or cut off"
                if not chunk:
                    return output_path, output_stream.tell(), None
                output_stream.write(chunk)


class _StorageErrorTrackingReader(io.RawIOBase):
    """Re-raises storage errors as ``RuntimeError``, so they trigger a task retry and are not mistaken for corruption."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        try:
            return self._stream.readinto(buffer)
        except OSError as error:
            raise RuntimeError(f"the storage failed: {error}") from error
