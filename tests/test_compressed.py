"""Test that compressed CSV files read like uncompressed ones and that corrupt files are rejected entirely."""

import bz2
import gzip
import io
import subprocess
import sys

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark import cloudpickle

from larder.errors import InputError
from larder.sources import compressed
from larder.sources.csv_files import read_csv_file
from larder.sources.folders import Folder
from larder.sources.listing import list_files
from larder.sources.tables import read_source
from tests import plain_csv
from tests.helpers import to_tuples, settings, write_file

COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}
CSV_TEXT = "id,name\n" + "".join(
    f'{number},"entrée\n""{number}"""\r\n' for number in range(80)
)


@pytest.fixture
def stores(tmp_path):
    return compressed._DecompressionFileSystems(
        LocalFileSystem(), LocalFileSystem(), str(tmp_path)
    )


def test_reads_compressed_and_uncompressed_parts_in_name_order_across_splits(
    spark, tmp_path
):
    encodings = {
        "a.csv.zst": "utf-8-sig",
        "b.csv": "utf-8",
        "c.csv.gz": "latin-1",
        "d.csv.bz2": "utf-8",
    }
    contents = {
        name: f"{CSV_TEXT}0,{name}".encode(encoding)
        for name, encoding in encodings.items()
    }
    for name, content in contents.items():
        write_file(
            tmp_path / name, COMPRESSORS.get(name.rpartition(".")[2], bytes)(content)
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = to_tuples(
            read_csv_file(spark, str(tmp_path)).orderBy("_order").drop("_order")
        )
    assert actual == [
        tuple(row)
        for content in contents.values()
        for row in plain_csv.read(content)[1]
    ]

    files_df = compressed.decompress_files(
        list_files(Folder(spark, str(tmp_path)))
    ).files
    assert to_tuples(files_df.where("path = source").select("file_name")) == [
        ("b.csv",)
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == list(contents)


def test_reads_source_table_from_single_compressed_file(spark, tmp_path):
    write_file(tmp_path / "measure_unit.csv.gz", gzip.compress(b"name,id\ncup,1e3\n"))
    assert to_tuples(read_source(spark, str(tmp_path), "measure_unit")) == [
        (1000, "cup")
    ]


@pytest.mark.parametrize(
    ("name", "content", "problem"),
    [
        (
            "b.csv.gz",
            gzip.compress(CSV_TEXT.encode())[:-9],
            "is compressed, but damaged",
        ),
        ("b.csv.gz", gzip.compress(b"id\n1,2\n"), "has a record that is longer"),
        ("b.csv.xz", b"id\n1\n", "is compressed in a format other than"),
    ],
    ids=["cut off", "long record", "unknown format"],
)
def test_invalid_part_error_reports_original_path(
    spark, tmp_path, name, content, problem
):
    write_file(tmp_path / "a.csv", b"id\n1\n")
    with pytest.raises(
        InputError, match=f"{write_file(tmp_path / name, content)} {problem}"
    ):
        read_csv_file(spark, str(tmp_path))


@pytest.mark.parametrize("suffix", COMPRESSORS)
def test_decompresses_concatenated_streams_and_rejects_truncated_streams(
    stores, monkeypatch, suffix
):
    monkeypatch.setattr(compressed, "PIECE_BYTES", 100)
    payload = COMPRESSORS[suffix](CSV_TEXT.encode())
    path, size, error = stores.unpack(io.BytesIO(2 * payload), f"t.csv.{suffix}")
    assert (stores.open_input_file(path).read(), size, error) == (
        2 * CSV_TEXT.encode(),
        2 * len(CSV_TEXT.encode()),
        None,
    )
    for end in (1, len(payload) // 2, len(payload) - 1, len(payload) + 20):
        assert (
            "damaged"
            in stores.unpack(io.BytesIO((2 * payload)[:end]), f"t.csv.{suffix}")[2]
        )


def test_storage_error_fails_task_instead_of_reporting_corrupt_file(stores):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise ConnectionResetError("connection reset")

    with pytest.raises(RuntimeError, match="storage failed"):
        stores.unpack(FailingStream(), "t.csv.gz")


def test_pickled_task_runs_without_library_installed(stores, tmp_path):
    code = "import pickle, sys; unpack, stream = pickle.load(sys.stdin.buffer); assert unpack(stream, 't.gz')[1] == 2"
    pickled_task = cloudpickle.dumps((stores.unpack, io.BytesIO(gzip.compress(b"id"))))
    subprocess.run(
        [sys.executable, "-I", "-B", "-c", code],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
