"""Tests for distributed file listing and splitting CSV byte ranges at record boundaries. All files are synthetic."""

import codecs
import io
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import settings as examples
from hypothesis import strategies as st

from larder import cli
from larder.errors import InputError
from larder.plans.deliveries import unpack_deliveries
from larder.sources import byte_ranges, listing, scratch
from larder.sources.csv_files import CsvFiles, read_csv_file
from larder.sources.folders import Folder
from larder.sources.listing import FileListing, list_files
from larder.sources.small_tables import create_local_df
from larder.sources.tables import read_source
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    read_csv_output,
    to_tuples,
    settings,
    write_file,
)

CSV_FRAGMENTS = [
    b'"',
    b'"',
    b'""',
    b",",
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b"a",
    "é".encode(),
    b"\xe9",
    codecs.BOM_UTF8,
]


def find_record_offsets(content):
    """Scan byte by byte and return the possible record start offsets, or None if the file ends inside quotes."""
    is_utf8_with_bom = (
        content.startswith(codecs.BOM_UTF8)
        and content.decode(errors="ignore").encode() == content
    )
    state, offsets = "field start", {len(content)}
    for next_offset, byte in enumerate(
        content[3 * is_utf8_with_bom :], 3 * is_utf8_with_bom + 1
    ):
        if state == "quoted":
            state = "closed" if byte == ord('"') else "quoted"
        elif byte == ord('"') and state != "plain":
            state = "quoted"
        else:
            state = "field start" if byte in b",\n" else "plain"
            offsets |= {next_offset} if byte == ord("\n") else set()
    return None if state == "quoted" else offsets


@examples(max_examples=1_500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map(b"".join),
    st.integers(1, 12),
)
@example(codecs.BOM_UTF8 + b'"a\n",b\n1\n', 2)
@example(codecs.BOM_UTF8 + b'"a\n\xe9\n', 2)
def test_byte_ranges_of_any_length_split_at_first_record_boundary(content, length):
    ranges = [
        (start, min(start + length, len(content)))
        for start in range(0, len(content) or 1, length)
    ]
    range_traces = [
        {"end": end, "trace": byte_ranges.trace(io.BytesIO(content), start, end)}
        for start, end in ranges
    ]
    layout = byte_ranges.layout(io.BytesIO(content), range_traces)
    record_offsets = find_record_offsets(content)
    assert layout["is_utf8"] == (content.decode(errors="ignore").encode() == content)
    assert layout["ends_in_quotes"] == (record_offsets is None)
    if record_offsets:
        splits = layout["cuts"]
        assert set(splits) <= record_offsets and (splits[0], splits[-1]) == (
            len(layout["head"]),
            len(content),
        )
        assert all(
            max(start for start in record_offsets if start < end) - split < length
            for split, end in pairwise(splits)
        )


def test_lists_hidden_empty_and_special_character_files_to_requested_depth(
    spark, tmp_path
):
    sizes = {
        "_notes.csv": 1,
        ".hidden": 2,
        "empty.csv": 0,
        "_a+b %41 é/x [1]*?#.csv": 3,
        "d:e/f/g/deep.txt": 4,
    }
    root = tmp_path / "top %20+é [1]"
    for path, size in sizes.items():
        write_file(root / path, b"x" * size)
    (root / "nothing here").mkdir()
    for depth, count in ((0, 3), (1, 4), (None, 5)):
        files_df = list_files(Folder(spark, str(root)), depth).files.select(
            "folder", "file_name", "size"
        )
        assert_same_rows(
            files_df,
            [(*path.rpartition("/")[::2], size) for path, size in sizes.items()][
                :count
            ],
        )
    assert to_tuples(
        list_files(Folder(spark, str(root / ".hidden"))).files.select("file_name")
    ) == [(".hidden",)]
    assert list_files(Folder(spark, str(root / "nothing here"))).files.isEmpty()
    with pytest.raises(InputError, match="does not exist"):
        list_files(Folder(spark, str(root / "absent")))


def test_jvm_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    def count_jvm_calls(folder_name, part_count):
        for part_index in range(part_count):
            write_file(
                tmp_path / folder_name / f"{part_index:04}.csv", b"n\n%d\n" % part_index
            )
        commands.clear()
        df = read_csv_file(spark, str(tmp_path / folder_name))
        call_count = sum(command.startswith("c\n") for command in commands)
        assert [
            int(row.n) for row in sorted(df.collect(), key=lambda row: row["_order"])
        ] == list(range(part_count))
        return call_count

    commands = []
    client = spark.sparkContext._gateway._gateway_client
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command) or send(command, **kwargs),
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": 100_000}):
        assert count_jvm_calls("few", 2) + 50 > count_jvm_calls("many", 1_500)


def test_source_file_is_staged_once_as_typed_parquet_without_shuffling_records(
    spark, tmp_path, monkeypatch
):
    records = (b'%d,"two\nlines",%d.5\n' % (n, n) for n in range(3_000))
    path = write_file(
        tmp_path / "food_portion.csv",
        b"fdc_id,portion_description,gram_weight\n" + b"".join(records),
    )
    monkeypatch.setattr(listing, "PIECE_BYTES", 4_000)
    monkeypatch.setattr(scratch, "scratch_root", lambda _: str(tmp_path / "scratch"))
    portions_df = read_source(spark, str(tmp_path), "food_portion").orderBy("id")
    assert to_tuples(portions_df.select("fdc_id", "gram_weight")) == [
        (n, n + 0.5) for n in range(3_000)
    ]
    *metadata_tables, typed_table = sorted(
        map(pq.read_table, tmp_path.glob("scratch/*/*.parquet")), key=len
    )
    assert {len(table) for table in metadata_tables} == {1} and str(
        typed_table["gram_weight"].type
    ) == "double"

    csv_files = CsvFiles.traced(list_files(Folder(spark, path)))
    post_read_plan = get_executed_plan(csv_files.records(["fdc_id"])).partition(
        "MapInArrow"
    )[0]
    assert csv_files.tasks > 1 and "Exchange" not in post_read_plan


def test_folder_on_hadoop_only_filesystem_is_read_from_copy(spark, tmp_path, caplog):
    write_file(
        tmp_path / "measure_unit.csv" / "a b.csv", b'id,name\n1,"caf\xe9\ncup"\n'
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.pantry.link./tables", tmp_path.as_uri()
    )
    assert to_tuples(read_source(spark, "viewfs://pantry/tables", "measure_unit")) == [
        (1, "café\ncup")
    ]
    assert "Reading a copy" in caplog.text


@pytest.mark.parametrize(
    "name, problem", [("part.csv.gz", "is compressed"), ("_SUCCESS", "holds no file")]
)
def test_rejects_folders_without_uncompressed_part_files(
    spark, tmp_path, name, problem
):
    write_file(tmp_path / name, b"\x1f\x8b")
    with pytest.raises(InputError, match=problem):
        read_csv_file(spark, str(tmp_path))


def test_unpacking_preserves_bytes_and_rejects_unsafe_paths(spark, tmp_path):
    safe_files = [
        ("_a", "old/.x.gz", b"\xe9\x00"),
        ("_a", "empty", b""),
        ("b", "..é..", "é".encode()),
    ]
    unsafe_files = [
        ("..", "x", b"1"),
        ("b", "../../x", b"1"),
        ("b", "/x", b"1"),
        ("b", "x" * 256, b"1"),
        ("", "x", b"1"),
    ]
    files_df = create_local_df(
        spark,
        safe_files + unsafe_files,
        "folder string, file_name string, file_bytes binary",
    )
    expected = [
        ("_a/old/.x.gz", 2, "latin-1"),
        ("_a/empty", 0, "utf-8"),
        ("b/..é..", 2, "utf-8"),
    ]
    assert_same_rows(unpack_deliveries(files_df, str(tmp_path / "out")), expected)
    assert all(
        (tmp_path / "out/deliveries" / folder / name).read_bytes() == content
        for folder, name, content in safe_files
    )
    assert len(read_csv_output(tmp_path / "out/refused_files.csv")) == 5 and not list(
        tmp_path.rglob("x")
    )
    assert cli.main(["inventory", str(tmp_path / "out/deliveries"), str(tmp_path)]) == 0
    assert_same_rows(pq.read_table(tmp_path / "inventory.parquet"), expected)


def test_task_count_coalesces_small_files_and_splits_large_files(spark):
    def get_task_count(file_count, file_size):
        return FileListing(
            None, spark.range(file_count).selectExpr(f"{file_size}L AS size")
        ).task_count()

    parallelism = spark.sparkContext.defaultParallelism
    assert parallelism <= get_task_count(1_000_000, 500) <= max(250, 4 * parallelism)
    assert get_task_count(1_000, 2**30) == 8_000
