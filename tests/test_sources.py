"""Tests for reading CSV files and directories, writing outputs, and the upsert table."""

import random
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from larder.errors import InputError, SetupError
from larder.operators import catalog
from larder.sources import listing, scratch
from larder.sources.csv_files import read_csv_file
from larder.sources.deliveries import parse_file_records, open_files
from larder.sources.file_trees import DeliveryTree, read_for_profiling
from larder.sources.folders import Folder
from larder.sources.schemas import SOURCE_COLUMNS
from larder.sources.small_tables import collect_per_class, create_local_df
from larder.sources.tables import preview, read_source, read_table
from larder.sources.upserts import UpsertTable
from tests import plain_csv
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    read_csv_output,
    to_tuples,
    settings,
    write_file,
)
from tests.odd_rows import EDGE_CASE_DELIVERIES

FILE_SCHEMA = "folder string, file_name string, file_bytes binary"
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 150,
    "spark.sql.files.openCostInBytes": 1,
}


def read_rows_in_file_order(spark, path):
    return [
        list(row)
        for row in read_csv_file(spark, path).orderBy("_order").drop("_order").collect()
    ]


@pytest.mark.parametrize("encoding", ["utf-8-sig", "latin-1"])
@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_read_in_many_splits_matches_sequential_read(
    spark, tmp_path, encoding, line_breaks
):
    rng = random.Random(4)
    fields = ["", "NA", " x ", '5" wide', '"a,""b"""', '"x"y', "\\", "1.5"]
    fields += [
        '"\n"',
        '"a\r\n""\n\n,b"',
        '"""\n"""',
        '"' + "long\n" * 80 + '"',
    ] * line_breaks
    records = (",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(60))
    lines = (record + rng.choice(["\n", "\r\n"]) for record in records)
    content = ("\na,b c,d.e\n" + "".join(lines) + "café").encode(encoding)
    with settings(spark, TINY_SPLITS_CONF):
        assert (
            read_rows_in_file_order(spark, write_file(tmp_path / "table.csv", content))
            == plain_csv.read(content)[1]
        )


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"", "no header"),
        (b"\r\n\n", "no header"),
        (b'id\n"1\n2\n', "inside a quoted field"),
        (b"id\n1\n2,\n", "longer than its header"),
    ],
)
def test_unreadable_source_file_is_treated_as_empty(
    spark, tmp_path, caplog, content, problem
):
    write_file(tmp_path / "measure_unit.csv", content)
    units = read_source(spark, str(tmp_path), "measure_unit")
    assert units.isEmpty() and units.dtypes == [("id", "bigint"), ("name", "string")]
    assert problem in caplog.text


def test_reads_multiline_header(spark, tmp_path):
    df = read_csv_file(
        spark, write_file(tmp_path / "table.csv", b'\r\n"a\r\nb",c\r\n1,2\r\n')
    ).drop("_order")
    assert (df.columns, to_tuples(df)) == (["a\r\nb", "c"], [("1", "2")])


def test_source_files_are_cast_to_schema_and_preserve_record_order(spark, tmp_path):
    write_file(
        tmp_path / "food_nutrient.csv", b"amount,id,fdc_id\n1e3,9,12.0\ninf,1,1.5\n"
    )
    df = read_source(spark, str(tmp_path), "food_nutrient").orderBy("id").drop("id")
    assert to_tuples(df) == [(12, None, 1000.0), (None, None, None)]


def test_each_part_file_uses_its_own_header_and_encoding(spark, tmp_path):
    table_dir = tmp_path / "food_portion.csv"
    write_file(
        table_dir / "a.csv",
        "id,fdc_id,portion_description\n9,12.0,NA\n8,13,entrée\n".encode(),
    )
    write_file(
        table_dir / "b [1].csv",
        'portion_description,fdc_id\r\n"entrée\n""b""",x'.encode("latin-1"),
    )
    write_file(table_dir / "_SUCCESS", b"")
    df = (
        read_source(spark, str(tmp_path), "food_portion")
        .orderBy("id")
        .select("fdc_id", "portion_description")
    )
    assert to_tuples(df) == [(12, None), (13, "entrée"), (None, 'entrée\n"b"')]


def test_malformed_part_file_fails_table_read(spark, tmp_path):
    write_file(tmp_path / "nutrient.csv" / "a.csv", b'id,name\n1,"cut off\n')
    write_file(tmp_path / "nutrient.csv" / "b.csv", b'id,name\n2,5" wide\n')
    with pytest.raises(InputError, match="a.csv ends inside a quoted field"):
        read_source(spark, str(tmp_path), "nutrient")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "NA",
        " pad ",
        'a,"b"',
        '"',
        "back\\",
        "\\n",
        "x\ny",
        "x\r\ny",
        "x\r",
        "#",
        "豆腐",
        "\x00",
        "\t",
    ]
    values = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, float("inf"), None]
    rows = [(text, 2**60 + n, values[n % 5], text) for n, text in enumerate(texts)]
    df = create_local_df(
        spark, rows, "description string, fdc_id bigint, fat double, brand_name string"
    )
    Folder(spark, str(tmp_path)).write_csv("table.csv", df)
    assert set(to_tuples(read_table(spark, str(tmp_path / "table.csv")))) == set(rows)


def test_unknown_csv_columns_are_inferred_as_numeric_only_if_all_values_parse(
    spark, tmp_path
):
    path = write_file(
        tmp_path / "t.csv",
        b"nutritional_cluster,zinc,note,blank,description\n3.0,1,1,,7\n,NA,x,,8\n",
    )
    assert to_tuples(read_table(spark, path)) == [
        (3, 1.0, "1", None, "7"),
        (None, None, "x", None, "8"),
    ]


def test_table_format_is_determined_by_file_extension(spark, small_data, tmp_path):
    assert preview(spark, f"{small_data}/food.parquet").count() == 5
    with pytest.raises(InputError, match="neither"):
        read_table(spark, write_file(tmp_path / "table.json", b"{}"))
    with pytest.raises(InputError, match="does not exist"):
        read_table(spark, str(tmp_path / "absent.parquet"))


def test_write_overwrites_only_its_target_path(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("notes.txt", "é")
    folder.write_parquet("table.parquet", spark.range(9))
    assert to_tuples(
        folder.write_parquet("table.parquet", spark.range(1, numPartitions=1))
    ) == [(0,)]
    folder.write_report("empty.csv", spark.range(9).where("id < 0"), "id")
    assert (
        folder.names() == ["empty.csv", "notes.txt", "table.parquet"]
        and folder.read_text("notes.txt") == "é"
    )
    assert read_csv_output(tmp_path / "empty.csv").columns.tolist() == ["id"]
    assert (
        pq.read_metadata(next(tmp_path.glob("table.parquet/part-*")))
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )


def test_deliveries_read_from_disk_in_splits_match_table_backed_deliveries(
    spark, tmp_path
):
    files = [
        (f"_{folder}+100% é", *file)
        for folder, files in EDGE_CASE_DELIVERIES.items()
        for file in files.items()
    ]
    for folder, name, content in [*files, (".", "loose.csv", b"a")]:
        write_file(tmp_path / folder / name, content)
    files_df = create_local_df(
        spark, [file for file in files if "/" not in file[1]], FILE_SCHEMA
    )
    tables = list(SOURCE_COLUMNS)
    columns = ["fdc_id", "description", "name", "amount"]
    expected = parse_file_records(open_files(files_df, tables), columns).drop(
        "encoding"
    )
    with settings(spark, TINY_SPLITS_CONF):
        actual = DeliveryTree(Folder(spark, str(tmp_path))).records(tables, columns)
    record_no_expr = (
        "row_number() OVER (PARTITION BY folder, file_name ORDER BY record_no) - 1"
    )
    renumbered = actual.selectExpr(
        "* EXCEPT (record_no)", f"{record_no_expr} AS record_no"
    ).select(expected.columns)
    assert_same_rows(*(df.where("record_no > 0") for df in (renumbered, expected)))
    assert_same_rows(
        *(df.where("record_no = 0").drop(*columns) for df in (renumbered, expected))
    )
    assert (
        abs(
            actual.first().arrived_at.replace(tzinfo=UTC) - datetime.now(UTC)
        ).total_seconds()
        < 600
    )


def test_profiles_of_files_on_disk_match_table_backed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "PIECE_BYTES", 101)
    files = {
        "late byte.csv": "é,b\n".encode() + b'"1\n",2\n' * 2000 + b"\xe9",
        "marked é.tsv": '\ufeff"é\n"\tb\r\n'.encode()
        + '豆😀\t"a,\n"\r\n'.encode() * 2000,
        "long record.csv": b'a,b\n"' + b"line\n" * 1000 + b'",1\n' + b"2,3\n" * 9,
        "blank lines.csv": b"a\n1\n" + b"\r\n" * 1000 + b"2\n" * 9,
        "never closed.txt": b'a\n1\n"2\n' + b"3\n" * 1000,
        "_notes.csv": b"a\n1",
        ".hidden.csv": b"a\n1\n",
        "empty.csv": b"",
    }
    for name, content in (
        files | {"old/ignored.csv": b"a\n", "readme.md": b"a\n"}
    ).items():
        write_file(tmp_path / "box" / name, content)
    actual = read_for_profiling(spark, str(tmp_path / "box"), 5)
    files_df = create_local_df(
        spark, (("box", *file) for file in files.items()), FILE_SCHEMA
    )
    assert_same_rows(
        catalog.parse_file_heads(actual), catalog.parse_file_heads(files_df)
    )
    assert (
        dict(actual.select("file_name", "file_bytes").collect())["never closed.txt"]
        == b'a\n1\n"2\n'
    )


@pytest.fixture
def lowest_values(spark, tmp_path):
    def merge(df):
        return df.groupBy("key").min("value").toDF("key", "value")

    return UpsertTable(
        Folder(spark, str(tmp_path)), create_changes_df(spark).schema, ["key"], merge
    )


def create_changes_df(spark, *rows):
    return create_local_df(spark, rows, "key int, value int")


def test_upserts_ignore_replayed_batches_and_are_read_without_aggregation(
    spark, lowest_values
):
    assert lowest_values.read().isEmpty()
    for batch_id in range(5):
        lowest_values.upsert(
            create_changes_df(spark, (0, -batch_id), (1, batch_id), (batch_id + 2, 0)),
            batch_id,
        )
        lowest_values.upsert(create_changes_df(spark, (0, -99)), batch_id)
        assert_same_rows(
            lowest_values.read(),
            [(0, -batch_id), *((key, 0) for key in range(1, batch_id + 3))],
        )
    lowest_values.upsert(create_changes_df(spark), 5)
    assert lowest_values.last_batch() == 5 and lowest_values.read().count() == 7
    assert "Aggregate" not in get_executed_plan(lowest_values.read())


def test_bucket_count_grows_with_table_and_only_changed_buckets_are_rewritten(
    spark, lowest_values, tmp_path
):
    def counting_merge(df):
        merge_row_counts.append(df.count())
        return lowest_values.merge(df)

    table = replace(lowest_values, bucket_bytes=1_000)
    table.upsert(create_changes_df(spark, (0, 9)), 0)
    table.upsert(create_changes_df(spark, *((key, 9) for key in range(1, 1600))), 1)
    assert len(list(tmp_path.glob("batch=1/*/bucket=*"))) >= 16
    merge_row_counts = []
    table = replace(lowest_values, merge=counting_merge)
    for batch_id in (2, 3, 4):
        table.upsert(create_changes_df(spark, (5, -batch_id)), batch_id)
        assert_same_rows(
            table.read(), ((key, -batch_id if key == 5 else 9) for key in range(1600))
        )
    assert (
        max(merge_row_counts) < 150
        and len(list(tmp_path.glob("batch=[234]/*/bucket=*"))) == 3
    )


def test_partially_written_batch_is_ignored_on_read_and_rewritten_on_retry(
    spark, lowest_values, tmp_path
):
    lowest_values.upsert(create_changes_df(spark, (1, 5)), 0)
    for bucket in (0, 1):
        write_file(
            tmp_path / f"batch=1/buckets=2/bucket={bucket}/part-0.parquet",
            b"made up: a write that was cut short",
        )
    assert to_tuples(lowest_values.read()) == [(1, 5)]
    lowest_values.upsert(create_changes_df(spark, (1, 3)), 1)
    assert to_tuples(lowest_values.read()) == [(1, 3)]


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert all(
        str(tmp_path) in path for path in scratch.staged(spark.range(3)).inputFiles()
    )


def mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.scratch_root(mock_session_without_checkpoint_dir(master))


def test_local_session_creates_and_reuses_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert Path(scratch.scratch_root(session)).is_dir()
    assert scratch.scratch_root(session) == scratch.scratch_root(session)


def test_collect_per_class_rejects_high_cardinality_column(spark):
    with pytest.raises(InputError, match="classes"):
        collect_per_class(spark.range(1000))
