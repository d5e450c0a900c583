"""Vectorized block parsing matches the character-by-character reference parser."""

import random

import pytest

from larder.sources import csv_files
from larder.sources.csv_blocks import try_parse_block
from tests import plain_csv

# Synthetic fragments used to build edge-case CSV fields.
CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    "",
    "NA",
    '"NA"',
    '"',
    '""',
    '"x,\ny"',
    '"\r\n"',
    "\\",
    "\0",
    "\N{BYTE ORDER MARK}",
    "\r",
    "\n",
    ",",
]


@pytest.mark.parametrize("width", [1, 2, 3])
def test_block_parser_matches_reference_or_rejects_block(width):
    rng = random.Random(width)
    column_names = list("abc"[:width])
    parsed_count = 0
    for _ in range(3_000):
        fields = (
            (
                "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4)))
                for _ in column_names
            )
            for _ in range(2)
        )
        block = (
            rng.choice(["\n", "\r\n", "\n\n"]).join(map(",".join, fields))
            + rng.choice(["", "\n"])
        ).encode()
        try:
            list(plain_csv.records(block.decode()))
        except plain_csv.UnclosedQuoteError:
            continue
        if parsed := try_parse_block(block, width, [-1, *reversed(range(width))]):
            expected = plain_csv.read_columns(
                f"{','.join(column_names)}\n".encode() + block,
                ["absent", *reversed(column_names)],
            )
            assert [
                list(row) for row in zip(*(column.to_pylist() for column in parsed[1]))
            ] == expected, block
            assert parsed[0] == len(expected)
            parsed_count += 1
    assert parsed_count > 300


def test_regular_files_are_not_parsed_record_by_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_RECORDS_OF_TEXT", "CAST(array() AS array<string>)")
    monkeypatch.setattr(csv_files, "_RECORDS_PER_BATCH", 2)
    (tmp_path / "t.csv").write_bytes(
        'a,b\r\n1,"x,\n""é"""\r\n\r\n2,NA\r\n3, z'.encode("latin-1")
    )
    actual_df = (
        csv_files.read_csv_file(spark, str(tmp_path / "t.csv"), ["b", "c", "a"])
        .orderBy("_order")
        .drop("_order")
    )
    assert actual_df.collect() == [
        ('x,\n"é"', None, "1"),
        (None, None, "2"),
        (" z", None, "3"),
    ]


def test_row_order_is_preserved_across_regular_and_irregular_part_files(
    spark, tmp_path
):
    for part_index, body in enumerate(["1,x\n2,y\n", "3\n4,p\rq\n", "\n\n", "5,z"]):
        (tmp_path / f"{part_index}.csv").write_bytes(f"a,b\n{body}".encode())
    actual_df = (
        csv_files.read_csv_file(spark, str(tmp_path)).orderBy("_order").drop("_order")
    )
    assert actual_df.collect() == [
        ("1", "x"),
        ("2", "y"),
        ("3", None),
        ("4", "p\rq"),
        ("5", "z"),
    ]
