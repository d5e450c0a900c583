"""Parse raw deliveries: folders of CSV files, stored as one row per file with its full content.

A *files* table has ``file_id``, ``folder``, ``file_name``, ``arrived_at`` and ``file_bytes``. Per-file
work is limited to decoding, validating and splitting into blocks of records, all in one pass. The blocks
are then repartitioned across the cluster, so the fields of one huge file are parsed by many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions import delimited
from larder.functions.sql import literal, quoted

MISSING = "missing"
UNREADABLE = "unreadable"
EMPTY = "empty"
LOADED = "loaded"

RECORDS_PER_BLOCK = 10_000


def with_decoded_text(files_df: DataFrame, condition: str) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding`` and ``text``; both are null for rows not matching ``condition``."""
    return (
        files_df.selectExpr(
            "*",
            f"IF({condition}, {delimited.detect_encoding('file_bytes')}, NULL) AS encoding",
        )
        .selectExpr(
            "*",
            f"IF({condition}, {delimited.decode_content('file_bytes', 'encoding')}, NULL) AS text",
        )
        .drop("file_bytes")
    )


def open_files(files_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Read the files named ``<table>.csv`` from a batch or streaming DataFrame. Other files pass through unparsed.

    Adds ``table_name`` (null for other files), ``encoding``, ``header``, ``blocks``, the ``row_count``
    of data records and a ``status``. A missing header, an unclosed quote or a record with more fields
    than the header marks the whole file as unreadable, with no blocks.
    """
    file_names_sql = ", ".join(literal(f"{table}.csv") for table in tables)
    table_name_expr = (
        f"IF(file_name IN ({file_names_sql}), substring_index(file_name, '.', 1), NULL)"
    )
    blocks_cover_text = "aggregate(found, 0, (size, block) -> size + octet_length(block)) = octet_length(text)"
    last_block_count_expr = f"array_size({delimited.records('element_at(blocks, -1)')})"
    row_count_expr = f"coalesce((array_size(blocks) - 1L) * {RECORDS_PER_BLOCK} + {last_block_count_expr} - 1, 0)"
    status_expr = f"""CASE WHEN table_name IS NULL THEN NULL WHEN blocks IS NULL THEN '{UNREADABLE}'
                      WHEN row_count = 0 THEN '{EMPTY}' ELSE '{LOADED}' END"""
    return (
        with_decoded_text(
            files_df.selectExpr("*", f"{table_name_expr} AS table_name"),
            "table_name IS NOT NULL",
        )
        .selectExpr("*", f"{delimited.parse_header('text')} AS header")
        .selectExpr(
            "*",
            f"{delimited.split_valid_blocks('text', 'header', RECORDS_PER_BLOCK)} AS found",
        )
        .selectExpr(
            "* EXCEPT (text, found)", f"IF({blocks_cover_text}, found, NULL) AS blocks"
        )
        .selectExpr("*", f"{row_count_expr} AS row_count")
        .selectExpr("*", f"{status_expr} AS status")
    )


def parse_file_records(opened_files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the output of ``open_files`` into records with file metadata, a ``record_no`` and the requested fields.

    Data records are numbered from 1. Every file, parsed or not, also has one file-level row numbered 0.
    Fields are matched by header name, using the first of any duplicates, and are null if absent
    or marked as missing.
    """
    field_indices_sql = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in columns
    )
    record_no_expr = f"coalesce(bigint(block_no) * {RECORDS_PER_BLOCK} + position, 0)"
    numbered_df = (
        opened_files_df.selectExpr(
            "* EXCEPT (header)", f"array({field_indices_sql}) AS places"
        )
        .selectExpr(
            "* EXCEPT (blocks)", "posexplode_outer(blocks) AS (block_no, block)"
        )
        .repartition("folder", "file_name", "block_no")
        .selectExpr(
            "* EXCEPT (block)",
            f"posexplode_outer({delimited.records('block')}) AS (position, record)",
        )
        .selectExpr("* EXCEPT (block_no, position)", f"{record_no_expr} AS record_no")
    )
    index_exprs = {name: f"places[{index}]" for index, name in enumerate(columns)}
    return with_named_fields(with_raw_fields(numbered_df), index_exprs).drop("places")


def read_table_records(
    files_df: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read one table's data records across all deliveries."""
    opened_files_df = open_files(
        files_df.where(f"file_name = {literal(f'{table}.csv')}"), [table]
    )
    return parse_file_records(opened_files_df, columns).where("record_no > 0")


def with_raw_fields(records: DataFrame) -> DataFrame:
    """Replace the comma-separated ``record`` column with a ``raw_fields`` array."""
    return records.selectExpr(
        "* EXCEPT (record)", f"{delimited.split_raw_fields('record')} AS raw_fields"
    )


def with_named_fields(records: DataFrame, index_exprs: dict[str, str]) -> DataFrame:
    """Replace ``raw_fields`` with string columns. ``index_exprs`` maps each column name to its SQL index expression."""
    names = [quoted(name) for name in index_exprs]
    field_exprs = (
        f"get(raw_fields, {index_expr}) AS {name}"
        for name, index_expr in zip(names, index_exprs.values())
    )
    other_columns = f"* EXCEPT ({', '.join(names)})" if names else "*"
    return (
        records.selectExpr("* EXCEPT (raw_fields)", *field_exprs)
        .selectExpr(
            other_columns,
            *(f"{delimited.unquote_field(name)} AS {name}" for name in names),
        )
        .selectExpr(
            other_columns,
            *(f"{delimited.null_if_missing(name)} AS {name}" for name in names),
        )
    )
