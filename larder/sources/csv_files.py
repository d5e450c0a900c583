"""Parallel reader for messy CSV files of any size and number, using the same parsing rules as delivered files.

Spark's CSV source reads each file in a single task in multiline mode, applies one header to all files, and
turns invalid UTF-8 bytes into replacement characters. This reader detects the header and encoding per file,
and makes two passes over byte ranges (following Ge et al. 2019):

1. Each range is scanned speculatively, as if it started outside quotes and as if inside. Chaining a file's scan
   results resolves the actual quote state, and so the record boundaries to split on.
2. Tasks read the blocks between those boundaries and parse well-formed ones with Arrow. Other blocks fall back to
   record-by-record parsing in Spark.

Records are not shuffled or materialized while parsing, however many lines they span. Only compressed files are
first decompressed to scratch space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.functions import delimited
from larder.functions.sql import case_when, literal, aliased_columns, quoted
from larder.operators.ranking import with_running_totals
from larder.sources import byte_ranges
from larder.sources.compressed import decompress_files
from larder.sources.csv_blocks import try_parse_block
from larder.sources.deliveries import with_named_fields, with_raw_fields
from larder.sources.folders import CSV_DIALECT, Folder
from larder.sources.listing import FileListing, ReadableFileSystem, list_files
from larder.sources.scratch import staged

_TOO_MANY_FIELDS_ERROR = "has a record that is longer than its header"
_RECORDS_OF_TEXT = delimited.records("string(_text)")
_RECORDS_PER_BATCH = 50_000


@dataclass(frozen=True)
class CsvFiles:
    """A file listing with the metadata collected by the first pass.

    Each file has a 1-based ``file_no`` ordered by folder and name, an ``encoding``, a ``header``, and a nullable
    ``problem``. Records with too many fields are only detected in the second pass.
    """

    store: ReadableFileSystem
    files: DataFrame
    tasks: int

    @classmethod
    def traced(cls, listing: FileListing) -> CsvFiles:
        """Run the first pass, keeping only a few values per byte range and one row per file."""
        listing = decompress_files(listing)
        file_system = listing.store
        num_tasks = listing.task_count()
        error_cases = [
            ("layout.ends_in_quotes", "ends inside a quoted field"),
            ("header IS NULL", "has no header"),
        ]
        problem_expr = f"coalesce(problem, {case_when(error_cases)})"
        numbered_df = with_running_totals(
            listing.files,
            [],
            ["folder", "file_name"],
            file_no="1",
            _bytes_so_far="size",
        )
        files_df = (
            FileListing(file_system, numbered_df)
            .pieces(num_tasks)
            .withColumn(
                "trace",
                listing.from_file(
                    byte_ranges.trace, byte_ranges.RANGE_SCAN_SCHEMA, "start", "end"
                ),
            )
            .repartition(num_tasks, "path")
            .groupBy(numbered_df.columns)
            .agg(
                *aliased_columns(pieces="sort_array(collect_list(struct(end, trace)))")
            )
            .withColumn(
                "layout",
                listing.from_file(
                    byte_ranges.layout, byte_ranges.FILE_LAYOUT_SCHEMA, "pieces"
                ),
            )
            .selectExpr(
                "* EXCEPT (pieces)",
                "IF(layout.is_utf8, 'utf-8', 'latin-1') AS encoding",
            )
            .selectExpr(
                "*",
                f"{delimited.parse_header(delimited.decode_content('layout.head', 'encoding'))} AS header",
            )
            .selectExpr(
                "* EXCEPT (layout, problem)",
                "layout.cuts AS _cuts",
                f"{problem_expr} AS problem",
            )
        )
        return cls(file_system, staged(files_df), num_tasks)

    def records(self, columns: Sequence[str], *keep: str) -> DataFrame:
        """Return the data records of files with no ``problem``. This second pass is evaluated lazily.

        ``columns`` selects fields by header name (null if absent), and ``keep`` lists file-level SQL expressions to
        pass through. Also adds a positive ``_order`` that increases across all files, and a ``_too_long`` flag.
        """
        field_indices_sql = ", ".join(
            f"int(array_position(header, {literal(name)})) - 1" for name in columns
        )
        split_expr = "struct(path, start AS start, end AS end, _bytes_so_far - size + start AS first_order)"
        splits_df = self.files.where("problem IS NULL").selectExpr(
            *keep,
            "encoding AS _encoding",
            "array_size(header) AS _width",
            f"CAST(array({field_indices_sql}) AS array<int>) AS _places",
            f"explode(zip_with(_cuts, slice(_cuts, 2, size(_cuts)), (start, end) -> {split_expr})) AS _piece",
        )
        file_system = self.store
        file_columns = splits_df.columns[:-4]
        field_columns = [f"_field_{index}" for index in range(len(columns))]

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Emit one row per record for well-formed blocks, and one row with the raw ``_text`` for other blocks."""
            for split_row in (
                batch.slice(row_index, 1)
                for batch in batches
                for row_index in range(len(batch))
            ):
                encoding, num_fields, field_indices, split = (
                    column[0].as_py() for column in split_row.columns[-4:]
                )
                with file_system.open_input_file(split["path"]) as file:
                    block = file.read_at(split["end"] - split["start"], split["start"])
                block = (
                    block if encoding == "utf-8" else block.decode(encoding).encode()
                )
                if parsed_block := try_parse_block(block, num_fields, field_indices):
                    num_rows, field_arrays = parsed_block
                    fallback_arrays = [
                        pa.nulls(num_rows, dtype)
                        for dtype in (
                            pa.binary(),
                            pa.int32(),
                            split_row["_places"].type,
                        )
                    ]
                else:
                    num_rows, field_arrays = 1, [pa.nulls(1, pa.string())] * len(
                        field_columns
                    )
                    fallback_arrays = [
                        pa.array([block]),
                        split_row["_width"],
                        split_row["_places"],
                    ]
                for start in range(0, num_rows, _RECORDS_PER_BATCH):
                    sort_keys = split["first_order"] + np.arange(
                        start, min(start + _RECORDS_PER_BATCH, num_rows)
                    )
                    file_arrays = (
                        split_row.select(file_columns)
                        .take(np.zeros_like(sort_keys))
                        .columns
                    )
                    record_arrays = [
                        column.slice(start, len(sort_keys))
                        for column in (*fallback_arrays, *field_arrays)
                    ]
                    yield pa.record_batch(
                        [*file_arrays, sort_keys, *record_arrays], schema.names
                    )

        block_columns = (
            "0L AS _first",
            "binary(NULL) AS _text",
            "int(NULL) AS _width",
            "_places",
        )
        schema = splits_df.selectExpr(
            *map(quoted, file_columns),
            *block_columns,
            *(f"'' AS {name}" for name in field_columns),
        ).schema
        schema = schema.toNullable()
        records_df = (
            splits_df.where("_piece.end IS NOT NULL")
            .repartition(self.tasks)
            .mapInArrow(read_splits, schema)
            .selectExpr(
                "* EXCEPT (_text)",
                f"posexplode_outer({_RECORDS_OF_TEXT}) AS (_place, record)",
            )
            .where("_width IS NULL OR record IS NOT NULL")
            .selectExpr(
                "* EXCEPT (_first, _place)", "_first + coalesce(_place, 0) AS _order"
            )
        )
        flagged_df = with_raw_fields(records_df).selectExpr(
            "*", "(array_size(raw_fields) > _width) IS TRUE AS _too_long"
        )
        parsed_df = with_named_fields(
            flagged_df,
            {name: f"_places[{index}]" for index, name in enumerate(columns)},
        )
        coalesce_exprs = {
            name: f"coalesce({field}, {name}) AS {name}"
            for name, field in zip(map(quoted, columns), field_columns)
        }
        return parsed_df.selectExpr(
            *map(quoted, file_columns), "_order", "_too_long", *coalesce_exprs.values()
        )


def read_csv_file(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Parse a CSV file, or a folder of part files in name order, adding an ``_order`` column that follows input order.

    ``columns`` selects fields by header name (null if absent) and defaults to the first file's header. Fields are
    strings unless ``convert`` casts them, and the result is staged once in scratch space. Raises ``InputError`` if
    any part has no header, an unclosed quote or a record with more fields than its header, or cannot be
    decompressed. ``.gz``, ``.bz2`` and ``.zst`` parts may be mixed with uncompressed ones.
    """
    part_files = CsvFiles.traced(
        list_files(Folder(spark, path)).where("left(file_name, 1) NOT IN ('_', '.')")
    )
    first_error_expr = "min_by(concat(source, ' ', problem), file_no) FILTER (WHERE problem IS NOT NULL)"
    header, error_message = part_files.files.selectExpr(
        "min_by(header, file_no)", first_error_expr
    ).first()
    if error_message or not header:
        raise InputError(error_message or f"{path} holds no file")
    records_df = staged(
        convert(
            part_files.records(
                columns or list(dict.fromkeys(header)), "file_no AS _file_no"
            )
        )
    )
    if (
        invalid_file_no := records_df.where("_too_long")
        .agg(F.min("_file_no"))
        .first()[0]
    ):
        raise InputError(
            f"{part_files.files.where(f'file_no = {invalid_file_no}').first().source} {_TOO_MANY_FIELDS_ERROR}"
        )
    return records_df.drop("_file_no", "_too_long")


def read_csv_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's CSV output as string columns. Part files with mismatched headers are rejected."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, multiLine=True, lineSep="\n", enforceSchema=False
    )
