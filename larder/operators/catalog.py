"""Profile folders of delimited files: file inventory, column names and sample records."""

from pyspark.sql import DataFrame

from larder.functions import delimited
from larder.functions.delimited import IS_TABULAR
from larder.functions.sql import evaluate_once, case_when, literal, aliased_columns
from larder.operators.ranking import with_row_number
from larder.sources.deliveries import with_decoded_text
from larder.sources.schemas import SOURCE_COLUMNS

SAMPLE_RECORDS = 5

# Each delimited file is catalogued as a single-sheet workbook with this file type and sheet name.
FILE_TYPE = "CSV"
SHEET_NAME = "Data"

_SEPARATOR = f"IF(endswith(file_name, '.tsv'), {delimited.TAB}, {delimited.COMMA})"


def list_tabular_files(files_df: DataFrame) -> DataFrame:
    """List each folder's top-level delimited files with their size and encoding, numbered in name order."""
    metadata_df = files_df.where(IS_TABULAR).select(
        "folder",
        "file_name",
        *aliased_columns(
            size_bytes="bigint(length(file_bytes))",
            encoding=delimited.detect_encoding("file_bytes"),
        ),
    )
    numbered_df = with_row_number(
        metadata_df, group="folder", order="file_name", name="file_no"
    )
    return numbered_df.select(
        "folder", "file_name", "file_no", "size_bytes", "encoding"
    )


def parse_file_heads(
    files_df: DataFrame, sample_size: int = SAMPLE_RECORDS
) -> DataFrame:
    """Return one row per file with a ``tabular`` flag, its ``column_names`` and a ``sample`` of its first records.

    ``column_names`` is null if there is no readable header. ``sample`` holds one array of values per
    record and is null if the header or a sampled record is malformed. Later records do not affect it.
    """
    head_expr = delimited.take_valid_records(
        "text", "column_names", sample_size + 1, "separator"
    )
    lines = f"slice({delimited.records('start', 'separator')}, 2, {sample_size})"
    fields = f"transform({delimited.split_raw_fields('line', 'separator')}, field -> {delimited.unquote_field('field')})"
    values = f"zip_with(column_names, {fields}, (name, value) -> {delimited.null_if_missing('value')})"
    extension_pattern = literal(r"\.[a-z]+\z")
    return (
        with_decoded_text(
            files_df.selectExpr(
                "*", f"{IS_TABULAR} AS tabular", f"{_SEPARATOR} AS separator"
            ),
            "tabular",
        )
        .selectExpr(
            "*",
            f"{evaluate_once(delimited.parse_header('text', 'separator'))} AS column_names",
        )
        .selectExpr("*", f"{head_expr} AS start")
        .selectExpr(
            "folder",
            "file_name",
            "tabular",
            "column_names",
            f"regexp_replace(file_name, {extension_pattern}, '_SAMPLE_{sample_size}rows.csv') AS sample_name",
            f"transform({lines}, line -> {values}) AS sample",
        )
    )


def summarise_files(heads_df: DataFrame) -> DataFrame:
    """Return the column names and column count of each file with a readable header."""
    return heads_df.where("column_names IS NOT NULL").selectExpr(
        "folder",
        "file_name",
        f"'{FILE_TYPE}' AS file_type",
        "1 AS number_of_sheets",
        "array_size(column_names) AS total_columns",
        "column_names",
    )


def build_column_catalog(heads_df: DataFrame) -> DataFrame:
    """Return one row per header field, with its 1-based index within the file."""
    return heads_df.selectExpr(
        "folder", "file_name", "posexplode(column_names)"
    ).selectExpr(
        "folder",
        "file_name",
        f"'{FILE_TYPE}' AS file_type",
        f"'{SHEET_NAME}' AS sheet_name",
        "pos + 1 AS column_index",
        "col AS column_name",
    )


def build_nested_catalog(heads_df: DataFrame) -> DataFrame:
    """Nest the catalogue by file, sheet and columns for JSON export."""
    return summarise_files(heads_df).selectExpr(
        "folder",
        "file_name AS filename",
        "file_type AS type",
        f"map('{SHEET_NAME}', column_names) AS sheets",
    )


def explode_sample_records(heads_df: DataFrame) -> DataFrame:
    """Return one row per sampled record, with its ``fields`` in header order."""
    return heads_df.selectExpr(
        "folder", "file_name", "sample_name", "posexplode(sample)"
    ).selectExpr(
        "folder", "file_name", "pos + 1 AS record_no", "sample_name", "col AS fields"
    )


def render_sample_files(heads_df: DataFrame) -> DataFrame:
    """Render each readable file's header and sample as CSV ``content``, with an output ``path``.

    The folder name is prefixed and escaped to prevent path traversal. The path includes the source
    file extension because ``a.csv`` and ``a.tsv`` share a sample name.
    """
    escaped_folder = (
        "concat('folder=', replace(replace(folder, '%', '%25'), '/', '%2F'))"
    )
    lines = f"transform(array_prepend(sample, column_names), record -> {delimited.to_csv_line('record')})"
    return heads_df.where("sample IS NOT NULL").selectExpr(
        f"concat_ws('/', {escaped_folder}, right(file_name, 3), sample_name) AS path",
        rf"concat(array_join({lines}, '\n'), '\n') AS content",
    )


def find_unreadable_files(heads_df: DataFrame) -> DataFrame:
    """Return the tabular files that could not be sampled, with the reason in ``problem``."""
    problem_expr = case_when(
        [
            ("column_names IS NULL", "no readable header"),
            ("sample IS NULL", "a sampled record is faulty"),
        ]
    )
    checked_df = heads_df.where("tabular").selectExpr(
        "folder", "file_name", f"{evaluate_once(problem_expr)} AS problem"
    )
    return checked_df.where("problem IS NOT NULL")


def compute_run_statistics(heads_df: DataFrame) -> DataFrame:
    """Count tabular files, files with a readable header and distinct column names per folder."""
    counts = aliased_columns(
        csv_files="count_if(tabular AND coalesce(pos, 0) = 0)",
        total_files="count_if(pos = 0)",
        total_sheets="count_if(pos = 0)",
        total_unique_columns="count(DISTINCT col)",
    )
    return (
        heads_df.selectExpr("folder", "tabular", "posexplode_outer(column_names)")
        .groupBy("folder")
        .agg(*counts)
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """List the present, missing and extra columns of each delivered source file with a readable header."""
    expected = ", ".join(
        f"'{table}.csv', {literal(columns)}"
        for table, columns in SOURCE_COLUMNS.items()
    )
    expected = f"try_element_at(map({expected}), file_name)"
    return (
        parse_file_heads(files_df.where(f"{expected} IS NOT NULL"))
        .where("column_names IS NOT NULL")
        .selectExpr("folder", "file_name", "column_names", f"{expected} AS expected")
        .selectExpr(
            "folder",
            "file_name",
            "filter(expected, name -> array_contains(column_names, name)) AS present_columns",
            "filter(expected, name -> NOT array_contains(column_names, name)) AS missing_columns",
            "filter(column_names, name -> NOT array_contains(expected, name)) AS extra_columns",
        )
    )
