"""Readers for the nine source tables, with numeric columns parsed, and for the tables passed between jobs."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.errors import InputError
from larder.functions.numbers import finite_number, number_or_infinity, whole_number
from larder.functions.sql import quoted
from larder.session import run_concurrently
from larder.sources import schemas
from larder.sources.compressed import CODECS
from larder.sources.csv_files import read_csv_file, read_csv_parts
from larder.sources.folders import Folder, path_exists
from larder.sources.scratch import staged
from larder.sources.small_tables import create_local_df

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class SourceTables:
    """A food-composition database with typed ID and quantity columns.

    If ``scope`` is set, e.g. ``("folder",)``, the tables hold multiple databases and the scope
    columns are part of every key.
    """

    food: DataFrame
    food_nutrient: DataFrame
    nutrient: DataFrame
    food_category: DataFrame
    food_portion: DataFrame
    measure_unit: DataFrame
    survey_fndds_food: DataFrame
    wweia_food_category: DataFrame
    branded_food: DataFrame
    scope: tuple[str, ...] = ()


def read_parquet_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a data folder with its declared schema. Missing columns are null."""
    path = Folder(spark, data_dir).path_of(f"{table}.parquet")
    return spark.read.schema(schemas.STORED_SCHEMAS[table]).parquet(path)


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a typed source table from ``<table>.parquet`` or ``<table>.csv`` (a file or a folder of part files).

    Falls back to a compressed ``<table>.csv.gz``, ``.bz2`` or ``.zst`` if neither exists.
    A missing or unreadable table raises ``InputError`` if it is required and is treated as empty otherwise.
    """
    folder = Folder(spark, data_dir)
    if folder.has(f"{table}.parquet"):
        return with_typed_numbers(read_parquet_table(spark, data_dir, table))
    try:
        file_names = [f"{table}.csv", *(f"{table}.csv.{suffix}" for suffix in CODECS)]
        path = _require_path(
            spark, folder.path_of(next(filter(folder.has, file_names), file_names[0]))
        )
        records = read_csv_file(
            spark, path, schemas.SOURCE_COLUMNS[table], with_typed_numbers
        )
        return cast_source_records(records, table, order="_order")
    except InputError as error:
        if table in schemas.REQUIRED_TABLES:
            raise InputError(
                f"required source table {table} cannot be read: {error}"
            ) from error
        log.warning("Table %s is taken as empty: %s", table, error)
        return with_typed_numbers(
            create_local_df(spark, [], schemas.STORED_SCHEMAS[table])
        )


def read_sources(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read all nine source tables from a data folder concurrently."""
    tables = run_concurrently(
        spark,
        [
            partial(read_source, spark, data_dir, table)
            for table in schemas.SOURCE_COLUMNS
        ],
    )
    return SourceTables(**dict(zip(schemas.SOURCE_COLUMNS, tables)))


def require_core_tables(tables: SourceTables) -> None:
    """Raise ``InputError`` if the ``food``, ``food_nutrient`` or ``nutrient`` table is empty."""
    empty_tables = [
        name for name in schemas.REQUIRED_TABLES if getattr(tables, name).isEmpty()
    ]
    if empty_tables:
        raise InputError(f"required source tables are empty: {', '.join(empty_tables)}")


def cast_source_records(
    records: DataFrame, table: str, order: str, scope: Iterable[str] = ()
) -> DataFrame:
    """Cast parsed CSV records to a typed source table. For ordered tables, the file ``order`` becomes ``id``."""
    source_order = [f"{order} AS id"] if table in schemas.ORDERED_TABLES else []
    return with_typed_numbers(
        records.selectExpr(*scope, *source_order, *schemas.SOURCE_COLUMNS[table])
    )


def with_typed_numbers(rows: DataFrame) -> DataFrame:
    """Parse string ID and quantity columns as numbers. Invalid values become null."""
    parsers = dict.fromkeys(schemas.ID_COLUMNS, whole_number) | dict.fromkeys(
        schemas.QUANTITY_COLUMNS, finite_number
    )
    casts = {
        name: parsers[name](name)
        for name, dtype in rows.dtypes
        if dtype == "string" and name in parsers
    }
    return (
        rows.selectExpr(
            *(f"{casts.get(name, name)} AS {name}" for name in rows.columns)
        )
        if casts
        else rows
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table as Parquet or CSV, based on its file extension.

    A folder of CSV part files written by a job round-trips exactly, except for empty strings.
    A single CSV file may be malformed. Published columns are cast to their declared types; other columns
    are inferred as double if they contain only numeric values.
    """
    path = str(path).rstrip("/")
    if not path.endswith((".parquet", ".csv")):
        raise InputError(f"{path} is neither a .parquet nor a .csv table")
    if path.endswith(".parquet"):
        return spark.read.parquet(_require_path(spark, path))
    is_folder = Folder(spark, _require_path(spark, path)).exists()
    df = (
        read_csv_parts(spark, path)
        if is_folder
        else read_csv_file(spark, path).drop("_order")
    )
    dtypes = (
        _infer_column_types(df.drop(*schemas.PUBLISHED_TYPES)) | schemas.PUBLISHED_TYPES
    )
    return df.selectExpr(
        *(
            f"{_try_cast_expr(quoted(name), dtypes[name])} AS {quoted(name)}"
            for name in df.columns
        )
    )


def read_job_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV table that a job scans repeatedly. CSV is staged so that it is parsed only once."""
    df = read_table(spark, path)
    return staged(df) if str(path).rstrip("/").endswith(".csv") else df


def preview(
    spark: SparkSession, table_path: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a few rows of a Parquet or CSV table for inspection."""
    return read_table(spark, table_path).limit(rows)


def existing_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in the DataFrame, in the requested order."""
    available_columns = set(rows.columns)
    return [name for name in columns if name in available_columns]


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InputError`` if the DataFrame is missing any of the given columns."""
    missing_columns = [name for name in columns if name not in rows.columns]
    if missing_columns:
        raise InputError(f"the table lacks the columns {', '.join(missing_columns)}")


def _require_path(spark: SparkSession, path: str) -> str:
    if not path_exists(spark, path):
        raise InputError(f"{path} does not exist")
    return path


def _infer_column_types(df: DataFrame) -> dict[str, str]:
    if not df.columns:
        return {}
    columns = map(quoted, df.columns)
    numeric_flags = df.selectExpr(
        *(f"count({number_or_infinity(c)}) >= greatest(count({c}), 1)" for c in columns)
    ).first()
    return {
        name: "double" if is_numeric else "string"
        for name, is_numeric in zip(df.columns, numeric_flags)
    }


def _try_cast_expr(column: str, dtype: str) -> str:
    if dtype == "string":
        return column
    if dtype == "double":
        return number_or_infinity(column)
    return f"coalesce(try_cast({column} AS {dtype}), try_cast({whole_number(column)} AS {dtype}))"
