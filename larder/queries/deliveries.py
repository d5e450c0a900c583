"""Queries that profile, validate, ingest and build tables from raw delivered files."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import catalog, deliveries
from larder.plans import deliveries as jobs
from larder.plans import profiling
from larder.sources.deliveries import open_files
from larder.sources.schemas import MACROS_COLUMNS, SOURCE_COLUMNS
from larder.sources.scratch import resolve_output_folder, staged
from larder.sources.tables import read_parquet_table


def _read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "delivered_file")


def profile_source_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the column catalog of all delimited files and publish it with samples and reports."""
    return profiling.profile_files(
        _read_delivered_files(spark, data_dir),
        resolve_output_folder(spark, output_dir).path,
    )


def discover_tabular_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delimited files in every folder, with their size and text encoding."""
    return catalog.list_tabular_files(_read_delivered_files(spark, data_dir))


def unpack_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the delivered files into folders and return the size and encoding of every file found there."""
    return jobs.unpack_deliveries(
        _read_delivered_files(spark, data_dir),
        resolve_output_folder(spark, output_dir).path,
    )


def sample_file_heads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first five records of every delimited file and write each sample as CSV."""
    heads_df = staged(catalog.parse_file_heads(_read_delivered_files(spark, data_dir)))
    profiling.write_samples(heads_df, resolve_output_folder(spark, output_dir))
    return catalog.explode_sample_records(heads_df)


def summarise_file_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per delimited file listing its columns, and write the catalog as JSON."""
    heads_df = staged(
        catalog.parse_file_heads(_read_delivered_files(spark, data_dir)).drop("sample")
    )
    resolve_output_folder(spark, output_dir).write_json(
        "column_catalog.json", catalog.build_nested_catalog(heads_df)
    )
    return catalog.summarise_files(heads_df)


def catalog_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delimited files, readable headers and distinct column names per folder."""
    return catalog.compute_run_statistics(
        catalog.parse_file_heads(_read_delivered_files(spark, data_dir))
    )


def unreadable_tabular_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delimited files that cannot be previewed, with the failure reason to report to suppliers."""
    return catalog.find_unreadable_files(
        catalog.parse_file_heads(_read_delivered_files(spark, data_dir))
    )


def missing_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the present, missing and unexpected columns of each delivered source file."""
    return catalog.detect_schema_drift(_read_delivered_files(spark, data_dir))


def scan_food_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the records of every delivered ``food.csv`` as strings, reporting missing and unreadable files."""
    return jobs.scan_delivered_table(
        _read_delivered_files(spark, data_dir),
        "food",
        resolve_output_folder(spark, output_dir).path,
    )


def validate_delivery_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of each delivery's nine tables load, and whether all three required tables do."""
    return deliveries.validate_deliveries(
        open_files(_read_delivered_files(spark, data_dir), list(SOURCE_COLUMNS))
    )


def ingest_csv_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all delivered measurements into a typed Parquet table, casting invalid IDs and amounts to null."""
    typed_df = deliveries.cast_measurements(_read_delivered_files(spark, data_dir))
    return resolve_output_folder(spark, output_dir).write_parquet(
        "typed_measurements.parquet", typed_df
    )


def build_nutrition_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a nutrition table for each accepted delivery and return the macronutrient columns."""
    nutrition_df = jobs.build_delivered_nutrition(
        _read_delivered_files(spark, data_dir),
        resolve_output_folder(spark, output_dir).path,
    )
    return nutrition_df.selectExpr("folder", *MACROS_COLUMNS)


def merge_food_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered foods into a stored copy of the food table; the latest delivery takes precedence."""
    table_dir = resolve_output_folder(spark, output_dir).path_of("merged_food")
    return jobs.merge_delivered_foods(
        read_parquet_table(spark, data_dir, "food"),
        _read_delivered_files(spark, data_dir),
        table_dir,
    )
