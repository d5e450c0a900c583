"""Validate raw deliveries and parse their records into typed rows."""

from pyspark.sql import DataFrame

from larder.functions.numbers import number_or_infinity, whole_number
from larder.functions.sql import literal, aliased_columns, rows_of
from larder.sources.deliveries import LOADED, MISSING, read_table_records
from larder.sources.schemas import REQUIRED_TABLES, SOURCE_COLUMNS

FOOD_TEXT_COLUMNS = tuple(name for name in SOURCE_COLUMNS["food"] if name != "fdc_id")


def validate_deliveries(file_status_df: DataFrame) -> DataFrame:
    """Return the load status per folder and source table. A folder is accepted if all required tables load."""
    status_exprs = {
        table: f"""coalesce(max(struct(status, row_count)) FILTER (WHERE table_name = '{table}'),
                            struct('{MISSING}' AS status, 0L AS row_count))"""
        for table in SOURCE_COLUMNS
    }
    table_rows = rows_of(
        {
            "table_name": literal(table),
            "required": str(table in REQUIRED_TABLES),
            "status": f"{table}.status",
            "row_count": f"{table}.row_count",
        }
        for table in SOURCE_COLUMNS
    )
    is_accepted = " AND ".join(
        f"{table}.status = '{LOADED}'" for table in REQUIRED_TABLES
    )
    folders_df = file_status_df.groupBy("folder").agg(*aliased_columns(**status_exprs))
    return folders_df.selectExpr(
        "folder", table_rows, f"{is_accepted} AS folder_accepted"
    )


def find_failed_files(file_status_df: DataFrame, table: str) -> DataFrame:
    """Return the folders whose file for ``table`` is missing, unreadable or empty, with its ``status``."""
    return (
        file_status_df.groupBy("folder")
        .agg(
            *aliased_columns(
                status=f"coalesce(max(status) FILTER (WHERE table_name = '{table}'), '{MISSING}')"
            )
        )
        .where(f"status != '{LOADED}'")
        .selectExpr("folder", f"'{table}.csv' AS file_name", "status")
    )


def cast_measurements(files_df: DataFrame) -> DataFrame:
    """Cast each delivered measurement's ids and amount; ``bad_fields`` counts non-null values that fail to parse."""
    parsers = {
        "fdc_id": whole_number,
        "nutrient_id": whole_number,
        "amount": number_or_infinity,
    }
    failed_cast_count = " + ".join(
        f"int(text.{name} IS NOT NULL AND {name} IS NULL)" for name in parsers
    )
    return (
        read_table_records(files_df, "food_nutrient", list(parsers))
        .selectExpr(
            "folder",
            "record_no",
            f"struct({', '.join(parsers)}) AS text",
            *(f"{parse(name)} AS {name}" for name, parse in parsers.items()),
        )
        .selectExpr("* EXCEPT (text)", f"{failed_cast_count} AS bad_fields")
    )


def get_stored_food_versions(food_df: DataFrame) -> DataFrame:
    """Convert the stored food table to baseline versions that any delivered version supersedes."""
    return food_df.selectExpr(
        "fdc_id",
        "true AS in_food",
        "CAST(NULL AS TIMESTAMP_NTZ) AS arrived_at",
        "bigint(NULL) AS file_id",
        "bigint(NULL) AS record_no",
        "string(NULL) AS folder",
        *FOOD_TEXT_COLUMNS,
    )


def get_delivered_food_versions(records: DataFrame) -> DataFrame:
    """Return the delivered food records that have a valid id, with their source and arrival time."""
    return records.selectExpr(
        f"{whole_number('fdc_id')} AS fdc_id",
        "false AS in_food",
        "arrived_at",
        "file_id",
        "record_no",
        "folder",
        *FOOD_TEXT_COLUMNS,
    ).where("fdc_id IS NOT NULL")


def latest_food_versions(versions: DataFrame) -> DataFrame:
    """Return each food's last record from its latest file. Input order and duplicates do not affect the result."""
    latest_expr = f"max(struct(arrived_at, file_id, record_no, folder, {', '.join(FOOD_TEXT_COLUMNS)}))"
    merged_df = versions.groupBy("fdc_id").agg(
        *aliased_columns(in_food="any(in_food)", latest=latest_expr)
    )
    return merged_df.select("fdc_id", "in_food", "latest.*")


def label_upserted_foods(latest_df: DataFrame) -> DataFrame:
    """Convert the latest versions to a food table, labelling each row as kept, inserted or updated."""
    origin_expr = "CASE WHEN file_id IS NULL THEN 'kept' WHEN in_food THEN 'updated' ELSE 'inserted' END"
    return latest_df.selectExpr(
        "fdc_id", *FOOD_TEXT_COLUMNS, f"{origin_expr} AS origin", "folder"
    )
