"""Ingestion jobs for raw deliveries: unpack files, land records, build per-delivery nutrition tables and upsert foods."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import literal
from larder.operators import deliveries
from larder.operators.nutrition import nutrition_table
from larder.sources.deliveries import LOADED, parse_file_records, open_files
from larder.sources.file_trees import DeliveryTree, build_file_inventory
from larder.sources.folders import Folder
from larder.sources.schemas import SOURCE_COLUMNS
from larder.sources.tables import SourceTables, cast_source_records
from larder.sources.upserts import UpsertTable

log = logging.getLogger(__name__)

_SCOPE_COLUMNS = ("folder",)
_IS_FILE_ROW = "record_no = 0"

# Matches path segments that could allow path traversal or that file systems reject.
_UNSAFE_PATH_SEGMENT_PATTERN = literal(r"\A\.{0,2}\z|[\x00\\]")
_MAX_NAME_BYTES = 255


def unpack_deliveries(files: DataFrame, output_dir: str) -> DataFrame:
    """Write a table of files to ``deliveries/<folder>/<file_name>``, and return an inventory of ``deliveries``.

    Files with unsafe paths are skipped and listed in ``refused_files.csv``. Files from earlier runs are kept.
    """
    output = Folder(files.sparkSession, output_dir)
    is_unsafe = f"exists(split(path, '/'), step -> step RLIKE {_UNSAFE_PATH_SEGMENT_PATTERN} OR octet_length(step) > {_MAX_NAME_BYTES})"
    file_contents = files.selectExpr(
        "concat(folder, '/', file_name) AS path", "file_bytes AS content"
    )
    output.write_csv("refused_files.csv", file_contents.where(is_unsafe).select("path"))
    log.info(
        "Unpacked %d files",
        output.write_files("deliveries", file_contents.where(f"NOT {is_unsafe}")),
    )
    return take_inventory(output.spark, output.path_of("deliveries"), output_dir)


def take_inventory(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write and return the path, size and encoding of every file under a folder."""
    return Folder(spark, output_dir).write_parquet(
        "inventory.parquet", build_file_inventory(spark, folder)
    )


def scan_delivered_table(
    files: DataFrame, table_name: str, output_dir: str
) -> DataFrame:
    """Return one table's records from all deliveries as strings, and report the files that fail to load."""
    output = Folder(files.sparkSession, output_dir)
    landed = _land_records(_parse_files(files, [table_name]), output)
    output.write_csv(
        "unloaded_files.csv",
        deliveries.find_failed_files(landed.where(_IS_FILE_ROW), table_name),
    )
    return _filter_table_records(landed, table_name).select(
        "folder", "record_no", "encoding", *SOURCE_COLUMNS[table_name]
    )


def build_delivered_nutrition(
    files: DataFrame | DeliveryTree, output_dir: str
) -> DataFrame:
    """Build, publish and return the nutrition table of every accepted delivery, keyed by ``folder``.

    All deliveries share one query plan with the folder in every key, so a large delivery is distributed
    across the cluster just like many small ones. Deliveries whose required tables fail to load are rejected
    and listed in ``rejected_deliveries.csv``. A rerun overwrites the outputs.
    """
    records = _parse_files(files, list(SOURCE_COLUMNS))
    output = Folder(records.sparkSession, output_dir)
    landed = _land_records(records, output)
    load_statuses = output.write_parquet(
        "load_gate.parquet", deliveries.validate_deliveries(landed.where(_IS_FILE_ROW))
    )
    rejected = load_statuses.where(f"required AND status != '{LOADED}'").select(
        "folder", "table_name", "status"
    )
    output.write_csv("rejected_deliveries.csv", rejected)
    if not rejected.isEmpty():
        log.warning(
            "Some deliveries were rejected; see %s",
            output.path_of("rejected_deliveries.csv"),
        )

    # A rejected delivery has no records for a required table, so the inner joins drop it.
    tables = {
        name: cast_source_records(
            _filter_table_records(landed, name), name, "record_no", _SCOPE_COLUMNS
        )
        for name in SOURCE_COLUMNS
    }
    nutrition = nutrition_table(SourceTables(**tables, scope=_SCOPE_COLUMNS))
    return output.write_parquet(
        "delivered_nutrition.parquet", nutrition.sortWithinPartitions("folder")
    )


def merge_delivered_foods(
    food: DataFrame, files: DataFrame | DeliveryTree, table_dir: str
) -> DataFrame:
    """Upsert delivered foods into the table at ``table_dir`` and return it; the latest delivery takes precedence.

    The first run initialises the table from ``food``. The upsert is idempotent and independent of delivery order.
    """
    files = (
        files
        if isinstance(files, DeliveryTree)
        else files.where("file_name = 'food.csv'")
    )
    changes = deliveries.get_delivered_food_versions(
        _parse_files(files, ["food"]).where("record_no > 0")
    )
    folder = Folder(food.sparkSession, table_dir)
    table = UpsertTable(
        folder, changes.schema, ["fdc_id"], deliveries.latest_food_versions
    )
    batch_id = table.last_batch() + 1
    table.upsert(
        (
            changes
            if batch_id
            else changes.unionByName(deliveries.get_stored_food_versions(food))
        ),
        batch_id,
    )
    return deliveries.label_upserted_foods(table.read())


def _parse_files(
    files: DataFrame | DeliveryTree, table_names: Sequence[str]
) -> DataFrame:
    """Parse a table of files or a directory tree into the given tables' records, plus one metadata row per file."""
    columns = list(
        dict.fromkeys(
            column
            for table_name in table_names
            for column in SOURCE_COLUMNS[table_name]
        )
    )
    if isinstance(files, DeliveryTree):
        return files.records(table_names, columns)
    return parse_file_records(open_files(files, table_names), columns)


def _land_records(records: DataFrame, output: Folder) -> DataFrame:
    """Write the records to Parquet, partitioned by table, so that the files are parsed only once."""
    return output.write_parquet(
        "delivered_records.parquet",
        records.drop("file_id", "arrived_at"),
        ["table_name"],
    )


def _filter_table_records(landed: DataFrame, table_name: str) -> DataFrame:
    return landed.where(f"table_name = '{table_name}' AND record_no > 0")
