"""Helpers to create and collect small DataFrames whose size depends on a model or report, not on data volume."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.errors import InputError

MAX_CLASSES = 256


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = [[row[index] for row in rows] for index in range(len(schema))]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def collect_per_class(summary_df: DataFrame, rows_per_class: int = 1) -> list[Row]:
    """Collect a per-class summary, raising ``InputError`` if its row count implies too many distinct labels."""
    max_rows = MAX_CLASSES * rows_per_class
    rows = summary_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise InputError(f"the table has more than {MAX_CLASSES} classes")
    return rows
