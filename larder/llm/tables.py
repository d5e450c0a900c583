"""Helpers for building document keys and joining per-document results back to the documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from larder.functions.sql import quoted
from larder.llm.expressions import total
from larder.operators import joins
from larder.operators.joins import Side, salted_join, estimate_size_bytes, lookup_join
from larder.sources.folders import Folder
from larder.sources.scratch import staged

MAX_BROADCAST_BYTES = 8 * 2**20

# A table whose files exceed this size is assumed to be too large to broadcast, which avoids scanning it.
MAX_MEASURED_BYTES = 2**30

# Sentinel for a null id in a key, so that those documents sort last.
MISSING_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(Folder(spark, data_dir).path_of(f"{name}.parquet"))


def build_document_key(*columns: str) -> str:
    """Build SQL for a key that sorts documents by id and disambiguates non-unique ids by a hash of ``columns``."""
    return f"struct(coalesce(bigint(doc_id), {MISSING_ID}) AS id, xxhash64({', '.join(columns)}) AS digest)"


def pack_documents(documents: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and a ``document`` struct that nests the input columns to avoid name collisions."""
    return documents.selectExpr(f"{key} AS key", "struct(*) AS document")


def join_documents(
    documents: DataFrame, key: str, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Pack documents and join them to a staged table on ``key``, broadcasting the table if small to avoid a shuffle."""
    if is_broadcastable(lookup_df):
        return pack_documents(documents, key).join(broadcast(lookup_df), "key", how)
    return shuffle_join_documents(documents, key, lookup_df, how)


def shuffle_join_documents(
    documents: DataFrame, key: str, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Pack documents and join them to a large table on ``key``, salting the keys of heavily duplicated rows."""
    # A key can only be hot if its id is, and counting ids avoids reading the text column.
    if (
        documents.groupBy("doc_id")
        .count()
        .where(f"count > {joins.ROWS_PER_PIECE}")
        .isEmpty()
    ):
        return pack_documents(documents, key).join(lookup_df, "key", how)
    return lookup_join(pack_documents(documents, key), lookup_df, ["key"], how)


def join_staged_table(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a staged table with few rows per key. Broadcast the table if small; otherwise salt hot keys."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return lookup_join(rows, lookup_df, keys, how)


def find_duplicate_key_rows(rows: DataFrame, key: str) -> DataFrame:
    """Stage and return the rows with duplicate keys, with each key's ``count``. Counting shuffles only the keys."""
    counts = staged(rows.groupBy(key).count().where("count > 1"))
    if is_broadcastable(counts):
        return staged(rows.join(broadcast(counts), key))
    return staged(salted_join([key], Side(rows, counts=counts), Side(counts)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's uncompressed size, measured eagerly, is within the broadcast threshold."""
    if estimate_size_bytes(df) > MAX_MEASURED_BYTES:
        return False
    row_bytes = " + ".join(
        _estimate_value_bytes(quoted(field.name), field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"coalesce(sum(8L + {row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def _estimate_value_bytes(value: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimate_value_bytes(
                        f"{value}.{quoted(field.name)}", field.dataType
                    )
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        element_sizes = f"transform({value}, element -> {_estimate_value_bytes('element', kind.elementType)})"
        return f"16 + coalesce({total(element_sizes)}, 0)"
    return (
        f"8 + coalesce(octet_length({value}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8"
    )
