"""Identify the few conversations that are too large for a single task and split them into parts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.llm.tables import join_staged_table
from larder.sources.scratch import staged

PART_BYTES = 8 * 2**20

# Null-safe join key: wrapping the id in a struct lets null ids match each other.
CONVERSATION_KEY = "struct(conv_id) AS conversation"

_ROW_BYTES_EXPR = "64L + coalesce(octet_length(text), 0)"


def split_by_size(df: DataFrame, part_bytes: int) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations that fit in ``part_bytes`` and oversized ones (``None`` if there are none)."""
    sizes = df.groupBy("conv_id").agg(*aliased_columns(bytes=f"sum({_ROW_BYTES_EXPR})"))
    oversized = staged(
        sizes.where(f"bytes > {part_bytes}").selectExpr(
            CONVERSATION_KEY, "true AS is_long"
        )
    )
    if oversized.isEmpty():
        return df, None
    flagged = join_staged_table(
        df.selectExpr("*", CONVERSATION_KEY), oversized, "conversation", how="left"
    )
    return flagged.where("is_long IS NULL").select(df.columns), flagged.where(
        "is_long"
    ).select(df.columns)


def assign_parts(df: DataFrame, order_by: Sequence[str], part_bytes: int) -> DataFrame:
    """Add a ``part`` id that increases with ``order_by`` per conversation, capping parts at about ``part_bytes``.

    Parts are based on row sizes rather than ``order_by`` values, so tied and null turns are also spread across parts.
    """
    cumulative_window = f"PARTITION BY conv_id, range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    part_expr = f"shiftleft(bigint(range), 32) + sum({_ROW_BYTES_EXPR}) OVER ({cumulative_window}) div {part_bytes}"
    # The input partition id breaks ties between identical rows. Range bounds are sampled, so staging keeps them stable.
    range_partitioned = df.selectExpr(
        "*", "spark_partition_id() AS origin"
    ).repartitionByRange("conv_id", *order_by, "origin")
    return staged(
        range_partitioned.selectExpr("*", "spark_partition_id() AS range").selectExpr(
            *df.columns, f"{part_expr} AS part"
        )
    )
