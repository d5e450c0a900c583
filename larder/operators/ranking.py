"""Row numbers and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from larder.operators.joins import ROWS_PER_PIECE
from larder.sources.scratch import staged


def get_max_group_size(rows: DataFrame, *group_cols: str) -> int:
    """Return the row count of the largest group, or 0 if the input is empty."""
    return (
        rows.groupBy(*group_cols)
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )


def with_row_number(
    rows: DataFrame, group: str, order: str, name: str, max_rows: int = ROWS_PER_PIECE
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``."""
    numbered = with_running_totals(rows, [group], [order], max_rows, **{name: "1"})
    return numbered.withColumn(name, col(name).cast("int"))


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    max_rows: int | None = None,
    **exprs: str
) -> DataFrame:
    """Add a cumulative sum of each named SQL expression within each group, including the current row.

    A window sorts a whole group in one task. If any group exceeds ``max_rows`` rows, the data is range-partitioned
    instead, and each partition's running totals are offset by the totals of the preceding partitions.
    """
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {name: F.sum(F.expr(expr)) for name, expr in exprs.items()}
    if get_max_group_size(rows, *group_cols) <= (max_rows or ROWS_PER_PIECE):
        return rows.withColumns(
            {
                name: total.over(running_window.partitionBy(*group_cols))
                for name, total in sums.items()
            }
        )
    # Stage the result: range boundaries are sampled, and both downstream reads must see the same partitions.
    range_key = struct(
        struct(lit(0), *group_cols).alias("group"), spark_partition_id().alias("number")
    )
    partitioned = staged(
        rows.repartitionByRange(*group_cols, *order).withColumn("_range", range_key)
    )
    preceding_window = (
        Window.partitionBy("_range.group")
        .orderBy("_range.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = struct(
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in sums
        )
    )
    totals = partitioned.groupBy("_range").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    offsets = staged(totals.select("_range", offset_struct.alias("_before")))
    range_window = running_window.partitionBy("_range")
    running_totals = {
        name: col("_before")[name] + total.over(range_window)
        for name, total in sums.items()
    }
    return (
        partitioned.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_range", "_before")
    )
