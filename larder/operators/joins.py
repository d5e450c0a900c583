"""Skew-resistant joins that salt hot keys to preserve parallelism.

Adaptive query execution splits a hot key only on the left side of a left join, and only if both sides
come directly from a shuffle. These joins therefore count the keys of potentially skewed tables. Each hot
key is salted over a grid with one axis per table: a row is assigned one bucket on its own table's axis and
replicated along the others, so each combination of rows joins in exactly one cell. Other keys are
joined normally, and without hot keys the plan is that of a regular join. Null keys never match.
Rows with hot keys are tagged by a broadcast join, plus an extra shuffle if there are too many keys to broadcast.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, broadcast, coalesce, expr

from larder.functions.sql import aliased_columns, quoted
from larder.sources.scratch import staged
from larder.sources.small_tables import create_local_df

ROWS_PER_PIECE = 100_000
MAX_SALT_BUCKETS = 10_000
MAX_BROADCAST_KEYS = 10_000
MAX_BROADCAST_ROWS = 10_000


class Side(NamedTuple):
    """A join input and the join type used to join it to the preceding inputs.

    If the input may be skewed, ``counts`` holds its join keys and a ``count`` that sums to each key's row count.
    """

    rows: DataFrame
    how: str = "inner"
    counts: DataFrame | None = None


class _HotKeys(NamedTuple):
    """Hot keys (``_hot0``, ``_hot1``, ...) with their salt bucket count per table in ``_pieces``.

    ``hottest`` is broadcast. If there are more keys, ``stored`` replicates every hot key ``copies`` times, indexed by
    ``_copy``. Non-broadcast keys have at most ``copies`` buckets, so each replica matches at most one bucket's worth of rows.
    """

    hottest: DataFrame
    stored: DataFrame | None = None
    copies: int = 0


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build ``Side.counts`` for a table without precomputed counts, emitting a count of 1 per row."""
    return rows.selectExpr(*keys, "1L AS count")


def salted_join(
    keys: Sequence[str], *sides: Side, piece_rows: int | None = None
) -> DataFrame:
    """Join tables in order (inner, left or left_semi) on the same keys, salting hot keys. Each is shuffled once."""
    hot_keys = _find_hot_keys(keys, sides, piece_rows or ROWS_PER_PIECE)
    if hot_keys is None:
        return reduce(
            lambda acc, side: acc.join(side.rows, list(keys), side.how),
            sides[1:],
            sides[0].rows,
        )
    joined_df = _salt_rows(sides[0].rows, 0, hot_keys, keys)
    for axis, side in enumerate(sides[1:], 1):
        salted_df = _salt_rows(side.rows, axis, hot_keys, keys).selectExpr(
            "* EXCEPT (_pieces)", "true AS _matched"
        )
        joined_df = joined_df.join(salted_df, [*keys, "_salt"], side.how)
        if side.how == "left":
            # A key salted on this axis has matches, but not necessarily in every cell, so drop unmatched replicas.
            joined_df = joined_df.where(f"_matched OR coalesce(_pieces[{axis}], 1) = 1")
        joined_df = joined_df.drop("_matched")
    return joined_df.drop("_pieces", "_salt")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    piece_rows: int | None = None,
) -> DataFrame:
    """Perform a one-to-many left join where ``right`` may be skewed."""
    return salted_join(
        keys,
        Side(left),
        Side(right, "left", count_rows_per_key(right, keys)),
        piece_rows=piece_rows,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    piece_rows: int | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or mostly null, to a lookup table with few rows per key."""
    return salted_join(
        keys,
        Side(df, counts=count_rows_per_key(df, keys)),
        Side(lookup_df, how),
        piece_rows=piece_rows,
    )


def dictionary_join(
    rows: DataFrame, dictionary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on low-cardinality keys, broadcasting ``dictionary`` if within the session threshold, else salting."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(dictionary) <= broadcast_threshold:
        return rows.join(broadcast(dictionary), list(keys), how)
    return lookup_join(rows, dictionary, keys, how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which uses file metadata without scanning the data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def semi_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    piece_rows: int | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``lookup_df``."""
    return lookup_join(df, lookup_df, keys, "left_semi", piece_rows)


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Materialise an aggregate that will be joined back to its source, and broadcast it if it is small.

    Spark cannot predict an aggregate's size and would otherwise shuffle all source rows on a few group keys.
    """
    rows = summary_df.take(MAX_BROADCAST_ROWS + 1)
    if len(rows) > MAX_BROADCAST_ROWS:
        return staged(summary_df)
    return broadcast(create_local_df(summary_df.sparkSession, rows, summary_df.schema))


def _find_hot_keys(
    keys: Sequence[str], sides: Sequence[Side], piece_rows: int
) -> _HotKeys | None:
    """Return the keys with more than ``piece_rows`` rows in any counted table, or None if there are none."""
    count_dfs = [
        (side.counts.dropna(subset=list(keys)) if axis else side.counts).selectExpr(
            *keys, "count", f"{axis} AS _axis"
        )
        for axis, side in enumerate(sides)
        if side.counts is not None
    ]
    bucket_counts = ", ".join(
        f"greatest(1, least(ceil(sum(IF(_axis = {axis}, count, 0)) / {piece_rows}), {MAX_SALT_BUCKETS}))"
        for axis in range(len(sides))
    )
    hot_df = (
        reduce(DataFrame.union, count_dfs)
        .groupBy(
            *aliased_columns(**{f"_hot{index}": key for index, key in enumerate(keys)})
        )
        .agg(*aliased_columns(_pieces=f"array({bucket_counts})"))
        .where("array_max(_pieces) > 1")
    )
    top_rows = hot_df.orderBy(array_max("_pieces").desc()).take(MAX_BROADCAST_KEYS + 1)
    if not top_rows:
        return None
    broadcast_df = broadcast(
        create_local_df(
            hot_df.sparkSession, top_rows[:MAX_BROADCAST_KEYS], hot_df.schema
        )
    )
    if len(top_rows) <= MAX_BROADCAST_KEYS:
        return _HotKeys(broadcast_df)
    copies = max(top_rows[-1]["_pieces"])
    return _HotKeys(
        broadcast_df,
        staged(hot_df.selectExpr("*", f"explode(sequence(0L, {copies - 1})) AS _copy")),
        copies,
    )


def _salt_rows(
    rows: DataFrame, axis: int, hot_keys: _HotKeys, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row to every salt grid cell in its bucket, with the cell index in ``_salt``."""
    cells_before = (
        f"aggregate(slice(_pieces, 1, {axis}), 1L, (cells, pieces) -> cells * pieces)"
    )
    cells_after = f"aggregate(slice(_pieces, {axis + 2}, size(_pieces)), 1L, (cells, pieces) -> cells * pieces)"
    salt = f"(copy div _before * _pieces[{axis}] + _place) * _before + copy % _before"
    salts = f"IF(_pieces IS NULL, array(0L), transform(sequence(0, _before * {cells_after} - 1), copy -> {salt}))"
    return (
        _assign_salt_buckets(rows, axis, hot_keys, keys)
        .selectExpr("*", f"{cells_before} AS _before")
        .selectExpr("* EXCEPT (_place, _before)", f"explode({salts}) AS _salt")
    )


def _assign_salt_buckets(
    rows: DataFrame, axis: int, hot_keys: _HotKeys, keys: Sequence[str]
) -> DataFrame:
    """Add the key's bucket counts (``_pieces``) and the row's bucket on ``axis`` (``_place``); null for non-hot keys."""
    # The input partition id spreads out identical rows and, unlike a random salt, is stable across retries.
    hashable_columns = [
        quoted(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = f"hash({', '.join(hashable_columns)}) + bigint(spark_partition_id())"
    hot_columns = hot_keys.hottest.columns[:-1]
    is_hot = " AND ".join(
        f"{key} <=> {column}" for key, column in zip(keys, hot_columns)
    )
    tagged_df = rows.join(hot_keys.hottest, expr(is_hot), "left").drop(*hot_columns)
    if hot_keys.stored is None:
        return tagged_df.selectExpr("*", f"pmod({row_hash}, _pieces[{axis}]) AS _place")
    return (
        tagged_df.selectExpr(
            "* EXCEPT (_pieces)", "_pieces AS _known", f"{row_hash} AS _lot"
        )
        .join(
            hot_keys.stored,
            expr(
                f"{is_hot} AND _copy = pmod(_lot, coalesce(_known[{axis}], {hot_keys.copies}))"
            ),
            "left",
        )
        .withColumn("_pieces", coalesce("_known", "_pieces"))
        .withColumn("_place", expr(f"pmod(_lot, _pieces[{axis}])"))
        .drop(*hot_columns, "_known", "_lot", "_copy")
    )
