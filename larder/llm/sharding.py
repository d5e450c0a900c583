"""Shuffle rows uniformly into shards of exact sizes, with one exchange and no global sort.

Based on Gustedt (2003): in a uniform permutation, the row counts sent from each input partition (*sender*) to
each shard form a matrix with a multivariate hypergeometric distribution. That matrix is sampled first, by
recursively bisecting senders and shards. Each sender then permutes its rows and assigns them to shards according
to its row of the matrix. Each shard is sorted by a random key and range-partitioned on it across *receivers*.
"""

from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from larder.errors import InputError
from larder.functions.sql import aliased_columns, quoted
from larder.llm.expressions import let, total, uniform
from larder.llm.tables import is_broadcastable
from larder.sources.scratch import resolve_output_folder, staged

SHARDS_TABLE = "shards.parquet"
SHARDS = 24
SEED = 42
MAX_RECEIVER_ROWS = 250_000

# Input partitions are coalesced, though never below the core count, to keep the matrix small enough to broadcast.
MAX_CELLS = 400_000

_SPLITS_PER_SHUFFLE = 4
_RANKS_PER_ARRAY = 10_000

# Spark documents the lower 33 bits of this id as the row number within the partition.
_ROW_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"


def shuffle_into_shards(
    rows: DataFrame, path: str | None = None, shards: int = SHARDS, seed: int = SEED
) -> DataFrame:
    """Write ``shards.parquet/shard=N`` under ``path`` and return the rows as read back, with ``shard`` and ``slot``.

    Shard sizes differ by at most one row, with the larger shards first. Slots are contiguous from 0, and files
    are sorted by slot. Every row is assigned regardless of its values, and duplicates are assigned independently.
    With fewer rows than shards, the last shards stay empty. The order is determined by the seed and the input
    partitioning. Empty input produces no shards. Existing output is never overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    folder = resolve_output_folder(rows.sparkSession, path)
    if folder.has(SHARDS_TABLE):
        raise InputError(f"{folder.path_of(SHARDS_TABLE)} exists already")
    max_senders = max(MAX_CELLS // shards, folder.spark.sparkContext.defaultParallelism)
    rows = rows.drop("shard", "slot").coalesce(max_senders)
    # Cache so that the count and the shuffle see the same partitions; lost blocks are recomputed.
    cached_df = rows.selectExpr(
        "struct(*) AS record", f"{_hash_row_content(rows)} AS content"
    )
    cached_df.persist(StorageLevel.MEMORY_ONLY)
    try:
        senders = staged(
            cached_df.groupBy(*aliased_columns(id="spark_partition_id()")).count()
        )
        sender_count, row_count = senders.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        receivers_per_shard = max(
            1, ceil(max(sender_count, row_count / MAX_RECEIVER_ROWS) / shards)
        )
        shard_size_expr = (
            f"{row_count // shards}L + int(id < {row_count % shards}) AS count"
        )
        shard_sizes = folder.spark.range(shards, numPartitions=1).selectExpr(
            "id", shard_size_expr
        )
        matrix = sample_communication_matrix(senders, shard_sizes, seed)
        stop_expr = "sum(count) OVER (PARTITION BY sender ORDER BY receiver) AS stop"
        cells = staged(
            matrix.selectExpr("sender", "int(receiver) AS shard", "count", stop_expr)
        )
        sharded_df = _shuffle_to_receivers(
            _assign_shards(cached_df, cells, seed),
            cells,
            shards,
            receivers_per_shard,
            seed,
        )
        written_df = folder.write_parquet(SHARDS_TABLE, sharded_df, ["shard"])
    finally:
        cached_df.unpersist()
    if written_df.count() != row_count:
        raise InputError(
            "the rows changed while they were being sharded; write them to a table first"
        )
    return written_df.select(*map(quoted, sharded_df.columns))


def sample_communication_matrix(
    senders: DataFrame, receivers: DataFrame, seed: int
) -> DataFrame:
    """Sample the ``count`` of rows sent from each ``sender`` to each ``receiver``, omitting zeros.

    Both inputs give marginal totals as ``id`` and ``count``. Each intermediate row holds a block of senders and
    the count each receiver gets from them. Blocks are bisected until each has a single sender.
    """
    sender_levels, receiver_levels = (
        max(0, df.count() - 1).bit_length() for df in (senders, receivers)
    )
    marginals = senders.selectExpr("true AS sends", "bigint(id)", "count").union(
        receivers.selectExpr("false", "id", "count")
    )
    marginal_template = "sort_array(collect_list(IF({}, struct(id, count), NULL)))"
    blocks = marginals.where("count > 0").agg(
        *aliased_columns(
            senders=marginal_template.format("sends"),
            quotas=marginal_template.format("NOT sends"),
        )
    )
    for level in range(sender_levels):
        if level and level % _SPLITS_PER_SHUFFLE == 0:
            blocks = blocks.repartition(2**level, expr("senders[0].id"))
        blocks = blocks.selectExpr(
            f"inline({_split_block(receiver_levels, f'{seed}, {level}, senders[0].id')})"
        )
    return blocks.selectExpr(
        "get(senders, 0).id AS sender", "inline(quotas) AS (receiver, count)"
    )


def sample_hypergeometric(
    population: str, successes: str, draws: str, seed_expr: str
) -> str:
    """Build SQL that samples the number of ``successes`` among ``draws`` from a ``population``, without replacement.

    Uses weighted reservoir sampling, seeded by the hash of ``seed_expr``: each value in turn replaces the current
    pick with probability equal to its share of the mass seen so far. This needs only the ratios of adjacent
    probabilities. Tails with probability below 2^-53 are skipped.
    """
    pmf_ratio = "double(x) * (whole - good - sample + x) / (double(good - x + 1) * (sample - x + 1))"
    update_expr = let(
        f"struct(odds AS odds, IF({uniform('source', 'x')} * odds < 1, x, walk.pick) AS pick)",
        odds=f"1 + walk.odds * {pmf_ratio}",
    )
    support = "sequence(greatest(0, sample + good - whole, floor(mean - reach)), least(sample, good, ceil(mean + reach)))"
    return let(
        f"aggregate({support}, struct(0D AS odds, 0L AS pick), (walk, x) -> {update_expr}).pick",
        whole=population,
        good=successes,
        sample=draws,
        source=f"xxhash64({seed_expr})",
        mean="double(sample) * good / whole",
        reach="9 * sqrt(mean) + 27",
    )


def _split_in_half(array: str) -> tuple[str, str]:
    half = f"int(size({array}) div 2)"
    return f"slice({array}, 1, {half})", f"slice({array}, {half} + 1, size({array}))"


def _split_block(receiver_levels: int, seed_expr: str) -> str:
    """Build SQL that bisects a block's ``senders``, sampling the first half's row counts from its ``quotas``."""
    left_quotas, right_quotas = _split_in_half("urn.quotas")
    split_urn = let(
        f"array(struct({left_quotas} AS quotas, share AS drawn), "
        f"struct({right_quotas} AS quotas, urn.drawn - share AS drawn))",
        share=sample_hypergeometric(
            total("urn.quotas.count"),
            total(f"{left_quotas}.count"),
            "urn.drawn",
            f"{seed_expr}, step, urn.quotas[0].id",
        ),
    )
    left_senders, right_senders = _split_in_half("senders")
    initial_urns = (
        f"array(struct(quotas AS quotas, {total(f'{left_senders}.count')} AS drawn))"
    )
    next_urns = f"flatten(transform(urns, urn -> IF(size(urn.quotas) = 1, array(urn), {split_urn})))"

    def build_block(senders: str, count: str) -> str:
        quotas = f"zip_with(quotas, draws, (quota, drawn) -> struct(quota.id AS id, {count} AS count))"
        return f"struct({senders} AS senders, filter({quotas}, quota -> quota.count > 0) AS quotas)"

    child_blocks = let(
        f"array({build_block(left_senders, 'drawn')}, {build_block(right_senders, 'quota.count - drawn')})",
        draws=f"aggregate(sequence(0, {receiver_levels}), {initial_urns}, (urns, step) -> {next_urns}).drawn",
    )
    return f"IF(size(senders) > 1, {child_blocks}, array(struct(senders, quotas)))"


def _assign_shards(cached_df: DataFrame, cells: DataFrame, seed: int) -> DataFrame:
    """Assign each record a random ``rank`` within its sender and the ``shard`` whose matrix cell covers that rank."""
    sorted_cells = aliased_columns(
        cells="sort_array(collect_list(struct(stop, shard)))"
    )
    shard_bounds = (
        cells.groupBy("sender")
        .agg(*sorted_cells)
        .selectExpr("sender", "cells.stop AS stops", "cells.shard AS ids")
    )
    # Sort by content hash first so a retried task produces the same order even if its input order changes.
    ranked_df = (
        cached_df.sortWithinPartitions("content")
        .selectExpr(
            "record", f"xxhash64({seed}, 'send', monotonically_increasing_id()) AS lot"
        )
        .sortWithinPartitions("lot")
        .selectExpr(
            "record",
            "bigint(spark_partition_id()) AS sender",
            f"{_ROW_IN_PARTITION} AS rank",
        )
    )
    shard_expr = "ids[size(filter(stops, stop -> stop <= rank))] AS shard"
    return _join_on_task(ranked_df, shard_bounds, "sender").selectExpr(
        "record", "sender", "rank", shard_expr
    )


def _shuffle_to_receivers(
    assigned_df: DataFrame, cells: DataFrame, shards: int, pieces: int, seed: int
) -> DataFrame:
    """Repartition rows to their receivers and apply the second permutation to assign slots.

    A row's sort key is derived from its sender and rank, so receiver row counts are computed from the matrix alone.
    """
    sort_key = uniform(seed, "'receive'", "sender", "rank")
    receiver_expr = f"shard * {pieces} + least(int({sort_key} * {pieces}), {pieces - 1}) AS receiver"
    chunk_size = _RANKS_PER_ARRAY
    slot_offsets = (
        cells.selectExpr(
            "*", f"explode(sequence(stop - count, stop - 1, {chunk_size})) AS start"
        )
        .repartition(cells.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {chunk_size}, stop) - 1)) AS rank",
        )
        .groupBy("shard", expr(receiver_expr))
        .count()
        .selectExpr(
            "receiver",
            "sum(count) OVER (PARTITION BY shard ORDER BY receiver) - count AS first_slot",
        )
    )
    slot_expr = f"first_slot + row_number() OVER (PARTITION BY shard, receiver ORDER BY {sort_key}, sender, rank) - 1"
    repartitioned_df = assigned_df.selectExpr("*", receiver_expr).repartitionById(
        shards * pieces, "receiver"
    )
    indexed_df = _join_on_task(repartitioned_df, slot_offsets, "receiver").selectExpr(
        "record", "shard", f"{slot_expr} AS slot"
    )
    return indexed_df.select("record.*", "shard", "slot")


def _join_on_task(rows: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Join rows to a per-task lookup table, broadcasting it if small. Each key covers one task, so none is hot."""
    lookup_df = staged(lookup_df)
    return rows.join(
        broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df, join_key
    )


def _hash_row_content(rows: DataFrame) -> str:
    """Build SQL to hash all columns. Spark's hashes skip nulls and reject maps, so nested values are hashed as JSON."""
    hash_inputs = (
        f"{quoted(name)} IS NULL, "
        + (
            f"to_json({quoted(name)})"
            if "<" in dtype or dtype == "variant"
            else quoted(name)
        )
        for name, dtype in rows.dtypes
    )
    return f"xxhash64({', '.join(hash_inputs)})"
