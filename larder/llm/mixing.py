"""Mix sources to target weights, choosing integer copy counts by pivotal sampling (dependent rounding).

Each source's sampling rate is its target divided by its size. A document gets floor(rate) copies, plus one more
with probability equal to the fractional part. Sampling the extra copies independently would randomly miss the
target, so documents are rounded in pairs (Deville and Tillé, 1998): mass (expected word count) moves randomly
between the two until one is resolved, and the other is paired with the next document. Each step preserves the
total mass and each document's inclusion probability. Small groups are reduced in parallel and their residuals are
merged in a tree, so no task processes much of a large source. A document that is long relative to its source could
stay unresolved and leave a large residual for the final draw, so it is first paired with the pool of all shorter ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from larder.functions.sql import literal, aliased_columns
from larder.llm.expressions import let, uniform, word_count
from larder.llm.tables import (
    join_staged_table,
    build_document_key,
    shuffle_join_documents,
)
from larder.operators.ranking import with_row_number
from larder.sources.scratch import staged

MAX_COPIES = 3
SEED = 42
FAN_IN = 128

# A document is long if it exceeds this fraction of its source's words, which bounds the long documents per source.
LONG_DOCUMENT_FRACTION = 0.01

_DOCUMENT_KEY = build_document_key("source", "text")


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code-point order with nulls last."""
    sources = documents.select("source").distinct()
    ordered = staged(
        sources.selectExpr(
            "source", "0 AS corpus", "struct(source IS NULL, source) AS place"
        )
    )
    return with_row_number(ordered, "corpus", "place", "number").selectExpr(
        "source", f"double({literal(cycle)}[(number - 1) % {len(cycle)}]) AS weight"
    )


def build_mixture_plan(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``scale`` times the total word count is allocated by ``weights`` (``source``, ``weight``). Targets are
    capped at ``max_copies`` times the source size, with the excess redistributed, and are met to within one document.
    Null is treated as a regular source. Sources without a positive weight and null or blank texts get no copies.
    Rows with the same id, source and text are rounded together. The result depends on the rows and the seed, not on
    their physical layout. Texts are never truncated, and empty input produces empty output.
    """
    document_sizes = staged(
        documents.selectExpr(
            f"{_DOCUMENT_KEY} AS key",
            "doc_id",
            "struct(source) AS origin",
            f"{word_count('text')} AS size",
        )
    )
    sources = _with_targets(document_sizes, weights, scale, max_copies)
    document_rates = join_staged_table(document_sizes, sources, "origin").selectExpr(
        "*", f"IF(size = 0, 0D, least(target / source_size, {max_copies})) AS rate"
    )
    leaves = sources.selectExpr(
        f"coalesce(max(ceil(documents / {FAN_IN})), 1)"
    ).first()[0]
    extra_copies = _sample_extra_copies(document_rates, leaves, seed).selectExpr(
        "key", "1 AS extra"
    )
    return join_staged_table(
        document_rates, extra_copies, "key", how="left"
    ).selectExpr(
        "key",
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "floor(rate) + coalesce(extra, 0) AS copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from ``build_mixture_plan``."""
    plan = build_mixture_plan(documents, weights, scale, max_copies, seed)
    copy_counts = staged(plan.where("copies > 0").select("key", "copies").distinct())
    sampled = shuffle_join_documents(documents, _DOCUMENT_KEY, copy_counts, "inner")
    return sampled.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def _with_targets(
    document_sizes: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute per-source targets by water-filling: raise words per unit weight until no more sources hit their cap."""
    weights = weights.groupBy(*aliased_columns(origin="struct(source)")).agg(
        *aliased_columns(weight="double(sum(weight))")
    )
    sources = staged(
        document_sizes.groupBy("origin")
        .agg(*aliased_columns(documents="count(*)", source_size="sum(size)"))
        .join(weights, "origin", "left")
        .selectExpr(
            "* EXCEPT (weight)",
            "greatest(weight, 0D) AS weight",
            f"{max_copies} * source_size AS most",
        )
    )
    level = 0.0
    while True:
        is_capped = f"weight * {literal(level)} > most"
        remaining_budget = f"{literal(float(scale))} * sum(source_size) - sum(IF({is_capped}, most, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    return sources.selectExpr(
        "origin",
        "documents",
        "source_size",
        f"least(weight * {literal(level)}, most) AS target",
    )


def _sample_extra_copies(
    document_rates: DataFrame, leaves: int, seed: int
) -> DataFrame:
    """Return the keys of documents whose sampling rate is rounded up, giving them one extra copy."""
    documents = staged(
        document_rates.where("rate > floor(rate)")
        .groupBy(
            "origin",
            "key",
            *aliased_columns(
                node=f"pmod(xxhash64({seed}, key), ceil(documents / {FAN_IN}))"
            ),
        )
        .agg(
            *aliased_columns(
                size="sum(size)",
                chance="max(rate - floor(rate))",
                source_size="max(source_size)",
            )
        )
    )
    residuals = _sample_long_documents(documents, seed)
    selected_dfs = []
    while leaves:
        # Process long documents first so that many short ones can absorb their residual mass.
        entrants = f"sort_array(collect_list(struct(size, xxhash64(key, {seed}) AS lot, key, mass)), false)"
        node_results = staged(
            residuals.groupBy("origin", "node")
            .agg(*aliased_columns(entrants=entrants))
            .selectExpr(
                "origin", "node", f"{_pivotal_sample('entrants', seed)} AS outcome"
            )
        )
        selected_dfs.append(node_results.selectExpr("explode(outcome.winners) AS key"))
        residuals = node_results.selectExpr(
            "origin", f"node div {FAN_IN} AS node", "outcome.holder.*"
        )
        leaves = 0 if leaves == 1 else -(-leaves // FAN_IN)
    final_draw = uniform(seed, "'last'", "key")
    return reduce(
        DataFrame.union,
        selected_dfs,
        residuals.where(f"{final_draw} * size < mass").select("key"),
    )


def _sample_long_documents(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``mass`` after pairing each long one, longest first, with the pool of all shorter ones."""
    pivotal_step = let(
        "struct(array_append(pool.masses, kept) AS masses, pool.size - own AS size, pool.mass - kept AS mass)",
        own="rival.size",
        lowest="greatest(0, pool.mass - (pool.size - own))",
        highest="least(pool.mass, own)",
        kept=f"IF({uniform(seed, 'rival.key', 0)} * (highest - lowest) < pool.mass * own / pool.size - lowest, "
        "highest, lowest)",
    )
    aggregations = aliased_columns(
        long="sort_array(collect_list(struct(size, key)), false)",
        whole="struct(CAST(array() AS array<double>) AS masses, max(source_size) AS size, "
        "max(source_size * chance) AS mass)",
    )
    source_results = staged(
        documents.where(f"size > {LONG_DOCUMENT_FRACTION}D * source_size")
        .groupBy("origin")
        .agg(*aggregations)
        .selectExpr(
            "origin",
            "long.key AS long_keys",
            f"aggregate(long, whole, (pool, rival) -> {pivotal_step}) AS rest",
        )
    )
    long_document_mass = "get(rest.masses, int(array_position(long_keys, key)) - 1)"
    mass = f"coalesce({long_document_mass}, size * try_divide(rest.mass, rest.size), size * chance) AS mass"
    return join_staged_table(
        documents, source_results, "origin", how="left"
    ).selectExpr("origin", "node", "key", "size", mass)


def _pivotal_sample(entrants: str, seed: int) -> str:
    """Build SQL that reduces ``entrants`` to the selected keys and the single ``holder`` of the residual mass."""
    min_mass = "greatest(0, mass - rival.size)"
    max_mass = "least(mass, state.holder.size)"
    draw = uniform(seed, "state.holder.key", "rival.key")
    holder_gains_mass = (
        f"{draw} * ({max_mass} - {min_mass}) < state.holder.mass - {min_mass}"
    )

    def build_state(selected_keys: str, residual: str, mass: str) -> str:
        fields = f"{residual}.size AS size, {residual}.lot AS lot, {residual}.key AS key, {mass} AS mass"
        return f"struct({selected_keys} AS winners, struct({fields}) AS holder)"

    selected_state = build_state(
        "concat(state.winners, array(gainer.key))", "giver", "mass - gainer.size"
    )
    pivotal_step = let(
        f"IF(mass >= gainer.size, {selected_state}, {build_state('state.winners', 'gainer', 'mass')})",
        mass="state.holder.mass + rival.mass",
        gainer=f"IF({holder_gains_mass}, state.holder, rival)",
        giver="IF(gainer.key = rival.key, state.holder, rival)",
    )
    initial_state = (
        f"struct(slice({entrants}.key, 1, 0) AS winners, {entrants}[0] AS holder)"
    )
    return f"aggregate(slice({entrants}, 2, size({entrants})), {initial_state}, (state, rival) -> {pivotal_step})"
