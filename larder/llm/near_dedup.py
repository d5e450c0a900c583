"""Group near-duplicates: generate candidates with MinHash LSH, filter with odd sketches, verify on full shingle sets.

Identical sets are first deduplicated into one *node*. Nodes that share a band form a *bucket*, and each is compared
only with the bucket's *hub*, its most central member, which resolves a near-duplicate group of any size in linear
time. To avoid missing edges, members left outside their hub's component (*outsiders*) are then compared with the
rest of their bucket, in bounded-size tiles that emit only the pairs that pass the sketch filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from larder.functions.sql import aliased_columns
from larder.llm.components import connected_components
from larder.llm.minhash import JaccardSimilarity
from larder.llm.tables import (
    MISSING_ID,
    join_staged_table,
    build_document_key,
    is_broadcastable,
    join_documents,
    find_duplicate_key_rows,
)
from larder.sources.scratch import staged

TILE_ROWS = 512

# Above this many outsiders, counting a bucket's shingles is cheaper than comparing its sketches.
LARGE_BUCKET_SIZE = 1_024

_DOCUMENT_KEY = build_document_key("text")


def find_near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's minimum id) and ``kept`` flag.

    Null or blank texts match nothing. Texts are never truncated. Duplicate rows each get the same result.
    Null ids sort last, so ``component_id`` is null only if all ids in the group are null. Empty input
    produces empty output.
    """
    return _assign_representatives(documents, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        f"nullif(leader.id, {MISSING_ID}) AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns. Duplicate rows are kept once."""
    duplicates = staged(
        _assign_representatives(documents, similarity)
        .groupBy("key", *aliased_columns(leads="key = leader"))
        .count()
        .where("NOT leads OR count > 1")
    )
    deduplicated = join_documents(
        documents, _DOCUMENT_KEY, duplicates.select("key"), "left_anti"
    )
    repeated_keys = duplicates.where("leads").select("key")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_documents(
                documents, _DOCUMENT_KEY, repeated_keys, "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def _assign_representatives(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each row's ``key``, with the minimum key in its group as ``leader``."""
    documents = documents.select("doc_id", "text")
    signatures = documents.select(
        *aliased_columns(key=_DOCUMENT_KEY),
        "doc_id",
        similarity.signature("text").alias("signature"),
    )
    flat_signatures = staged(signatures.select("key", "doc_id", "signature.*"))
    distinct_sets = staged(
        flat_signatures.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(*aliased_columns(node="min(key)", copies="count(*)", bands="first(bands)"))
    )
    roots = _find_component_roots(distinct_sets, documents, similarity)
    representatives = staged(
        distinct_sets.join(roots, "node", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .selectExpr("set_digest", "coalesce(root, node) AS leader")
    )
    return join_staged_table(
        flat_signatures.drop("bands"), representatives, "set_digest", how="left"
    ).selectExpr("key", "doc_id", "n_shingles", "coalesce(leader, key) AS leader")


def _find_component_roots(
    distinct_sets: DataFrame, documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ``root`` of every ``node`` connected, directly or transitively, to a node with a smaller key."""
    members = find_duplicate_key_rows(
        distinct_sets.selectExpr("node", "explode(bands) AS bucket"), "bucket"
    )
    # The original that the other texts were copied from appears in the largest buckets.
    centrality = staged(
        members.groupBy("node").agg(*aliased_columns(centrality="sum(count)"))
    )
    candidates = staged(
        join_documents(
            documents, _DOCUMENT_KEY, centrality.selectExpr("node AS key"), "left_semi"
        )
        .selectExpr("key AS node", "document.text")
        .dropDuplicates(["node"])
        .withColumn("sketches", similarity.sketches("text"))
    )
    most_central = aliased_columns(hub="max(struct(centrality, node)).node")
    hubs = staged(
        join_staged_table(members, centrality, "node")
        .groupBy("bucket")
        .agg(*most_central)
    )
    hub_pairs = staged(join_staged_table(members, hubs, "bucket").where("node != hub"))

    candidate_pairs = _join_pair_column(
        staged(hub_pairs.selectExpr("node", "hub AS other").distinct()),
        candidates,
        "sketches",
    )
    edges = _verify_pairs(
        candidate_pairs.where(similarity.may_be_alike("sketches", "other_sketches")),
        candidates,
        similarity,
    )
    roots = connected_components(edges)

    unresolved = _find_unresolved_members(
        hub_pairs.where("count > 2"), roots, candidates, similarity
    )
    edges = _verify_pairs(
        _generate_tiled_candidate_pairs(unresolved, similarity), candidates, similarity
    )
    return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _join_pair_column(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Look up ``column`` for both ``node`` and ``other``. The latter may be a hub, so it is joined last.

    If the staged pairs are small enough to broadcast, unreferenced candidates are filtered out before any shuffle.
    """
    nodes = candidates.select("node", column)
    others = candidates.selectExpr("node AS other", f"{column} AS other_{column}")
    if is_broadcastable(pairs):
        nodes = nodes.join(broadcast(pairs), "node", "left_semi")
        others = others.join(broadcast(pairs), "other", "left_semi")
    return join_staged_table(join_staged_table(pairs, nodes, "node"), others, "other")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    texts = _join_pair_column(staged(pairs.select("node", "other")), candidates, "text")
    comparisons = staged(
        texts.select(
            "node", "other", similarity.are_alike("text", "other_text").alias("alike")
        )
    )
    return comparisons.where("alike").drop("alike")


def _find_unresolved_members(
    hub_pairs: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the members of buckets that may contain undiscovered edges, with their sketches and bucket counts."""
    hub_roots = roots.selectExpr("node AS hub", "root AS hub_root")
    members = staged(
        join_staged_table(
            join_staged_table(hub_pairs, roots, "node", how="left"),
            hub_roots,
            "hub",
            how="left",
        )
        .selectExpr(
            "bucket",
            "node",
            "coalesce(root, node) AS root",
            "coalesce(hub_root, hub) AS hub_root",
        )
        .selectExpr("bucket", "node", "root", "root != hub_root AS outside")
    )
    buckets = _find_unresolved_buckets(members)
    large_buckets = buckets.where(f"outsiders > {LARGE_BUCKET_SIZE}").select("bucket")
    if not large_buckets.isEmpty():
        unmatchable = _find_unmatchable_members(
            staged(join_staged_table(members, large_buckets, "bucket")),
            candidates,
            similarity,
        )
        members = staged(members.join(unmatchable, ["bucket", "node"], "left_anti"))
        buckets = _find_unresolved_buckets(members)
    return staged(
        join_staged_table(
            join_staged_table(members, buckets, "bucket"),
            candidates.select("node", "sketches"),
            "node",
        )
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    counts = aliased_columns(
        members="count(*)",
        outsiders="count_if(outside)",
        mixed="min(root) != max(root)",
    )
    return staged(members.groupBy("bucket").agg(*counts).where("mixed").drop("mixed"))


def _find_unmatchable_members(
    members: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the members of large buckets that have too many unique shingles to match any other member.

    This prunes documents that only share a common passage.
    """
    shingles = candidates.join(members.select("node").distinct(), "node").select(
        "node", similarity.shingles("text").alias("shingles")
    )
    unique_counts = staged(
        shingles.selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            *aliased_columns(
                holders="count(*)", id="min(node.id)", digest="min(node.digest)"
            )
        )
        .where("holders = 1")
        .groupBy(*aliased_columns(node="struct(id, digest)"))
        .agg(*aliased_columns(own="count(*)"))
    )
    member_sizes = members.join(
        candidates.select("node", "sketches.n_shingles"), "node"
    )
    min_sizes = staged(
        member_sizes.groupBy("bucket").agg(*aliased_columns(smallest="min(n_shingles)"))
    )
    min_union_size = "own + greatest(smallest, n_shingles - own)"
    return (
        join_staged_table(member_sizes.join(unique_counts, "node"), min_sizes, "bucket")
        .where(f"100 * (n_shingles - own) < {similarity.percent} * ({min_union_size})")
        .select("bucket", "node")
    )


def _generate_tiled_candidate_pairs(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each outsider with members of other components in its bucket, keeping pairs that pass the sketch filter."""
    num_tile_rows = f"ceil(outsiders / {TILE_ROWS})"
    num_tile_columns = f"ceil(members / {TILE_ROWS})"
    outsiders = members.where("outside").selectExpr(
        "bucket",
        f"pmod(xxhash64(node), {num_tile_rows}) AS tile_row",
        f"explode(sequence(0, {num_tile_columns} - 1)) AS tile_column",
        "node",
        "root",
        "sketches",
    )
    others = members.selectExpr(
        "bucket",
        f"explode(sequence(0, {num_tile_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(node), {num_tile_columns}) AS tile_column",
        "node AS other",
        "root AS other_root",
        "sketches AS other_sketches",
        "outside AS other_outside",
    )
    is_candidate = similarity.may_be_alike("sketches", "other_sketches")
    return (
        outsiders.join(others.hint("merge"), ["bucket", "tile_row", "tile_column"])
        .where(
            f"root != other_root AND (node < other OR NOT other_outside) AND {is_candidate}"
        )
        .select("node", "other")
        .distinct()
    )
