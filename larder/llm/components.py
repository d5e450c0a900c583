"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.llm.tables import join_staged_table
from larder.sources.scratch import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration hooks every node to its smallest neighbour, shortcuts it to that neighbour's parent and rewrites
    the remaining edges to connect parents (after Liu and Tarjan, 2019). Path lengths halve in each iteration, the
    edge count never grows, and high-degree nodes only go through aggregations or salted joins to avoid skew.
    """
    links = links.toDF("one", "other").where("one != other")
    edges = links.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    )
    while True:
        aggregations = aliased_columns(
            parent="min(neighbour)", forks="min(neighbour) != max(neighbour)"
        )
        parents = staged(edges.groupBy("node").agg(*aggregations))
        internal_nodes = (
            parents.selectExpr("parent AS node")
            .distinct()
            .join(parents, "node", "left_semi")
        )
        if parents.where("forks").select("node").union(internal_nodes).isEmpty():
            return parents.selectExpr("node", "parent AS root")
        neighbour_parents = parents.selectExpr("node AS neighbour", "parent AS beyond")
        edges = staged(
            join_staged_table(
                join_staged_table(edges, parents.drop("forks"), "node"),
                neighbour_parents,
                "neighbour",
                how="left",
            )
            .selectExpr(
                "IF(neighbour = parent, node, parent) AS one",
                "coalesce(beyond, neighbour) AS other",
            )
            .where("one != other")
            .selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS neighbour"
            )
        )
