"""Connected components for graphs of any size and diameter, using only DataFrame operations.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count grows logarithmically with component size. No
step collects a node's neighbours, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.keyed import lookup_join
from spendlake.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its minimum node.

    ``input_edges`` must have two non-null columns of the same type. Edges are undirected.
    """
    edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        edges = materialize(edges.filter("node != parent").distinct(), "edges")
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    node_status = endpoints.groupBy("id").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparents = lookup_join(edges, grandparents, ["parent"], "left")
    return with_grandparents.selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    return lookup_join(edges, _get_min_parents(edges), ["node"]).selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
