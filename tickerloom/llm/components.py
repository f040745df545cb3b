"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame

from tickerloom.functions.sql import to_aliased_columns
from tickerloom.llm.spread import with_group_leader
from tickerloom.llm.tables import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Converges in a polylogarithmic number of iterations, even on a long chain. Each iteration is materialized, and the
    edges of high-degree nodes are salted.
    """
    edges = _canonicalize_edges(edges.select("node", "root"))
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        edges = materialize_table(_canonicalize_edges(next(steps)(edges)), "edges")
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest among them."""
    return with_group_leader(edges, "node", "root").selectExpr(
        "IF(root = leader, node, root)", "leader"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among its neighbours and itself."""
    neighbours_df = with_group_leader(
        edges.selectExpr("stack(2, node, root, root, node) AS (node, root)"),
        "node",
        "root",
    )
    return neighbours_df.filter("root > node").selectExpr("root", "least(node, leader)")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(*to_aliased_columns(unsettled="any(points) AND count(*) > 1"))
        .filter("unsettled")
        .count()
        == 0
    )
