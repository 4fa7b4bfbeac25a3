"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``edges`` from a ``node`` to a smaller ``root``, return each node with its component's minimum as ``root``.

    The smallest node of a component has no output row. Neighbours are only aggregated, never collected into lists,
    and both sides of each join are materialised so Spark can split a skewed node's edges across many tasks.
    """
    edges = truncate_lineage(edges)
    is_small_star = True
    while True:
        bounds = truncate_lineage(
            edges.groupBy("node").agg(
                F.min("root").alias("least"), F.max("root").alias("most")
            )
        )
        if is_small_star:
            multi_root = bounds.filter("least < most")
            is_stable = multi_root.isEmpty()
            rewired = (
                edges.join(multi_root, "node")
                .filter("root > least")
                .selectExpr("root AS node", "least AS root")
            )
            edges = bounds.selectExpr("node", "least AS root")
            edges = (
                edges
                if is_stable
                else truncate_lineage(edges.union(rewired.distinct()))
            )
        else:
            two_hop = truncate_lineage(
                edges.join(bounds.selectExpr("node AS root", "least"), "root", "left")
            )
            edges = two_hop.selectExpr("node", "coalesce(least, root) AS root")
            if is_stable and two_hop.filter("least IS NOT NULL").isEmpty():
                return edges
        is_small_star = not is_small_star
