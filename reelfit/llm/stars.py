"""Connected components using the alternating large-star/small-star algorithm.

Both steps redirect edges to smaller node IDs without adding edges, until every component is a star
centred on its minimum node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
Each step is a map-side min aggregation and a join, so the neighbours of a high-degree node are
never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.scratch import materialize


def find_component_roots(pairs_df: DataFrame) -> Lookup:
    """Map each ``node`` to ``root``, the minimum node in its connected component.

    Edges are read from columns ``a`` and ``b``. Root nodes have no row of their own in the result.
    """
    directed_df = pairs_df.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    edges_df = materialize(directed_df.distinct())
    while True:
        min_neighbours = _find_min_neighbours(
            edges_df.withColumn("moved", F.lit(False))
        )
        edges_df = _large_star(edges_df, min_neighbours)
        min_neighbours = _find_min_neighbours(edges_df)
        if not min_neighbours.measured["n_unsettled"]:
            return min_neighbours
        edges_df = materialize(_small_star(edges_df, min_neighbours))


def _find_min_neighbours(edges_df: DataFrame) -> Lookup:
    """Find the minimum of each node's smaller neighbours.

    A node has converged when it has exactly one such neighbour and that edge was not redirected.
    """
    min_df = edges_df.groupBy("node").agg(
        F.min("lower").alias("root"),
        F.expr("bool_or(moved) OR min(lower) != max(lower) AS unsettled"),
    )
    return Lookup.build(min_df, "node", n_unsettled="count_if(unsettled)").select(
        "root"
    )


def _large_star(edges_df: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = attach(
        edges_df.selectExpr("node AS higher", "lower AS node"), min_neighbours
    )
    return joined_df.selectExpr(
        "higher AS node", "coalesce(root, node) AS lower", "root IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    redirected_df = attach(edges_df, min_neighbours).selectExpr(
        "if(lower = root, node, lower) AS node", "root AS lower"
    )
    return redirected_df.distinct()
