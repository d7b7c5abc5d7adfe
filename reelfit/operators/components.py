"""Connected components of the bipartite user-movie graph, where each rating is an edge.

The graph is contracted iteratively: each node merges into its lowest-ranked neighbour under a
new random ordering. Even a long chain shrinks by a constant factor per iteration, and high-degree
nodes are handled by a map-side minimum and a salted join (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018). Nodes carry their members'
aggregated counts, so the ratings themselves never need relabelling.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize, materialize_with_metrics


def component_sizes(ratings: DataFrame) -> DataFrame:
    """Count users, movies and ratings per component. ``component_id`` is its lowest user ID."""
    nodes, edges = _build_movie_graph(ratings)
    for iteration in count():
        leaders = _find_representatives(edges, iteration)
        nodes, (edges, n_edges) = run_in_parallel(
            ratings.sparkSession,
            partial(_contract_nodes, nodes, leaders),
            partial(_contract_edges, edges, leaders),
        )
        if n_edges == 0:
            break
    return nodes.drop("node")


def _build_movie_graph(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a movie-only graph by merging each user into one of the movies they rated."""
    user_stats = ratings.groupBy("user_id").agg(
        F.min("movie_id").alias("node"), F.count("*").alias("n_ratings")
    )
    users = Lookup.build(user_stats, "user_id")
    joined = attach(ratings, users.select("node"), how="inner")
    edges = materialize(joined.selectExpr("movie_id AS a", "node AS b").distinct())
    user_nodes = users.rows.selectExpr(
        "node",
        "user_id AS component_id",
        "1L AS n_users",
        "0L AS n_movies",
        "n_ratings",
    )
    movie_nodes = edges.selectExpr("a AS node", "1L AS n_movies").distinct()
    return user_nodes.unionByName(movie_nodes, allowMissingColumns=True), edges


def _find_representatives(edges: DataFrame, seed: int) -> Lookup:
    """Map each node with an edge to its leader: itself or the neighbour with the lowest hash."""
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_neighbours = neighbours.groupBy("node").agg(
        F.expr(f"min_by(other, xxhash64(other, {seed})) AS other")
    )
    leader_sql = (
        f"if(xxhash64(other, {seed}) < xxhash64(node, {seed}), other, node) AS leader"
    )
    return Lookup.build(min_neighbours.selectExpr("node", leader_sql), "node")


def _contract_nodes(nodes: DataFrame, leaders: Lookup) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("n_users", "n_movies", "n_ratings")]
    return materialize(
        attach(nodes, leaders)
        .groupBy(F.coalesce("leader", "node").alias("node"))
        .agg(F.min("component_id").alias("component_id"), *counts)
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> tuple[DataFrame, int]:
    """Return the distinct edges between leaders, excluding self-loops, and their count."""
    with_src_leader = attach(edges.selectExpr("a AS node", "b"), leaders)
    contracted = (
        attach(with_src_leader.selectExpr("leader AS a", "b AS node"), leaders)
        .where("a != leader")
        .selectExpr("least(a, leader) AS a", "greatest(a, leader) AS b")
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(contracted, n="count(1)")
    return materialized, metrics["n"]
