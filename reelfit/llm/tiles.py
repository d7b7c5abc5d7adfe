"""Partition neighbourhoods of shingle sets into tiles small enough to compare in one task.

A neighbourhood can contain a third of the corpus, so most candidate pairs must be pruned without
being compared. Two exact pruning rules apply:

- Sets in the same connected component need no further edge, so every missing edge involves a set
  outside the neighbourhood's largest component (flagged ``stray``).
- A shingle unique to one set adds to every union but to no intersection. This bounds the set's
  ``reach``, the size of the largest set it can match. The smaller set in a matching pair must have
  a ``reach`` of at least its own size, which rules out most pages generated from a shared template.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.scratch import materialize

# A tile holds at most two blocks. A set's weight is its shingle count plus a fixed overhead.
BLOCK_WEIGHT = 250_000
_SET_WEIGHT = 500


def n_blocks(condition: Column, block_weight: int) -> Column:
    """Return an aggregate for the number of blocks needed by the sets matching ``condition``."""
    weight = F.when(condition, F.col("n_shingles") + _SET_WEIGHT).otherwise(0)
    return F.ceil(F.sum(weight) / block_weight)


def assign_hub_tiles(members_df: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into tiles, replicating its ``hub`` to every tile."""
    last_tile = F.coalesce("n_blocks", F.lit(1)) - 1
    hashed_tile = F.array(F.pmod(F.xxhash64("node", "pivot"), last_tile + 1))
    tiles = F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), last_tile)
    ).otherwise(hashed_tile)
    tiled_df = members_df.withColumn("tile", F.explode(tiles))
    return tiled_df.selectExpr("*", "node AS root", "true AS probes")


def choose_probes(
    candidates_df: DataFrame, roots: Lookup, min_percent: int, block_weight: int
) -> tuple[DataFrame, Lookup]:
    """Choose the probe side for each neighbourhood that may still be missing an edge.

    Returns the members and a lookup of those neighbourhoods. Every missing edge involves a member
    flagged ``probes``. The probe side is whichever needs fewer blocks: the ``stray`` sets or the
    ``reaching`` sets. A set is ``reaching`` if its ``reach`` is at least its own size and it is
    either ``stray`` or within the ``reach`` of a set that fails that size check.
    """

    def plan_blocks(probe_col: str) -> Column:
        return F.struct(
            n_blocks(F.col(probe_col), block_weight).alias("n_probing"),
            n_blocks(~F.col(probe_col), block_weight).alias("n_resting"),
            F.lit(probe_col).alias("chosen"),
        )

    sides = _assign_probe_roles(
        materialize(_filter_linkable_sets(candidates_df, min_percent)), roots
    )
    best_plan = F.least(plan_blocks("stray"), plan_blocks("reaching")).alias("blocks")
    plans_df = sides.groupBy("pivot").agg(best_plan).select("pivot", "blocks.*")
    unresolved = Lookup.build(plans_df.where("n_probing > 0"), "pivot")
    is_probe = F.expr("if(chosen = 'stray', stray, reaching)")
    return (
        attach(sides, unresolved, how="inner").withColumn("probes", is_probe),
        unresolved,
    )


def probe_tiles(sides: DataFrame) -> DataFrame:
    """Assign tiles that pair each probe block with itself, later ones and every non-probe block."""
    node_hash = F.xxhash64("node", "pivot")
    block = F.when(F.col("probes"), F.pmod(node_hash, "n_probing")).otherwise(
        F.col("n_probing") + F.pmod(node_hash, "n_resting")
    )
    partners = F.expr("sequence(0, n_probing + if(probes, n_resting, 0) - 1)")
    tile_expr = (
        "least(block, partner) * (n_probing + n_resting) + greatest(block, partner)"
    )
    return (
        sides.withColumn("block", block)
        .withColumn("partner", F.explode(partners))
        .withColumns({"tile": F.expr(tile_expr), "probes": F.expr("block <= partner")})
    )


def _filter_linkable_sets(candidates_df: DataFrame, min_percent: int) -> DataFrame:
    """Keep the sets that could meet the similarity threshold and compute their ``reach``.

    This filter alone eliminates buckets of unrelated documents that only share boilerplate.
    """
    unique_counts_df = (
        candidates_df.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n_holders"))
        .where("n_holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    # A match requires 100 * overlap >= min_percent * (size_a + size_b - overlap).
    max_match_size = F.floor(
        F.col("n_common") * (100 + min_percent) / min_percent
    ) - F.col("n_shingles")
    return (
        candidates_df.join(unique_counts_df, "node", "left")
        .withColumn("n_common", F.expr("n_shingles - coalesce(n_private, 0)"))
        .where(100 * F.col("n_common") >= min_percent * F.col("n_shingles"))
        .select("node", "n_shingles", "pivots", max_match_size.alias("reach"))
    )


def _assign_probe_roles(linkable_df: DataFrame, roots: Lookup) -> DataFrame:
    """Return one row per neighbourhood member with its ``stray`` and ``reaching`` probe flags."""
    members_df = attach(linkable_df, roots).selectExpr(
        "node",
        "n_shingles",
        "reach",
        "coalesce(root, node) AS root",
        "explode(pivots) AS pivot",
    )
    matches_only_smaller = F.col("reach") < F.col("n_shingles")
    size_limit = F.max(F.when(matches_only_smaller, F.col("reach")))
    summary_df = (
        members_df.groupBy("pivot", "root")
        .agg(F.count("*").alias("n_sets"), size_limit.alias("reach"))
        .groupBy("pivot")
        .agg(
            F.max_by("root", "n_sets").alias("main_root"),
            F.max("reach").alias("short_reach"),
        )
    )
    outside_main_component = F.col("root") != F.col("main_root")
    within_size_limit = F.expr("(n_shingles <= short_reach) IS TRUE")
    return attach(members_df, Lookup.build(summary_df, "pivot")).select(
        *("pivot", "node", "root", "n_shingles"),
        outside_main_component.alias("stray"),
        (~matches_only_smaller & (outside_main_component | within_size_limit)).alias(
            "reaching"
        ),
    )
