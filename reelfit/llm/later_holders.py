"""Compare the later occurrences of a window signature with each other.

The first occurrence is not always the best match for the others. The regions around signatures
with three or more occurrences are therefore indexed by shingle, to find where a region can still
gain a match and against which candidates (:mod:`reelfit.llm.probes`). Most cannot and are pruned.

The remaining regions are compared with their probes' candidates in rounds: a few dozen first,
which resolves nearly all of a large family, and eventually all of them. Candidate pairs are never
materialized as rows. Regions are shuffled to the *lane* (grouping key) of a probed token, each lane
is split into tiles of bounded size, and each tile returns only spans.
"""

from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices
from reelfit.llm.columns import with_struct_fields
from reelfit.llm.compact_windows import PassageSearchConfig
from reelfit.llm.probes import (
    PROBES_SCHEMA,
    compare_in_tile,
    find_probes,
    index_entries,
)
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import with_position
from reelfit.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_step,
)
from reelfit.runtime.session import shuffle_partitions

# Approximate bytes of text on each side of a tile: probing regions and candidates.
BLOCK_BYTES = 2 << 20
_BLOCKS_PER_FAMILY = 8
_MORE_PER_ROUND = 64
_REGION_COLUMNS = ["region", "doc_id", "version", "start", "excerpt"]


class RegionIndex:
    """Inverted index over text regions.

    Input rows have ``doc_id``, ``version``, ``start``, ``end``, ``excerpt`` and ``family``.
    """

    def __init__(
        self,
        regions: DataFrame,
        search: PassageSearchConfig,
        block_bytes: int = BLOCK_BYTES,
    ):
        self._search = search
        self._block_bytes = block_bytes
        self._n_asked = 0
        self._regions = with_position(regions, ["doc_id", "version", "start"], "region")
        [self._holders] = materialize_step(
            regions.sparkSession, lambda: [self._shared_tokens()]
        )
        seen_by_region = self._holders.where("first < region").groupBy("region")
        seen_tokens = seen_by_region.agg(
            F.collect_list(F.struct("rank", "n", "lane")).alias("known")
        )
        self._open = self._regions.select(_REGION_COLUMNS).join(seen_tokens, "region")

    def next_matches(self, removed_passages: DataFrame) -> DataFrame | None:
        """Run the next round and return its matches, or None if no candidates remain.

        ``removed_passages`` holds the ``passages`` removed from each document so far.
        """
        if self._open is None:
            return None
        probe_regions, metrics = materialize_with_metrics(
            self._with_probes(removed_passages), most_holders="max(array_max(known.n))"
        )
        if metrics["most_holders"] is None:
            return None
        self._n_asked = max(self._n_asked, 1) * _MORE_PER_ROUND
        pending = probe_regions.where(F.array_max("known.n") > self._n_asked).select(
            *_REGION_COLUMNS, "known"
        )
        self._open = pending if metrics["most_holders"] > self._n_asked else None
        [matches] = materialize_step(
            removed_passages.sparkSession, lambda: [self._compared(probe_regions)]
        )
        return matches

    def _shared_tokens(self) -> DataFrame:
        """Return postings for tokens in ``n`` > 1 regions, with the ``first`` one and its lane."""
        build_entries = partial(index_entries, search=self._search)
        entries = map_slices(
            F.col("excerpt"), "tokens array<long>, plain int", lambda: build_entries
        )
        tokens = materialize(
            with_struct_fields(self._in_lanes(), entries).select(
                "region", "lane", "plain", F.posexplode("tokens").alias("rank", "token")
            )
        )
        token_stats = tokens.groupBy("token").agg(
            F.expr("min(region) AS first"),
            F.expr("min_by(lane, region) AS lane"),
            F.expr("count(1) AS n"),
        )
        shared_tokens = Lookup.build(token_stats.where("n > 1"), "token").counting("n")
        return attach(tokens.drop("lane"), shared_tokens, how="inner")

    def _in_lanes(self) -> DataFrame:
        """Add the ``lane`` used to compare the tokens that first occur in each region.

        A family shares one lane, so each member is shuffled about once, and small families are
        bucketed together. In a large family that would create too many block pairs, so each of its
        regions gets its own lane.
        """
        sizes = self._regions.groupBy("family").agg(
            F.expr("sum(end - start) AS n_bytes")
        )
        families = Lookup.build(sizes, "family", n_bytes="coalesce(sum(n_bytes), 0)")
        bucket = F.pmod(
            "family", F.lit(2 * families.measured["n_bytes"] // self._block_bytes + 1)
        )
        is_large = F.col("n_bytes") > _BLOCKS_PER_FAMILY * self._block_bytes
        with_sizes = attach(self._regions, families.counting("n_bytes"))
        return with_sizes.withColumn(
            "lane", F.when(is_large, -F.col("region")).otherwise(bucket)
        )

    def _with_probes(self, removed_passages: DataFrame) -> DataFrame:
        removed_spans = F.expr(
            """transform(
            filter(coalesce(passages, array()),
                   one -> one.end > start AND one.start < start + octet_length(excerpt)),
            one -> struct(one.start - start AS start, one.end - start AS end)) AS cut"""
        )
        probe_fn = partial(find_probes, search=self._search, n_asked=self._n_asked)
        schema = f"probes {PROBES_SCHEMA}, lanes array<long>, uncut binary"
        probes = map_slices(
            F.struct("excerpt", "known", removed_spans), schema, lambda: probe_fn
        )
        regions = self._open.join(removed_passages, ["doc_id", "version"], "left")
        return (
            with_struct_fields(regions, probes)
            .where("size(probes) > 0")
            .drop("passages")
        )

    def _compared(self, probe_regions: DataFrame) -> DataFrame:
        probe_tokens = probe_regions.selectExpr("inline(probes)").selectExpr(
            "explode(tokens) token", "width"
        )
        widths = Lookup.build(
            probe_tokens.groupBy("token").agg(F.max("width").alias("width")), "token"
        )
        is_sampled = (
            F.pmod(F.xxhash64("region"), 1 << 32) / (1 << 32) * F.col("n")
            < self._n_asked
        )
        postings = attach(
            self._holders.where(is_sampled | F.expr("region = first")),
            widths,
            how="inner",
        )
        by_region = postings.where("plain < width").groupBy("region", "plain")
        candidates = by_region.agg(F.collect_set("lane").alias("lanes")).join(
            self._regions, "region"
        )
        members = materialize(
            candidates.select(*_REGION_COLUMNS, "plain", "lanes")
            .unionByName(probe_regions.drop("known"), allowMissingColumns=True)
            .withColumn("document", F.xxhash64("doc_id", "version"))
        )
        search = self._search
        id_type = members.schema["doc_id"].dataType.simpleString()
        schema = f"""doc_id {id_type}, version int, start int, end int,
            source_id {id_type}, source_version int, similarity double"""
        tiles = self._in_tiles(
            members.withColumn("lane", F.explode("lanes")).drop("lanes")
        )
        return tiles.applyInArrow(lambda tile: compare_in_tile(tile, search), schema)

    def _in_tiles(self, members: DataFrame) -> GroupedData:
        """Split each lane into probe and candidate blocks, and group by every pair of the two."""
        is_probe = F.isnotnull("probes")
        size = F.octet_length("excerpt")
        n_blocks = (
            F.ceil(F.sum(F.when(side, size)) / self._block_bytes).alias(name)
            for side, name in ((is_probe, "n_rows"), (~is_probe, "n_columns"))
        )
        sizes = members.groupBy("lane").agg(*n_blocks, F.count("*").alias("n")).dropna()
        with_sizes = attach(
            members, Lookup.build(sizes, "lane").counting("n"), how="inner"
        )
        row, column = (
            F.pmod(F.hash("region"), side) for side in ("n_rows", "n_columns")
        )
        n_columns = F.col("n_columns")
        n_tiles = F.col("n_rows") * F.col("n_columns")
        row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
        tiles = F.when(is_probe, row_tiles).otherwise(
            F.sequence(column, n_tiles - 1, n_columns)
        )
        # Use a fixed partition count, because tiles are small but expensive to process.
        n_partitions = shuffle_partitions(members.sparkSession)
        partitioned = with_sizes.withColumn("tile", F.explode(tiles)).repartition(
            n_partitions, "lane", "tile"
        )
        return partitioned.groupBy("lane", "tile")
