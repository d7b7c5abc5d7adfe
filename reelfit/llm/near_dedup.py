"""Near-duplicate detection with MinHash LSH, verifying every edge on the full shingle sets.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a signature band share a bucket. All buckets with the same smallest node, the
   pivot, form a neighbourhood, so that a pair is not compared again for each band.
3. A neighbourhood is split into tiles of bounded size, each with a copy of its most central member.
   A tile filters by signature, verifies on full sets and returns fewer edges than it has members.
   This resolves every single-tile neighbourhood, and any number of duplicates of one original.
4. In a larger neighbourhood, some members are chosen as probes so that every edge that may still
   be missing has a probe as an endpoint (:mod:`reelfit.llm.tiles`). Probes are compared with all
   other members, again in tiles, so no bucket is capped and no candidate is skipped.
5. The large-star/small-star algorithm computes connected components from the edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices
from reelfit.llm.columns import nest_columns, text_or_empty, with_struct_fields
from reelfit.llm.minhash import MinHashConfig
from reelfit.llm.stars import find_component_roots
from reelfit.llm.tiles import (
    BLOCK_WEIGHT,
    choose_probes,
    assign_hub_tiles,
    n_blocks,
    probe_tiles,
)
from reelfit.operators.lookup import Lookup, attach, apply_bloom_filter
from reelfit.runtime.scratch import (
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
)


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's set is its distinct word shingles after ASCII lowercasing, stored as 64-bit hashes;
    a text shorter than a shingle counts as one shingle. Sets with a Jaccard similarity of at least
    ``min_percent`` are connected. The smallest id labels each component, and that document is kept.

    Null or blank text has an empty set and matches nothing. Long text is not truncated. Null ids
    sort last. Rows that share an id are evaluated on their own texts, so identical rows get the
    same result. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, minhash, block_weight).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, with their columns unchanged."""
    duplicates = (
        _assign_components(docs, minhash, BLOCK_WEIGHT)
        .where("NOT kept")
        .select("doc_id", "text_hash")
    )
    keyed_docs = nest_columns(docs, doc_id=F.col("doc_id"), text_hash=_text_hash())
    lookup = Lookup.build(duplicates.distinct(), "doc_id", "text_hash")
    return attach(keyed_docs, lookup, how="left_anti").select("row.*")


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty())


def _assign_components(
    docs: DataFrame, minhash: MinHashConfig, block_weight: int
) -> DataFrame:
    texts = docs.select("doc_id", _text_hash().alias("text_hash"), "text")
    with shuffle_cleanup(docs.sparkSession):
        sketches = materialize(
            _compute_sketches(
                texts, minhash, "n_shingles long, digest binary, bands array<long>"
            )
        )
        nodes = materialize(_deduplicate_shingle_sets(sketches))
        shingle_sets = _recompute_shingle_sets(
            texts, nodes.join(_pivots_by_node(nodes), "node"), minhash
        )
        labels = _label_components(
            nodes, _find_connected_components(shingle_sets, minhash, block_weight)
        )

    component_id = F.coalesce("component_id", "doc_id")
    return attach(sketches.drop("bands"), labels).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def _compute_sketches(
    texts: DataFrame, minhash: MinHashConfig, schema: str
) -> DataFrame:
    sketch = map_slices(text_or_empty(), schema, lambda: minhash.sketch)
    return with_struct_fields(texts, sketch).drop("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` id per distinct non-empty shingle set, with its first document."""
    return (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first"),
            F.first("bands").alias("bands"),
            F.count("*").alias("n_rows"),
        )
        .select("digest", "first.doc_id", "first.text_hash", "bands", "n_rows")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _pivots_by_node(nodes: DataFrame) -> DataFrame:
    """Collect the bucket ``pivots`` of each node that shares a bucket, at most one per band.

    ``centrality`` is the total size of these buckets. Within a group of near-duplicates, it is
    highest for the original.
    """
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n_nodes"))
        .where("n_nodes > 1")
    )
    pivots = Lookup.build(shared_buckets, "bucket").counting("n_nodes")
    node_pivots = attach(apply_bloom_filter(node_buckets, pivots), pivots, how="inner")
    return node_pivots.groupBy("node").agg(
        F.collect_set("pivot").alias("pivots"), F.sum("n_nodes").alias("centrality")
    )


def _recompute_shingle_sets(
    texts: DataFrame, wanted: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Recompute shingle sets and signatures for the ``wanted`` nodes.

    Storing them for every node would take more space than the corpus itself.
    """
    join_keys = ("doc_id", "text_hash")
    node_cols = ("node", "pivots", "centrality")
    lookup = Lookup.build(
        wanted.select(*join_keys, *node_cols, "n_rows"), *join_keys
    ).counting("n_rows")
    node_texts = attach(apply_bloom_filter(texts, lookup), lookup, how="inner").select(
        *node_cols, "text"
    )
    schema = "n_shingles long, shingles array<long>, signature binary"
    shingle_sets, metrics = materialize_with_metrics(
        _compute_sketches(node_texts, minhash, schema), n_rows="count(1)"
    )
    has_duplicate_rows = metrics["n_rows"] > lookup.n_rows
    return (
        materialize(shingle_sets.dropDuplicates(["node"]))
        if has_duplicate_rows
        else shingle_sets
    )


def _find_connected_components(
    shingle_sets: DataFrame, minhash: MinHashConfig, block_weight: int
) -> Lookup:
    """Return the component root of every node that is connected to a smaller node id."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.select(
            "pivot", "tile", "root", "probes", "shingles", "signature"
        )
        return tile_rows.groupBy("pivot", "tile").applyInArrow(
            lambda tile: minhash.link_tile(tile), "a long, b long"
        )

    members = shingle_sets.withColumn("pivot", F.explode("pivots")).drop("pivots")
    neighbourhoods = members.groupBy("pivot").agg(
        n_blocks(F.lit(True), block_weight).alias("n_blocks"),
        F.max_by("node", "centrality").alias("hub"),
    )
    oversized = Lookup.build(neighbourhoods.where("n_blocks > 1"), "pivot")
    roots = find_component_roots(
        find_edges(assign_hub_tiles(attach(members, oversized)))
    )
    if not oversized.n_rows:
        return roots

    candidates = materialize(
        attach(members, oversized, how="left_semi")
        .groupBy("node")
        .agg(
            F.collect_list("pivot").alias("pivots"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "shingles", "signature")
            ),
        )
    )
    probe_assignments, unresolved = choose_probes(
        candidates, roots, minhash.min_percent, block_weight
    )
    if not unresolved.n_rows:
        return roots
    with_shingles = probe_assignments.join(
        candidates.select("node", "shingles", "signature"), "node"
    )
    return find_component_roots(
        find_edges(probe_tiles(with_shingles)).union(roots.rows)
    )


def _label_components(nodes: DataFrame, roots: Lookup) -> Lookup:
    """Map each set's digest to its component's smallest id, omitting single-row components."""
    with_roots = attach(nodes.select("node", "digest", "doc_id", "n_rows"), roots)
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    labels = (
        with_roots.groupBy("root")
        .agg(F.min("doc_id").alias("component_id"), F.sum("n_rows").alias("n_rows"))
        .where("n_rows > 1")
        .drop("n_rows")
    )
    with_labels = attach(with_roots, Lookup.build(labels, "root"), how="inner")
    return Lookup.build(with_labels.select("digest", "component_id"), "digest")
