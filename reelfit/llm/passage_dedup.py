"""Passage-level deduplication: remove near-duplicates of passages in earlier documents.

1. Reduce each text to compact windows: ranges whose passages share a band of their MinHash
   signature (:mod:`reelfit.llm.compact_windows`).
2. Join each window only to the first window with the same signature. Avoiding an all-pairs join
   keeps the work linear when millions of documents share a passage. Using several hashes per band
   makes it unlikely that the first window matches on just a stock phrase.
3. Merge matches that overlap in both documents into candidate pairs, across all bands.
4. Verify each candidate by comparing the shingles of its two excerpts. A source referenced by many
   candidates is replicated across tasks, so each task extracts a bounded amount of text.
5. The first window of a signature may cover only part of what later windows share, so windows whose
   signature occurs at least three times are merged into regions. Identical regions are
   deduplicated, keeping the first, and the remaining regions are compared with each other
   (:mod:`reelfit.llm.later_holders`). Every document with the signature is included, so an exact
   duplicate, which shares all its signatures, is never missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices, run_starts, iter_slices
from reelfit.llm.columns import (
    ascii_lower,
    nest_columns,
    text_or_empty,
    unnest_columns,
    with_struct_fields,
)
from reelfit.llm.compact_windows import PassageSearchConfig
from reelfit.llm.later_holders import BLOCK_BYTES, RegionIndex
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.skew import has_deterministic_order
from reelfit.runtime.scratch import shuffle_cleanup, materialize, materialize_step

# Target total excerpt weight per text replica. Weight is size in bytes plus a fixed per-excerpt cost.
EXCERPT_WEIGHT_PER_REPLICA = 16 << 20
_EXCERPT_WEIGHT = 1 << 10
_ROWS_PER_BATCH = 100_000

# ``version`` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_PAIR_KEY = [*_DOCUMENT_KEY, "source_id", "source_version"]
_REGION_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
_EXCERPT_COLUMNS = [*_REGION_COLUMNS, "family", "excerpt"]
_MATCH_COLUMNS = [*_PAIR_KEY, "start", "end", "similarity"]
_SOURCE_REGION_COLUMNS = ["source_id", "source_version", "source_start", "source_end"]
_CROSS_DOCUMENT_FILTER = "doc_id != source_id OR version != source_version"


def drop_repeated_passages(
    docs: DataFrame,
    search: PassageSearchConfig = PassageSearchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages from ``text`` that also occur under a smaller ``doc_id``, keeping all rows.

    - ``passages``: the removed ranges, as ``start`` and ``end`` byte offsets into the original UTF-8
      text, each with the minimum ``source_id`` and ``similarity`` of the matches covering it.
    - ``removed_bytes``: the total length of the removed ranges.
    - ``times_copied``: the number of later documents with a passage removed for duplicating this one.

    Matching ignores ASCII case and whitespace. Duplicates within a document are kept. Null texts,
    texts shorter than a passage and rows with a null id are left unchanged. Long texts are searched
    in full. Ties on id are broken by a hash of the text, and duplicate rows count as one document.
    Empty input returns an empty DataFrame. Other columns pass through unless overwritten by an
    output column of the same name.
    """
    # The input is read three times, and task retries must produce the same batches.
    docs = docs if has_deterministic_order(docs) else materialize(docs)
    keyed = nest_columns(docs, doc_id=F.col("doc_id"), version=F.hash(text_or_empty()))
    texts = keyed.where("doc_id IS NOT NULL").select(
        *_DOCUMENT_KEY, text_or_empty("row.text").alias("text")
    )
    with shuffle_cleanup(docs.sparkSession):
        [matches_by_doc] = materialize_step(
            docs.sparkSession,
            lambda: [_aggregate_by_document(_find_matches(texts, search, block_bytes))],
        )
    deduplicated = _remove_passages(keyed.join(matches_by_doc, _DOCUMENT_KEY, "left"))
    return unnest_columns(deduplicated, "passages", "removed_bytes", "times_copied")


def _find_matches(
    texts: DataFrame, search: PassageSearchConfig, block_bytes: int
) -> DataFrame:
    """Return near-duplicate byte ranges, possibly overlapping, with their earlier source documents."""

    def find_ranges() -> list[DataFrame]:
        windows = materialize(
            _with_sources(materialize(_find_shared_windows(texts, search)))
        )
        return [
            _find_candidate_pairs(windows, search),
            _find_hot_signature_regions(windows),
        ]

    def match_first_occurrences() -> list[DataFrame]:
        fetched = with_excerpts(_build_excerpt_requests(candidates, regions), texts)
        digest = F.when(
            F.isnull("own"), F.unhex(F.sha2(ascii_lower(F.col("excerpt")), 256))
        )
        excerpts = materialize(fetched.withColumn("signature", digest))
        duplicates, originals = _split_duplicate_regions(excerpts.where("own IS NULL"))
        return [
            _verify_candidates(excerpts.where("own IS NOT NULL"), search).union(
                duplicates
            ),
            originals,
        ]

    candidates, regions = materialize_step(texts.sparkSession, find_ranges)
    matches, originals = materialize_step(texts.sparkSession, match_first_occurrences)
    region_index = RegionIndex(originals, search, block_bytes)
    while (
        new_matches := region_index.next_matches(_build_disjoint_passages(matches))
    ) is not None:
        matches = matches.unionByName(new_matches)
    return matches


def _find_shared_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return windows whose signature occurs more than once, using a single shuffle.

    A signature repeated within a batch is already known to be shared, so only one of its windows
    must be co-located with those from other batches. The rest are salted by ``lane``, which spreads
    hot signatures across partitions.
    """
    schema = texts.select(_DOCUMENT_KEY).schema.toDDL()
    schema += ", signature long, start int, end int, lane int"
    windows = texts.mapInArrow(partial(_extract_windows, search=search), schema)
    window_spec = Window.partitionBy("signature", F.coalesce("lane", F.lit(0)))
    counted = windows.withColumn("n_met", F.count("*").over(window_spec))
    return counted.where("n_met > 1 OR lane IS NOT NULL").drop("lane", "n_met")


def _extract_windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield windows with a ``lane`` salt: their index per signature in the batch, or null if unique."""
    for batch in batches:
        tables = []
        for batch_slice in iter_slices(batch.to_struct_array()):
            windows = search.windows(batch_slice.field("text"))
            key_columns = {
                name: batch_slice.field(name).take(windows["row"])
                for name in _DOCUMENT_KEY
            }
            window_columns = {
                name: windows[name] for name in ("signature", "start", "end")
            }
            tables.append(pa.table(key_columns | window_columns))
        windows = pa.concat_tables(tables)
        signatures = windows["signature"].to_numpy()
        order = np.argsort(signatures, kind="stable")
        positions = np.arange(len(windows), dtype=np.int32)
        is_first = run_starts(signatures[order])
        salts = np.empty_like(positions)
        is_unique = np.empty_like(is_first)
        salts[order] = positions - np.maximum.accumulate(positions * is_first)
        is_unique[order] = is_first & np.roll(is_first, -1)
        salted = windows.append_column("lane", pa.array(salts, mask=is_unique))
        yield from salted.to_batches(_ROWS_PER_BATCH)


def _with_sources(spans: DataFrame) -> DataFrame:
    """Join each span to the first span with its signature, and add the signature's count ``n``."""
    first_occurrences = (
        spans.groupBy("signature")
        .agg(
            F.min(F.struct(*_DOCUMENT_KEY, "start", "end")).alias("first"),
            F.count("*").alias("n"),
        )
        .select("signature", "n", "first.*")
        .toDF("signature", "n", *_SOURCE_REGION_COLUMNS)
    )
    return attach(
        spans, Lookup.build(first_occurrences, "signature").counting("n"), how="inner"
    )


def _find_candidate_pairs(windows: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return byte ranges of a document and an earlier source that share at least ``min_bands`` bands."""
    pairs = windows.where(_CROSS_DOCUMENT_FILTER)
    window_spec = Window.partitionBy(_PAIR_KEY).orderBy("start", "signature")
    has_source_gap = (F.col("source_start") > F.lag("source_end").over(window_spec)) | (
        F.col("source_end") < F.lag("source_start").over(window_spec)
    )
    return (
        _group_overlapping_spans(pairs, window_spec, has_source_gap)
        .groupBy(*_PAIR_KEY, "stretch")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "source_start")),
            *(F.max(name).alias(name) for name in ("end", "source_end")),
            F.expr(
                f"bit_or(shiftleft(1L, int(signature % {search.n_bands}))) AS bands"
            ),
        )
        .where(F.bit_count("bands") >= search.min_bands)
        .drop("bands")
    )


def _group_overlapping_spans(
    spans: DataFrame, window_spec: WindowSpec, force_new_group: Column
) -> DataFrame:
    """Assign the same ``stretch`` id to transitively overlapping spans (gaps and islands)."""
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = spans.withColumn(
        "breaks", (F.col("start") > prev_max_end) | force_new_group
    )
    return flagged.withColumn("stretch", F.count_if("breaks").over(running_window))


def _find_hot_signature_regions(windows: DataFrame) -> DataFrame:
    """Merge windows of hot signatures into regions. ``family`` is a hash of the earliest source id."""
    window_spec = Window.partitionBy(_DOCUMENT_KEY).orderBy("start", "end")
    return (
        _group_overlapping_spans(windows.where("n >= 3"), window_spec, F.lit(False))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(
            *map(
                F.expr,
                ("min(start) start", "max(end) end", "xxhash64(min(source_id)) family"),
            )
        )
        .drop("stretch")
    )


def _build_excerpt_requests(candidates: DataFrame, regions: DataFrame) -> DataFrame:
    """Union all ranges whose text is needed so they can be fetched in a single join."""
    candidate_requests = candidates.selectExpr(
        f"struct({', '.join(_PAIR_KEY)}, stretch, start) AS candidate",
        "stack(2, true, doc_id, version, start, end,"
        " false, source_id, source_version, source_start, source_end)"
        " AS (own, doc_id, version, start, end)",
    )
    return candidate_requests.unionByName(regions, allowMissingColumns=True)


def _verify_candidates(excerpts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Compare the two excerpts of each candidate pair and return the matching ranges."""
    pairs = excerpts.groupBy("candidate").agg(
        F.max(F.when(F.col("own"), F.col("excerpt"))).alias("own"),
        F.max(F.when(~F.col("own"), F.col("excerpt"))).alias("source"),
    )
    schema = "found array<struct<start int, end int, similarity double>>"
    verification = map_slices(F.struct("own", "source"), schema, lambda: search.verify)
    matches = with_struct_fields(pairs, verification).select(
        "candidate.*", F.explode("found").alias("part")
    )
    return matches.selectExpr(
        *_PAIR_KEY,
        "start + part.start AS start",
        "start + part.end AS end",
        "part.similarity",
    )


def _split_duplicate_regions(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return matches for regions that also occur in an earlier document, and the remaining regions."""
    with_source = _with_sources(regions)
    duplicates = with_source.where(_CROSS_DOCUMENT_FILTER).withColumn(
        "similarity", F.lit(1.0)
    )
    # Deduplicate because duplicate input rows each produce an excerpt for the same request.
    return (
        duplicates[_MATCH_COLUMNS],
        with_source.where(f"NOT ({_CROSS_DOCUMENT_FILTER})")[
            _EXCERPT_COLUMNS
        ].distinct(),
    )


def with_excerpts(
    requests: DataFrame, texts: DataFrame, copy_weight: int = EXCERPT_WEIGHT_PER_REPLICA
) -> DataFrame:
    """Add an ``excerpt`` column with bytes ``start`` to ``end`` of each request's document.

    Requests are narrow but excerpts are wide, so Spark cannot detect skew from the join's input
    size. The join is therefore salted: hot documents are replicated and their requests are spread
    across the replicas.
    """
    start, end = F.col("start"), F.col("end")
    weight = F.sum(end - start + _EXCERPT_WEIGHT)
    n_copies = F.least(F.ceil(weight / copy_weight), F.count("*")).alias("n_copies")
    hot_docs = Lookup.build(
        requests.groupBy(_DOCUMENT_KEY).agg(n_copies).where("n_copies > 1"),
        *_DOCUMENT_KEY,
    )
    if hot_docs.n_rows:
        n_salts = F.coalesce("n_copies", F.lit(1))
        salted_requests = attach(requests, hot_docs).withColumn(
            "copy", F.pmod(F.hash("*"), n_salts) + 1
        )
        replicated_texts = attach(texts, hot_docs).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), n_salts))
        )
        # Force a sort-merge join: broadcasting the requests would keep a text's replicas in one task.
        joined = salted_requests.join(
            replicated_texts.hint("merge"), [*_DOCUMENT_KEY, "copy"]
        )
    else:
        joined = requests.join(texts, _DOCUMENT_KEY)
    excerpt = _byte_substring(F.col("text").cast("binary"), start, end)
    return joined.select(*requests.columns, excerpt.alias("excerpt"))


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    """Return each document's duplicate passages and the number of documents it is a source for."""
    source_counts = (
        matches.select(_PAIR_KEY)
        .distinct()
        .groupBy("source_id", "source_version")
        .count()
    )
    return _build_disjoint_passages(matches).join(
        source_counts.toDF(*_DOCUMENT_KEY, "times_copied"), _DOCUMENT_KEY, "full"
    )


def _build_disjoint_passages(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches into a sorted array of disjoint passages per document."""
    window_spec = Window.partitionBy(_DOCUMENT_KEY).orderBy("start", "end")
    return (
        _group_overlapping_spans(matches, window_spec, F.lit(False))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(
            F.struct(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.min("source_id").alias("source_id"),
                F.min("similarity").alias("similarity"),
            ).alias("passage")
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("passage")).alias("passages"))
    )


def _remove_passages(docs: DataFrame) -> DataFrame:
    filled = docs.withColumns(
        {
            "passages": F.coalesce("passages", F.array()),
            "times_copied": F.coalesce("times_copied", F.lit(0)),
            "bytes": F.col("row.text").cast("binary"),
        }
    )
    starts = F.array_prepend("passages.end", 0)
    ends = F.array_append("passages.start", F.octet_length("bytes"))
    remaining_text = F.array_join(
        F.zip_with(starts, ends, partial(_byte_substring, F.col("bytes"))), ""
    )
    text = F.when(F.size("passages") > 0, remaining_text).otherwise(F.col("row.text"))
    removed_bytes = F.expr(
        "aggregate(passages, 0L, (total, one) -> total + one.end - one.start)"
    )
    return filled.withColumns(
        {"row": F.col("row").withField("text", text), "removed_bytes": removed_bytes}
    )


def _byte_substring(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start).cast("string")
