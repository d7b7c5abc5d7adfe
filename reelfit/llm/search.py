"""Exact BM25 top-k search over a bit-sliced signature index.

The index is built in one pass over the texts, without a shuffle. It can be persisted, supports
incremental appends, and is query-independent. Each block of queries is processed in four steps, of
which only the second and the last read document text:

1. Compute score upper bounds from weighted sums of bit slices (:mod:`reelfit.llm.signatures`).
2. Score the documents with the highest bounds. A query's k-th best score is its pruning threshold.
3. Prune documents whose upper bound is below the threshold for every query.
4. Score and rank all remaining documents, with no cap on their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfit.llm.batches import lists, iter_slices
from reelfit.llm.columns import text_or_empty
from reelfit.llm.signatures import (
    TEXTS_PER_BATCH,
    BloomConfig,
    PanelBuilder,
    Postings,
    QueryBlock,
)
from reelfit.operators.lookup import Lookup, attach, apply_bloom_filter
from reelfit.operators.ranking import top_k_per_group, with_running_total
from reelfit.operators.skew import has_deterministic_order
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import materialize, materialize_with_metrics
from reelfit.runtime.session import shuffle_partitions, create_small_dataframe

# Approximate text size of a query block, which is collected and sent to all tasks. Each query
# counts as at least 1/256 of this size.
BLOCK_BYTES = 128 << 10
_QUERIES_PER_BLOCK = 256
_COUNTS_PER_BATCH = 1 << 19
_TERMS_PER_ROW = 1 << 14
_SUMMARY_FILE = "_index.json"

# An index row holds either a signature panel, or terms with per-partition document frequencies.
_INDEX_ROW_SCHEMA = """doc_ids array<{id_type}>, lengths array<long>, slices binary,
    terms array<binary>, n_holders array<int>"""

# Maps a batch to pairs of document ids and a query-by-document score matrix.
Scorer = Callable[[pa.RecordBatch], Iterator[tuple[pa.Array, np.ndarray]]]


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties are reproducible across machines."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must be from 0 to 100%: {self}"
            )

    def weight(self, doc_frequency: int, n_documents: int) -> int:
        return math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_frequency + 1))
        )

    def gain(
        self, term_frequency, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the length-normalised term frequency factor, scaled to at most one million."""
        unique_lengths, inverse_indices = np.unique_inverse(lengths)
        # This product can overflow 64 bits on a very large corpus.
        relative_lengths = [
            self.b_percent * n * n_documents // n_terms for n in unique_lengths.tolist()
        ]
        norm = (
            100 - self.b_percent + np.array(relative_lengths, np.int64)[inverse_indices]
        )
        return (
            1_000_000_000
            * term_frequency
            // (1000 * term_frequency + self.k1_tenths * norm)
        )


@dataclass(frozen=True)
class SignatureIndex:
    """Stored signatures and term counts for ``texts``; ``n_documents`` counts texts with terms."""

    texts: DataFrame
    rows: DataFrame
    bloom: BloomConfig
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls, docs: DataFrame, bloom: BloomConfig = BloomConfig()
    ) -> SignatureIndex:
        """Index the full ``text`` of every row.

        Terms are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Texts
        that are null or have no terms are excluded from counts and results. Every other row is a
        document, including duplicates and rows with a null id. Other columns are ignored.
        """
        texts = _ensure_stable_texts(docs)
        id_type = texts.schema["doc_id"].dataType.simpleString()
        schema = StructType.fromDDL(_INDEX_ROW_SCHEMA.format(id_type=id_type))
        index_partition = partial(
            _build_index_rows, bloom=bloom, schema=to_arrow_schema(schema)
        )
        rows, totals = materialize_with_metrics(
            texts.mapInArrow(index_partition, schema),
            n_documents="coalesce(sum(array_size(lengths)), 0)",
            n_terms="coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)",
        )
        return cls(texts, rows, bloom, **totals)

    @classmethod
    def load(cls, folder: Location, docs: DataFrame) -> SignatureIndex:
        """Load a saved index. It stores no text, so ``docs`` must be exactly the indexed rows."""
        metadata = (folder / _SUMMARY_FILE).read_json()
        bloom = BloomConfig(**metadata.pop("bloom"))
        return cls(_ensure_stable_texts(docs), folder.read_table(), bloom, **metadata)

    def save(self, folder: Location) -> None:
        """Write the index, without the texts, to a folder that does not exist yet."""
        folder.write_table(self.rows)
        totals = {"n_documents": self.n_documents, "n_terms": self.n_terms}
        (folder / _SUMMARY_FILE).write_json({"bloom": asdict(self.bloom), **totals})

    def extended(self, docs: DataFrame) -> SignatureIndex:
        """Return a new index with ``docs`` appended. Rankings match those of a full rebuild.

        Only the new texts are read, because signatures do not depend on corpus statistics.
        """
        delta_index = self.build(docs, self.bloom)
        return SignatureIndex(
            self.texts.union(delta_index.texts),
            self.rows.union(delta_index.rows),
            self.bloom,
            self.n_documents + delta_index.n_documents,
            self.n_terms + delta_index.n_terms,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        ranking: Bm25 = Bm25(),
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` hits per ``item_id, text`` row as ``item_id, rank, doc_id, score``.

        Query terms are deduplicated. Only positive scores are returned, so a null, empty or
        unmatched query yields no rows, as does an empty index. Ties are broken by ascending
        ``doc_id``, nulls last. Each row is a separate query, even with a null or duplicate id,
        and long queries are not truncated. Other columns are ignored.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        text = text_or_empty().cast("binary")
        size = F.greatest(
            F.octet_length(text), F.lit(block_bytes // _QUERIES_PER_BLOCK + 1)
        )
        sized_queries = queries.select(
            "item_id", text.alias("text"), size.alias("size")
        )
        # The running total also serves as a unique query id.
        keyed_queries = with_running_total(sized_queries, ["item_id"], "size", "query")
        queries_with_block = keyed_queries.withColumn(
            "block", F.expr(f"query div {block_bytes}")
        )
        block_ids = sorted(
            block
            for (block,) in queries_with_block.select("block").distinct().collect()
        )
        block_dfs = [
            queries_with_block.where(F.col("block") == block)
            for block in block_ids or [0]
        ]
        return reduce(
            DataFrame.union,
            (self._search_block(block_df, k, ranking) for block_df in block_dfs),
        )

    def _search_block(self, queries: DataFrame, k: int, ranking: Bm25) -> DataFrame:
        query_table = queries.select("query", "text").toArrow()
        query_ids = query_table["query"].to_numpy()
        postings = Postings(query_table["text"].combine_chunks())
        gain = partial(ranking.gain, n_documents=self.n_documents, n_terms=self.n_terms)
        block = QueryBlock(
            postings, self._weights(postings.terms, ranking), gain, self.bloom
        )
        schema = f"query long, {self.texts.select('doc_id').schema.toDDL()}, score long"
        panels = self.rows.where("slices IS NOT NULL").select(
            "doc_ids", "lengths", "slices"
        )

        def score_and_prune(
            df: DataFrame, scorer: Callable, floors: dict, n_best: int = 0
        ) -> DataFrame:
            min_scores = np.array(
                [floors.get(query_id, 1) for query_id in query_ids], np.int64
            )
            score_partition = partial(
                _prune_scores, partial(scorer, block), query_ids, min_scores, n_best
            )
            return df.mapInArrow(score_partition, schema)

        def rank_candidates(candidates: DataFrame, floors: dict) -> DataFrame:
            candidate_lookup = Lookup.build(
                candidates.select("doc_id").distinct(), "doc_id"
            )
            texts = attach(
                apply_bloom_filter(self.texts, candidate_lookup),
                candidate_lookup,
                how="left_semi",
            )
            return _select_top_k(
                score_and_prune(texts, _compute_exact_scores, floors, k), k
            )

        initial_candidates = _select_top_k(
            score_and_prune(panels, _compute_upper_bounds, {}, k), k
        )
        floors = dict(
            rank_candidates(initial_candidates, {})
            .where(F.col("rank") == k)["query", "score"]
            .collect()
        )
        top_k_df = rank_candidates(
            score_and_prune(panels, _compute_upper_bounds, floors), floors
        )
        results_df = top_k_df.join(
            F.broadcast(queries.select("query", "item_id")), "query"
        )
        return results_df.selectExpr("item_id", "int(rank) AS rank", "doc_id", "score")

    def _weights(self, terms: pa.Array, ranking: Bm25) -> np.ndarray:
        """Return each term's corpus-wide IDF weight, or 0 if no document contains it."""
        query_terms = create_small_dataframe(
            self.rows.sparkSession, enumerate(terms.to_pylist()), "n int, t binary"
        )
        counts = self.rows.selectExpr(
            "inline(arrays_zip(terms, n_holders)) AS (t, n_holders)"
        )
        doc_frequencies = (
            counts.join(F.broadcast(query_terms), "t").groupBy("n").sum("n_holders")
        )
        weights = np.zeros(len(terms), np.int64)
        for term_idx, doc_frequency in doc_frequencies.collect():
            weights[term_idx] = ranking.weight(doc_frequency, self.n_documents)
        return weights


def _ensure_stable_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts if has_deterministic_order(texts) else materialize(texts)


def _build_index_rows(
    batches: Iterator[pa.RecordBatch], bloom: BloomConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    panels, counts = PanelBuilder(bloom), []
    for batch in batches:
        for chunk in iter_slices(batch.to_struct_array()):
            postings = Postings(chunk.field("text"))
            for panel in panels.add(chunk.field("doc_id").to_pylist(), postings):
                yield pa.RecordBatch.from_pylist([panel], schema)
            counts.append(
                pa.table({"term": postings.terms, "n": np.bincount(postings.term)})
            )
            if sum(map(len, counts)) >= _COUNTS_PER_BATCH:
                yield from _build_doc_frequency_rows(counts, schema)
                counts = []
    for panel in panels.finish():
        yield pa.RecordBatch.from_pylist([panel], schema)
    if counts:
        yield from _build_doc_frequency_rows(counts, schema)


def _build_doc_frequency_rows(
    counts: list[pa.Table], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    doc_frequencies = (
        pa.concat_tables(counts)
        .group_by("term", use_threads=False)
        .aggregate([("n", "sum")])
    )
    for chunk in doc_frequencies.to_batches(_TERMS_PER_ROW):
        row = {field.name: pa.nulls(1, field.type) for field in schema}
        row["terms"], row["n_holders"] = (
            lists(column, [0, len(chunk)]) for column in chunk.columns
        )
        yield pa.record_batch(row).cast(schema)


def _compute_upper_bounds(block: QueryBlock, panels: pa.RecordBatch) -> Iterator[tuple]:
    for doc_ids, lengths, panel in zip(*panels.columns):
        yield doc_ids.values, block.upper_bounds(
            panel.as_py(), lengths.values.to_numpy()
        )


def _compute_exact_scores(block: QueryBlock, docs: pa.RecordBatch) -> Iterator[tuple]:
    for offset in range(0, len(docs), TEXTS_PER_BATCH):
        for chunk in iter_slices(
            docs[offset : offset + TEXTS_PER_BATCH].to_struct_array()
        ):
            yield chunk.field("doc_id"), block.exact_scores(chunk.field("text"))


def _prune_scores(
    scorer: Scorer,
    queries: np.ndarray,
    floors: np.ndarray,
    n_best: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield scores that meet their query's threshold in ``floors``.

    If ``n_best`` is nonzero, they must also rank in the query's top ``n_best`` so far in this task.
    """
    top_scores = np.zeros((len(queries), n_best), np.int64)
    for batch in batches:
        for doc_ids, scores in scorer(batch):
            if n_best:
                top_scores = np.partition(np.hstack([top_scores, scores]), -n_best)[
                    :, -n_best:
                ]
                floors = np.maximum(floors, top_scores[:, 0])
            query_idx, doc_idx = np.nonzero(scores >= floors[:, None])
            columns = [
                queries[query_idx],
                doc_ids.take(doc_idx),
                scores[query_idx, doc_idx],
            ]
            yield pa.record_batch(columns, ["query", "doc_id", "score"])


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Select the top ``k`` rows per query in two stages to limit shuffle fan-in per task."""
    sort_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    n_salt_buckets = math.isqrt(shuffle_partitions(scores.sparkSession))
    salted_df = scores.withColumn("lane", F.spark_partition_id() % n_salt_buckets)
    partial_top_k_df = top_k_per_group(
        salted_df, ["query", "lane"], sort_order, k
    ).drop("lane", "rank")
    return top_k_per_group(partial_top_k_df, ["query"], sort_order, k)
