import math
import random
import re
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reelfit.llm.jobs import search_benchmark
from reelfit.llm.jobs_sql import TOP_MATCHES_SQL
from reelfit.llm.search import Bm25, SignatureIndex
from reelfit.llm.signatures import BloomConfig, PanelBuilder, Postings, QueryBlock
from reelfit.operators.lookup import Lookup
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import scratch_scope
from reelfit.runtime.session import create_small_dataframe
from tests.compare import assert_same_rows, tuples
from tests.llm import corpus

_VOCABULARY = corpus.generate_text("vocabulary", 3000).split()


def generate_skewed_text(seed: int, n_words: int) -> str:
    """Generate synthetic text in which a few words are very frequent and most are rare."""
    rng = random.Random(str(seed))
    return " ".join(
        _VOCABULARY[int(len(_VOCABULARY) ** rng.random()) - 1] for _ in range(n_words)
    )


def terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", corpus.lowercase_ascii(text)
        )
    )


def brute_force_search(docs, queries, k: int) -> Counter:
    """Score every document against every query and return the top ``k`` matches per query."""
    doc_stats = [
        (doc_id, term_freqs, term_freqs.total())
        for doc_id, text in docs
        if (term_freqs := terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    n_docs = len(doc_stats)
    n_terms = sum(doc_len for *_, doc_len in doc_stats)
    matches = Counter()

    def score(query_terms: Counter, term_freqs: Counter, doc_len: int) -> int:
        length_norm = 50 + 50 * doc_len * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * length_norm))
            for term in query_terms.keys() & term_freqs.keys()
        )

    for item_id, query_terms in ((item_id, terms(text)) for item_id, text in queries):
        scores = [
            (doc_id, score(query_terms, term_freqs, doc_len))
            for doc_id, term_freqs, doc_len in doc_stats
        ]
        scores.sort(key=lambda row: (-row[1], row[0] is None, row[0] or 0))
        matches.update(
            (item_id, rank, *row) for rank, row in enumerate(scores[:k], 1) if row[1]
        )
    return matches


def items(spark, queries):
    return create_small_dataframe(spark, queries, "item_id long, text string")


@pytest.mark.parametrize(
    ("bloom", "slack"), [(BloomConfig(), 1.1), (BloomConfig(1, 1), math.inf)]
)
def test_score_upper_bounds_hold_and_are_tight_by_default(bloom, slack):
    texts = [generate_skewed_text(n, 1 + n * n % 700) for n in range(1500)] + [
        "a " * 70_000,
        "...",
    ]
    query_texts = [generate_skewed_text(-n, 30) for n in range(20)] + [
        " ".join(_VOCABULARY),
        "a",
    ]
    queries = Postings(pa.array(query_texts))
    gain = partial(Bm25().gain, n_documents=1500, n_terms=500_000)
    block = QueryBlock(queries, np.arange(len(queries.terms)) + 1, gain, bloom)
    exact_scores = block.exact_scores(pa.array(texts))
    builder = PanelBuilder(bloom)
    bounds = np.zeros_like(exact_scores)
    for panel in [
        *builder.add(range(len(texts)), Postings(pa.array(texts))),
        *builder.finish(),
    ]:
        doc_ids, lengths, slices = panel.values()
        bounds[:, doc_ids] = block.upper_bounds(slices, np.array(lengths))
    assert (bounds >= exact_scores).all() and bounds.sum() < slack * exact_scores.sum()


@pytest.mark.parametrize(
    "bloom", [BloomConfig(), BloomConfig(1, 1)], ids=["default", "overfull"]
)
def test_ranking_matches_brute_force_with_edge_cases_duplicates_and_ties(
    spark, no_broadcasts, bloom
):
    duplicate_text = generate_skewed_text(7, 40)
    texts = [generate_skewed_text(n, 5 + n % 90) for n in range(200)] + [
        duplicate_text
    ] * 100
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "?!_",
        f"{generate_skewed_text(0, 250_000)} lastword",
    ]
    docs = [
        *enumerate(texts),
        (None, "two words"),
        (3, "Two, words"),
        (3, "Two, words"),
    ]
    query_texts = [generate_skewed_text(-n, 12) for n in range(6)]
    query_texts += [
        duplicate_text,
        "LastWord",
        "unheard",
        *corpus.EDGE_CASE_TEXTS,
        " ".join(_VOCABULARY),
    ]
    queries = [*enumerate(query_texts), (None, "école"), (2, "one"), (2, "one")]

    docs_df = create_small_dataframe(
        spark, docs, "doc_id long, text string"
    ).repartition(3)
    index = SignatureIndex.build(
        corpus.with_conflicting_columns(docs_df, "score", "slices"), bloom
    )
    queries_df = corpus.with_conflicting_columns(
        items(spark, queries), "query", "size", "doc_id"
    )
    assert tuples(index.search(queries_df, 7, block_bytes=9000)) == brute_force_search(
        docs, queries, 7
    )


def test_search_prunes_most_documents_before_rescoring(spark, monkeypatch):
    docs = [(n, generate_skewed_text(n, 60)) for n in range(4000)]
    queries = [(n, generate_skewed_text(-n, 15)) for n in range(1, 6)]
    rescored_counts, original_build = [], Lookup.build

    def spy_build(df, *key):
        lookup = original_build(df, *key)
        rescored_counts.append(lookup.n_rows)
        return lookup

    monkeypatch.setattr(Lookup, "build", spy_build)
    index = SignatureIndex.build(
        create_small_dataframe(spark, docs, "doc_id long, text string")
    )
    assert tuples(index.search(items(spark, queries), 10)) == brute_force_search(
        docs, queries, 10
    )
    assert 0 < sum(rescored_counts) < 200


def test_saved_index_can_be_extended_with_new_documents(spark, tmp_path):
    docs = [(n, generate_skewed_text(n, 20 if n < 200 else 90)) for n in range(300)] + [
        (300, None)
    ]
    queries = [(n, generate_skewed_text(-n, 15)) for n in range(1, 6)]
    docs_df = create_small_dataframe(spark, docs, "doc_id long, text string")
    existing_df = docs_df.where("doc_id < 200")
    new_df = docs_df.where("doc_id >= 200")
    index_dir = Location(spark, str(tmp_path / "index"))
    with scratch_scope():
        SignatureIndex.build(existing_df, BloomConfig(bits_per_key=8, n_hashes=3)).save(
            index_dir
        )
    index = SignatureIndex.load(index_dir, existing_df).extended(new_df)
    assert tuples(index.search(items(spark, queries), 10)) == brute_force_search(
        docs, queries, 10
    )


def test_empty_documents_or_queries_return_no_rows(spark):
    docs_df = corpus.create_documents_df(spark, ["one", "two"])
    queries_df = items(spark, [(1, "one")])
    assert SignatureIndex.build(docs_df.limit(0)).search(queries_df, 5).collect() == []
    assert SignatureIndex.build(docs_df).search(queries_df.limit(0), 5).collect() == []


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
    assert_same_rows(
        search_benchmark(spark, str(data_dir)),
        pa.table(connection.sql(TOP_MATCHES_SQL)),
    )
